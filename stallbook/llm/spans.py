"""Extract text spans with regular expressions. Offsets are zero-based, in code points, and end-exclusive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    when,
)

CONTEXT_CHARS = 40


def find_matches(
    texts: DataFrame,
    patterns: Mapping[str, str],
    prefilters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each kind's leftmost non-overlapping matches as `doc_id, kind, start, end, value, before, after`.

    Offsets are cumulative sums of match and gap lengths, so the cost is linear in the text length. The `before`
    and `after` context stops at the adjacent match of the same kind. Patterns must not match the empty string.

    `prefilters` optionally maps a kind to a cheap pattern that all of its matches contain, so texts without it
    can be skipped. A pre-filter shared by several kinds is evaluated once.
    """
    prefilters = prefilters or {}
    flag_columns = {
        prefilter: f"has_mark_{index}"
        for index, prefilter in enumerate(dict.fromkeys(prefilters.values()))
    }

    def extract_matches(kind: str) -> Column:
        values = regexp_extract_all("text", lit(patterns[kind]), lit(0))
        guarded_values = (
            when(col(flag_columns[prefilters[kind]]), values)
            if kind in prefilters
            else values
        )
        return struct(lit(kind).alias("kind"), guarded_values.alias("values"))

    flagged_df = texts.select(
        "doc_id",
        "text",
        *(
            col("text").rlike(prefilter).alias(flag)
            for prefilter, flag in flag_columns.items()
        ),
    )
    extracted_df = flagged_df.select(
        "doc_id", "text", inline(array(*map(extract_matches, patterns)))
    ).filter(size("values") > 0)
    gaps = case_by_kind(
        {kind: split("text", pattern) for kind, pattern in patterns.items()}
    )
    matches_with_gaps = arrays_zip(
        "values", "gaps", F.slice("gaps", 2, size("gaps")).alias("next_gaps")
    )
    matches_df = (
        extracted_df.select("doc_id", "kind", "values", gaps.alias("gaps"))
        .select(
            "doc_id", "kind", posexplode(matches_with_gaps).alias("number", "piece")
        )
        .select(
            "doc_id",
            "kind",
            "number",
            length("piece.gaps").alias("gap"),
            col("piece.values").alias("value"),
            right("piece.gaps", lit(CONTEXT_CHARS)).alias("before"),
            left("piece.next_gaps", lit(CONTEXT_CHARS)).alias("after"),
        )
        .dropna(subset="value")
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans_df = matches_df.withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window)
    )
    start = col("end") - length("value")
    return spans_df.select(
        "doc_id", "kind", start.alias("start"), "end", "value", "before", "after"
    )


def case_by_kind(cases: Mapping[str, Column]) -> Column:
    """Return the expression for the row's `kind`, or null if the kind is not in `cases`."""
    return coalesce(*(when(col("kind") == kind, expr) for kind, expr in cases.items()))


def prioritize_rule_spans(spans: DataFrame) -> DataFrame:
    """Keep all rule-based (`by_rule`) spans and drop any other span that is fully contained in one."""
    window = Window.partitionBy("doc_id").orderBy("start", desc("by_rule"))
    max_rule_end = F.max(when(col("by_rule"), col("end"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    extends_past_rules = col("end") > coalesce("reach", lit(0))
    return (
        spans.withColumn("reach", max_rule_end)
        .filter(col("by_rule") | extends_past_rules)
        .drop("reach")
    )
