"""Language identification by Bayesian fusion of text, markup and URL.

    P(language | document) is proportional to P(text | language) * P(declared language | language) * P(language | URL)

The last two factors are estimated from the corpus, using each text's posterior as a soft vote. The prior is
hierarchical: corpus, host suffix, domain, site, then host. Each level is smoothed towards its parent and
excludes the document's own vote (leave-one-out) so that its text is not counted twice.
"""

import html
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    greatest,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from stallbook.llm.batches import Columns, to_list_array, map_sub_batches
from stallbook.llm.corpus import (
    join_by_group,
    store,
    sanitize_text,
    select_document_texts,
)
from stallbook.llm.trigrams import UNDETERMINED, TrigramModel, parse_language_code

# Number of trailing hostname labels kept at each level of the hierarchy.
HOST_LEVELS = {"suffix": 1, "domain": 2, "site": 3, "host": 127}

# Prior probability that the language declared in the markup is correct.
DECLARED_TRUST = 0.9

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DECLARED_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z_-]+)"""
_BOILERPLATE_PATTERN = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--.*?(?:-->|\z)",
            r"(script|style)[\s/>].*?(?:</\1\s*>|\z)",
            # Stop searching for an end tag at the next start tag to keep matching linear-time.
            r"(nav|footer)[\s>](?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>",
            r"[a-z/!?][^<>]*+>",
        ]
    )
)

# Numeric character references with excess digits. Python refuses to parse more than a few thousand digits.
_OVERLONG_REFERENCE_PATTERN = r"&#(?=[0-9]{9})0*+([0-9]{0,8}+)[0-9]*+"


def extract_web_documents(pages: DataFrame) -> DataFrame:
    """Convert pages (`page_id, url, html`) to `doc_id, text, declared, host`, decoding character references.

    Comments, scripts and styles are stripped, as are nav and footer elements that have an end tag. A null page yields
    empty text, long pages are processed in full in linear time, and rows with duplicate ids are kept.
    """
    unescape_udf = pandas_udf(lambda texts: texts.map(html.unescape), "string")
    visible_text = regexp_replace(
        regexp_replace(sanitize_text("html"), _BOILERPLATE_PATTERN, " "),
        _OVERLONG_REFERENCE_PATTERN,
        "&#0$1",
    )
    return pages.select(
        col("page_id").alias("doc_id"),
        unescape_udf(visible_text).alias("text"),
        regexp_extract("html", _DECLARED_LANG_PATTERN, 1).alias("declared"),
        regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host"),
    )


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Classify `doc_id, text, declared, host` rows and return `doc_id, language, confidence, text_language, accepted`.

    `confidence` is the posterior of `language`, and `text_language` is the prediction from the text alone; ties are
    broken alphabetically. Text that resembles no known language is `und`. A document is `accepted` if it has letters
    and is in a `wanted` language (default: any known language) with at least `min_confidence`. A model with no known
    languages rejects only texts without letters. `smoothing` is the pseudo-count given to the parent level's prior.

    A null or unknown declaration, a null or empty host, and a null or letterless text contribute no evidence. Long
    texts are not truncated. See `corpus` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    evidence = store(_score_texts(docs, model))
    languages = lit(list(model.languages))
    num_languages = len(model.languages)
    votes_by_declared = np.zeros((num_languages, num_languages))
    for declared, votes in (
        evidence.groupBy("declared")
        .agg(_elementwise_sum("vote", num_languages))
        .collect()
    ):
        votes_by_declared[declared] = votes

    with_prior = _with_prior(evidence, votes_by_declared.sum(axis=0), smoothing)
    # Pass the matrix as a single string to make one JVM call instead of one per language pair.
    serialized_matrix = " ".join(
        map(str, _estimate_declared_likelihoods(votes_by_declared, smoothing).flat)
    )
    declared_likelihoods = split(lit(serialized_matrix), " ").cast("array<double>")
    declared = F.slice(
        declared_likelihoods, col("declared") * num_languages + 1, num_languages
    )
    joint = zip_with(
        zip_with("likelihood", "prior", lambda a, b: a * b),
        declared,
        lambda a, b: a * b,
    )

    def argmax_language(column: str) -> Column:
        return element_at(
            languages, array_position(column, array_max(column)).cast("int")
        )

    predictions = with_prior.withColumn("joint", joint).select(
        "doc_id",
        argmax_language("joint").alias("language"),
        (array_max("joint") / _array_sum("joint")).alias("confidence"),
        when(col("has_letters"), argmax_language("likelihood"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
        "has_letters",
    )
    is_wanted = col("language").isin(
        *(model.languages[:-1] or model.languages) if wanted is None else wanted
    )
    is_accepted = col("has_letters") & is_wanted & (col("confidence") >= min_confidence)
    return predictions.withColumn("accepted", is_accepted).drop("has_letters")


def _score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute each text's per-language `likelihood` and `vote`. `declared` is a language index; the last means none."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        log_likelihoods, trigram_counts = broadcast_model.value.log_likelihoods(
            batch["text"]
        )
        likelihoods = np.exp(log_likelihoods)
        languages = pa.array(broadcast_model.value.languages, batch["declared"].type)
        votes = (
            likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
            * (trigram_counts > 0)[:, None]
        )
        bounds = np.arange(batch.num_rows + 1) * len(languages)
        yield {
            "doc_id": batch["doc_id"],
            "host": batch["host"],
            "declared": pc.index_in(batch["declared"], languages).fill_null(
                len(languages) - 1
            ),
            "has_letters": trigram_counts > 0,
            "likelihood": to_list_array(likelihoods.astype(np.float32).ravel(), bounds),
            "vote": to_list_array(votes.astype(np.float32).ravel(), bounds),
        }

    texts = select_document_texts(
        docs,
        parse_language_code(col("declared")).alias("declared"),
        sanitize_text("host").alias("host"),
    )
    schema = "doc_id long, host string, declared int, has_letters boolean, likelihood array<float>, vote array<float>"
    return map_sub_batches(texts, score_batch, schema)


def _estimate_declared_likelihoods(votes: np.ndarray, smoothing: float) -> np.ndarray:
    """Estimate P(declared | language), with one row per declaration. The last row (no declaration) is uniform."""
    num_known = len(votes) - 1
    prior = np.full((num_known, num_known + 1), 1 / max(num_known, 1))
    prior[:, :num_known] = (
        DECLARED_TRUST * np.eye(num_known) + (1 - DECLARED_TRUST) * prior[:, :num_known]
    )
    counts = votes[:num_known] + smoothing * prior
    return np.vstack([counts / counts.sum(axis=0), np.ones(num_known + 1)])


def _with_prior(
    evidence: DataFrame, corpus_votes: np.ndarray, smoothing: float
) -> DataFrame:
    """Add the `prior` column. All levels are first combined per host so that the documents are joined only once."""
    num_languages = len(corpus_votes)
    level_cols = {
        level: substring_index("host", ".", -num_labels)
        for level, num_labels in HOST_LEVELS.items()
    }
    hosts = store(
        evidence.groupBy("host")
        .agg(_elementwise_sum("vote", num_languages).alias("host_votes"))
        .withColumns(level_cols)
    )
    for level in list(HOST_LEVELS)[:-1]:
        totals = hosts.groupBy(level).agg(
            _elementwise_sum("host_votes", num_languages).alias(f"{level}_votes")
        )
        hosts = store(join_by_group(hosts, totals, level))

    def update_prior(prior: Column, votes: Column) -> Column:
        other_votes = zip_with(
            votes, "vote", lambda total, doc_vote: greatest(total - doc_vote, lit(0.0))
        )
        weights = zip_with(
            other_votes,
            prior,
            lambda observed, expected: observed + smoothing * expected,
        )
        return aggregate(
            weights,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(weights, lambda weight: weight / total),
        )

    # Skip any level that is identical to its parent, since it adds no new evidence.
    parents = [lit(""), *map(col, HOST_LEVELS)]
    level_votes = [
        when(col(level) != parent, col(f"{level}_votes"))
        for level, parent in zip(HOST_LEVELS, parents)
    ]
    uniform = array_repeat(lit(1 / num_languages), num_languages).cast("array<double>")
    prior = aggregate(
        array_compact(array(lit(corpus_votes), *level_votes)), uniform, update_prior
    )
    return join_by_group(evidence, hosts, "host").withColumn("prior", prior)


def _elementwise_sum(column: str, length: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(length)))


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: acc + x)
