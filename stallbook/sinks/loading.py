"""Run a load job and record audit metrics that account for every input row.

Each row is counted in the first category that applies: `skipped` if the job filters it out, `rejected` if it is
quarantined, `superseded` if a new or existing row with the same key takes precedence, and otherwise `saved`.

Counts are collected as observed metrics while the rejects and the table are written. The observations are in the
final stage of each write, whose tasks Spark counts only once even if executor loss causes earlier stages to rerun.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when

from stallbook.operators.ranking import Order, deduplicate
from stallbook.operators.shaping import all_not_null
from stallbook.schema import TableSpec
from stallbook.session import cached, run_concurrently
from stallbook.sinks.logs import RunLog
from stallbook.sinks.tables import IS_NEW, Table
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.pages import BAD_STATES, filter_bad_pages

COUNTS = (
    "bad_pages",
    "read_rows",
    "skipped_rows",
    "rejected_rows",
    "superseded_rows",
    "saved_rows",
)

logger = logging.getLogger(__name__)


def totals_journal(warehouse: Warehouse, job: str) -> RunLog:
    """Return the job's audit log, which records the `run` label, `status` and counts of each run."""
    columns = {"run": "string", "status": "string", **dict.fromkeys(COUNTS, "bigint")}
    return RunLog(warehouse.spark, warehouse.path("totals", f"job={job}"), columns)


class Load:
    """Context manager for a load. On exit, appends its totals to the job's audit log with status `done` or `failed`.

    A failed load reports the counts collected so far, with `saved_rows` set to zero and `superseded_rows` to null.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse = warehouse
        self.job = job
        self._run = str(warehouse.run)
        self._counted: list[Counter] = []

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        counts = sum(self._counted, Counter())
        classified_count = (
            counts["skipped_rows"] + counts["rejected_rows"] + counts["saved_rows"]
        )
        totals = {name: counts[name] for name in COUNTS} | {
            "superseded_rows": counts["read_rows"] - classified_count
        }
        status = "failed" if exc_type else "done"
        if exc_type:
            totals |= {"superseded_rows": None, "saved_rows": 0}
        logger.info("%s %s: %s", self.job, status, totals)
        totals_journal(self.warehouse, self.job).append_row(
            run=self._run, status=status, **totals
        )

    def label_rejects(self, batch_name: str) -> None:
        """Add `batch_name` to the run label so batches from the same day write their rejects separately."""
        self.warehouse = Warehouse(
            self.warehouse.spark, self.warehouse.root, f"{self._run}-{batch_name}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return a table whose writes count new rows in the `saved_rows` metric."""
        observer = partial(self._observed, saved_rows=col(IS_NEW))
        return Table(self.warehouse.table(spec).staging, spec, observer)

    def take_pages(
        self, name: str, entries_df: DataFrame, is_in_scope: Column, is_valid: Column
    ) -> None:
        """Quarantine bad pages under `name`, counting them and the other pages' records in the same pass."""
        conditions = _input_count_conditions(
            col("position").isNotNull(), is_in_scope, is_valid
        )
        with self._observed(
            entries_df, bad_pages=col("state").isin(*BAD_STATES), **conditions
        ) as observed_df:
            self.warehouse.set_aside(name, filter_bad_pages(observed_df), gather=False)

    def take_rows(self, rows: DataFrame, is_in_scope: Column, is_valid: Column) -> None:
        """Count input rows in a separate scan of the predicate columns; the load's own scan prunes out-of-scope rows."""
        conditions = _input_count_conditions(lit(True), is_in_scope, is_valid)
        self._counted.append(
            Counter(rows.agg(*_conditional_counts(conditions)).first().asDict())
        )

    def save_preferred(
        self,
        spec: TableSpec,
        rows: DataFrame,
        order_by: Order,
        is_valid: Column,
        write_fn: Callable[[Table, DataFrame], None] = partial(
            Table.upsert_distinct, cache=False
        ),
    ) -> None:
        """Write the first valid row per key according to `order_by`, and quarantine invalid rows.

        A top-ranked row that violates the schema is also quarantined. There is no fallback to a lower-ranked row,
        since that would present stale data as current.
        """
        is_rejected = col("problem") != ""

        def write_rejects(validated_df: DataFrame) -> None:
            with self._observed(
                validated_df, rejected_rows=is_valid & is_rejected
            ) as observed_df:
                self.warehouse.set_aside(
                    spec.name, observed_df.filter(is_rejected), gather=False
                )

        with cached(
            validate_and_deduplicate(spec, rows, order_by, is_valid)
        ) as validated_df:
            write_valid = partial(
                write_fn, self.table(spec), validated_df.filter(~is_rejected)
            )
            write_steps = {
                "rejects": partial(write_rejects, validated_df),
                spec.name: write_valid,
            }
            run_concurrently(self.warehouse.spark, write_steps, first_alone=True)

    @contextmanager
    def _observed(self, rows: DataFrame, **conditions: Column) -> Iterator[DataFrame]:
        observation = Observation()
        yield rows.observe(observation, *_conditional_counts(conditions))
        self._counted.append(Counter(observation.get))


def validate_and_deduplicate(
    spec: TableSpec, rows: DataFrame, order_by: Order, is_valid: Column
) -> DataFrame:
    """Return the top-ranked valid row per key plus the distinct invalid rows. `problem` is empty for loadable rows."""
    # Key invalid rows by their full contents so only exact duplicates are dropped and one scan handles all rows.
    keyed_df = rows.withColumn("_invalid", when(~is_valid, to_json(struct("*"))))
    deduplicated_df = deduplicate(keyed_df, [*spec.keys, "_invalid"], order_by).drop(
        "_invalid"
    )
    return deduplicated_df.withColumn(
        "problem",
        when(all_not_null(*spec.keys), spec.misfits(rows)).otherwise("null key"),
    )


def _input_count_conditions(
    is_row: Column, is_in_scope: Column, is_valid: Column
) -> dict[str, Column]:
    is_selected = is_row & is_in_scope.eqNullSafe(True)
    return {
        "read_rows": is_row,
        "skipped_rows": is_row & ~is_selected,
        "rejected_rows": is_selected & ~is_valid,
    }


def _conditional_counts(conditions: dict[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]
