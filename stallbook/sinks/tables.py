"""Keyed tables on plain Parquet, partitioned by shard.

A change rewrites only the affected shards. They are staged and swapped in once the whole write has succeeded,
so a failed write leaves the table unchanged. An interrupted swap is completed before the next read or write, so
a crash never loses a shard or leaves a mix of old and new ones. A table supports one writer at a time.
"""

from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    to_json,
)

from stallbook.operators.joins import join_null_safe
from stallbook.operators.ranking import Order, deduplicate
from stallbook.schema import TableSpec
from stallbook.session import cached, folder_size, list_paths, touch
from stallbook.sinks.staging import StagedFolder

NULL_SHARD = "none"
_COMPLETE_MARKER = "_COMPLETE"
_SEAL_MARKER_PREFIX = "_SEALED_AT_"

# Temporary column that distinguishes incoming rows from the existing rows rewritten with them.
IS_NEW = "_is_new"

# A lookup reads whole row groups, so tables that serve lookups keep them small.
LOOKUP_ROW_GROUP_BYTES = 8 << 20

# Initial number of write tasks per shard. Adaptive query execution coalesces or splits them as needed.
WRITERS_PER_SHARD = 16


def shard_name(value: object) -> str:
    """Return the shard name for a value of the shard expression."""
    return NULL_SHARD if value is None else str(value)


def lookup_options(column: str) -> dict[str, object]:
    """Return Parquet options for files sorted by `column`. A Bloom filter prunes row groups that min/max cannot."""
    return {
        "parquet.block.size": LOOKUP_ROW_GROUP_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.candidates.number#{column}": 10,
        f"parquet.enable.dictionary#{column}": False,
    }


class Table:
    """A Parquet table defined by a `TableSpec`, stored in one directory and created on first write.

    `watch` wraps every write and may observe its rows, including IS_NEW, after the final shuffle.
    """

    def __init__(
        self,
        staging: StagedFolder,
        spec: TableSpec,
        watch: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
    ):
        self.staging = staging
        self.spark = staging.spark
        self.path = staging.path
        self.spec = spec
        self.watch = watch

    def beside(self, suffix: str, spec: TableSpec) -> "Table":
        """Return an auxiliary table stored at `<path>_<suffix>`."""
        return Table(
            StagedFolder(
                self.spark, f"{self.path}_{suffix}", f"{self.staging.editions}_{suffix}"
            ),
            spec,
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        self.staging.recover()
        return bool(list_paths(self.spark, self.path))

    def is_complete(self) -> bool:
        """Return whether a full-table `replace` has completed, meaning no shard is missing."""
        return bool(list_paths(self.spark, f"{self.path}/{_COMPLETE_MARKER}"))

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given shards. Return an empty DataFrame if the table does not exist."""
        return self._scan(shards).drop("shard")

    def salvage(self, shards: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but skip corrupt files and include the `shard` partition column."""
        return self._scan(shards, ignoreCorruptFiles=True)

    def folder(self, shard: str) -> str:
        """Return the partition directory of a shard."""
        return f"{self.path}/shard={shard}"

    def shard(self) -> Column:
        """Return the expression that computes a row's shard name."""
        return expr(f"coalesce(cast({self.spec.shard} AS string), '{NULL_SHARD}')")

    def shards(self) -> list[str]:
        """List the names of the existing shards."""
        return [
            folder.removeprefix("shard=") for folder in self.staging.marks("shard=*")
        ]

    def shards_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct shard names of `rows`. The result is bounded by the shard count, not the row count."""
        return [shard for (shard,) in rows.select(self.shard()).distinct().collect()]

    def seal(self, shards: Collection[str]) -> None:
        """Mark the shards as valid by writing a marker file in each that records its current size."""
        for folder in map(self.folder, shards):
            touch(
                self.spark,
                f"{folder}/{_SEAL_MARKER_PREFIX}{folder_size(self.spark, folder).bytes}",
            )

    def sealed_shards(self) -> list[str]:
        """List the shards that have not been rewritten or changed size since they were sealed."""
        self.staging.recover()
        markers = (
            path.split(f"/{_SEAL_MARKER_PREFIX}")
            for path in list_paths(
                self.spark, f"{self.folder('*')}/{_SEAL_MARKER_PREFIX}*"
            )
        )
        unchanged_folders = (
            folder
            for folder, size in markers
            if folder_size(self.spark, folder).bytes == int(size)
        )
        return [folder.rpartition("shard=")[2] for folder in unchanged_folders]

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self.staging.recover()
        self._write(rows, self.path)

    def clear(self) -> None:
        """Truncate the table, removing all rows and shards."""
        self.staging.publish(self._write_nothing)
        self.spark.catalog.refreshByPath(self.path)

    def upsert(self, rows: DataFrame) -> None:
        """Insert new rows and overwrite all columns of matching ones, even with nulls. Fail on duplicate batch keys."""
        keys = self.spec.keys
        rows_per_key = count("*").over(Window.partitionBy(*keys))
        message = concat(
            lit(f"A batch for {self.spec.name} repeats the key "),
            to_json(struct(*keys)),
        )
        counted_df = self.spec.conform(rows).withColumn("_copies", rows_per_key)
        self.upsert_distinct(
            counted_df.filter(assert_true(col("_copies") == 1, message).isNull())
        )

    def upsert_distinct(self, rows: DataFrame, cache: bool = True) -> None:
        """Upsert rows known to have unique keys, skipping the duplicate check."""
        self.merge(
            rows,
            lambda target_df, batch_df: self.without_keys(
                target_df, batch_df
            ).unionByName(batch_df),
            cache,
        )

    def upsert_best(
        self,
        rows: DataFrame,
        order: Order,
        cache: bool = True,
        damaged: Collection[str] = (),
        on_change: Callable[[DataFrame, DataFrame], None] | None = None,
        distinct: bool = False,
    ) -> None:
        """Upsert, keeping the first row per key in `order` regardless of batch order. Ties go to the incoming row.

        Before any write, `on_change` is called with the existing rows that match the batch's keys, and the batch.
        If `distinct` is set, keys are assumed unique and deduplication is skipped when creating the table.
        """
        keys = self.spec.keys

        def merge_batch(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            if on_change:
                on_change(
                    join_null_safe(
                        target_df, batch_df.select(*keys).distinct(), keys, "left_semi"
                    ),
                    batch_df,
                )
            if distinct and not self.exists():
                return batch_df
            return deduplicate(
                target_df.unionByName(batch_df), keys, [*order, desc(IS_NEW)]
            )

        self.merge(rows, merge_batch, cache, damaged)

    def insert_missing(self, rows: DataFrame, order: Order = ()) -> list[str]:
        """Append the first row in `order` for each key not yet in the table. Existing files are never modified.

        If `order` is empty, `rows` must have unique keys. Return the shards that may have gained files, or an
        empty list if this call created the table.
        """
        batch_df = self.spec.conform(
            deduplicate(rows, self.spec.keys, order) if order else rows
        )
        if not self.exists():
            self.append(batch_df)
            return []
        with cached(batch_df):
            if shards := self.shards_of(batch_df):
                self.append(self.without_keys(batch_df, self.read(shards)))
        return shards

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        cache: bool = True,
        damaged: Collection[str] = (),
    ) -> None:
        """Overwrite the shards affected by `rows` with `merge_fn(existing rows, rows)`. Both inputs have IS_NEW.

        `rows` is evaluated more than once; `cache` can be disabled if it already comes from cached data.
        It must include the full contents of the `damaged` shards, whose files are not read.
        """

        def read_target(shards: Collection[str]) -> DataFrame:
            return self.read(shards).withColumn(IS_NEW, lit(False))

        batch_df = self.spec.conform(rows, f"true AS {IS_NEW}")
        if not self.exists():
            self.overwrite_shards(merge_fn(read_target(()), batch_df))
            return
        with cached(batch_df) if cache else nullcontext():
            shards = set(self.shards_of(batch_df))
            if damaged:
                self.replace(
                    merge_fn(read_target(shards.difference(damaged)), batch_df), damaged
                )
            elif shards:
                self.overwrite_shards(merge_fn(read_target(shards), batch_df))

    def replace(self, rows: DataFrame, shards: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or the given shards, with `rows`."""
        existing_shards = set(self.shards())
        self.overwrite_shards(
            rows,
            existing_shards if shards is None else existing_shards.intersection(shards),
        )
        if shards is None:
            touch(self.spark, f"{self.path}/{_COMPLETE_MARKER}")

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the rows matching the distinct `keys` with `rows`. Keys absent from `rows` are deleted."""
        if shards := self.shards_of(keys):
            self.replace(
                self.without_keys(self.read(shards), keys).unionByName(
                    self.spec.conform(rows)
                ),
                shards,
            )

    def overwrite_shards(
        self, rows: DataFrame, stale_shards: Collection[str] = ()
    ) -> None:
        """Overwrite the shards that `rows` belong to, and truncate any `stale_shards` that receive no rows."""

        def write(staging_path: str) -> None:
            self._write(rows, staging_path)
            for folder in (f"{staging_path}/shard={shard}" for shard in stale_shards):
                if not list_paths(self.spark, folder):
                    self._write_nothing(folder)

        self.staging.publish(write, in_parts=True)
        self.spark.catalog.refreshByPath(self.path)

    def without_keys(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join `rows` against the distinct keys in `keys_df`, using null-safe equality."""
        return join_null_safe(
            rows, keys_df.select(*self.spec.keys), self.spec.keys, "left_anti"
        )

    def _scan(self, shards: Collection[str] | None, **options: object) -> DataFrame:
        if not self.exists():
            return self.spec.conform(self.spark.range(1).select(), "'' AS shard").limit(
                0
            )
        df = (
            self.spark.read.schema(f"{self.spec.ddl}, shard string")
            .options(**options)
            .parquet(self.path)
        )
        return df if shards is None else df.filter(col("shard").isin(*shards))

    def _write_nothing(self, folder: str) -> None:
        self.spec.conform(self.spark.range(0, numPartitions=1).select()).write.parquet(
            folder
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        """Append `rows` to `folder`, rebalancing so small shards produce few files and large ones span many tasks."""
        flagged_df = self.spec.conform(
            rows, IS_NEW if IS_NEW in rows.columns else f"true AS {IS_NEW}"
        )
        salt = pmod(F.hash(*self.spec.keys or self.spec.columns), WRITERS_PER_SHARD)
        sharded_df = flagged_df.withColumns(
            {"shard": self.shard(), "writer": salt}
        ).hint("rebalance", "shard", "writer")
        options = {}
        if column := self.spec.lookup_column:
            sharded_df = sharded_df.sortWithinPartitions("shard", column)
            options = lookup_options(column)
        with self.watch(sharded_df) as observed_df:
            observed_df.drop("writer", IS_NEW).write.options(**options).parquet(
                folder, "append", partitionBy="shard"
            )
