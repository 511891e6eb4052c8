"""Tables co-bucketed on a string key for point lookups and shuffle-free joins.

Bucketing alone would put all rows for a key into one file and one task. To avoid skew, rows with a hot, empty or null
key are stored unbucketed under `spread`, keeping their input partitioning. There are at most MAX_HOT_KEYS such keys.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from stallbook.operators.joins import build_hot_key_predicate
from stallbook.operators.shaping import union_all
from stallbook.session import full_path, run_concurrently, touch
from stallbook.sinks.staging import StagedFolder
from stallbook.sinks.tables import lookup_options

# Sort memory overhead per row and per field, excluding string contents.
_ROW_BYTES = 64
_FIELD_BYTES = 8


def estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to sort a flat DataFrame, regardless of file compression."""
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_overhead = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    return df.agg(F.sum(sum(string_sizes, row_overhead))).first()[0] or 0


class BucketedTables:
    """Co-bucketed tables defined by `schemas`, published together so they share a bucket count and hot keys."""

    def __init__(self, folder: StagedFolder, schemas: Mapping[str, str], key: str):
        self.spark = folder.spark
        self.folder = folder
        self.schemas = schemas
        self.key = key

    def is_from(self, source_version: str) -> bool:
        """Return whether the stored tables were built from `source_version`."""
        return bool(self.folder.marks(f"_FROM_{source_version}"))

    def replace(
        self, tables: Mapping[str, DataFrame], num_buckets: int, source_version: str
    ) -> None:
        """Overwrite the stored tables, writing one sorted file per bucket."""
        is_hot = build_hot_key_predicate(
            union_all(*(df.select(self.key) for df in tables.values())), [self.key]
        )
        is_unbucketed = (coalesce(self.key, lit("")) == "") | (
            False if is_hot is None else is_hot
        )
        options = lookup_options(self.key)

        def write_table(df: DataFrame, path: str) -> None:
            df.filter(is_unbucketed).sortWithinPartitions(self.key).write.options(
                **options
            ).parquet(f"{path}/spread")
            writer = (
                df.filter(~is_unbucketed)
                .repartition(num_buckets, self.key)
                .write.bucketBy(num_buckets, self.key)
            )
            with self._catalog_entry() as temp_table:
                writer.sortBy(self.key).saveAsTable(
                    temp_table, "parquet", path=f"{path}/bucketed", **options
                )

        def write_all_tables(staging_dir: str) -> None:
            paths = {
                name: full_path(self.spark, f"{staging_dir}/{name}")
                for name in self.schemas
            }
            run_concurrently(
                self.spark,
                {
                    name: partial(write_table, tables[name], paths[name])
                    for name in paths
                },
            )
            for marker in (f"_BUCKETS_{num_buckets}", f"_FROM_{source_version}"):
                touch(self.spark, f"{staging_dir}/{marker}")

        self.folder.publish(write_all_tables)

    def bucketed(self, name: str) -> DataFrame:
        """Read a table's bucketed rows through the catalog so Spark knows they are partitioned by the key."""
        location = (
            full_path(self.spark, f"{self.folder.path}/{name}/bucketed")
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self._buckets()} BUCKETS"
        with self._catalog_entry() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({self.schemas[name]}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(temp_table)

    def spread(self, name: str) -> DataFrame:
        """Read a table's unbucketed rows: those with a hot, empty or null key."""
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.folder.path}/{name}/spread"
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table, bucketed and unbucketed."""
        return self.bucketed(name).union(self.spread(name))

    def find(self, name: str, keys: Collection[str]) -> DataFrame:
        """Return the rows matching a small set of keys, using bucket pruning and row group skipping."""
        return self.read(name).filter(col(self.key).isin(*filter(None, keys)))

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Like `find`, but semi-join to a DataFrame of distinct keys of any size. Only the keys are shuffled."""
        keys_df = keys_df.filter(col(self.key) != "")
        unbucketed_df = self.spread(name)
        hot_keys_df = keys_df.join(
            broadcast(unbucketed_df.select(self.key).distinct()), self.key, "left_semi"
        )
        bucketed_df = self.bucketed(name).join(keys_df, self.key, "left_semi")
        return bucketed_df.union(
            unbucketed_df.join(broadcast(hot_keys_df), self.key, "left_semi")
        )

    def lookup(
        self,
        fact_table: str,
        lookup_table: str,
        reduce_by_key: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Left-join `lookup_table` without shuffling the facts. `reduce_by_key` must reduce it to one row per key."""
        bucketed_df = self.bucketed(fact_table).join(
            reduce_by_key(self.bucketed(lookup_table)).hint("merge"), self.key, "left"
        )
        return bucketed_df.union(
            self.spread(fact_table).join(
                broadcast(reduce_by_key(self.spread(lookup_table))), self.key, "left"
            )
        )

    def _buckets(self) -> int:
        for marker in self.folder.marks("_BUCKETS_*"):
            return int(marker.rpartition("_")[2])
        raise FileNotFoundError(f"Nothing is stored in {self.folder.path}")

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark stores bucketing metadata only in the catalog. The tables are external, so dropping one keeps its files.
        """
        temp_table = f"stallbook_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
