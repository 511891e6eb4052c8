"""Append-only run logs and change feeds for later runs and manual review, stored as immutable numbered partitions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallbook.session import last_path, list_paths, touch


class RunLog:
    """A single-writer, append-only log with the given `columns`, partitioned by `run_no`."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.columns = columns

    def last_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        latest_partition = last_path(self.spark, f"{self.path}/run_no=*")
        return int(latest_partition.rpartition("=")[2]) if latest_partition else 0

    def append(self, df: DataFrame) -> None:
        """Write `df` as the next run."""
        df.write.parquet(f"{self.path}/run_no={self.last_run() + 1:08d}")

    def append_row(self, **values: object) -> None:
        """Write a single row as the next run. Omitted columns are null."""
        literals = (
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in self.columns.items()
        )
        self.append(self.spark.range(1, numPartitions=1).select(*literals))

    def read(self, after: int = 0) -> DataFrame:
        """Read the runs numbered higher than `after`, including the `run_no` column."""
        schema = ", ".join([*map(" ".join, self.columns.items()), "run_no bigint"])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(col("run_no") > after)
        )


class ChangeFeed:
    """Tracks which groups of a table lost or gained rows, so derived tables can be refreshed incrementally.

    Changes are logged before they are written, so a crash in between can cause a redundant refresh but never a
    missed one. Nothing is logged until a consumer has opened the feed.
    """

    def __init__(self, spark: SparkSession, path: str, group: Column, group_type: str):
        self.spark = spark
        self.group = group.alias("group")
        self.log = RunLog(
            spark, path, {"image": "string", "group": group_type, "count": "bigint"}
        )

    def open(self) -> None:
        """Enable logging of all subsequent changes."""
        touch(self.spark, f"{self.log.path}/_OPEN")

    def note(self, before: DataFrame, after: DataFrame) -> None:
        """Log per-group counts of the rows about to be replaced and the incoming rows, if the feed is open."""
        if list_paths(self.spark, f"{self.log.path}/_OPEN"):
            before_df = before.select(lit("before").alias("image"), self.group)
            self.log.append(
                before_df.union(after.select(lit("after"), self.group))
                .groupBy("image", "group")
                .count()
            )

    @contextmanager
    def unseen_by(self, consumer: str) -> Iterator[list | None]:
        """Yield the groups changed since the consumer's checkpoint, or None if it has no checkpoint.

        The checkpoint advances only if the block exits without an error.
        """
        checkpoint_dir = f"{self.log.path}/_seen/{consumer}"
        last_run = self.log.last_run()
        if (checkpoint := last_path(self.spark, f"{checkpoint_dir}/[0-9]*")) is None:
            yield None
        elif (committed_run := int(checkpoint.rpartition("/")[2])) == last_run:
            yield []
        else:
            yield [
                group
                for (group,) in self.log.read(after=committed_run)
                .select("group")
                .distinct()
                .collect()
            ]
        touch(self.spark, f"{checkpoint_dir}/{last_run:08d}")
