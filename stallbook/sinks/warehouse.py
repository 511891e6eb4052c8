"""The warehouse directory that holds job output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import TableSpec
from stallbook.session import scratch_folder, touch
from stallbook.sinks.reports import Report
from stallbook.sinks.staging import StagedFolder
from stallbook.sinks.tables import Table


class Warehouse:
    """A directory containing `tables/`, `reports/`, `sheets/`, `rejects/` and run logs.

    `root` defaults to a new directory in the session's shared storage. `run` is the partition value for rejects,
    usually the business date, so rerunning a day overwrites only that day's rejects.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run: object = "latest"
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_folder(spark)
        self.run = run

    def for_batch(self, batch_id: int) -> "Warehouse":
        """Return a warehouse with the same root that writes rejects to this micro-batch's partition."""
        return Warehouse(self.spark, self.root, f"batch-{batch_id}")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`."""
        return Table(self.staged("tables", spec.name), spec)

    def staged(self, *parts: str) -> StagedFolder:
        """Return a `StagedFolder` whose previous versions are archived at the same relative path under `editions/`."""
        return StagedFolder(
            self.spark, self.path(*parts), self.path("editions", *parts)
        )

    def save_model(self, name: str, save: Callable[[str], None]) -> str:
        """Stage a model with `save`, publish all its artifacts atomically, and return the published path."""
        folder = self.staged("models", name)
        folder.publish(save)
        return folder.path

    def report(self, name: str, headers: Mapping[str, str] | None = None) -> Report:
        """Return the report with the given name."""
        return Report(self.staged("reports", name), headers)

    def read_sheet(self, name: str, upload_version: str) -> DataFrame | None:
        """Read the stored worksheet if it was built from `upload_version`; otherwise return None."""
        folder = self.staged("sheets", f"{name}.parquet")
        return (
            self.spark.read.parquet(folder.path)
            if folder.marks(f"_FROM_{upload_version}")
            else None
        )

    def write_sheet(
        self, name: str, sheet_df: DataFrame, upload_version: str
    ) -> DataFrame:
        """Write a worksheet in row order, tagged with `upload_version`, and return it read back from the output.

        A failed write leaves the previous sheet unchanged, including all its patches.
        """

        def write(staging_path: str) -> None:
            sheet_df.orderBy("row_no").write.parquet(staging_path)
            touch(self.spark, f"{staging_path}/_FROM_{upload_version}")

        folder = self.staged("sheets", f"{name}.parquet")
        folder.publish(write)
        return self.spark.read.schema(sheet_df.schema).parquet(folder.path)

    def set_aside(self, name: str, rejected_df: DataFrame, gather: bool = True) -> None:
        """Quarantine rows for manual review in `rejects/<name>/run=<run>`. `gather` rebalances them into fewer files.

        Rejects from a previous attempt at the same run stay until the write succeeds, then move to `editions/`.
        """
        writer = (rejected_df.hint("rebalance") if gather else rejected_df).write
        self.staged("rejects", name, f"run={self.run}").publish(writer.parquet)
