"""Reports published as directories of CSV files, which a spreadsheet can import in path order."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stallbook.operators.ranking import Order
from stallbook.session import list_paths
from stallbook.sinks.staging import StagedFolder
from stallbook.sources.sheets import CSV_DIALECT, CSV_READ_OPTIONS

STAMP_COLUMN = "updated_at"


class Report:
    """A CSV report. `headers` maps column names to their published header names."""

    def __init__(self, folder: StagedFolder, headers: Mapping[str, str] | None = None):
        self.folder = folder
        self.spark = folder.spark
        self.path = folder.path
        self.headers = dict(headers or {})

    def replace(
        self, df: DataFrame, order: Order = (), refreshed_at: datetime | None = None
    ) -> DataFrame:
        """Overwrite the report with `df` and return the rows read back from the output.

        Each file has a header and holds one range of `order`. If `order` is empty, `df` is assumed to be
        sorted. A failed write leaves the previous report unchanged.
        """
        output_df = _with_refresh_timestamp(
            df.orderBy(*order) if order else df, refreshed_at
        )
        self.folder.publish(
            lambda staging_path: self._write(output_df, staging_path, header=True)
        )
        return self._read_back(df, refreshed_at, self.path, header=True)

    def append(
        self, df: DataFrame, order: Order, refreshed_at: datetime | None = None
    ) -> DataFrame:
        """Append `df` without deduplicating and return the new rows read back from the output.

        Section 0 holds the header and each call adds a headerless section, so the files concatenate into one CSV.
        Each section is published atomically.
        """
        output_df = _with_refresh_timestamp(df.orderBy(*order), refreshed_at)
        new_headers = [self.headers.get(column, column) for column in output_df.columns]
        if not self._section(0).marks("part-*"):
            self._section(0).publish(
                lambda staging_path: self._write(
                    output_df.limit(0), staging_path, header=True
                )
            )
        elif (existing_headers := self._titles()) != new_headers:
            raise ValueError(
                f"The report {self.path} has the columns {existing_headers}, not {new_headers}"
            )
        last_section = list_paths(self.spark, f"{self.path}/section-*")[-1]
        section = self._section(int(last_section.rpartition("-")[2]) + 1)
        section.publish(
            lambda staging_path: self._write(output_df, staging_path, header=False)
        )
        return self._read_back(df, refreshed_at, section.path, header=False)

    def _section(self, number: int) -> StagedFolder:
        return self.folder.inside(f"section-{number:06d}")

    def _titles(self) -> list[str]:
        return list(
            self.spark.read.options(**CSV_READ_OPTIONS)
            .csv(self._section(0).path)
            .first()
        )

    def _write(self, df: DataFrame, path: str, header: bool) -> None:
        renamed_df = df.withColumnsRenamed(self.headers)
        renamed_df.write.options(**CSV_DIALECT).csv(path, header=header)

    def _read_back(
        self, df: DataFrame, refreshed_at: datetime | None, path: str, header: bool
    ) -> DataFrame:
        output_df = _with_refresh_timestamp(df, refreshed_at)
        reader = self.spark.read.schema(
            output_df.withColumnsRenamed(self.headers).schema
        ).options(**CSV_READ_OPTIONS)
        return (
            reader.csv(path, header=header).toDF(*output_df.columns).select(*df.columns)
        )


def _with_refresh_timestamp(df: DataFrame, refreshed_at: datetime | None) -> DataFrame:
    return (
        df.withColumn(STAMP_COLUMN, lit(f"{refreshed_at:%Y-%m-%d %H:%M:%S}"))
        if refreshed_at
        else df
    )
