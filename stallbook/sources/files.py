"""Readers for API responses in the landing directory, stored as one JSON file each."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, split, substring_index

from stallbook.session import list_empty_files
from stallbook.sources.inputs import PAGES_SCHEMA, input_path, read_input

# Explicit partition column types prevent an account such as `007` from being inferred as a number.
_PARTITION_COLUMNS = {
    "feed": "string",
    "account": "string",
    "load_date": "date",
    "period": "string",
}
_LANDING_SCHEMA = ", ".join(
    ["value string", *map(" ".join, _PARTITION_COLUMNS.items())]
)
_WHOLE_FILE_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.json"}


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed files as pages with the schema of the `api_pages` table.

    The layout is `feed=F/account=A/load_date=D/period=START_END/<page_id>.json`, with `period=none` for
    feeds that have no period. A zero-byte file becomes a page with an empty body.
    """
    files_df = spark.read.schema(_LANDING_SCHEMA).text(
        landing_dir, **_WHOLE_FILE_OPTIONS
    )
    return _as_pages(files_df, col("_metadata.file_name")).union(
        _empty_pages(spark, landing_dir)
    )


def pack_landed_files(
    spark: SparkSession, landing_dir: str, data_dir: str
) -> DataFrame:
    """Append the JSON files that landed since the last run to the `api_pages` table, each exactly once."""
    table_path = input_path(data_dir, "api_pages")
    # Streaming reads skip empty files just as batch reads do, so stream those pages from a separate table.
    empty_pages_path = f"{table_path}.empty_pages"
    empty_pages_df = _empty_pages(spark, landing_dir)
    empty_pages_df.limit(0).write.mode("ignore").parquet(empty_pages_path)
    empty_pages_df.exceptAll(
        spark.read.schema(PAGES_SCHEMA).parquet(empty_pages_path)
    ).write.mode("append").parquet(empty_pages_path)

    files_df = spark.readStream.schema(_LANDING_SCHEMA).text(
        landing_dir, **_WHOLE_FILE_OPTIONS
    )
    pages_df = _as_pages(files_df, col("_metadata.file_name")).union(
        spark.readStream.schema(PAGES_SCHEMA).parquet(empty_pages_path)
    )
    writer = pages_df.writeStream.trigger(availableNow=True)
    writer.start(
        table_path, format="parquet", checkpointLocation=f"{table_path}.progress"
    ).awaitTermination()
    return read_input(spark, data_dir, "api_pages")


def _empty_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    paths = list_empty_files(
        spark,
        "/".join(
            [landing_dir, *(f"{name}=*" for name in _PARTITION_COLUMNS), "*.json"]
        ),
    )
    rows = [
        [
            unquote(part.rpartition("=")[2])
            for part in path.split("/")[-len(_PARTITION_COLUMNS) - 1 :]
        ]
        for path in paths
    ]
    files_df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in [*_PARTITION_COLUMNS, "file_name"])
    )
    return _as_pages(files_df.withColumn("value", lit("")), col("file_name"))


def _as_pages(files_df: DataFrame, file_name: Column) -> DataFrame:
    period = split("period", "_")
    return files_df.select(
        substring_index(file_name, ".", 1).cast("bigint").alias("page_id"),
        "feed",
        "account",
        col("load_date").cast("date"),
        get(period, 0).try_cast("date").alias("period_start"),
        get(period, 1).try_cast("date").alias("period_end"),
        col("value").alias("body"),
    )


def read_json_dump(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read saved JSON arrays of objects for ad hoc inspection. Malformed files raise an error."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
