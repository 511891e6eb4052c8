"""Read input tables as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from stallbook.session import (
    checkpoint,
    configured,
    count_files,
    is_file,
    list_paths,
    touch,
    path_fingerprint,
)
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import SCHEMAS, input_path, read_input

BATCHES = 3

# For state that grows with the input: RocksDB stores it on executor disks under a shared memory limit, and each
# micro-batch checkpoints only the keys it changed.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the keys would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_input(
    warehouse: Warehouse, data_dir: str, table_name: str, batches: int = BATCHES
) -> DataFrame:
    """Read an input table as a stream that processes the existing data in about `batches` micro-batches.

    A directory table is streamed in place, and later runs pick up only new files. A single-file table cannot be
    read incrementally, so it is split into chunks in the warehouse's landing directory. Whenever the file
    changes, its new rows are appended as more chunks. Deleted or modified rows raise an error, because a stream
    cannot retract rows it has processed and would count both versions.
    """
    spark = warehouse.spark
    source_path = input_path(data_dir, table_name)
    if is_file(spark, source_path):
        fingerprint = path_fingerprint(spark, source_path)
        source_path = warehouse.path("streams", "landing", table_name)
        if not list_paths(spark, f"{source_path}/_FROM_{fingerprint}"):
            _append_in_chunks(
                read_input(spark, data_dir, table_name), source_path, batches
            )
            touch(spark, f"{source_path}/_FROM_{fingerprint}")
    num_files = count_files(spark.read.schema(SCHEMAS[table_name]).parquet(source_path))
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max(1, num_files // batches)
    )
    return reader.parquet(source_path)


def _append_in_chunks(df: DataFrame, landing_dir: str, num_chunks: int) -> None:
    spark = df.sparkSession
    if list_paths(spark, f"{landing_dir}/part-*"):
        existing_df = spark.read.schema(df.schema).parquet(landing_dir)
        if num_missing := existing_df.exceptAll(df).count():
            raise ValueError(
                f"{num_missing} rows already streamed through {landing_dir} have been changed or removed in their source; "
                "restore them, or stream into a new output folder"
            )
        df = checkpoint(df.exceptAll(existing_df))
    df.write.mode("append").option(
        "maxRecordsPerFile", math.ceil(df.count() / num_chunks)
    ).parquet(landing_dir)


def run_available_now(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass all rows added or updated since the last run with this `checkpoint_name` to `apply_batch`.

    `settings` apply to this query only. Spark fixes the state store provider and partition count when the
    query first starts.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts.
    with configured(warehouse.spark, settings or {}):
        query = writer.start(
            checkpointLocation=warehouse.path("streams", "progress", checkpoint_name)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
