"""Helpers for running vectorized functions over DataFrame partitions in size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size limit for each Arrow batch that Spark transfers. A batch is copied several times in both the JVM and Python.
BATCH_BYTES = 1 << 23
SUB_BATCH_BYTES = BATCH_BYTES // 4
HALF_BATCH_BYTES = BATCH_BYTES // 2
UNSPLIT_BATCH_BYTES = 2 * BATCH_BYTES

Columns = Mapping[str, object]

# Per-worker cache reused across tasks. It is cleared when a task has a different output schema.
WORKER_CACHE: dict = {}


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields name-to-column mappings. Missing columns are filled with nulls."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _invalidate_stale_cache(schema)
        for columns in func(_iter_batches_with_cleanup(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_sub_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    target_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply a function to sub-batches of about `target_bytes` bytes of `text`, without splitting any row."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            sub_batch_ids = (
                np.cumsum(lengths, dtype=np.int64) - lengths
            ) // target_bytes
            for start, count in zip(
                *np.unique(sub_batch_ids, return_index=True, return_counts=True)[1:]
            ):
                yield from func(batch.slice(start, count))

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group as a single Arrow table. The caller must ensure that groups fit in memory."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        _invalidate_stale_cache(schema)
        _release_memory()
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _invalidate_stale_cache(schema: str) -> None:
    if WORKER_CACHE.get("schema") != schema:
        WORKER_CACHE.clear()
        WORKER_CACHE["schema"] = schema


def _iter_batches_with_cleanup(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Cap the session's batch size, let workers import an uninstalled checkout, and return the Arrow schema."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return to_arrow_schema(StructType.fromDDL(schema))
