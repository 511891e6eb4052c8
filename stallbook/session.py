"""Spark session setup, file system helpers and shared storage for intermediate results."""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect how raw pages are parsed, so page readers enable them in any session.
JSON_SETTINGS = {
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **JSON_SETTINGS,
    # The JVM does not JIT-compile larger methods, and streaming and nightly jobs reuse many plans.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MATERIALIZED: ContextVar[list[str]] = ContextVar("materialized")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stallbook-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{shared_folder(spark)}/stallbook-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint`, but via Parquet so Spark uses the actual size rather than an estimate.

    Iterative joins need this. A checkpoint inherits its plan's size estimate, which every join multiplies, until
    the planner spends hours on numbers with millions of digits.
    """
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    _MATERIALIZED.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created in this context. Write results before exiting."""
    temp_dirs: list[str] = []
    token = _MATERIALIZED.set(temp_dirs)
    try:
        yield
    finally:
        _MATERIALIZED.reset(token)
        for temp_dir in temp_dirs:
            fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Any]],
    first_alone: bool = False,
) -> dict[str, Any]:
    """Run independent steps concurrently to completion. Return their results, or raise all failures as a group.

    Set `first_alone` when steps share a `cached` DataFrame, so the first populates the cache before the others start.
    Executors do not wait for each other's blocks: each one recomputes any block that is not cached yet.
    """
    futures = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for name, step in steps.items():
            futures[name] = pool.submit(inheritable_thread_target(spark)(step))
            if first_alone and len(futures) == 1:
                wait(futures.values())
    if failures := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise ExceptionGroup(f"Failed: {', '.join(failures)}", list(failures.values()))
    return {name: future.result() for name, future in futures.items()}


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, on any file system that Spark can read."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, or None, without fetching the other paths from the JVM."""
    statuses = _glob_statuses(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def full_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class FolderSize(NamedTuple):
    """Recursive file count and total bytes of a directory."""

    files: int
    bytes: int


def folder_size(spark: SparkSession, path: str) -> FolderSize:
    """Return the size of a directory or file, or zero counts if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return FolderSize(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def list_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the zero-byte files matching a glob. Spark's readers skip these."""
    return sorted(
        status.getPath().toString()
        for status in _glob_statuses(spark, pattern)
        if not status.getLen()
    )


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of a file's or directory's metadata that changes when the files are rewritten."""
    statuses = [*_glob_statuses(spark, path), *_glob_statuses(spark, f"{path}/*")]
    file_metadata = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    recursive_size = (
        folder_size(spark, path)
        if any(status.isDirectory() for status in statuses[1:])
        else ""
    )
    return hashlib.sha256(f"{file_metadata}{recursive_size}".encode()).hexdigest()[:16]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    # Resolving the fully qualified class name takes one Py4J call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
