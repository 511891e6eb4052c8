"""All-or-nothing replacement of a directory or a set of its partitions.

Each new version is staged in its own numbered directory. Only after the write succeeds is the old data archived
and the new data moved into place. If the swap is interrupted, the next job completes it. Nothing is deleted: the
old data remains available under `replaced` in the directory of the version that superseded it.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import SparkSession

from stallbook.session import last_path, list_paths, move, touch

_READY = "_READY"
_READY_IN_PARTS = "_READY_IN_PARTS"

# A reader thread must not mistake another thread's in-progress swap for an interrupted one. Locks are striped
# by path to bound their number, since a stream publishes to a new path with every batch.
_SWAP_LOCKS = tuple(Lock() for _ in range(64))


class StagedFolder:
    """A directory published at `path`, with versions staged under `editions` on the same file system."""

    def __init__(self, spark: SparkSession, path: str, editions: str):
        self.spark = spark
        self.path = path
        self.editions = editions
        self._swapping = _SWAP_LOCKS[hash(path) % len(_SWAP_LOCKS)]

    def inside(self, name: str) -> "StagedFolder":
        """Return an independently versioned subdirectory. `name` must not start with a digit."""
        return StagedFolder(
            self.spark, f"{self.path}/{name}", f"{self.editions}/{name}"
        )

    def publish(self, write: Callable[[str], None], in_parts: bool = False) -> None:
        """Call `write` with a staging path, then swap its output in. `write` may read the published directory.

        With `in_parts`, only the staged `name=value` partitions are replaced, and the others are unchanged.
        """
        self.recover()
        latest_dir = self._latest_edition()
        version_dir = f"{self.editions}/{int(latest_dir.rpartition('/')[2]) + 1 if latest_dir else 1:08d}"
        write(f"{version_dir}/staged")
        with self._swapping:
            touch(
                self.spark, f"{version_dir}/{_READY_IN_PARTS if in_parts else _READY}"
            )
            self._swap_in(version_dir, in_parts)

    def recover(self) -> None:
        """Complete the interrupted swap of a fully staged version, if there is one."""
        with self._swapping:
            latest_dir = self._latest_edition()
            entries = self._names(f"{latest_dir}/*") if latest_dir else []
            if "staged" in entries and (
                _READY in entries or _READY_IN_PARTS in entries
            ):
                self._swap_in(latest_dir, _READY_IN_PARTS in entries)

    def marks(self, pattern: str) -> list[str]:
        """List the names in the published directory that match a glob pattern."""
        self.recover()
        return self._names(f"{self.path}/{pattern}")

    def _names(self, pattern: str) -> list[str]:
        return [path.rpartition("/")[2] for path in list_paths(self.spark, pattern)]

    def _latest_edition(self) -> str | None:
        return last_path(self.spark, f"{self.editions}/[0-9]*")

    def _swap_in(self, version_dir: str, in_parts: bool) -> None:
        if not list_paths(self.spark, self.path):
            move(self.spark, f"{version_dir}/staged", self.path)
        elif in_parts:
            self._swap_parts(version_dir)
        else:
            move(self.spark, self.path, f"{version_dir}/replaced")
            move(self.spark, f"{version_dir}/staged", self.path)

    def _swap_parts(self, version_dir: str) -> None:
        """Swap in each staged partition. Safe to retry: while a partition is staged, its published copy is stale."""
        published_partitions = set(self._names(f"{self.path}/*=*"))
        for partition in self._names(f"{version_dir}/staged/*=*"):
            if partition in published_partitions:
                move(
                    self.spark,
                    f"{self.path}/{partition}",
                    f"{version_dir}/replaced/{partition}",
                )
            move(
                self.spark,
                f"{version_dir}/staged/{partition}",
                f"{self.path}/{partition}",
            )
        move(self.spark, f"{version_dir}/staged", f"{version_dir}/swapped")
