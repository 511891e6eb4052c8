"""Tables optimized for many small batches, with a write cost proportional to the batch size.

Batches are appended, and the resulting small files are compacted once there are too many. Compaction keeps a
backup of the shards it rewrites until they are swapped in, so a crash causes no data loss.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from stallbook.operators.joins import join_null_safe
from stallbook.operators.ranking import Order, deduplicate
from stallbook.schema import UNSHARDED
from stallbook.session import folder_size
from stallbook.sinks.tables import Table

# Compaction threshold: a shard may hold this many files, plus one per LARGE_FILE_BYTES of data.
MAX_SMALL_FILES = 32
LARGE_FILE_BYTES = 8 << 20

# Deltas are merged into the base table only above this fraction of its size, which bounds write amplification.
FOLD_SHARE = 0.25


class AppendOnlyTable:
    """An insert-only keyed table that uses compaction to bound the number of small files per shard."""

    def __init__(self, table: Table):
        self.table = table
        self._spare = table.beside("spare", table.spec)

    def insert_missing(self, rows: DataFrame) -> None:
        """Append the rows whose keys are not in the table, compacting if needed. `rows` must have unique keys."""
        self.recover()
        if shards_to_compact := self.crowded(self.table.insert_missing(rows)):
            self.rewrite(self.table.read(shards_to_compact))

    def crowded(self, shards: Collection[str]) -> list[str]:
        """Return the subset of `shards` whose file count exceeds the compaction threshold."""
        sizes = {
            shard: folder_size(self.table.spark, self.table.folder(shard))
            for shard in shards
        }
        return [
            shard
            for shard, size in sizes.items()
            if size.files > MAX_SMALL_FILES + size.bytes // LARGE_FILE_BYTES
        ]

    def rewrite(self, rows: DataFrame) -> None:
        """Write `rows` to the backup table, then overwrite the shards they belong to."""
        self._spare.append(rows)
        self.table.overwrite_shards(self._spare.read())
        self._spare.clear()

    def recover(self) -> None:
        """Restore missing rows from the backup after an interrupted `rewrite`."""
        if self._spare.shards():
            self.table.insert_missing(self._spare.read())
            self._spare.clear()


class BufferedTable:
    """A merge-on-read table that keeps the first row per key in `order`, for batches that span most shards.

    Batches are appended to a sibling table of deltas, which `read` merges with the base table. Upserts are
    idempotent and independent of batch order.
    """

    def __init__(self, table: Table, order: Order):
        delta_spec = replace(
            table.spec, keys=tuple(table.spec.columns), shard=UNSHARDED
        )
        self.table = table
        self.deltas = table.beside("deltas", delta_spec)
        self.order = order

    def exists(self) -> bool:
        """Return whether the base table or its deltas exist."""
        return self.table.exists() or self.deltas.exists()

    def upsert(self, rows: DataFrame) -> None:
        """Append a batch to the deltas, then merge large deltas into the base table or compact excess small files."""
        base = AppendOnlyTable(self.table)
        deltas = AppendOnlyTable(self.deltas)
        base.recover()
        deltas.recover()
        self.deltas.append(self._best(self.table.spec.conform(rows)))

        base_bytes, delta_bytes = (
            folder_size(table.spark, table.path).bytes
            for table in (self.table, self.deltas)
        )
        shards_to_compact = deltas.crowded(self.deltas.shards())
        if delta_bytes > FOLD_SHARE * base_bytes and (
            shards_to_compact or delta_bytes > LARGE_FILE_BYTES
        ):
            delta_df = self.deltas.read()
            base.rewrite(
                self._best(
                    self.table.read(self.table.shards_of(delta_df)).union(delta_df)
                )
            )
            self.deltas.clear()
        elif shards_to_compact:
            deltas.rewrite(self._best(self.deltas.read()))

    def read(self) -> DataFrame:
        """Return the base rows merged with the deltas. Only keys that have a delta are deduplicated."""
        keys = self.table.spec.keys
        base_df = self.table.read()
        delta_df = self.deltas.read()
        changed_keys_df = delta_df.select(*keys).distinct()
        candidates_df = join_null_safe(
            base_df, changed_keys_df, keys, "left_semi"
        ).union(delta_df)
        return self.table.without_keys(base_df, changed_keys_df).union(
            self._best(candidates_df)
        )

    def _best(self, rows: DataFrame) -> DataFrame:
        return deduplicate(rows, self.table.spec.keys, self.order)
