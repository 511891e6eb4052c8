"""Track which raw pages have been merged into a table and which shards each page contributed to.

This lets a load parse each page once and still repair its table. After a merge, every shard is sealed by recording
the size of its files. A tracked shard that is missing, truncated or rewritten fails this integrity check, and the
next load reprocesses its source pages. Merges are idempotent, so a load can safely be interrupted at any point.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, when

from stallbook.operators.joins import MAX_BROADCAST_ROWS
from stallbook.schema import TableSpec
from stallbook.session import checkpoint
from stallbook.sinks.small_writes import AppendOnlyTable
from stallbook.sinks.warehouse import Warehouse

BODY_BYTES_PER_TASK = 64 << 20

logger = logging.getLogger(__name__)


class PageBatch(NamedTuple):
    """A batch of `pages` repartitioned for parsing, with a `name` for its rejects and the `damaged` shards it restores."""

    pages: DataFrame
    count: int
    name: str
    damaged: Sequence[str]

    @classmethod
    def of(cls, pages: DataFrame, damaged: Sequence[str] = ()) -> "PageBatch":
        """Build a batch, repartitioning `pages` for parsing.

        Page sizes vary a thousandfold, so the partition count is based on bytes, rounded up to a multiple of the cores.
        """
        min_page_id, page_count, total_bytes = pages.agg(
            F.min("page_id"), F.count("*"), F.sum(octet_length("body"))
        ).first()
        num_cores = pages.sparkSession.sparkContext.defaultParallelism
        num_partitions = num_cores * ceil(
            (total_bytes or 1) / (num_cores * BODY_BYTES_PER_TASK)
        )
        return cls(
            pages.repartition(num_partitions, "page_id"),
            page_count,
            f"{page_count}-from-{min_page_id}",
            damaged,
        )


class Lineage:
    """Maintains the `links` table, which maps pages (identified by `page_key`) to shards of the `spec` table.

    `extra_columns` are additional lineage columns that readers can filter on to prune shards.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        page_key: Sequence[str] = ("page_id",),
        extra_columns: Mapping[str, str] | None = None,
    ):
        columns = {
            **{name: spec.columns[name] for name in page_key},
            "fed_shard": "string",
            **(extra_columns or {}),
        }
        self.table = warehouse.table(spec)
        self.links = warehouse.table(
            TableSpec(f"{spec.name}_lineage", columns, tuple(columns))
        )
        self.page_key = list(page_key)

    def next_batch(
        self, incoming_df: DataFrame, all_pages_df: DataFrame, again: bool = False
    ) -> PageBatch:
        """Batch the unmerged pages in `incoming_df` with the pages in `all_pages_df` needed to restore damaged shards.

        If `again` is set, include every incoming page, even those already merged.
        Raises RuntimeError if a damaged shard is missing source pages, rather than restoring it only partially.
        """
        if not self.links.exists():
            return PageBatch.of(incoming_df)
        damaged = self.damaged_shards()
        pending_keys_df = (
            incoming_df.select(*self.page_key)
            if again
            else self.unmerged(incoming_df.select(*self.page_key))
        )
        if not damaged:
            return PageBatch.of(self.pick(incoming_df, pending_keys_df))
        repair_keys_df = self.pages_behind(damaged)
        if missing_count := repair_keys_df.join(
            all_pages_df, self.page_key, "left_anti"
        ).count():
            raise RuntimeError(
                f"The shards {damaged} of {self.table.path} are damaged, and {missing_count} of their pages gone"
            )
        logger.warning(
            "Restoring the shards %s of %s from their pages", damaged, self.table.path
        )
        remaining_keys_df = pending_keys_df.join(
            repair_keys_df, self.page_key, "left_anti"
        )
        return PageBatch.of(
            self.pick(incoming_df, remaining_keys_df).unionByName(
                self.pick(all_pages_df, repair_keys_df)
            ),
            damaged,
        )

    def record(self, entries_df: DataFrame, is_merged: Column) -> None:
        """Record page-to-shard lineage for the merged entries and seal the shards. Call after writing the batch."""
        lineage_df = entries_df.withColumn(
            "fed_shard", when(is_merged, self.table.shard())
        )
        AppendOnlyTable(self.links).insert_missing(
            lineage_df.select(*self.links.spec.columns).distinct()
        )
        self.table.seal(self.damaged_shards())

    def unmerged(self, pages: DataFrame) -> DataFrame:
        """Return the pages that have not been merged yet."""
        return pages.join(self.links.read(), self.page_key, "left_anti")

    def pages_behind(self, shards: Collection[str] | None = None) -> DataFrame:
        """Return the keys of the source pages for `shards`, or of all merged pages if omitted."""
        lineage_df = (
            self.links.read()
            if shards is None
            else self.links.read().filter(col("fed_shard").isin(*shards))
        )
        return lineage_df.select(*self.page_key).distinct()

    def fed_shards(self, condition: Column | str = "true") -> list[str]:
        """Return the shards that have a lineage record matching `condition`."""
        shards_df = (
            self.links.read().filter(condition).select("fed_shard").dropna().distinct()
        )
        return sorted(shard for (shard,) in shards_df.collect())

    def damaged_shards(self) -> list[str]:
        """Return the tracked shards that are unsealed or no longer match their recorded size."""
        return sorted(set(self.fed_shards()) - set(self.table.sealed_shards()))

    def pick(self, pages: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter `pages` to the given keys with a semi-join."""
        keys = checkpoint(keys)
        min_page_id, max_page_id, key_count = keys.agg(
            F.min("page_id"), F.max("page_id"), F.count("*")
        ).first()
        # The range filter is logically redundant, but predicate pushdown lets the scan skip other pages' bodies.
        in_range_df = pages.filter(col("page_id").between(min_page_id, max_page_id))
        return in_range_df.join(
            broadcast(keys) if key_count <= MAX_BROADCAST_ROWS else keys,
            self.page_key,
            "left_semi",
        )
