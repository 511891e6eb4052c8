"""Count 64-bit keys, such as words or byte contexts, across a corpus and sum their values per document."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit

from stallbook.llm.batches import (
    HALF_BATCH_BYTES,
    Columns,
    to_list_array,
    map_sub_batches,
)
from stallbook.llm.corpus import store
from stallbook.llm.text_arrays import Ragged, run_sums

MAX_BROADCAST_KEYS = 1 << 20

KeyExtractor = Callable[[pa.Array], Ragged]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each distinct `key` with its `occurrences` in all texts and its `count` in training (`learn`) texts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        train_mask = batch["learn"].to_numpy(zero_copy_only=False)
        for is_train in np.unique(train_mask):
            keys, occurrences = np.unique(
                extract_keys(batch["text"].filter(train_mask == is_train))[0],
                return_counts=True,
            )
            yield {
                "key": keys.view(np.int64),
                "occurrences": occurrences,
                "count": occurrences * is_train,
            }

    partial_counts = map_sub_batches(
        texts.select("text", "learn"),
        count_batch,
        "key long, occurrences long, count long",
        HALF_BATCH_BYTES,
    )
    return store(
        partial_counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "count"))
        )
    )


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    value_cols: Sequence[str],
    max_broadcast: int,
) -> DataFrame:
    """Return `doc_id`, the text's key count `n_keys`, and each of `value_cols` summed over the text's keys.

    `key_table` must have a row for every key, including its `occurrences`. Up to `max_broadcast` of the most frequent
    keys are broadcast for a map-side lookup. The rest are joined, and are too rare to skew the join.
    """
    is_frequent = is_frequent_key(key_table, "occurrences", max_broadcast)
    frequent_keys = key_table.where(is_frequent).select(
        "key", *(col(name).cast("double") for name in value_cols)
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        frequent_keys.toArrow().to_pandas().set_index("key")
    )

    def sum_frequent_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys, bounds = extract_keys(batch["text"])
        rows = broadcast_lookup.value.index.get_indexer(keys.view(np.int64))
        miss_indices = np.flatnonzero(rows < 0)
        sums = {
            name: run_sums(
                np.append(broadcast_lookup.value[name], 0.0)[rows], bounds, np.float64
            )
            for name in value_cols
        }
        rare_keys = to_list_array(
            keys.view(np.int64)[miss_indices], np.searchsorted(miss_indices, bounds)
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_keys": np.diff(bounds),
            "rare": rare_keys,
            **sums,
        }

    schema = ", ".join(
        [
            "doc_id long, n_keys long, rare array<long>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    frequent_sums = store(
        map_sub_batches(texts.select("doc_id", "text"), sum_frequent_keys, schema)
    )
    broadcast_lookup.destroy()
    rare_values = frequent_sums.select("doc_id", explode("rare").alias("key")).join(
        key_table.where(~is_frequent), "key"
    )
    partial_sums = frequent_sums.drop("rare").unionByName(
        rare_values.select("doc_id", *value_cols), allowMissingColumns=True
    )
    return store(
        partial_sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in ["n_keys", *value_cols])
        )
    )


def is_frequent_key(key_table: DataFrame, frequency_col: str, max_keys: int) -> Column:
    """Return a filter on `frequency_col` using the lowest power-of-two threshold that keeps at most `max_keys` keys."""
    num_keys = 0
    for bit_length, count in sorted(
        key_table.groupBy(length(F.bin(frequency_col))).count().collect(), reverse=True
    ):
        if (num_keys := num_keys + count) > max_keys:
            return col(frequency_col) >= 1 << bit_length
    return lit(True)
