"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, yielding full-length chunks and one remainder. Chunks are
hashed into buckets (``lane``) that are packed independently, which balances the work at the cost of about one
partially filled sequence per bucket. Spark sorts each bucket by descending length, and its chunks then stream through
the packer, which tracks only the remaining capacity of its open sequences.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
)

from quotemill import settings
from quotemill.llm.bpe import ID_TYPE

_ID_BYTES = ID_TYPE.itemsize


def pack(
    docs: DataFrame,
    window: int,
    eos_id: int,
    *,
    lane_documents: int = 4096,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Pack the token ``ids`` produced by `bpe.encode` into sequences of at most ``window`` tokens.

    ``eos_id`` is appended to each document, so null or empty ids yield a single token. The result has one row per
    chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``ids``, and its
    ``offset`` in sequence ``sequence_id``. Offsets are contiguous from 0; sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Chunks of equal length are ordered by id and
    start, and there is one bucket per ``lane_documents`` rows, so the result does not depend on partitioning.
    Empty input returns an empty result.
    """
    if window < 1 or lane_documents < 1:
        raise ValueError(
            f"window and lane_documents must be at least 1, got {window} and {lane_documents}"
        )
    ids_with_eos = concat(
        coalesce(ids_column, lit(b"")), lit(np.array(eos_id, ID_TYPE).tobytes())
    )
    chunks = _split_documents(
        docs.select(col(id_column).alias("doc_id"), ids_with_eos.alias("ids")), window
    )
    num_buckets = max(1, math.ceil(docs.count() / lane_documents))
    return (
        chunks.withColumn(
            "lane", pmod(F.hash("doc_id", "start", "ids"), lit(num_buckets))
        )
        .repartitionById(
            min(num_buckets, settings.shuffle_partitions(docs.sparkSession)), "lane"
        )
        .sortWithinPartitions(
            "lane", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            partial(_pack_partitions, window=window, lanes=num_buckets),
            f"{chunks.schema.toDDL()}, sequence_id BIGINT, offset BIGINT",
        )
    )


def assemble_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Aggregate the output of `pack` into one row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` tokens, padded to ``window`` unless the count is a power of two, which already batches
    well. ``doc_ids``, ``starts`` and ``lengths`` describe the chunks in order, for building attention masks.
    """
    chunk = struct("offset", "doc_id", "start", "length", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            tokens, padded_length * _ID_BYTES, lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
    )


class BestFitPacker:
    """Assigns each chunk to the fullest sequence that can hold it, opening a new sequence if none can.

    Open sequences are stored in a segment tree indexed by remaining capacity. Each node holds the maximum capacity in
    its subtree, so a single descent finds the best fit.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset in it."""
        if self._most[1] < length:
            sequence_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            capacity = self._least_room(length)
            sequence_index = self._by_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._by_room.setdefault(capacity - length, []).append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and self._most[node] != max_capacity:
            self._most[node] = max_capacity
            max_capacity = max(max_capacity, self._most[node ^ 1])
            node //= 2


def _pack_partitions(
    batches: Iterable[pa.RecordBatch], window: int, lanes: int
) -> Iterator[pa.RecordBatch]:
    current_bucket, packer = None, None
    for batch in batches:
        sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
        for row, (bucket, length) in enumerate(
            zip(batch["lane"].to_pylist(), batch["length"].to_pylist(), strict=True)
        ):
            if bucket != current_bucket:
                current_bucket = bucket
                packer = BestFitPacker(window)
            sequence_index, offsets[row] = packer.place(length)
            sequence_ids[row] = sequence_index * lanes + bucket
        yield batch.drop_columns("lane").append_column(
            "sequence_id", sequence_ids
        ).append_column("offset", offsets)


def _split_documents(docs: DataFrame, window: int) -> DataFrame:
    with_token_counts = docs.selectExpr(
        "*", f"length(ids) DIV {_ID_BYTES} AS doc_tokens"
    )
    return with_token_counts.selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {window}L)) AS start"
    ).selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {window}) AS length",
        "doc_tokens",
        f"substring(ids, int(start) * {_ID_BYTES} + 1, {window * _ID_BYTES}) AS ids",
    )
