"""Partition documents into shards of nearly equal size, keeping identical texts in the same shard.

Groups of identical texts are ordered by hash and range-partitioned so that the size of the largest shard is
minimized. The minimum capacity is found by binary search, using greedy packing to check each candidate.

The search never collects the list of groups. It uses size totals over hash ranges, called cells, and has Spark split
only the cells that may still contain a shard boundary, until each is a single group. The capacity is then exact. The
number of cells depends on the number of shards, not on the size of the corpus.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from quotemill import settings
from quotemill.functions.aggregates import aggregate
from quotemill.llm import arrays
from quotemill.llm.frames import (
    bigint_array_literal,
    nest_columns,
    search_sorted,
    unnest_columns,
)
from quotemill.plans.scratch import scope, stage

_HASH_BITS = 63

# Approximate number of cells added per round of splitting.
_ROUND_CELLS = 4096


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, its zero-based ``shard``, and its ``slot`` in that shard, consecutive from 0.

    ``size`` is a weight such as a token count; null or negative values count as 0. It defaults to the text's UTF-8
    byte length plus 1 for a separator. Null texts are treated as empty. Groups are never split, so a group larger than
    the average shard determines the capacity, and some shards stay empty when there are few groups.

    Slots are ordered by a hash of id and text, which randomizes each shard and spreads out duplicate texts. Every row
    gets its own slot, including duplicates and rows with a null id. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, got {num_shards}")
    text = coalesce(text_column, lit(""))
    size = octet_length(text) + 1 if size is None else size
    hashed_docs = nest_columns(
        docs,
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        shiftrightunsigned(xxhash64(text), 1).alias("group"),
        shiftrightunsigned(xxhash64(text, id_column), 1).alias("draw"),
    )
    # Number each shard in several buckets (``lane``), each a range of ``draw``, so no task sorts a whole shard or group.
    bucket_bits = (
        16 * settings.shuffle_partitions(docs.sparkSession) // num_shards
    ).bit_length()

    def with_shard_and_bucket(df: DataFrame, boundaries: np.ndarray) -> DataFrame:
        bucket = shiftleft("shard", bucket_bits) + shiftright(
            "draw", _HASH_BITS - bucket_bits
        ).cast("int")
        return df.withColumn(
            "shard", search_sorted(boundaries, col("group"))
        ).withColumn("lane", bucket)

    with scope(docs.sparkSession):
        sizes = stage(hashed_docs.drop("row"))
        boundaries = _find_shard_boundaries(sizes, num_shards)
        counts = np.zeros((num_shards, 2**bucket_bits), np.int64)
        for bucket, count in (
            with_shard_and_bucket(sizes, boundaries).groupBy("lane").count().collect()
        ):
            counts.flat[bucket] = count
    bucket_offsets = bigint_array_literal((counts.cumsum(axis=1) - counts).ravel())
    slot = (
        bucket_offsets[col("lane")]
        + row_number().over(Window.partitionBy("lane").orderBy("draw"))
        - 1
    )
    return unnest_columns(
        with_shard_and_bucket(hashed_docs, boundaries),
        size=col("size"),
        shard=col("shard"),
        slot=slot,
    )


def write_shards(sharded_docs: DataFrame, location: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(location)


@dataclass(frozen=True)
class _GreedyShardPacker:
    """Packs cells into shards greedily. ``bounds`` holds cumulative sizes; ``soft`` cells may be split anywhere."""

    bounds: np.ndarray
    soft: np.ndarray
    shards: int

    def reach(self, start: int, capacity: int) -> int:
        """Return the maximum end offset of a shard that begins at ``start``."""
        limit = min(start + capacity, self.bounds[-1])
        cell = np.searchsorted(self.bounds, limit, "right") - 1
        return limit if cell < len(self.soft) and self.soft[cell] else self.bounds[cell]

    def ends(self, capacity: int) -> list[int]:
        """Return each shard's end offset when shards are filled greedily up to ``capacity``."""
        ends = [0]
        for _ in range(self.shards):
            ends.append(self.reach(ends[-1], capacity))
        return ends[1:]

    def least_capacity(self) -> int:
        """Return the minimum shard capacity that fits all cells."""
        total = self.bounds[-1]
        return bisect_left(
            range(total), True, key=lambda capacity: self.ends(capacity)[-1] == total
        )


def _find_shard_boundaries(sizes: DataFrame, num_shards: int) -> np.ndarray:
    """Return the starting group hash of every shard after the first, omitting trailing empty shards."""
    shift = _HASH_BITS - (_ROUND_CELLS - 1).bit_length()
    cells = _aggregate_hash_ranges(sizes, shift)
    while True:
        offsets = arrays.lengths_to_offsets(cells.total)
        is_splittable = (cells.low != cells.high).to_numpy()
        # The true boundaries lie between strict packing (no cell is split) and relaxed (multi-group cells split anywhere).
        strict_packer = _GreedyShardPacker(
            offsets, np.zeros_like(is_splittable), num_shards
        )
        relaxed_packer = _GreedyShardPacker(offsets, is_splittable, num_shards)
        min_capacity = relaxed_packer.least_capacity()
        max_capacity = strict_packer.least_capacity()
        needs_split = np.zeros_like(is_splittable)
        for min_end, max_end in zip(
            strict_packer.ends(min_capacity),
            relaxed_packer.ends(max_capacity),
            strict=True,
        ):
            needs_split[
                np.searchsorted(offsets, min_end) : np.searchsorted(
                    offsets, max_end, "right"
                )
            ] = True
        needs_split &= is_splittable
        if min_capacity == max_capacity or not needs_split.any():
            first_cells = np.searchsorted(
                offsets, _balance_boundaries(strict_packer, max_capacity)[:-1]
            )
            return cells.low.to_numpy()[first_cells[first_cells < len(cells)]]
        range_bounds = np.column_stack(
            [cells.low[needs_split] - 1, cells.high[needs_split]]
        ).ravel()
        sizes_in_ranges = sizes.where(
            search_sorted(range_bounds, col("group") - 1) % 2 == 1
        )
        shift = max(
            0, shift - max(2, int(_ROUND_CELLS // needs_split.sum()).bit_length())
        )
        cells = pd.concat(
            [cells[~needs_split], _aggregate_hash_ranges(sizes_in_ranges, shift)]
        ).sort_values("low")


def _aggregate_hash_ranges(sizes: DataFrame, shift: int) -> pd.DataFrame:
    """Return the ``total`` size and the ``low`` and ``high`` group hash per range of ``2 ** shift`` hashes, sorted."""
    cells = aggregate(
        sizes,
        [shiftright("group", shift)],
        low="min(group)",
        high="max(group)",
        total="sum(size)",
    )
    return cells.select("low", "high", "total").toArrow().to_pandas().sort_values("low")


def _balance_boundaries(packer: _GreedyShardPacker, capacity: int) -> list[int]:
    """Return end offsets that respect ``capacity`` and spread the slack that greedy packing leaves in the last shard."""
    offsets, total = packer.bounds, packer.bounds[-1]
    reverse_packer = _GreedyShardPacker(
        total - offsets[::-1], packer.soft, packer.shards
    )
    tail_capacities = [0, *reverse_packer.ends(capacity)]
    ends = [0]
    for remaining_shards in range(packer.shards, 0, -1):
        target = ends[-1] + (total - ends[-1]) // remaining_shards
        index = np.searchsorted(offsets, target)
        nearest = min(
            offsets[max(index - 1, 0) : index + 1],
            key=lambda end: (end <= ends[-1], abs(end - target)),
        )
        ends.append(
            np.clip(
                nearest,
                max(total - tail_capacities[remaining_shards - 1], ends[-1]),
                packer.reach(ends[-1], capacity),
            )
        )
    return ends[1:]
