from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from quotemill.llm import sharding
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)


def compute_optimal_max_shard_size(sizes: np.ndarray, num_shards: int) -> int:
    """Return the minimum possible size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, total - prefix_sums)[: end + 1].min()
                for end, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def collect_and_validate_shards(sharded_df) -> pd.DataFrame:
    hash_col = shiftrightunsigned(xxhash64(coalesce("text", lit(""))), 1).alias("hash")
    assignments = sharded_df.select("size", "shard", "slot", hash_col).toPandas()
    assert assignments.sort_values("hash").shard.is_monotonic_increasing
    assert (assignments.groupby("hash").shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    return assignments


@pytest.mark.parametrize("shards, copies", [(1, 0), (7, 0), (16, 60), (5, 700)])
def test_shard_boundaries_minimise_max_shard_size(spark, monkeypatch, shards, copies):
    monkeypatch.setattr(sharding, "_ROUND_CELLS", 64)
    texts = [generate_text(seed, 1 + seed % 40) for seed in range(1400)] + [
        generate_text(0, 20)
    ] * copies
    assignments = collect_and_validate_shards(
        sharding.assign_shards(documents(spark, list(enumerate(texts))), shards)
    )
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert len(assignments) == len(texts) and list(shard_sizes.index) == list(
        range(shards)
    )
    assert shard_sizes.max() == compute_optimal_max_shard_size(
        assignments.groupby("hash")["size"].sum().to_numpy(), shards
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, crowded, tmp_path):
    sharded_df = sharding.assign_shards(documents(spark, make_edge_case_rows()), 16)
    rows = sharded_df.collect()
    collect_and_validate_shards(sharded_df)
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.text, row.size) for row in rows) == expected
    assert_columns_preserved(sharded_df, rows, "size")
    assert Counter(
        sharding.assign_shards(documents(crowded, make_edge_case_rows()), 16).collect()
    ) == Counter(rows)

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("text", "shard", "slot")
        .collect()
    )
    assert Counter(map(tuple, written_rows)) == Counter(
        (row.text, row.shard, row.slot) for row in rows
    )


def test_null_and_negative_custom_sizes_are_treated_as_zero(spark):
    docs_df = documents(
        spark,
        [(1, "a", None), (2, "b", -3), (3, "c", 0)],
        "doc_id BIGINT, text STRING, tokens INT",
    )
    assert collect_and_validate_shards(
        sharding.assign_shards(docs_df, 2, size=col("tokens"))
    )["size"].tolist() == [0, 0, 0]


def test_assign_shards_handles_empty_input(spark):
    assert sharding.assign_shards(documents(spark, []), 4).collect() == []
