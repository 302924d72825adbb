"""A market-wide search for strongly correlated returns, using locality-sensitive hashing to avoid comparing all pairs.

Random hyperplanes (Charikar, 2002) hash similar profiles into the same bucket, and each bucket is
checked with one matrix product. Reported pairs are exact; a small, configurable fraction may be missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.aggregates import aggregate
from quotemill.models.profiles import ReturnProfiles, as_matrix
from quotemill.plans.scratch import stage
from quotemill.plans.tiles import build_tiles

_MIN_BITS = 4


def find_correlated_pairs(
    profiles: ReturnProfiles,
    threshold: float = 0.9,
    miss_rate: float = 0.002,
    seed: int = 0,
    bucket_size: int = 256,
) -> DataFrame:
    """Find the pairs ``cid_a < cid_b`` whose profiles have a correlation ``corr`` of at least ``threshold``.

    A pair exactly at the threshold is missed with probability ``miss_rate``, and stronger pairs less often.
    Buckets hold about ``bucket_size`` companies. Like ``seed``, it affects which pairs are missed, but not how many.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie strictly between 0 and 1")
    # More companies need more hash bits to keep the buckets small, and more hash tables to maintain recall.
    num_bits = max(_MIN_BITS, math.ceil(math.log2(max(profiles.size, 1) / bucket_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    planes = np.random.default_rng(seed).standard_normal(
        (num_tables, profiles.length, num_bits)
    )

    hashed = profiles.rows.select("cid", "profile").mapInArrow(
        lambda batches: _assign_lsh_buckets(batches, planes),
        "cid BIGINT, profile ARRAY<DOUBLE>, buckets ARRAY<BIGINT>",
    )
    bucketed = stage(hashed).selectExpr(
        "cid", "profile", "posexplode(buckets) AS (hash_table, bucket)"
    )
    pairs = build_tiles(bucketed, ["hash_table", "bucket"], ["profile"]).mapInArrow(
        lambda batches: _find_pairs_in_buckets(batches, threshold),
        "cid_a BIGINT, cid_b BIGINT, corr DOUBLE",
    )
    return aggregate(pairs, ["cid_a", "cid_b"], corr="least(max(corr), 1D)")


def _assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], planes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bit_weights = 1 << np.arange(planes.shape[2], dtype=np.int64)
    for batch in filter(len, batches):
        profiles = as_matrix(batch["profile"])
        buckets = np.column_stack(
            [(profiles @ table_planes > 0) @ bit_weights for table_planes in planes]
        )
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), len(planes)
        ).cast(pa.list_(pa.int64()))
        yield batch.append_column("buckets", bucket_lists)


def _find_pairs_in_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, band_a, band_b in zip(
            batch["members"], batch["band_a"], batch["band_b"], strict=True
        ):
            cid, band = (
                members.values.field(name).to_numpy() for name in ("cid", "band")
            )
            profiles = as_matrix(members.values.field("profile"))
            corr = profiles @ profiles.T
            pair_mask = (cid[:, None] < cid) & (
                (band[:, None] != band) | (band_a == band_b)
            )
            a, b = np.nonzero(pair_mask & (corr >= threshold))
            if len(a):
                yield pa.record_batch(
                    {"cid_a": cid[a], "cid_b": cid[b], "corr": corr[a, b]}
                )
