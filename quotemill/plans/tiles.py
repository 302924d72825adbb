"""Split groups into tiles of bounded size for all-pairs comparison of their members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill import settings
from quotemill.functions.aggregates import aggregate, extend
from quotemill.plans.skew import join_lookup

TILE_COLUMNS = ["bands", "band_a", "band_b"]


def build_tiles(
    rows: DataFrame, keys: Sequence[str], payload: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and tile (`TILE_COLUMNS`), with ``members`` structs of ``cid``, ``band`` and the payload.

    ``cid`` must be unique within each group. An ordinary group is a single tile. A larger one is hash-partitioned
    into bands, with one tile per band and one per pair of bands. Each pair of members is compared exactly
    once, provided that two-band tiles only compare members from different bands.
    """
    tile_width = settings.TILE_WIDTH.get(rows.sparkSession)
    # Round up to a power of two so that groups of similar size get the same bands and their tiles can share a matrix.
    band_counts = aggregate(
        rows, keys, bands=f"CAST(pow(2, ceil(log2(count(*) / {tile_width}))) AS INT)"
    )
    with_bands = extend(
        join_lookup(rows, band_counts.filter("bands > 1"), keys, "left"),
        bands="coalesce(bands, 1)",
    )
    replicated = with_bands.selectExpr(
        "*",
        "CAST(pmod(xxhash64(cid), bands) AS INT) AS band",
        "explode(sequence(0, bands - 1)) AS other",
    )
    tiled = extend(
        replicated, band_a="least(band, other)", band_b="greatest(band, other)"
    ).repartition(*keys, *TILE_COLUMNS)
    member_fields = ", ".join(["cid", "band", *payload])
    return aggregate(
        tiled, [*keys, *TILE_COLUMNS], members=f"collect_list(struct({member_fields}))"
    ).filter("size(members) > 1")


def member_pairs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all pairs ``cid_a < cid_b`` in each group. Intended for results that need a row for every pair."""
    return (
        build_tiles(rows, keys)
        .selectExpr(
            *keys, "band_a = band_b AS within", "members", "explode(members) AS a"
        )
        .selectExpr(*keys, "within", "a", "explode(members) AS b")
        .filter("a.cid < b.cid AND (within OR a.band != b.band)")
        .selectExpr(*keys, "a.cid AS cid_a", "b.cid AS cid_b")
    )
