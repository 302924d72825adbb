"""Pairwise statistics for companies priced at the same timestamps, without a row per pair and timestamp.

A self-join on the timestamp would be quadratic in the size of each capture (the ticks at one timestamp). Instead,
each capture is collected into one row, captures of the same companies are grouped into a *panel*, and tasks reduce
the panels with matrix products. The subsequent shuffle is about as large as the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotemill import settings
from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import correlation_aggregates
from quotemill.plans.panels import summarise_panels
from quotemill.plans.scratch import stage, stage_with_count
from quotemill.plans.series import Transform
from quotemill.plans.skew import join_lookup
from quotemill.plans.tiles import TILE_COLUMNS, build_tiles
from quotemill.schemas import INTEGER, NUMBER, TIME, schema

PAIR_COLUMNS = ("cid_a", "cid_b")

MOMENT_COLUMNS = {
    "points": INTEGER,
    "covariance": NUMBER,
    **{
        f"{name}_{side}": NUMBER
        for name in ("mean", "variance", "low", "high")
        for side in "ab"
    },
}


def simultaneous_moments(
    ticks: DataFrame,
    min_points: int,
    within: Sequence[str] = (),
    widest: int | None = None,
) -> DataFrame:
    """Compute `correlation_aggregates` for pairs ``cid_a < cid_b`` sharing at least ``min_points`` priced timestamps.

    Duplicate ticks are averaged. Companies are paired only where the bigint columns ``within`` also match.
    Ticks are first counted per timestamp, unless the caller passes a maximum count (``widest``) that fits in a tile.
    """
    values = ticks.filter("value IS NOT NULL").selectExpr(
        *within, "date", "CAST(cid AS BIGINT) AS cid", "value"
    )
    fits_tile = widest is not None and widest <= settings.TILE_WIDTH.get(
        ticks.sparkSession
    )
    oversized, has_oversized = (
        (None, 0)
        if fits_tile
        else stage_with_count(_find_oversized_captures(values, [*within, "date"]))
    )
    if has_oversized:
        partials = _skew_aware_moments(values, oversized, min_points, within)
    else:
        partials = _panel_moments(_build_single_tiles(values, within), within)
    return merge_moments(partials, [*within, *PAIR_COLUMNS]).filter(
        col("points") >= min_points
    )


def daily_moments(
    ticks: DataFrame,
    pairs: DataFrame,
    to_prices: Transform = lambda rows: rows,
    tick_count: int = 0,
) -> DataFrame:
    """Compute `correlation_aggregates` and ``last_date`` for ``pairs`` on each day they share a timestamp.

    ``to_prices`` reduces the ticks to one ``price`` per company and timestamp; omit it if they are already at that
    grain. Pass ``tick_count`` if it is known. Both inputs are read several times. Timestamps with more companies than
    fit in a tile are joined only for the given pairs, which avoids generating every pair in the market.
    """
    day_expr = "bigint(unix_date(CAST(date AS DATE)))"

    def to_values(rows: DataFrame) -> DataFrame:
        return to_prices(rows).selectExpr(
            "date", "bigint(cid) AS cid", "price AS value"
        )

    hot_timestamps, has_hot_timestamps = stage_with_count(
        _find_oversized_captures(ticks, ["date"])
    )
    ordinary_ticks = (
        join_lookup(ticks, hot_timestamps, ["date"], "left_anti")
        if has_hot_timestamps
        else ticks
    )
    # Each task aggregates twice (into prices, then into captures), so it gets half the usual number of rows.
    captures = _build_single_tiles(
        ordinary_ticks,
        [],
        to_values,
        settings.get_task_count(ticks.sparkSession, 2 * tick_count),
    )
    has_oversized = False
    if has_hot_timestamps:
        # Aggregate these ticks before collecting them in one task. Once deduplicated, a timestamp may fit in a tile.
        prices = stage(
            to_values(join_lookup(ticks, hot_timestamps, ["date"], "left_semi"))
        )
        oversized, has_oversized = stage_with_count(
            _find_oversized_captures(prices, ["date"])
        )
        single_tile_prices = (
            join_lookup(prices, oversized, ["date"], "left_anti")
            if has_oversized
            else prices
        )
        captures = captures.unionByName(_build_single_tiles(single_tile_prices, []))
    partials = _panel_moments(extend(captures, day=day_expr), ["day"], dated=True).join(
        pairs, list(PAIR_COLUMNS), "left_semi"
    )
    if has_oversized:
        oversized_rows = join_lookup(
            prices, oversized, ["date"], "left_semi"
        ).withColumnRenamed("value", "price")
        partials = partials.unionByName(
            _row_based_moments(extend(oversized_rows, day=day_expr), pairs)
        )
    return merge_moments(
        partials, [*PAIR_COLUMNS, "day"], last_date="max(last_date)"
    ).drop("day")


def merge_moments(
    partials: DataFrame, keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Merge the moments of disjoint sets of points, following Chan, Golub and LeVeque (1979).

    ``extra_aggregates`` are additional SQL aggregates to compute over the same groups.
    """

    def weighted_mean(term: str) -> str:
        return f"sum(points * ({term})) / sum(points)"

    pair_window = Window.partitionBy(*keys)
    total_points = F.sum("points").over(pair_window)
    with_centres = partials.withColumns(
        {
            f"centre_{side}": expr(f"sum(points * mean_{side})").over(pair_window)
            / total_points
            for side in "ab"
        }
    )
    aggregates = {
        "points": "sum(points)",
        "covariance": weighted_mean(
            "covariance + (mean_a - centre_a) * (mean_b - centre_b)"
        ),
    }
    for side in "ab":
        aggregates[f"mean_{side}"] = f"max(centre_{side})"
        aggregates[f"variance_{side}"] = weighted_mean(
            f"variance_{side} + pow(mean_{side} - centre_{side}, 2)"
        )
        aggregates[f"low_{side}"] = f"min(low_{side})"
        aggregates[f"high_{side}"] = f"max(high_{side})"
    return aggregate(with_centres, keys, **aggregates, **extra_aggregates)


def _find_oversized_captures(
    values: DataFrame, capture_keys: Sequence[str]
) -> DataFrame:
    """Return the keys of captures with more ticks than fit in a tile."""
    tile_width = settings.TILE_WIDTH.get(values.sparkSession)
    return (
        values.groupBy(*capture_keys)
        .count()
        .filter(col("count") > tile_width)
        .drop("count")
    )


def _order_pair_prices(points: DataFrame) -> DataFrame:
    """Map ``price`` and ``partner_price`` to columns ``a`` and ``b``, matching ``cid_a`` and ``cid_b``."""
    return extend(
        points,
        a="if(cid = cid_a, price, partner_price)",
        b="if(cid = cid_a, partner_price, price)",
    )


def _build_single_tiles(
    values: DataFrame,
    within: Sequence[str],
    pre_aggregate: Transform = lambda rows: rows,
    tasks: int | None = None,
) -> DataFrame:
    """Build one tile per capture, in the format of `build_tiles` but with a single shuffle.

    Each capture must be known to fit in a tile. ``pre_aggregate`` aggregates within each capture and reuses the shuffle.
    """
    capture_keys = [*within, "date"]
    partitioning = [tasks, *capture_keys] if tasks else capture_keys
    captures = aggregate(
        pre_aggregate(values.repartition(*partitioning)),
        capture_keys,
        members="collect_list(struct(cid, 0 AS band, value AS price))",
        shared="min(cid) < max(cid)",
    )
    return extend(
        captures.filter("shared").drop("shared"), bands="1", band_a="0", band_b="0"
    )


def _panel_moments(
    captures: DataFrame, within: Sequence[str], dated: bool = False
) -> DataFrame:
    # Two MinHashes of the members group captures with nearly the same companies into the same panel.
    # Rebalancing splits a panel that is too large for one task.
    hashes_expr = "transform(members.cid, cid -> xxhash64(cid))"
    panel_keys = [*within, *TILE_COLUMNS, "cohort"]
    order_by, date_field = (
        ([*panel_keys, "date"], {"last_date": TIME}) if dated else (panel_keys, {})
    )
    cohorts = extend(
        captures, cohort=f"array_min({hashes_expr}) ^ array_max({hashes_expr})"
    ).select(*order_by, "members")
    panels = cohorts.hint("rebalance", *panel_keys).sortWithinPartitions(*order_by)
    output_schema = schema(
        **dict.fromkeys([*within, *PAIR_COLUMNS], INTEGER),
        **MOMENT_COLUMNS,
        **date_field,
    )
    return panels.mapInArrow(
        lambda batches: summarise_panels(batches, panel_keys, within, dated),
        output_schema,
    )


def _row_based_moments(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    # Drive each pair's join from its shorter series, so a company with many prices is not replicated per partner.
    series_lengths = aggregate(prices, ["cid"], length="count(*)")
    pair_members = join_lookup(
        pairs.selectExpr("*", "explode(array(cid_a, cid_b)) AS cid"),
        series_lengths,
        ["cid"],
    )
    shorter_side = aggregate(
        pair_members, PAIR_COLUMNS, cid="min(struct(length, cid)).cid"
    )
    directed_pairs = extend(shorter_side, partner="if(cid = cid_a, cid_b, cid_a)")
    partner_prices = prices.selectExpr(
        "cid AS partner", "date", "price AS partner_price"
    )
    points = _order_pair_prices(
        join_lookup(prices, directed_pairs, ["cid"]).join(
            partner_prices, ["partner", "date"]
        )
    )
    return aggregate(
        points,
        [*PAIR_COLUMNS, "day"],
        last_date="max(date)",
        **correlation_aggregates("a", "b"),
    )


def _skew_aware_moments(
    values: DataFrame, oversized: DataFrame, min_points: int, within: Sequence[str]
) -> DataFrame:
    """Compute partial moments when some captures (``oversized``) have more ticks than fit in a tile.

    Companies in at least ``min_points`` oversized captures are tiled. Any other company can only reach
    ``min_points`` with a partner it also shares an ordinary capture with, so its few prices in oversized captures
    are joined to those partners only. A single market-wide timestamp therefore never generates every pair.
    """
    capture_keys = [*within, "date"]
    company_keys = [*within, "cid"]
    pair_keys = [*within, *PAIR_COLUMNS]
    single_tiles = _build_single_tiles(
        join_lookup(values, oversized, capture_keys, "left_anti"), within
    )
    oversized_rows = join_lookup(values, oversized, capture_keys, "left_semi")
    prices = stage(
        aggregate(oversized_rows, [*capture_keys, "cid"], price="avg(value)")
    )
    frequency_flags = stage(
        aggregate(prices, company_keys, regular=f"count(*) >= {min_points}")
    )
    prices = join_lookup(prices, frequency_flags, company_keys)
    banded_tiles = build_tiles(prices.filter("regular"), capture_keys, ["price"])
    partials = stage(_panel_moments(single_tiles.unionByName(banded_tiles), within))

    candidate_pairs = partials.select(*pair_keys).distinct()
    directed_pairs = candidate_pairs.selectExpr(
        *pair_keys, "stack(2, cid_a, cid_b, cid_b, cid_a) AS (cid, partner)"
    )
    partner_prices = prices.selectExpr(
        *capture_keys, "cid AS partner", "price AS partner_price", "regular"
    )
    points = (
        join_lookup(
            directed_pairs, prices.filter("NOT regular").drop("regular"), company_keys
        ).join(partner_prices, [*capture_keys, "partner"])
        # A pair of infrequent companies matches in both directions; keep one to avoid double counting.
        .filter("regular OR cid = cid_a")
    )
    return partials.unionByName(
        aggregate(
            _order_pair_prices(points), pair_keys, **correlation_aggregates("a", "b")
        )
    )
