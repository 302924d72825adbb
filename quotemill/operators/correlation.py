"""Price correlations for selected pairs and all pairs of companies, and the resulting correlation graph.

Tick correlations compare price levels at exactly matching timestamps; missing values are not imputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quotemill import settings
from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import (
    CONSTANT_RANGE_TOLERANCE,
    correlation,
    correlation_aggregates,
)
from quotemill.functions.times import hour_start
from quotemill.operators.prices import daily_returns, mean_prices
from quotemill.operators.requests import (
    Selection,
    get_compared_pairs,
    get_comparison_picks,
    join_facts_to_picks,
)
from quotemill.plans.graphs import connected_components, spanning_forest
from quotemill.plans.moments import PAIR_COLUMNS, simultaneous_moments
from quotemill.plans.scratch import stage
from quotemill.plans.skew import join_lookup
from quotemill.plans.tiles import member_pairs
from quotemill.session import run_concurrently

# Minimum number of shared timestamps for two companies to have an edge in the correlation graph.
MIN_LINK_POINTS = 20

# Round edge weights to six decimals so that floating-point noise never breaks ties.
_EDGE_WEIGHT_SQL = "round(corr, 6)"


def correlation_matrix(ticks: DataFrame, selection: Selection) -> DataFrame:
    """Compute the correlation of every ordered pair of selected companies with ticks, including the diagonal."""
    selected_prices = extend(mean_prices(selection.rows_of(ticks)), request_id="0L")
    return (
        _build_correlation_matrices(selected_prices, len(selection.cids))
        .drop("request_id")
        .orderBy(*PAIR_COLUMNS)
    )


def request_correlations(
    requests: DataFrame, picks: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute the `correlation_matrix` for every request that compares companies."""
    prices, max_picks = run_concurrently(
        ticks.sparkSession,
        lambda: join_facts_to_picks(
            ticks, get_comparison_picks(requests, picks), mean_prices
        ),
        lambda: picks.groupBy("request_id")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0],
    )
    return _build_correlation_matrices(prices, max_picks)


def _build_correlation_matrices(prices: DataFrame, max_picks: int) -> DataFrame:
    """Build the full matrix for each ``request_id`` by computing the upper triangle and mirroring it.

    Each pick has one price per timestamp, so a request has at most ``max_picks`` prices at any timestamp.
    """
    pair_keys = ["request_id", *PAIR_COLUMNS]
    prices = stage(prices.selectExpr("request_id", "cid", "date", "price AS value"))
    has_variance_sql = f"max(value) - min(value) > {CONSTANT_RANGE_TOLERANCE}"
    members, moments = run_concurrently(
        prices.sparkSession,
        lambda: stage(
            aggregate(
                prices,
                ["request_id", "cid"],
                points="count(value)",
                corr=f"if({has_variance_sql}, 1D, NULL)",
            )
        ),
        lambda: simultaneous_moments(
            prices, min_points=1, within=["request_id"], widest=max_picks
        ),
    )
    diagonal = members.selectExpr(
        "request_id", "cid AS cid_a", "cid AS cid_b", "points", "corr"
    )
    correlations = moments.select(*pair_keys, "points", correlation())
    # Pairs with no shared timestamps still appear in the matrix, with zero points.
    upper_triangle = member_pairs(
        members.select("request_id", "cid"), ["request_id"]
    ).join(correlations, pair_keys, "left")
    off_diagonal = upper_triangle.selectExpr(
        "request_id",
        "stack(2, cid_a, cid_b, cid_b, cid_a) AS (cid_a, cid_b)",
        "coalesce(points, 0) AS points",
        "corr",
    )
    return diagonal.unionByName(off_diagonal)


def pair_correlations(ticks: DataFrame, min_points: int = 2) -> DataFrame:
    """Compute the correlation of every pair ``cid_a < cid_b`` with prices at ``min_points`` or more shared timestamps."""
    return simultaneous_moments(ticks, min_points).select(
        *PAIR_COLUMNS, "points", correlation()
    )


def correlation_links(ticks: DataFrame) -> DataFrame:
    """Return the graph's edges: pairs with enough overlapping, non-constant prices for a meaningful correlation."""
    return pair_correlations(ticks, MIN_LINK_POINTS).filter("corr IS NOT NULL")


def top_peers(ticks: DataFrame, count: int = 5) -> DataFrame:
    """Return each company's ``count`` most correlated neighbours in the correlation graph."""
    both_directions_sql = "stack(2, cid_a, cid_b, cid_b, cid_a) AS (cid, peer_cid)"
    peers = correlation_links(ticks).selectExpr(both_directions_sql, "points", "corr")
    position_sql = f"row_number() OVER (PARTITION BY cid ORDER BY {_EDGE_WEIGHT_SQL} DESC, peer_cid) AS position"
    return peers.selectExpr("cid", position_sql, "peer_cid", "points", "corr").filter(
        col("position") <= count
    )


def correlation_clusters(ticks: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster companies into connected components, using edges with a correlation of at least ``threshold``."""
    strong_edges = (
        correlation_links(ticks)
        .filter(expr(_EDGE_WEIGHT_SQL) >= threshold)
        .selectExpr("cid_a AS a", "cid_b AS b")
    )
    clusters = connected_components(
        ticks.selectExpr("cid AS node").distinct(), strong_edges
    )
    return clusters.selectExpr(
        "node AS cid", "component AS cluster_id", "size AS cluster_size"
    )


def correlation_backbone(ticks: DataFrame) -> DataFrame:
    """Return the graph's maximum spanning forest: the strongest edges that preserve connectivity."""
    edges = extend(
        correlation_links(ticks).drop("points"),
        weakness=f"-{_EDGE_WEIGHT_SQL}",
        a="cid_a",
        b="cid_b",
    )
    return spanning_forest(edges, ["weakness", *PAIR_COLUMNS]).select(
        *PAIR_COLUMNS, "corr"
    )


def rolling_return_correlation(
    picks: DataFrame, bars: DataFrame, length: int = 20
) -> DataFrame:
    """Compute the rolling correlation of returns over ``length`` shared days for every pair that users compare."""
    selected_bars = join_lookup(
        bars, picks.select("cid").distinct(), ["cid"], "left_semi"
    )
    aligned_returns = _align_pair_series(
        stage(get_compared_pairs(picks)),
        daily_returns(selected_bars),
        "daily_return",
        "day",
    )
    window_sql = (
        f"OVER (PARTITION BY cid_a, cid_b ORDER BY day ROWS {length - 1} PRECEDING)"
    )
    moments = extend(
        aligned_returns,
        **{
            name: f"{sql} {window_sql}"
            for name, sql in correlation_aggregates("a", "b").items()
        },
    )
    return moments.filter(col("points") == length).select(
        *PAIR_COLUMNS, "day", correlation()
    )


def hourly_return_correlation(
    requests: DataFrame, picks: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Correlate each request's picks after resampling hourly, since different boards never share capture times.

    A company's hourly price is its last positive price in that hour. Returns are computed between a pair's shared hours.
    """
    pair_keys = ["request_id", *PAIR_COLUMNS]
    comparison_picks = stage(get_comparison_picks(requests, picks))
    pairs = stage(
        member_pairs(comparison_picks.select("request_id", "cid"), ["request_id"])
    )
    quotes = join_facts_to_picks(
        ticks.filter("value > 0"), comparison_picks
    ).withColumn("hour", hour_start("date"))
    hourly_prices = aggregate(
        quotes, ["request_id", "cid", "hour"], price="max(struct(date, value)).value"
    )
    window_sql = "OVER (PARTITION BY request_id, cid_a, cid_b ORDER BY hour)"
    returns = _align_pair_series(
        pairs, hourly_prices, "price", "hour", ["request_id"]
    ).selectExpr(
        *pair_keys,
        f"a / lag(a) {window_sql} - 1 AS step_a",
        f"b / lag(b) {window_sql} - 1 AS step_b",
    )
    moments = aggregate(
        returns.filter("step_a IS NOT NULL"),
        pair_keys,
        **correlation_aggregates("step_a", "step_b"),
    )
    return pairs.join(moments, pair_keys, "left").select(
        *pair_keys, expr("coalesce(points, 0) AS points"), correlation()
    )


def _align_pair_series(
    pairs: DataFrame,
    series: DataFrame,
    value_col: str,
    time_col: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Return values ``a`` and ``b`` for each of the staged ``pairs``, at every ``time_col`` where both are non-null.

    The calendar bounds each series' length, so it is packed into a single row and exploded only after the joins.
    """
    series_map_sql = f"map_from_entries(collect_list(struct({time_col}, {value_col})))"
    packed_series = stage(
        aggregate(series, [*group_keys, "cid"], series=series_map_sql)
    )
    # Pair rows are tiny until the series are joined, so without a repartition Spark would process them in one task.
    pairs = pairs.repartition(
        settings.shuffle_partitions(pairs.sparkSession), *group_keys, *PAIR_COLUMNS
    )
    for side in "ab":
        side_series = packed_series.withColumnsRenamed(
            {"cid": f"cid_{side}", "series": f"series_{side}"}
        )
        pairs = join_lookup(pairs, side_series, [*group_keys, f"cid_{side}"])
    zipped_sql = "map_zip_with(series_a, series_b, (time, a, b) -> named_struct('time', time, 'a', a, 'b', b))"
    aligned = pairs.selectExpr(
        *group_keys,
        *PAIR_COLUMNS,
        f"inline(map_values({zipped_sql})) AS ({time_col}, a, b)",
    )
    return aligned.filter("a IS NOT NULL AND b IS NOT NULL")
