"""Data for price charts: lines, candles, bands and price comparisons.

========= =========== ======= ========== ===============================================
Companies Range       Candles Source     Bands, if enabled
========= =========== ======= ========== ===============================================
several   any         ignored ticks      none
one       over 4 days either  daily bars the stored mid-price, plus and minus two ranges
one       shorter     yes     daily bars rolling, over the rows in the range
one       shorter     no      ticks      rolling, over the rows in the range
========= =========== ======= ========== ===============================================
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import BAND_LENGTH, moving_statistics, with_bands
from quotemill.functions.times import seconds_between
from quotemill.operators.prices import highest_prices, mean_prices, filter_priced_ticks
from quotemill.operators.requests import (
    Selection,
    get_comparison_picks,
    get_dated_picks,
    join_facts_to_picks,
)
from quotemill.plans.scratch import stage
from quotemill.plans.series import Series
from quotemill.plans.skew import join_lookup
from quotemill.session import run_concurrently

_CHART_COLUMNS = (
    "source",
    "cid",
    "date",
    "value",
    "open",
    "high",
    "low",
    "volume",
    "centre",
    "lower",
    "upper",
)

# Columns that only bars provide. ``centre`` and ``spread`` define a bar's stored bands.
_BAR_VALUE_COLUMNS = ("open", "high", "low", "volume", "centre", "spread")


def price_chart(
    ticks: DataFrame,
    bars: DataFrame,
    selection: Selection,
    candles: bool = False,
    bands: bool = False,
) -> DataFrame:
    """Return the series for one chart, ordered by date. Only the table that the chart needs is read."""
    is_single_company = len(selection.cids) == 1
    if is_single_company and (candles or selection.is_long):
        flags = {"long": selection.is_long, "candles": candles, "bands": bands}
        flag_columns = {name: lit(bool(value)) for name, value in flags.items()}
        points = _bar_points(selection.rows_of(bars).withColumns(flag_columns))
    else:
        points = _tick_points(selection.rows_of(ticks))
    if is_single_company and bands and not selection.is_long:
        points = _with_rolling_bands(points, chart="cid")
    return (
        with_bands(points, "centre", "spread")
        .select(*_CHART_COLUMNS)
        .orderBy("date", "cid")
    )


def chart_series(
    requests: DataFrame, picks: DataFrame, ticks: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute `price_chart` for all requests in one batch, ordered by request and date."""
    routing_flags = {
        "draws_bars": "alone AND (candles OR long)",
        "rolls": "alone AND bands AND NOT long",
    }
    routed_picks = stage(extend(get_dated_picks(requests, picks), **routing_flags))
    tick_picks = routed_picks.filter("NOT draws_bars").select(
        "request_id", "rolls", "cid", "range_start", "range_end"
    )
    # Stage the joins to avoid rescanning the fact tables for each branch of the union and for the sort's sampling.
    chart_ticks, bar_points = run_concurrently(
        ticks.sparkSession,
        lambda: stage(join_facts_to_picks(ticks.drop("volume"), tick_picks)),
        lambda: stage(
            _bar_points(
                join_facts_to_picks(bars, routed_picks.filter("draws_bars")),
                "request_id",
                "rolls",
            )
        ),
    )
    points = bar_points.unionByName(_tick_points(chart_ticks, "request_id", "rolls"))
    points = points.filter("NOT rolls").unionByName(
        _with_rolling_bands(points.filter("rolls"), chart="request_id")
    )
    charts = with_bands(points, "centre", "spread").select(
        "request_id", *_CHART_COLUMNS
    )
    # Break ties by source partition id, so that a large run of duplicate ticks does not skew the sort.
    charts = charts.withColumn("origin", spark_partition_id())
    return charts.orderBy("request_id", "date", "cid", "origin").drop("origin")


def price_table(ticks: DataFrame, selection: Selection) -> DataFrame:
    """Pivot prices to one row per timestamp and one column per selected company id. Missing prices stay null."""
    return (
        selection.rows_of(ticks)
        .groupBy("date")
        .pivot("cid", list(selection.cids))
        .avg("value")
        .orderBy("date")
    )


def price_matrix(requests: DataFrame, picks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute `price_table` for all comparison requests, with the columns as arrays ``cids`` and ``prices``."""
    comparison_picks = stage(get_comparison_picks(requests, picks))
    prices = join_facts_to_picks(ticks, comparison_picks, mean_prices)
    price_maps = aggregate(
        prices,
        ["date", "request_id"],
        quoted="map_from_entries(collect_list(struct(cid, price)))",
    )
    request_cids = aggregate(
        comparison_picks, ["request_id"], cids="sort_array(collect_list(cid))"
    )
    return join_lookup(price_maps, request_cids, ["request_id"]).selectExpr(
        "request_id", "date", "cids", "transform(cids, cid -> quoted[cid]) AS prices"
    )


def downsample(ticks: DataFrame, buckets: int = 50) -> DataFrame:
    """Downsample each tick series to the first, last, minimum and maximum points of equal-width time buckets.

    This preserves the shape of the plotted line (M4 aggregation, Jugel et al., 2014).
    """
    # The (date, value) expressions for each M4 point. Ties in value resolve to the earliest point.
    m4_exprs = (
        ("min(date)", "min_by(price, date)"),
        ("max(date)", "max_by(price, date)"),
        ("min(struct(price, date)).date", "min(price)"),
        ("min(struct(-price, date)).date", "max(price)"),
    )
    m4_structs = ", ".join(
        f"struct({date} AS date, {value} AS value)" for date, value in m4_exprs
    )

    def aggregate_buckets(points: DataFrame) -> DataFrame:
        with_elapsed = points.withColumns(
            {
                "elapsed": seconds_between("first", "date"),
                "span": seconds_between("first", "last"),
            }
        )
        # Pad the span by one microsecond so that the last point falls inside the last bucket.
        bucket = expr(
            f"CAST({buckets} * elapsed DIV (span + 0.000001) AS INT) AS bucket"
        )
        return aggregate(
            with_elapsed,
            ["cid", bucket],
            kept=f"array_distinct(array({m4_structs}))",
            points="count(*)",
        )

    prices = Series.split(filter_priced_ticks(ticks), ["cid"]).combine(
        ["date"], highest_prices
    )
    series = prices.attach(first="min(date)", last="max(date)")
    return (
        series.transform(aggregate_buckets)
        .rows()
        .selectExpr("cid", "inline(kept)", "bucket", "points")
    )


def _bar_points(bars: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert bars to chart points. The input must have the request's ``long``, ``candles`` and ``bands`` flags."""
    return bars.selectExpr(
        *passthrough_columns,
        "'daystocks' AS source",
        "cid",
        "date",
        "close AS value",
        "if(candles, open, NULL) AS open",
        "if(candles, high, NULL) AS high",
        "if(candles, low, NULL) AS low",
        "if(candles AND long, volume, NULL) AS volume",
        "if(bands AND long, mean, NULL) AS centre",
        "if(bands AND long, std, NULL) AS spread",
    )


def _tick_points(ticks: DataFrame, *passthrough_columns: str) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS DOUBLE) AS {column}" for column in _BAR_VALUE_COLUMNS
    )
    return ticks.selectExpr(
        *passthrough_columns,
        "'stocks' AS source",
        "cid",
        "date",
        "value",
        *null_columns,
    )


def _with_rolling_bands(points: DataFrame, chart: str) -> DataFrame:
    """Compute ``centre`` and ``spread`` over a 20-point rolling window, partitioned by the column named ``chart``."""
    series = Series.split(points.drop("centre", "spread"), [chart])
    sort_keys = ["date", "value", "open", "high", "low"]
    rolling_stats = series.slide(
        sort_keys,
        lambda window: moving_statistics("value", window),
        before=BAND_LENGTH - 1,
    )
    return rolling_stats.rows().withColumnsRenamed(
        {"sma": "centre", "deviation": "spread"}
    )
