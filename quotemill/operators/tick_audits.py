"""Data quality audits and lightweight profiling of the stored ticks."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, coalesce, col, explode, lag, lead, lit

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import (
    to_day,
    format_day,
    truncate_to_month,
    format_month,
)
from quotemill.operators.prices import highest_prices, filter_priced_ticks
from quotemill.plans.series import Series
from quotemill.plans.skew import join_lookup, filter_counts_and_find_hot_keys

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def stale_quotes(ticks: DataFrame, min_points: int = 10) -> DataFrame:
    """Find runs of at least ``min_points`` timestamps at the same price, which suggest a trading halt or a stale feed.

    Only the first and last rows of each run are kept and then paired, so runs can be arbitrarily long.
    """

    def get_adjacent_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": lag("price").over(window),
            "next": lead("price").over(window),
        }

    def filter_run_boundaries(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "cid",
            "date",
            "price",
            "position",
            "NOT price <=> previous AS opens",
            "if(price <=> next, NULL, struct(date, position, next IS NULL AS ongoing)) AS ending",
        ).filter("opens OR ending IS NOT NULL")

    def get_run_end(window: WindowSpec) -> dict[str, Column]:
        return {"ending": coalesce("ending", lead("ending").over(window))}

    prices = Series.split(filter_priced_ticks(ticks), ["cid"]).combine(
        ["date"], highest_prices
    )
    boundaries = prices.slide(
        ["date"], get_adjacent_prices, before=1, after=1, position="position"
    ).transform(filter_run_boundaries)
    runs = boundaries.slide(["date"], get_run_end, after=1).rows().filter("opens")
    return runs.selectExpr(
        "cid",
        "date AS first_date",
        "ending.date AS last_date",
        "price",
        "ending.position - position + 1 AS points",
        "ending.ongoing AS ongoing",
    ).filter(col("points") >= min_points)


def tick_spikes(ticks: DataFrame, factor: int = 10, min_ticks: int = 3) -> DataFrame:
    """Find ticks more than ``factor`` times above or below the exact median of their company's positive values that day."""
    keys = ["cid", "day"]
    priced_ticks = ticks.filter("value IS NOT NULL").select(
        "cid", "date", "value", "volume", to_day("date")
    )
    # The median lies between the daily min and max, so only days where max exceeds factor * min need sorting.
    daily_stats = aggregate(
        priced_ticks,
        keys,
        ticks="count(*)",
        positive="count_if(value > 0)",
        low="min(value)",
        high="max(value)",
    )
    candidate_days, hot_keys = filter_counts_and_find_hot_keys(
        daily_stats, keys, "ticks", f"positive >= {min_ticks} AND high > {factor} * low"
    )
    # Non-positive values sort first, so the median's position is counted back from the end.
    median_positions = candidate_days.selectExpr(
        *keys, "ticks - positive DIV 2 AS median_position"
    )
    series = Series.split(
        join_lookup(priced_ticks, median_positions, keys, hot_keys=hot_keys),
        keys,
        hot_keys,
    )
    ranked = series.slide(["value"], lambda window: {}, position="position")
    with_median = ranked.attach(
        median="max(if(position = median_position, value, NULL))"
    ).rows()
    spikes = with_median.filter(
        f"value > {factor} * median OR value * {factor} < median"
    )
    return spikes.selectExpr(
        "cid", "date", "value", "volume", "median", "value / median AS ratio"
    )


def find_duplicate_series(ticks: DataFrame) -> DataFrame:
    """Find companies whose distinct ticks mostly match those of a lower-id company on timestamp, price and volume.

    The load stores a quote under every company with a matching name. These duplicates waste space and correlate perfectly.
    Each tick is attributed only to the lowest company id that has it, which avoids a pairwise join. Null volumes
    compare as equal.
    """
    # Use NaN as a sentinel: no stored volume is NaN, and unlike null it equals itself in a join.
    priced_ticks = ticks.filter("value IS NOT NULL").select(
        "cid", "date", "value", "volume"
    )
    priced_ticks = extend(priced_ticks, volume="coalesce(volume, double('NaN'))")
    distinct_ticks = Series.split(priced_ticks, ["date", "value", "volume"]).transform(
        lambda df: df.distinct()
    )
    overlap_counts = aggregate(
        distinct_ticks.attach(original_cid="min(cid)").rows(),
        ["cid", "original_cid"],
        shared="count(*)",
    )
    company_stats = aggregate(
        overlap_counts,
        ["cid"],
        original_cid="max_by(original_cid, shared)",
        ticks="sum(shared)",
        copied_ticks="max(shared)",
    )
    return company_stats.filter("original_cid != cid AND 2 * copied_ticks > ticks")


def monthly_price_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each company's monthly p5, p50 and p95 prices from mergeable sketches with a rank error of 1/``accuracy``."""
    monthly_quantiles = aggregate(
        filter_priced_ticks(ticks),
        ["cid", truncate_to_month("date")],
        ticks="count(*)",
        quantiles=f"percentile_approx(value, array(0.05, 0.5, 0.95), {accuracy})",
    )
    return monthly_quantiles.withColumn("month", format_month("month")).selectExpr(
        "cid",
        "month",
        "ticks",
        "quantiles[0] AS p05",
        "quantiles[1] AS p50",
        "quantiles[2] AS p95",
    )


def feed_coverage(ticks: DataFrame) -> DataFrame:
    """Estimate distinct counts of companies and capture times per day, per month and overall (period 'all').

    The ticks are scanned once to build daily HyperLogLog sketches, which are then merged for the longer periods.
    """
    daily_sketches = aggregate(
        ticks,
        [to_day("date")],
        ticks="count(*)",
        companies=f"hll_sketch_agg(cid, {_SKETCH_BITS})",
        captures=f"hll_sketch_agg(xxhash64(date), {_SKETCH_BITS})",
    )
    periods = daily_sketches.withColumn(
        "period", explode(array(format_day("day"), format_month("day"), lit("all")))
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("companies", "captures")
    }
    return aggregate(periods, ["period"], ticks="sum(ticks)", **estimates)
