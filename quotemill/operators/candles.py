"""Resampling of ticks and bars into OHLCV candles and average prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import to_day
from quotemill.operators.prices import filter_known_companies
from quotemill.plans.series import Series


def candles_from_ticks(
    ticks: DataFrame, keys: Sequence[str | Column], **extra_aggs: str
) -> DataFrame:
    """Aggregate ticks with a non-null value into one candle per key. Timestamp ties are broken by value.

    ``volume`` is the maximum, because the feed reports cumulative intraday volume.
    """
    return aggregate(
        ticks.filter("value IS NOT NULL"),
        keys,
        open="min(struct(date, value)).value",
        high="max(value)",
        low="min(value)",
        close="max(struct(date, value)).value",
        **extra_aggs,
        volume="max(volume)",
        ticks="count(*)",
    )


def bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Build daily candles with the ticks' mean and standard deviation, including for companies with no listing."""
    return candles_from_ticks(
        ticks, ["cid", to_day("date")], mean="avg(value)", std="stddev_samp(value)"
    )


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) per company and day.

    The quantity traded at a timestamp is the increase in the day's cumulative volume over its previous
    maximum, which avoids double counting when the reported volume drops and recovers.
    """
    group_keys = ["cid", "day"]

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return aggregate(
            df, [*group_keys, "date"], price="avg(value)", counter="max(volume)"
        )

    def compute_vwap(df: DataFrame) -> DataFrame:
        return aggregate(
            extend(df, quantity="greatest(counter - coalesce(peak, 0), 0)"),
            group_keys,
            vwap="sum(price * quantity) / max(counter)",
            volume="max(counter)",
            active_points="count_if(quantity > 0)",
        )

    series = Series.split(
        ticks.filter("value > 0 AND volume > 0").select("*", to_day("date")), group_keys
    )
    return (
        series.combine(["date"], aggregate_by_timestamp)
        .earlier_max(["date"], "counter", "peak")
        .transform(compute_vwap)
        .rows()
    )


def period_candles(bars: DataFrame) -> DataFrame:
    """Build weekly and monthly candles from each day's highest-volume bar. Weeks start on Monday."""
    daily_bars = aggregate(
        filter_known_companies(bars),
        ["cid", to_day("date")],
        bar="max(struct(volume, close, open, high, low))",
    )
    periods_expr = "stack(2, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (period, period_start)"
    return aggregate(
        daily_bars.selectExpr("cid", "day", "bar.*", periods_expr),
        ["cid", "period", "period_start"],
        open="min_by(open, day)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, day)",
        volume="sum(volume)",
        days="count(*)",
    )
