"""Streaming queries. Each runs a job over all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.scratch import new_scratch_folder
from quotemill.sources.datasets import read_table, stream_table
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import alerts, bars, correlation, quotes, rollups
from quotemill.streaming.runner import StreamJob


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars, finalizing each one when the share's next listing arrives."""
    job = bars.daily_bars(
        stream_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "companies"),
    )
    return run_stream_and_read(spark, job, bars.LIVE_BARS).drop("isin")


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live quote feed."""
    return run_stream_and_read(
        spark,
        quotes.distinct_quotes(stream_table(spark, data_dir, "snapshots")),
        quotes.DISTINCT_QUOTES,
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live ticks into hourly candles per company."""
    job = rollups.hourly_candles(stream_table(spark, data_dir, "stocks"))
    return run_stream_and_read(spark, job, rollups.HOURLY_CANDLES).drop(
        "opened", "closed"
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest and previous price for each company."""
    job = quotes.latest_quotes(
        stream_table(spark, data_dir, "stocks"),
        read_table(spark, data_dir, "companies"),
    )
    return run_stream_and_read(spark, job, quotes.LATEST_QUOTES)


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every live price outside its 20-tick Bollinger bands."""
    return run_stream_and_read(
        spark,
        alerts.band_alerts(stream_table(spark, data_dir, "stocks")),
        alerts.BAND_ALERTS,
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's ticks with a maximum gap of three hours."""
    return run_stream_and_read(
        spark,
        rollups.quote_sessions(stream_table(spark, data_dir, "stocks")),
        rollups.QUOTE_SESSIONS,
    )


def stream_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live ticks outside the listed price range for their day."""
    job = alerts.range_violations(
        stream_table(spark, data_dir, "stocks"),
        stream_table(spark, data_dir, "daystocks"),
    )
    return run_stream_and_read(spark, job, alerts.RANGE_VIOLATIONS)


def stream_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running price correlation of every pair that users compare."""
    picks = read_table(spark, data_dir, "chart_picks")
    job = correlation.pair_correlation(stream_table(spark, data_dir, "stocks"), picks)
    return run_stream_and_read(spark, job, correlation.PAIR_CORRELATIONS)


def run_stream_and_read(spark: SparkSession, job: StreamJob, table: Table) -> DataFrame:
    """Run ``job`` over all available input in a new scratch warehouse, then read ``table``."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    job.catch_up(warehouse.location)
    return warehouse.read(table)
