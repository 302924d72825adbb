"""Chart and summary table queries, computed for all requests in one batch."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import charts, companies, correlation, summaries
from quotemill.queries.requested import read_requested_tables
from quotemill.sources.datasets import read_table
from quotemill.sources.tables import DAYSTOCKS, STOCKS


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ticks, daily closes or candles, as suits its date range, with bands if requested."""
    return charts.chart_series(
        *read_requested_tables(spark, data_dir, STOCKS, DAYSTOCKS)
    )


def compare_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tick price correlation matrix for each request with multiple selected companies."""
    return correlation.request_correlations(
        *read_requested_tables(spark, data_dir, STOCKS)
    )


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the compared companies' prices into one row per request and timestamp."""
    return charts.price_matrix(*read_requested_tables(spark, data_dir, STOCKS))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the low, high, open and close per request, selected company and day."""
    return summaries.request_summaries(
        *read_requested_tables(spark, data_dir, DAYSTOCKS)
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary of all companies, formatted as report text."""
    return summaries.format_report(
        summaries.summarise_bars(read_table(spark, data_dir, "daystocks"))
    )


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all companies by name, with their display labels for the company picker."""
    return companies.company_directory(read_table(spark, data_dir, "companies"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each tick series to at most 200 points, preserving endpoints, peaks and troughs."""
    return charts.downsample(read_table(spark, data_dir, "stocks"))
