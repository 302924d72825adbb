"""Queries for price and return correlations between companies."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import correlation
from quotemill.queries.requested import read_requested_tables
from quotemill.sources.datasets import read_table, read_tables
from quotemill.sources.tables import STOCKS


def correlation_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price correlation for each pair of companies with at least two shared timestamps."""
    return correlation.pair_correlations(read_table(spark, data_dir, "stocks"))


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top five peers by tick price correlation."""
    return correlation.top_peers(read_table(spark, data_dir, "stocks"))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into connected components linked by correlations of at least 0.9."""
    return correlation.correlation_clusters(read_table(spark, data_dir, "stocks"))


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum spanning forest of the correlation graph."""
    return correlation.correlation_backbone(read_table(spark, data_dir, "stocks"))


def rolling_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 20-day correlation of daily returns for each pair that users compare."""
    return correlation.rolling_return_correlation(
        *read_tables(spark, data_dir, "chart_picks", "daystocks")
    )


def aligned_tick_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the returns of each request's selected companies after aligning their ticks to hourly buckets."""
    return correlation.hourly_return_correlation(
        *read_requested_tables(spark, data_dir, STOCKS)
    )
