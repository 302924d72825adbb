"""ML queries trained on the dataset. Predictive models log their holdout metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, factors, forecasts, names, neighbours, sectors
from quotemill.models.profiles import build_return_profiles
from quotemill.sources.datasets import read_table, read_tables

# Train/test split date: forecasts train on earlier days and predict from this day onward.
CUTOFF = date(2024, 3, 1)


def forecast_daily_range(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each company's daily trading range from its history."""
    return forecasts.forecast_daily_range(
        read_table(spark, data_dir, "daystocks"), cutoff
    ).rows


def predict_band_exit(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict, one day ahead, the probability that each close falls outside its Bollinger bands."""
    return forecasts.predict_band_exit(
        read_table(spark, data_dir, "daystocks"), cutoff
    ).rows


def infer_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight candidate sectors using the last 60 days of returns."""
    return sectors.infer_sectors(
        build_return_profiles(read_table(spark, data_dir, "daystocks"))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's loadings on the top three factors of the last 60 days of returns."""
    return factors.factor_loadings(
        build_return_profiles(read_table(spark, data_dir, "daystocks"))
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs across the whole market with a return correlation of at least 0.9 over the last 60 days."""
    return neighbours.find_correlated_pairs(
        build_return_profiles(read_table(spark, data_dir, "daystocks"))
    )


def match_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an ISIN, using only the name, for each quoted company that has no symbol match."""
    return names.match_company_names(
        *read_tables(spark, data_dir, "snapshots", "listings", "markets")
    ).rows


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score per company and day from return, range, volume and tick activity."""
    return anomalies.score_daily_anomalies(
        *read_tables(spark, data_dir, "daystocks", "stocks")
    )
