"""Data quality queries: rows dropped or duplicated during the load, and anomalies in the stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import maintenance
from quotemill.operators import bar_audits, companies, feed_audits, tick_audits
from quotemill.plans.scratch import stage_with_metrics
from quotemill.queries.sandbox import create_sandbox_warehouse
from quotemill.sources import tables
from quotemill.sources.datasets import read_table, read_tables

log = logging.getLogger(__name__)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per feed, day and cleaning outcome (kept, or the rule that dropped them)."""
    return feed_audits.cleaning_audit(
        *read_tables(spark, data_dir, "snapshots", "listings")
    )


def unmatched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched symbols and names whose quotes the tick load would drop, and log the totals."""
    unmatched = feed_audits.find_unmatched_quotes(
        *read_tables(spark, data_dir, "snapshots", "companies")
    )
    staged, metrics = stage_with_metrics(
        unmatched, quotes="coalesce(sum(ticks), 0)", names="count(*)"
    )
    log.info(
        "%d quotes under %d names have no company", metrics["quotes"], metrics["names"]
    )
    return staged


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys (names and ISINs) shared by multiple companies, with their potential row fan-out."""
    return feed_audits.join_fanout(
        *read_tables(spark, data_dir, "companies", "snapshots", "listings")
    )


def market_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols for which the loader's three-character prefix split gives the wrong market or ticker."""
    return feed_audits.market_prefix_audit(
        *read_tables(spark, data_dir, "snapshots", "markets", "listings")
    )


def decimal_comma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decimal-comma parsing with the loader's default parsing for each raw price string."""
    return feed_audits.compare_price_parsing(read_table(spark, data_dir, "snapshots"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each ISIN's name and ticker."""
    return companies.build_listing_history(read_table(spark, data_dir, "listings"))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company rows into connected components linked by shared names, ISINs or tickers."""
    return companies.group_linked_identities(read_table(spark, data_dir, "companies"))


def bar_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts and invalid values in each company's bars."""
    return bar_audits.audit_bar_integrity(
        *read_tables(spark, data_dir, "daystocks", "companies")
    )


def error_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record weekdays with no or low tick or bar coverage and return the stored table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    maintenance.record_error_dates(
        warehouse, *read_tables(spark, data_dir, "stocks", "daystocks")
    )
    return warehouse.read(tables.ERROR_DATES)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days with no bar for each company."""
    return bar_audits.find_bar_gaps(read_table(spark, data_dir, "daystocks"))


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ticks with bars per company and day, flagging missing data and ticks outside the bar's range."""
    return bar_audits.reconcile_ticks_with_bars(
        *read_tables(spark, data_dir, "stocks", "daystocks")
    )


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive timestamps with an unchanged price."""
    return tick_audits.stale_quotes(read_table(spark, data_dir, "stocks"))


def tick_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ticks more than a factor of ten from their daily median and return the quarantine table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    maintenance.quarantine_spikes(warehouse, read_table(spark, data_dir, "stocks"))
    return warehouse.read(tables.TICK_SPIKES)


def duplicate_tick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose ticks are mostly duplicates of another company's."""
    return tick_audits.find_duplicate_series(read_table(spark, data_dir, "stocks"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 5th, 50th and 95th price percentiles per company and month."""
    return tick_audits.monthly_price_quantiles(read_table(spark, data_dir, "stocks"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of companies and capture times per day, per month and overall."""
    return tick_audits.feed_coverage(read_table(spark, data_dir, "stocks"))
