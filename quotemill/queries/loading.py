"""Queries that load delivered files into warehouse tables, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.numbers import decimal_comma_number
from quotemill.functions.times import DateTimeLike
from quotemill.jobs import loading
from quotemill.operators import cleaning, companies, facts, feeds
from quotemill.plans.skew import join_lookup
from quotemill.queries.sandbox import create_sandbox_warehouse
from quotemill.sources import tables
from quotemill.sources.datasets import (
    delivery_locations,
    read_table,
    read_tables,
    table_location,
)
from quotemill.sources.deliveries import read_delivery
from quotemill.sources.listing_files import decode_listings
from quotemill.sources.snapshot_files import decode_snapshots


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into a warehouse and return each stored tick and bar with its company and market."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    delivery_paths = delivery_locations(spark, data_dir)
    markets = read_table(spark, data_dir, "markets")
    loading.load_warehouse(
        spark, *delivery_paths, warehouse.location, markets=markets, full_refresh=True
    )
    core_tables = warehouse.core_tables()
    market_aliases = core_tables["markets"].selectExpr("id AS mid", "alias AS market")
    companies_with_market = join_lookup(
        core_tables["companies"], market_aliases, ["mid"], "left"
    )
    fact_rows = facts.union_facts(core_tables["stocks"], core_tables["daystocks"])
    return facts.join_company_columns(
        fact_rows, companies_with_market, "name", "symbol", "isin", "market"
    )


def ingest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable quote files into rows with their capture timestamps. Skipped files are logged."""
    return (
        decode_snapshots(
            read_delivery(spark, table_location(spark, data_dir, "snapshot_files"))
        )
        .staged()
        .rows
    )


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable listing files into a common schema. Skipped files are logged."""
    return (
        decode_listings(
            read_delivery(spark, table_location(spark, data_dir, "listing_files"))
        )
        .staged()
        .rows
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered files that cannot be loaded and return them with their rejection reasons."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loading.quarantine_files(warehouse, *delivery_locations(spark, data_dir))
    return warehouse.read(tables.REJECTED_FILES)


def feed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes delivered per feed and folder, with totals."""
    return feeds.feed_inventory(
        *(
            read_delivery(spark, location)
            for location in delivery_locations(spark, data_dir)
        )
    )


def file_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequence number and batch to each quote file that has not been loaded yet."""
    return feeds.batch_pending_files(
        *read_tables(spark, data_dir, "snapshots", "file_done")
    )


def name_search(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "AL",
    start: DateTimeLike = "2019-01-01",
    end: DateTimeLike = "2024-12-31",
) -> DataFrame:
    """Return each feed's first 20 raw rows in the date range for each name starting with ``prefix``."""
    return feeds.search_names(
        *read_tables(spark, data_dir, "snapshots", "listings"), prefix, start, end
    )


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid quotes with the market prefix split from the symbol."""
    return cleaning.clean_snapshots(read_table(spark, data_dir, "snapshots"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid listings, using the next open for the same ISIN as each row's close."""
    return cleaning.clean_listings(read_table(spark, data_dir, "listings"))


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all cleaned listings and the cleaned quotes that match one by name into a wide table with ISINs."""
    return feeds.merge_feeds(
        clean_snapshots(spark, data_dir), clean_listings(spark, data_dir)
    )


def backfill_snapshot_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each cleaned quote's ISIN from the listings by name, leaving it null if there is no match."""
    return feeds.backfill_isin(
        clean_snapshots(spark, data_dir), clean_listings(spark, data_dir)
    )


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension from both feeds and return the stored table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    cleaned_feeds = clean_snapshots(spark, data_dir), clean_listings(spark, data_dir)
    warehouse.write(
        tables.COMPANIES,
        companies.build_companies(
            *cleaned_feeds, read_table(spark, data_dir, "markets")
        ),
    )
    return warehouse.read(tables.COMPANIES)


def build_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ticks from the raw quotes and existing companies, and return the stored table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loading.write_ticks(
        warehouse,
        clean_snapshots(spark, data_dir),
        read_table(spark, data_dir, "companies"),
    )
    return warehouse.read(tables.STOCKS)


def build_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from the raw listings and existing companies, and return the stored table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    bars = facts.build_bars(
        clean_listings(spark, data_dir), read_table(spark, data_dir, "companies")
    )
    warehouse.write(tables.DAYSTOCKS, bars)
    return warehouse.read(tables.DAYSTOCKS)


def decimal_comma_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, parsing commas as decimal separators and keeping new-share (``NV``) listings."""
    inputs = read_tables(spark, data_dir, "snapshots", "listings", "markets")
    preview_tables = loading.preview_load(
        *inputs, read_number=decimal_comma_number, keep_new_lines=True
    )
    fact_rows = facts.union_facts(preview_tables["stocks"], preview_tables["daystocks"])
    return facts.join_company_columns(
        fact_rows, preview_tables["companies"], "symbol", "mid"
    )
