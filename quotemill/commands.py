"""Subcommand handlers for `quotemill.cli`. Their docstrings are used as CLI help text."""

import csv
import json
import sys
from argparse import Namespace
from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from quotemill import schemas
from quotemill.jobs import corrections, incremental, loading, maintenance, sql
from quotemill.jobs.export import export_tables
from quotemill.operators import charts, correlation, summaries
from quotemill.operators.requests import Selection
from quotemill.plans.scratch import stage
from quotemill.queries.catalog import QUERIES
from quotemill.sources import deliveries, tables
from quotemill.sources.database import Database
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.quotes import watch_quotes


def load(spark: SparkSession, options: Namespace) -> None:
    """Build a warehouse from both feeds' files."""
    report = loading.load_warehouse(
        spark,
        options.snapshots,
        options.listings,
        options.warehouse,
        markets=(
            spark.read.schema(schemas.MARKETS).parquet(options.markets)
            if options.markets
            else None
        ),
        full_refresh=options.full_refresh,
        listing_prefix=options.listing_prefix,
    )
    print(report)


def update(spark: SparkSession, options: Namespace) -> None:
    """Add newly delivered files to a warehouse, keeping its company ids."""
    report = incremental.update_warehouse(
        _open_warehouse(spark, options),
        options.snapshots,
        options.listings,
        quotes_since=options.quotes_since,
        listings_since=options.listings_since,
        listing_prefix=options.listing_prefix,
    )
    print(report)


def reload(spark: SparkSession, options: Namespace) -> None:
    """Replace one feed's rows from start up to, but excluding, end."""
    warehouse = _open_warehouse(spark, options)
    incremental.reload_files(
        warehouse,
        options.start,
        options.end,
        options.feed,
        options.files,
        options.listing_prefix,
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Stream new quote files into the tick table."""
    warehouse = _open_warehouse(spark, options)
    watch_quotes(
        warehouse,
        options.snapshots,
        stage(warehouse.read(tables.COMPANIES)),
        options.every,
    )


def pack(spark: SparkSession, options: Namespace) -> None:
    """Copy a feed's folder of small files into one Parquet pack."""
    deliveries.pack_delivery(spark, options.files, options.pack)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Record the days with missing data and the price spikes in the tables error_dates and tick_spikes."""
    warehouse = _open_warehouse(spark, options)
    ticks = warehouse.read(tables.STOCKS)
    maintenance.record_error_dates(warehouse, ticks, warehouse.read(tables.DAYSTOCKS))
    maintenance.quarantine_spikes(warehouse, ticks)
    audit_tables = (
        tables.ERROR_DATES,
        tables.TICK_SPIKES,
        tables.REJECTED_FILES,
        tables.UNMATCHED_BARS,
    )
    _print_csv(
        ["table", "rows"],
        [(table.name, warehouse.read(table).count()) for table in audit_tables],
    )


def tidy(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files that incremental loads have left in the ledger and in a range of the tick table."""
    warehouse = _open_warehouse(spark, options)
    maintenance.compact_files(warehouse, tables.STOCKS, options.start, options.end)
    maintenance.compact_files(warehouse, tables.FILE_DONE)


def correct(spark: SparkSession, options: Namespace) -> None:
    """Give new values to the stored rows that meet a SQL condition."""
    assignments = {
        column.strip(): expr
        for column, _, expr in (text.partition("=") for text in options.values)
    }
    warehouse = _open_warehouse(spark, options)
    print(
        corrections.correct_rows(
            warehouse,
            _get_table(options),
            options.condition,
            assignments,
            _parse_bindings(options),
        )
    )


def delete(spark: SparkSession, options: Namespace) -> None:
    """Delete the stored rows that meet a SQL condition."""
    print(
        corrections.correct_rows(
            _open_warehouse(spark, options),
            _get_table(options),
            options.condition,
            None,
            _parse_bindings(options),
        )
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Bring each share's ticks and bars under one company id, and drop the copies."""
    print(corrections.merge_company_histories(_open_warehouse(spark, options)))


def chart(spark: SparkSession, options: Namespace) -> None:
    """Show the price series of some companies at the resolution that suits the range."""
    ticks, bars = (
        _read_date_range(spark, options, table)
        for table in (tables.STOCKS, tables.DAYSTOCKS)
    )
    _write_result(
        charts.price_chart(
            ticks, bars, _build_selection(options), options.candles, options.bands
        ),
        options,
    )


def compare(spark: SparkSession, options: Namespace) -> None:
    """Show the correlation matrix of some companies' tick prices."""
    build_comparison = (
        charts.price_table if options.prices else correlation.correlation_matrix
    )
    _write_result(
        build_comparison(
            _read_date_range(spark, options, tables.STOCKS), _build_selection(options)
        ),
        options,
    )


def summary(spark: SparkSession, options: Namespace) -> None:
    """Show the daily summary of some companies."""
    summary_df = summaries.selection_summary(
        _read_date_range(spark, options, tables.DAYSTOCKS), _build_selection(options)
    )
    _write_result(summaries.format_report(summary_df), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a warehouse or another folder of Parquet tables."""
    _write_result(QUERIES[options.name](spark, options.data_dir), options)


def terminal(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over markets, companies, stocks and daystocks."""
    warehouse = _open_warehouse(spark, options)
    args = _parse_bindings(options)

    def execute_statement(statement: str) -> None:
        if options.start or options.end:
            sql.register_temp_views(warehouse.core_tables(options.start, options.end))
            result = sql.run_sql(spark, statement, args)
        else:
            result = sql.run_on_tables(spark, warehouse.location, statement, args)
        _print_csv(result.columns, sql.fetch_rows(result))

    if options.statement:
        execute_statement(options.statement)
        return
    for line in filter(str.strip, sys.stdin):
        try:
            execute_statement(line)
        except sql.SqlError as error:
            print(f"error: {error}", file=sys.stderr)


def declare(spark: SparkSession, options: Namespace) -> None:
    """Enter the four tables in a database of Spark's catalog, such as a shared metastore."""
    sql.register_catalog_tables(_open_warehouse(spark, options), options.database)


def export(spark: SparkSession, options: Namespace) -> None:
    """Copy the four tables into a database over JDBC, and verify them."""
    warehouse = _open_warehouse(spark, options)
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    database = Database(options.url, jdbc_options, options.connections)
    export_tables(
        database,
        {table: warehouse.read(table) for table in tables.CORE_TABLES},
        options.mode,
    )


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists(tables.MARKETS):
        raise FileNotFoundError(
            f"there is no warehouse at {warehouse.location}; load one first"
        )
    return warehouse


def _read_date_range(
    spark: SparkSession, options: Namespace, table: tables.Table
) -> DataFrame:
    return _open_warehouse(spark, options).read(table, options.start, options.end)


def _build_selection(options: Namespace) -> Selection:
    return Selection.of(options.cids, options.start, options.end)


def _get_table(options: Namespace) -> tables.Table:
    return next(table for table in tables.CORE_TABLES if table.name == options.table)


def _parse_bindings(options: Namespace) -> dict[str, object]:
    return {
        name: _parse_value(text)
        for name, _, text in (binding.partition("=") for binding in options.bind or ())
    }


def _parse_value(text: str) -> object:
    """Parse the text as JSON or an ISO datetime, falling back to the raw string."""
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text


def _write_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _print_csv(result.columns, result.toLocalIterator())


def _print_csv(columns: list[str], rows: Iterable[Row | tuple]) -> None:
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(columns)
    writer.writerows(rows)
