"""Maintenance jobs: importing tables, compacting ticks, refreshing flags and recording data quality issues."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from quotemill.functions.times import DateTimeLike
from quotemill.operators import bar_audits, facts, tick_audits
from quotemill.operators.companies import with_current_pea
from quotemill.plans.scratch import stage
from quotemill.session import run_concurrently
from quotemill.sources import tables
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse, WriteMode


def import_tables(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    mode: WriteMode = "append",
) -> None:
    """Store ready-made rows in the warehouse's layout, several tables at a time."""
    warehouse.recover()
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.write, table, df, mode) for table, df in table_dfs.items())
    )


def compact_files(
    warehouse: Warehouse,
    table: Table,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
) -> None:
    """Compact the partitions in the inclusive range, or the whole table if unpartitioned. The data is unchanged.

    Every incremental batch adds a file to each partition it writes to, which slows down reads over time.
    """
    with warehouse.change() as change:
        if table.grain:
            periods = warehouse.periods(table, start, end)
            change.replace_periods(
                table, warehouse.read_periods(table, periods), periods
            )
        else:
            change.replace(table, warehouse.read(table))


def compact_ticks(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Average repeated ``ticks`` and write the result to a separate table. The tick table is not modified."""
    warehouse.write(
        tables.COMPACT_STOCKS, facts.compact_ticks(ticks), "replace", size=ticks.count()
    )


def refresh_pea_flags(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Update only the company table's ``pea`` column from raw listings, and return the result for each company."""
    with warehouse.change() as change:
        updated_companies = stage(
            with_current_pea(warehouse.read(tables.COMPANIES), listings)
        )
        change.replace(tables.COMPANIES, updated_companies)
    return updated_companies.select("id", "isin", "pea", "as_of", "changed")


def record_error_dates(warehouse: Warehouse, ticks: DataFrame, bars: DataFrame) -> None:
    """Record the weekdays with missing or sparse ticks or bars so they can be backfilled."""
    warehouse.write(tables.ERROR_DATES, bar_audits.error_dates(ticks, bars), "replace")


def quarantine_spikes(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Write outlier ticks that are far from their daily median to a table for manual review."""
    warehouse.write(tables.TICK_SPIKES, tick_audits.tick_spikes(ticks), "replace")
