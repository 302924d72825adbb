"""Incremental loads that update an existing warehouse while preserving its company ids.

Every job writes through `Warehouse.change` and rewrites only the affected partitions.
"""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import (
    DateTimeLike,
    as_datetime,
    parse_file_date,
    parse_file_timestamp,
    wall_clock,
)
from quotemill.jobs.loading import (
    LOADED_LISTINGS,
    ObservedTicks,
    LoadReport,
    TickCounts,
    filter_unloaded_files,
    get_rejected_files,
    stage_feeds,
)
from quotemill.operators.cleaning import (
    clean_listings,
    clean_snapshots,
    select_keyed_listings,
    filter_valid_quotes,
)
from quotemill.operators.companies import find_new_companies
from quotemill.operators.facts import (
    build_bars,
    build_ticks,
    match_listings,
    match_quotes,
)
from quotemill.operators.feeds import slice_files, batch_pending_files
from quotemill.operators.prices import filter_known_companies
from quotemill.plans.scratch import stage
from quotemill.plans.skew import join_lookup
from quotemill.schemas import UNKNOWN_ID
from quotemill.session import run_concurrently
from quotemill.sources import tables
from quotemill.sources.changes import Transaction
from quotemill.sources.datasets import BATCH_FILES
from quotemill.sources.deliveries import read_delivery
from quotemill.sources.listing_files import FILE_PREFIX, decode_listings
from quotemill.sources.snapshot_files import decode_snapshots
from quotemill.sources.warehouse import Warehouse

Feed = Literal["snapshots", "listings"]

_BAR_KEY = ["cid", "date"]


def update_warehouse(
    warehouse: Warehouse,
    snapshot_location: str,
    listing_location: str,
    *,
    quotes_since: DateTimeLike | None = None,
    listings_since: DateTimeLike | None = None,
    listing_prefix: str = FILE_PREFIX,
) -> LoadReport:
    """Incrementally load new companies, ticks from new quote files, and new or revised bars.

    Files already recorded as processed are not decoded again. Quote files that arrived before ``quotes_since`` and
    listing files dated before ``listings_since`` are ignored. A listing supplies the close of its security's previous
    bar, so decoded listings are persisted, and only the bars around new ones are rebuilt. The feeds may arrive
    separately: a security that appears in only one feed's new files stays mapped to its existing company.
    """
    warehouse.recover()
    snapshot_files = _filter_files_since(
        read_delivery(warehouse.spark, snapshot_location), col("modified"), quotes_since
    )
    listing_files = read_delivery(warehouse.spark, listing_location)
    listing_files = _filter_files_since(
        listing_files, parse_file_date("path"), listings_since
    )
    snapshots, listings = stage_feeds(
        filter_unloaded_files(warehouse, snapshot_files),
        filter_unloaded_files(warehouse, listing_files, tables.LISTING_DONE),
        listing_prefix,
    )
    # The nested jobs are idempotent, so listings are marked as loaded only after all of them complete.
    with warehouse.change() as txn:
        has_listings, keyed_listings = (
            listings.files > listings.rejected_files,
            select_keyed_listings(listings.rows),
        )
        if has_listings:
            affected = LOADED_LISTINGS.record(warehouse, txn, keyed_listings)
            keyed_listings = keyed_listings.unionByName(
                LOADED_LISTINGS.context(warehouse, affected, dates_before=1)
            )
            txn.append(tables.LISTING_DONE, listings.readable_paths.toDF("name"))
        if has_listings or snapshots.files > snapshots.rejected_files:
            upsert_companies(warehouse, snapshots.rows, keyed_listings, partial=True)
        # A placeholder row per file produces no tick, but ensures that empty files are also marked as processed.
        quotes = snapshots.rows.unionByName(
            snapshots.readable_paths, allowMissingColumns=True
        )
        tick_counts = resume_tick_load(warehouse, quotes)
        if has_listings:
            upsert_bars(warehouse, keyed_listings)
        attempted_files = snapshots.receipts.unionByName(listings.receipts).select(
            "feed", "path"
        )
        prior_rejections = warehouse.read(tables.REJECTED_FILES).join(
            attempted_files, ["feed", "path"], "left_anti"
        )
        txn.replace(
            tables.REJECTED_FILES,
            prior_rejections.unionByName(get_rejected_files(snapshots, listings)),
        )
    return LoadReport.of(snapshots, listings, tick_counts)


def resume_tick_load(
    warehouse: Warehouse,
    snapshots: DataFrame,
    batch_files: int = BATCH_FILES,
    batches_per_pass: int = 200,
) -> TickCounts:
    """Append ticks from unprocessed quote files, loading each file exactly once.

    Each batch of at most ``batch_files`` whole files is appended and then marked as processed, even if it
    produced no ticks. A single batch would underutilize the cluster, so each Spark pass prepares many of them;
    ``batches_per_pass`` limits the work lost to an interruption.
    """
    warehouse.recover()
    companies = warehouse.read(tables.COMPANIES)
    pending_files = batch_pending_files(
        snapshots, warehouse.read(tables.FILE_DONE), batch_files
    )
    files_per_pass = batch_files * batches_per_pass
    path_ranges = aggregate(
        pending_files,
        [expr(f"position DIV {files_per_pass}")],
        first="min(path)",
        last="max(path)",
    )
    counts = TickCounts()
    for pass_index, first_path, last_path in sorted(path_ranges.collect()):
        files = slice_files(
            pending_files, pass_index * files_per_pass, files_per_pass
        ).select("path", "batch")
        # Files are numbered in path order, so the path range lets the scan skip the other passes' rows.
        quotes_in_range = filter_valid_quotes(snapshots).filter(
            col("path").between(first_path, last_path)
        )
        ticks = ObservedTicks(
            match_quotes(join_lookup(quotes_in_range, files, ["path"]), companies)
        )
        with warehouse.change() as txn:
            txn.append(tables.STOCKS, ticks.rows, in_batches=True)
            txn.append(
                tables.FILE_DONE,
                files.withColumnRenamed("path", "name"),
                in_batches=True,
            )
        counts += ticks.report()
    return counts


def reload_range(
    warehouse: Warehouse,
    start: DateTimeLike,
    end: DateTimeLike,
    feed: Feed,
    rows: DataFrame,
) -> None:
    """Overwrite the feed's ticks or bars in ``[start, end)`` with those built from the raw ``rows``.

    Existing rows outside the range are unchanged, and listings after the range still supply closing prices.
    """
    if feed not in ("snapshots", "listings"):
        raise ValueError(f"feed must be 'snapshots' or 'listings', got {feed!r}")
    start, end = as_datetime(start), as_datetime(end)
    if end <= start:
        return
    from_start = col("date") >= wall_clock(start)
    in_range = from_start & (col("date") < wall_clock(end))
    with warehouse.change() as txn:
        companies = warehouse.read(tables.COMPANIES)
        if feed == "snapshots":
            table = tables.STOCKS
            rebuilt_df = build_ticks(clean_snapshots(rows.filter(in_range)), companies)
        else:
            table = tables.DAYSTOCKS
            rebuilt_df = build_bars(
                clean_listings(rows.filter(from_start)).filter(in_range), companies
            )
        partitions = warehouse.periods(table, start, end - timedelta(microseconds=1))
        # Only the first and last partitions can contain rows outside the range.
        out_of_range_df = warehouse.read_periods(
            table, {*partitions[:1], *partitions[-1:]}
        ).filter(~in_range)
        txn.replace_periods(table, rebuilt_df.unionByName(out_of_range_df), partitions)


def reload_files(
    warehouse: Warehouse,
    start: DateTimeLike,
    end: DateTimeLike,
    feed: Feed,
    location: str,
    listing_prefix: str = FILE_PREFIX,
) -> None:
    """Run `reload_range` on the feed's source files, pruning by the date in each file name before decoding."""
    files = read_delivery(warehouse.spark, location)
    if feed == "snapshots":
        decoded = decode_snapshots(
            files.filter(
                parse_file_timestamp("path").between(wall_clock(start), wall_clock(end))
            )
        )
    else:
        decoded = decode_listings(
            files.filter(parse_file_date("path") >= wall_clock(start)), listing_prefix
        )
    reload_range(warehouse, start, end, feed, decoded.staged().rows)


def upsert_companies(
    warehouse: Warehouse,
    snapshots: DataFrame,
    listings: DataFrame,
    partial: bool = False,
) -> DataFrame:
    """Insert companies from the raw feeds that are missing from the company table, and return the inserted rows.

    Existing rows are never updated, so stored ticks and bars stay valid. See `find_new_companies` for ``partial``.
    """
    with warehouse.change() as txn:
        existing_companies = warehouse.read(tables.COMPANIES)
        markets = warehouse.read(tables.MARKETS)
        new_companies = find_new_companies(
            clean_snapshots(snapshots),
            clean_listings(listings),
            markets,
            existing_companies,
            partial,
        )
        txn.append(tables.COMPANIES, new_companies)
    return new_companies


def upsert_bars(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert bars built from raw listings, replacing all existing bars with the same company and date.

    Bars without a matching company have no merge key and go to a separate table. Returns ``cid``, ``date`` and
    ``status`` ('replaced' or 'inserted') for each merged key.
    """
    with warehouse.change() as txn:
        new_bars = stage(
            match_listings(
                clean_listings(listings), warehouse.read(tables.COMPANIES)
            ).distinct()
        )
        merged_keys, _ = run_concurrently(
            warehouse.spark,
            lambda: _merge_bars(
                warehouse, txn, filter_known_companies(new_bars).drop("isin")
            ),
            lambda: _upsert_unmatched_bars(warehouse, txn, new_bars),
        )
    return merged_keys


def with_merge_status(bars: DataFrame, merged_keys: DataFrame) -> DataFrame:
    """Add each bar's merge ``status`` from `upsert_bars`, defaulting to 'kept'."""
    bars_with_status = extend(
        join_lookup(bars, merged_keys, _BAR_KEY, "left"),
        status="coalesce(status, 'kept')",
    )
    return bars_with_status.select(*bars.columns, "status")


def _merge_bars(
    warehouse: Warehouse, txn: Transaction, new_bars: DataFrame
) -> DataFrame:
    partitions = warehouse.touched_periods(tables.DAYSTOCKS, new_bars)
    existing_bars = warehouse.read_periods(tables.DAYSTOCKS, partitions)
    flagged_keys = new_bars.selectExpr(*_BAR_KEY, "true AS new").unionByName(
        existing_bars.selectExpr(*_BAR_KEY, "false AS new")
    )
    merged_keys = aggregate(
        flagged_keys,
        _BAR_KEY,
        new="bool_or(new)",
        status="if(bool_and(new), 'inserted', 'replaced')",
    )
    merged_keys = stage(merged_keys.filter("new").drop("new"))
    unchanged_bars = join_lookup(
        existing_bars, merged_keys.select(*_BAR_KEY), _BAR_KEY, "left_anti"
    )
    txn.replace_periods(
        tables.DAYSTOCKS, new_bars.unionByName(unchanged_bars), partitions
    )
    return merged_keys


def _upsert_unmatched_bars(
    warehouse: Warehouse, txn: Transaction, new_bars: DataFrame
) -> None:
    """Upsert unmatched bars by ISIN and date, and remove those that now match a company."""
    join_keys = ["isin", "date"]
    partitions = warehouse.touched_periods(tables.UNMATCHED_BARS, new_bars)
    existing_bars = warehouse.read_periods(tables.UNMATCHED_BARS, partitions)
    unchanged_bars = join_lookup(
        existing_bars, new_bars.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    txn.replace_periods(
        tables.UNMATCHED_BARS,
        new_bars.filter(col("cid") == UNKNOWN_ID).unionByName(unchanged_bars),
        partitions,
    )


def _filter_files_since(
    files: DataFrame, timestamp: Column, since: DateTimeLike | None
) -> DataFrame:
    """Filter out files whose ``timestamp`` is before ``since``. Files with a null timestamp are kept."""
    return (
        files
        if since is None
        else files.filter(timestamp.isNull() | (timestamp >= wall_clock(since)))
    )
