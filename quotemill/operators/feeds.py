"""Combine and explore the two feeds before they are loaded into warehouse tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.numbers import printed_number
from quotemill.functions.times import DateTimeLike, wall_clock
from quotemill.plans.numbering import ascending, number_rows
from quotemill.plans.skew import join_lookup
from quotemill.sources.datasets import BATCH_FILES

# Columns populated by both feeds. The merged table lists these first, then the quote columns, then the listing columns.
_COMMON_COLUMNS = ("feed", "date", "name", "isin", "volume")


def merge_feeds(
    quotes: DataFrame, listings: DataFrame, listed_only: bool = True
) -> DataFrame:
    """Union cleaned quotes and listings into one wide table, looking up each quote's ISIN by name.

    Quotes whose name is not listed are dropped unless ``listed_only`` is false.
    """
    isin_lookup = aggregate(listings, ["name"], isin="max(isin)")
    quote_rows = extend(
        join_lookup(quotes, isin_lookup, ["name"], "inner" if listed_only else "left"),
        feed="'snapshots'",
    )
    listing_rows = listings.withColumns(
        {"feed": lit("listings"), "volume": printed_number("volume")}
    )
    merged = quote_rows.unionByName(listing_rows, allowMissingColumns=True)
    return merged.select(
        *_COMMON_COLUMNS,
        *(column for column in merged.columns if column not in _COMMON_COLUMNS),
    )


def backfill_isin(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the maximum ``isin`` listed under each cleaned quote's name, and the number of distinct ``candidates``."""
    isin_lookup = aggregate(
        listings.select("name", "isin").distinct(),
        ["name"],
        isin="max(isin)",
        candidates="count(*)",
    )
    return join_lookup(quotes, isin_lookup, ["name"], "left").selectExpr(
        *quotes.columns, "isin", "coalesce(candidates, 0) AS candidates"
    )


def search_names(
    snapshots: DataFrame,
    listings: DataFrame,
    prefix: str,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    rows_per_name: int = 20,
) -> DataFrame:
    """Return the earliest raw rows in each feed for every name that starts with the literal ``prefix``."""
    snapshot_rows = snapshots.selectExpr(
        "'snapshots' AS feed", "name", "date", "symbol AS code", "last AS price"
    )
    listing_rows = listings.selectExpr(
        "'listings' AS feed", "name", "date", "ticker AS code", "price"
    )
    matches = (
        snapshot_rows.unionByName(listing_rows)
        .filter(col("name").startswith(prefix))
        .filter("date IS NOT NULL")
    )
    if start is not None:
        matches = matches.filter(col("date") >= wall_clock(start))
    if end is not None:
        matches = matches.filter(col("date") <= wall_clock(end))
    # Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows for a hot key.
    position = row_number().over(
        Window.partitionBy("feed", "name").orderBy(
            *ascending(["date", "code", "price"])
        )
    )
    ranked = matches.select(
        "feed", "name", position.alias("position"), "date", "code", "price"
    )
    return ranked.filter(col("position") <= rows_per_name)


def feed_inventory(snapshot_files: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Count the delivered files and their bytes per feed and folder; folder ``*`` is the feed's total."""
    files = extend(snapshot_files, feed="'snapshots'").unionByName(
        extend(listing_files, feed="'listings'")
    )
    files_with_folder = extend(files, folder="regexp_extract(path, '(?s)(.*)/')")
    metrics = {
        "is_total": "grouping(folder) = 1",
        "files": "count(*)",
        "bytes": "sum(size)",
        "empty_files": "count_if(size = 0)",
        "first_modified": "min(modified)",
        "last_modified": "max(modified)",
    }
    totals = files_with_folder.groupingSets(
        [["feed", "folder"], ["feed"]], "feed", "folder"
    ).agg(*(expr(f"{sql} AS {name}") for name, sql in metrics.items()))
    return extend(totals, folder="if(is_total, '*', folder)")


def batch_pending_files(
    snapshots: DataFrame, ledger: DataFrame, batch_size: int = BATCH_FILES
) -> DataFrame:
    """Return the quote files not yet in the ledger, numbered in path order and assigned to batches."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one file")
    files = aggregate(snapshots, ["path"], row_count="count(*)", date="min(date)")
    pending_files = number_files(
        files.join(ledger.selectExpr("name AS path"), "path", "left_anti")
    )
    return pending_files.selectExpr(
        "path", "position", f"position DIV {batch_size} AS batch", "row_count", "date"
    )


def number_files(files: DataFrame) -> DataFrame:
    """Add each file's zero-based ``position`` in path order."""
    return number_rows(files, ["path"], "position")


def slice_files(numbered_files: DataFrame, start: int, count: int) -> DataFrame:
    """Return ``count`` files starting at position ``start``, so that the slice can be loaded independently."""
    return numbered_files.filter(col("position").between(start, start + count - 1))
