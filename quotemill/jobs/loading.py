"""Full load job: build the complete warehouse from the snapshot and listing feeds."""

import logging
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from quotemill.functions.numbers import NumberParser, printed_number
from quotemill.jobs.sql import register_temp_views
from quotemill.operators.cleaning import (
    clean_listings,
    clean_snapshots,
    select_keyed_listings,
)
from quotemill.operators.companies import build_companies
from quotemill.operators.facts import build_bars, build_ticks, match_quotes
from quotemill.plans.scratch import stage, stage_with_metrics
from quotemill.plans.skew import join_lookup
from quotemill.schemas import KEYED_LISTINGS
from quotemill.session import run_concurrently
from quotemill.sources import tables
from quotemill.sources.decoding import DecodedFeed, StagedFeed
from quotemill.sources.deliveries import feed_url, read_delivery
from quotemill.sources.listing_files import FILE_PREFIX, decode_listings
from quotemill.sources.markets import default_markets
from quotemill.sources.snapshot_files import decode_snapshots
from quotemill.sources.warehouse import Warehouse, WriteMode
from quotemill.streaming.history import StreamHistory

log = logging.getLogger(__name__)

# Decoded listings from all loads. Incremental updates use them to find the bars that a new listing closes.
LOADED_LISTINGS = StreamHistory(
    tables.Table("loaded_listings", KEYED_LISTINGS, ("isin", "date"), "day"), key="isin"
)

_FULL_LOAD = "full_load"


@dataclass(frozen=True)
class TickCounts:
    """Counts of ticks written and of valid quotes dropped because no company matched."""

    stored: int = 0
    without_company: int = 0

    def __add__(self, other: "TickCounts") -> "TickCounts":
        return TickCounts(
            self.stored + other.stored, self.without_company + other.without_company
        )


@dataclass(frozen=True)
class LoadReport:
    """File and tick counts for one load."""

    files: int
    rejected_files: int
    ticks: TickCounts

    @classmethod
    def of(
        cls, snapshots: StagedFeed, listings: StagedFeed, ticks: TickCounts
    ) -> "LoadReport":
        """Build a report with the file counts summed across both feeds."""
        return cls(
            snapshots.files + listings.files,
            snapshots.rejected_files + listings.rejected_files,
            ticks,
        )

    def __str__(self) -> str:
        return (
            f"{self.files} files read, {self.rejected_files} of them rejected; {self.ticks.stored} ticks stored, "
            f"{self.ticks.without_company} quotes without a company"
        )


class ObservedTicks:
    """Ticks from `match_quotes`, with counts collected during the write to avoid a second scan.

    The counts may be too high if Spark retries a lost stage. They never affect what is written.
    """

    _COUNTS = ("count(cid) AS stored", "count_if(cid IS NULL) AS without_company")

    def __init__(self, matched_quotes: DataFrame):
        self._matched = matched_quotes
        self._observation = Observation()
        self.rows = matched_quotes.observe(
            self._observation, *map(expr, self._COUNTS)
        ).filter("cid IS NOT NULL")

    def report(self) -> TickCounts:
        """Log and return the counts. Call this after `rows` has been written."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = {}
        # If the result is empty, Spark prunes the final plan, including the observation.
        counts = TickCounts(
            **(metrics or self._matched.selectExpr(*self._COUNTS).first().asDict())
        )
        level = logging.WARNING if counts.without_company else logging.INFO
        log.log(
            level,
            "stored %d ticks; %d quotes have no company",
            counts.stored,
            counts.without_company,
        )
        return counts


def write_ticks(
    warehouse: Warehouse,
    quotes: DataFrame,
    companies: DataFrame,
    mode: WriteMode = "append",
) -> TickCounts:
    """Write the ticks of cleaned quotes, and report how many quotes have no company."""
    ticks = ObservedTicks(match_quotes(quotes, companies))
    warehouse.write(tables.STOCKS, ticks.rows, mode)
    return ticks.report()


def filter_unloaded_files(
    warehouse: Warehouse, files: DataFrame, ledger: tables.Table = tables.FILE_DONE
) -> DataFrame:
    """Return the delivered files that are not yet recorded in the ledger.

    Only paths are joined to the ledger, so a small delivery never shuffles the ledger, and file contents are not
    shuffled when only a few files are new.
    """
    if not warehouse.exists(ledger):
        return files
    paths, path_range = stage_with_metrics(
        files.select("path"), first="min(path)", last="max(path)"
    )
    loaded_paths = (
        warehouse.read(ledger)
        .toDF("path")
        .filter(col("path").between(path_range["first"], path_range["last"]))
    )
    new_paths = paths.join(
        join_lookup(loaded_paths, paths, ["path"], "left_semi"), "path", "left_anti"
    )
    return join_lookup(files, new_paths, ["path"], "left_semi")


def get_rejected_files(*feeds: DecodedFeed) -> DataFrame:
    """Return the union of the rejected files from all given feeds."""
    return reduce(DataFrame.unionByName, (feed.rejects for feed in feeds))


def quarantine_files(
    warehouse: Warehouse,
    snapshot_location: str,
    listing_location: str,
    listing_prefix: str = FILE_PREFIX,
) -> None:
    """Validate all delivered files without loading them, and overwrite the quarantine table with the rejects."""
    snapshots = decode_snapshots(read_delivery(warehouse.spark, snapshot_location))
    listings = decode_listings(
        read_delivery(warehouse.spark, listing_location), listing_prefix
    )
    warehouse.write(
        tables.REJECTED_FILES, get_rejected_files(snapshots, listings), "replace"
    )


def stage_feeds(
    snapshot_files: DataFrame, listing_files: DataFrame, listing_prefix: str
) -> list[StagedFeed]:
    """Decode and stage both feeds concurrently, decoding each file only once."""
    return run_concurrently(
        snapshot_files.sparkSession,
        lambda: decode_snapshots(snapshot_files).staged(),
        lambda: decode_listings(listing_files, listing_prefix).staged(),
    )


def load_warehouse(
    spark: SparkSession,
    snapshot_location: str,
    listing_location: str,
    warehouse_location: str,
    *,
    markets: DataFrame | None = None,
    full_refresh: bool = False,
    listing_prefix: str = FILE_PREFIX,
) -> LoadReport:
    """Decode, clean and reconcile both feeds, store the warehouse's tables and make them available to SQL.

    The feed locations are folder trees or packs. Unusable files are quarantined and skipped. Companies
    are numbered afresh, so nothing that is stored can be kept. With ``full_refresh``, every table and the progress
    of every stream is moved to the warehouse's ``_retired`` folder; without, the load refuses to start.

    All tables are published as one change, after the old ones have gone. A load that was stopped can be run again.
    The readable files of both feeds enter the ledgers, so that an update goes on from here.
    """
    warehouse = Warehouse(spark, warehouse_location)
    if not (full_refresh or warehouse.is_pending(_FULL_LOAD)) and any(
        map(warehouse.exists, tables.CORE_TABLES)
    ):
        raise FileExistsError(
            f"{warehouse.location} already holds tables; ask for a full refresh to replace them"
        )
    markets = default_markets(spark) if markets is None else markets
    snapshots, listings = stage_feeds(
        read_delivery(spark, snapshot_location),
        read_delivery(spark, listing_location),
        listing_prefix,
    )
    quotes = clean_snapshots(snapshots.rows)
    cleaned_listings = stage(clean_listings(listings.rows))
    companies = build_companies(quotes, cleaned_listings, markets)
    ticks = ObservedTicks(match_quotes(quotes, companies))
    table_dfs = {
        tables.COMPANIES: companies,
        tables.STOCKS: ticks.rows,
        tables.DAYSTOCKS: build_bars(cleaned_listings, companies),
        tables.FILE_DONE: snapshots.readable_paths.toDF("name"),
        tables.LISTING_DONE: listings.readable_paths.toDF("name"),
        **LOADED_LISTINGS.contents(select_keyed_listings(listings.rows)),
        tables.REJECTED_FILES: get_rejected_files(snapshots, listings),
        # Readers use this table to detect a completed load, so it must come last.
        tables.MARKETS: markets,
    }
    with warehouse.change(_FULL_LOAD) as change:
        if full_refresh:
            change.start_afresh(
                spared=[
                    feed_url(spark, snapshot_location),
                    feed_url(spark, listing_location),
                ]
            )
        else:
            change.retire(table_dfs)
        for table, df in table_dfs.items():
            change.append(table, df)
    register_temp_views(warehouse.core_tables())
    return LoadReport.of(snapshots, listings, ticks.report())


def preview_load(
    snapshots: DataFrame,
    listings: DataFrame,
    markets: DataFrame,
    *,
    read_number: NumberParser = printed_number,
    keep_new_lines: bool = False,
) -> dict[str, DataFrame]:
    """Dry-run a load of the raw rows and return the four core tables by name, without touching a warehouse.

    Useful for trying a different number parser, or for keeping the listing rows of new shares.
    """
    quotes = clean_snapshots(snapshots)
    cleaned_listings = stage(clean_listings(listings, keep_new_lines))
    companies = build_companies(quotes, cleaned_listings, markets)
    return {
        tables.MARKETS.name: markets,
        tables.COMPANIES.name: companies,
        tables.STOCKS.name: build_ticks(quotes, companies, read_number),
        tables.DAYSTOCKS.name: build_bars(cleaned_listings, companies, read_number),
    }
