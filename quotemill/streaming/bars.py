"""Build daily bars from a stream of listings."""

from pyspark.sql import DataFrame

from quotemill import schemas
from quotemill.functions.aggregates import aggregate
from quotemill.operators.cleaning import clean_listings, select_keyed_listings
from quotemill.operators.facts import match_listings
from quotemill.plans.scratch import stage
from quotemill.plans.skew import join_lookup
from quotemill.sources.changes import Transaction
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.history import StreamHistory, replace_since
from quotemill.streaming.runner import KEY_BUCKETS, StreamJob

LIVE_BARS = Table(
    "live_bars",
    schemas.LISTED_BARS,
    order=("cid", "date"),
    grain="month",
    buckets=KEY_BUCKETS,
)

_LISTING_HISTORY = StreamHistory(
    Table("live_bar_listings", schemas.KEYED_LISTINGS, ("isin", "date"), "day"),
    key="isin",
)


def daily_bars(listings: DataFrame, companies: DataFrame) -> StreamJob:
    """Maintain `LIVE_BARS`: the daily bars for all listings received so far.

    A bar's close is the security's next open, so a new listing completes or corrects the bars for that security's
    previous listing date. Bars are recomputed from that date onward.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        cutoffs = affected_keys = _LISTING_HISTORY.record(warehouse, txn, batch).drop(
            "arrived"
        )
        history = _LISTING_HISTORY.context(warehouse, affected_keys, dates_before=1)
        if warehouse.exists(_LISTING_HISTORY.table):
            previous_dates = (
                join_lookup(history, affected_keys, ["isin"])
                .filter("date < since")
                .selectExpr("isin", "date AS since")
            )
            candidate_cutoffs = previous_dates.unionByName(
                affected_keys.select("isin", "since")
            )
            cutoffs = stage(aggregate(candidate_cutoffs, ["isin"], since="min(since)"))
        bars = match_listings(clean_listings(batch.unionByName(history)), companies)
        replace_since(warehouse, txn, LIVE_BARS, "isin", cutoffs, bars)

    return StreamJob("daily_bars", select_keyed_listings(listings), process_batch)
