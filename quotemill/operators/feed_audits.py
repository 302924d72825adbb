"""Audit the raw feeds for rows that a load would drop, duplicate or parse incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.numbers import decimal_comma_number, printed_number
from quotemill.functions.times import to_day
from quotemill.operators.cleaning import (
    SYMBOL_PREFIX,
    SYMBOL_TICKER,
    listing_outcomes,
    snapshot_outcomes,
    filter_valid_quotes,
)
from quotemill.operators.companies import markets_by_prefix, resolve_symbols
from quotemill.plans.skew import join_lookup
from quotemill.schemas import UNKNOWN_ID


def cleaning_audit(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Count raw rows by feed, day and outcome: kept, or the first cleaning rule that dropped them."""
    outcomes = extend(snapshot_outcomes(snapshots), feed="'snapshots'").unionByName(
        extend(listing_outcomes(listings), feed="'listings'")
    )
    counts = aggregate(
        outcomes, ["feed", to_day("date"), "outcome"], row_count="count(*)"
    )
    return extend(counts, day="coalesce(CAST(day AS STRING), 'undated')")


def find_unmatched_quotes(snapshots: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the symbols and names whose valid quotes are dropped because no company matches the name.

    ``likely_cid`` is a company with the same symbol, which suggests a rename.
    """
    quote_stats = aggregate(
        filter_valid_quotes(snapshots),
        ["symbol", "name"],
        ticks="count(*)",
        first_date="min(date)",
        last_date="max(date)",
    )
    unmatched = join_lookup(
        quote_stats, companies.select("name").distinct(), ["name"], "left_anti"
    )
    symbol_lookup = aggregate(
        companies, [expr("concat(prefix, symbol) AS symbol")], likely_cid="min(id)"
    )
    return join_lookup(unmatched, symbol_lookup, ["symbol"], "left")


def join_fanout(
    companies: DataFrame, snapshots: DataFrame, listings: DataFrame
) -> DataFrame:
    """Find join keys (names and ISINs) shared by several companies, and count the extra rows each could add to a load."""
    company_keys = companies.unpivot("id", ["name", "isin"], "kind", "value").filter(
        "value IS NOT NULL"
    )
    duplicate_keys = aggregate(
        company_keys, ["kind", "value"], companies="count(*)", first_id="min(id)"
    ).filter("companies > 1")
    feed_keys = snapshots.selectExpr("'name' AS kind", "name AS value").union(
        listings.selectExpr("'isin'", "isin")
    )
    key_counts = duplicate_keys.join(
        aggregate(feed_keys, ["kind", "value"], feed_rows="count(*)"),
        ["kind", "value"],
        "left",
    )
    return extend(
        key_counts,
        feed_rows="coalesce(feed_rows, 0)",
        extra_rows="coalesce(feed_rows, 0) * (companies - 1)",
    )


def compare_price_parsing(snapshots: DataFrame) -> DataFrame:
    """Parse each price string with the decimal-comma parser and the loader's default parser, and flag mismatches."""
    raw_prices = aggregate(
        snapshots.filter("last IS NOT NULL"), ["last"], row_count="count(*)"
    )
    parsed = raw_prices.withColumns(
        {
            "comma_value": decimal_comma_number("last"),
            "default_value": printed_number("last"),
        }
    )
    return extend(parsed, differs="NOT comma_value <=> default_value")


def market_prefix_audit(
    snapshots: DataFrame, markets: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare the loader's split of each quote symbol with a split on the full market prefix, and flag listed tickers."""
    symbols = snapshots.select("symbol").filter("symbol IS NOT NULL").distinct()
    parsed = extend(
        resolve_symbols(symbols, markets),
        prefix=SYMBOL_PREFIX,
        split_ticker=SYMBOL_TICKER,
    )
    parsed = join_lookup(
        parsed,
        markets_by_prefix(markets).withColumnRenamed("mid", "split_mid"),
        ["prefix"],
        "left",
    )
    listed_tickers = extend(listings.select("ticker").distinct(), listed="true")
    joined = extend(
        join_lookup(parsed, listed_tickers, ["ticker"], "left"),
        split_mid=f"coalesce(split_mid, {UNKNOWN_ID})",
    )
    return extend(
        joined.select("symbol", "split_mid", "split_ticker", "mid", "ticker", "listed"),
        listed="coalesce(listed, false)",
        differs="NOT (mid = split_mid AND ticker <=> split_ticker)",
    )
