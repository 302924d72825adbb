"""Cleaning rules for the quote and listing feeds.

Each feed's rules are defined once and determine the ``outcome`` of a raw row. Cleaning keeps the rows
whose outcome is 'kept', and the cleaning audit counts all outcomes, so the two stay consistent.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr, lead

from quotemill.functions.numbers import plain_number
from quotemill.plans.series import Series

# The loader reads this many leading characters of a quote symbol as the market, regardless of its actual prefix.
PREFIX_LENGTH = 3

# Newly issued shares trade on a separate line, whose ticker has this suffix.
NEW_LINE_SUFFIX = "NV"

# Shares quoted in euros are eligible for a share-savings plan (PEA).
IS_EURO = r"coalesce(currency RLIKE r'(?i)\AEUR\z', false)"

SYMBOL_PREFIX = f"left(symbol, {PREFIX_LENGTH})"
SYMBOL_TICKER = f"substr(symbol, {PREFIX_LENGTH + 1})"

# Validation rules for quotes, keyed by rejection reason. The first failed rule determines the outcome.
_SNAPSHOT_RULES = {
    "undated": "date IS NOT NULL",
    "no_symbol": "symbol IS NOT NULL",
    "new_line": f"NOT endswith({SYMBOL_TICKER}, '{NEW_LINE_SUFFIX}')",
    "zero_volume": "(volume IS NULL OR volume != 0)",
}

_LISTING_KEY_RULES = {"undated": "date IS NOT NULL", "no_isin": "isin IS NOT NULL"}

_LISTING_RULES = {
    "repeated": "NOT repeated",
    "no_close": "close IS NOT NULL",
    "no_range": "high IS NOT NULL AND low IS NOT NULL",
    "no_ticker": "ticker IS NOT NULL",
    "new_line": f"NOT endswith(ticker, '{NEW_LINE_SUFFIX}')",
}

# Sort order of listings within an ISIN. It includes every compared column, so duplicates are adjacent.
_LISTING_ORDER = "date name ticker market currency open high low price last_trade_time volume turnover".split()


def filter_valid_quotes(snapshots: DataFrame) -> DataFrame:
    """Return the raw quotes that pass the cleaning rules, unchanged."""
    return snapshots.filter(_combine_rules(_SNAPSHOT_RULES))


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop undated quotes, new-share lines and zero volumes, and split the market prefix from the symbol."""
    return filter_valid_quotes(snapshots).selectExpr(
        "date",
        f"{SYMBOL_PREFIX} AS prefix",
        f"{SYMBOL_TICKER} AS symbol",
        "name",
        "last",
        "volume",
    )


def snapshot_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return the ``date`` and cleaning ``outcome`` of every raw quote."""
    return snapshots.select("date", _first_failed_rule(_SNAPSHOT_RULES))


def select_keyed_listings(listings: DataFrame) -> DataFrame:
    """Return the listings with a non-null ISIN and date, dropping the source metadata columns."""
    return listings.filter(_combine_rules(_LISTING_KEY_RULES)).select(
        "isin", *_LISTING_ORDER
    )


def clean_listings(listings: DataFrame, keep_new_lines: bool = False) -> DataFrame:
    """Drop duplicate, banner and invalid rows, parse ``high`` and ``low``, and add ``close`` and ``pea``.

    The feed has no reliable closing price, so ``close`` is the raw ``open`` string of the ISIN's next row.
    Each ISIN's last row is therefore dropped, and a rejected row still supplies the previous row's close.
    """
    rules = {
        name: rule
        for name, rule in _LISTING_RULES.items()
        if not (keep_new_lines and name == "new_line")
    }
    valid_listings = _compare_with_next_listing(listings).filter(_combine_rules(rules))
    identity_columns = ("date", "name", "isin", "ticker", "market", "currency")
    value_columns = (
        "open",
        "close",
        "high",
        "low",
        "price",
        "last_trade_time",
        "volume",
        "turnover",
    )
    return valid_listings.selectExpr(
        *identity_columns, *value_columns, f"{IS_EURO} AS pea"
    )


def listing_outcomes(listings: DataFrame) -> DataFrame:
    """Return the ``date`` and cleaning ``outcome`` of every raw listing."""
    null_key_outcomes = listings.filter(
        f"NOT ({_combine_rules(_LISTING_KEY_RULES)})"
    ).select("date", _first_failed_rule(_LISTING_KEY_RULES))
    return null_key_outcomes.unionByName(
        _compare_with_next_listing(listings).select(
            "date", _first_failed_rule(_LISTING_RULES)
        )
    )


def _compare_with_next_listing(listings: DataFrame) -> DataFrame:
    """Flag duplicates and derive ``close`` from the ISIN's next row, in a single shuffle."""

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        row = expr(f"struct({', '.join(_LISTING_ORDER)})")
        return {
            "repeated": lead(row).over(window).eqNullSafe(row),
            "close": lead("open").over(window),
        }

    series = Series.split(select_keyed_listings(listings), ["isin"])
    with_lead_columns = series.slide(_LISTING_ORDER, build_lead_columns, after=1).rows()
    return with_lead_columns.withColumns(
        {"high": plain_number("high"), "low": plain_number("low")}
    )


def _combine_rules(rules: dict[str, str]) -> str:
    return " AND ".join(rules.values())


def _first_failed_rule(rules: dict[str, str]) -> Column:
    """Build the ``outcome`` column: the name of the first failed rule, or 'kept' if all rules pass."""
    cases = " ".join(f"WHEN NOT ({rule}) THEN '{name}'" for name, rule in rules.items())
    return expr(f"CASE {cases} ELSE 'kept' END AS outcome")
