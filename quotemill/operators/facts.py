"""Build the two fact tables, ticks and daily bars, from cleaned feed rows."""

from pyspark.sql import DataFrame

from quotemill import schemas
from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.numbers import NumberParser, printed_number
from quotemill.plans.series import Series
from quotemill.plans.skew import join_lookup


def match_quotes(
    quotes: DataFrame, companies: DataFrame, parse_number: NumberParser = printed_number
) -> DataFrame:
    """Add ``value`` and ``cid`` to cleaned quotes: one row per exact company name match, or a null ``cid`` if unmatched."""
    joined = join_lookup(
        quotes, companies.selectExpr("name", "id AS cid"), ["name"], "left"
    )
    return joined.withColumn("value", parse_number("last"))


def build_ticks(
    quotes: DataFrame, companies: DataFrame, parse_number: NumberParser = printed_number
) -> DataFrame:
    """Build ticks from cleaned quotes. Quotes with no matching company are dropped; those with no price are kept."""
    return (
        match_quotes(quotes, companies, parse_number)
        .filter("cid IS NOT NULL")
        .select(*schemas.TICKS.names)
    )


def match_listings(
    listings: DataFrame,
    companies: DataFrame,
    parse_number: NumberParser = printed_number,
) -> DataFrame:
    """Return the same rows as `build_bars`, with ``isin`` as an additional first column."""
    numeric_cols = ("open", "close", "volume")
    parsed = listings.select(
        "isin",
        "date",
        "high",
        "low",
        *(parse_number(name).alias(name) for name in numeric_cols),
    )
    joined = join_lookup(
        parsed.dropna(subset=numeric_cols),
        companies.selectExpr("isin", "id AS cid"),
        ["isin"],
        "left",
    )
    bars = extend(
        joined,
        cid=f"coalesce(cid, {schemas.UNKNOWN_ID})",
        mean="(high + low) / 2",
        std="high - low",
    )
    return bars.select("isin", *schemas.BARS.names)


def build_bars(
    listings: DataFrame,
    companies: DataFrame,
    parse_number: NumberParser = printed_number,
) -> DataFrame:
    """Build daily bars from cleaned listings: one per company matching the ISIN, or one with the unknown id if unmatched.

    ``mean`` is the midpoint of the day's range and ``std`` is its width; the long-range chart draws its bands
    from them. Bars with a missing or non-numeric open, close or volume are dropped.
    """
    return match_listings(listings, companies, parse_number).drop("isin")


def compact_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by company and timestamp, averaging the duplicates and counting them in ``copies``.

    Duplicates are rare, so map-side aggregation would make each task buffer all of its input. It is used
    only for hot keys.
    """
    keys = ["cid", "date"]

    def average_duplicates(rows: DataFrame) -> DataFrame:
        return aggregate(
            rows, keys, value="avg(value)", volume="avg(volume)", copies="count(*)"
        )

    return Series.split(ticks, keys).transform(average_duplicates).rows()


def union_facts(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Union ticks and bars under a common schema: ``source``, ``date``, ``cid``, ``price`` and ``volume``."""
    return ticks.selectExpr(
        "'stocks' AS source", "date", "cid", "value AS price", "volume"
    ).unionByName(
        bars.selectExpr(
            "'daystocks' AS source", "date", "cid", "close AS price", "volume"
        )
    )


def join_company_columns(
    rows: DataFrame, companies: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given company ``columns`` on ``cid``; they are null for unmatched rows."""
    company_lookup = companies.selectExpr("id AS cid", *columns)
    return join_lookup(rows, company_lookup, ["cid"], "left").select(
        *rows.columns, *columns
    )
