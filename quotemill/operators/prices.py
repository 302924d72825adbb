"""Base price series for downstream analyses, with duplicate ticks and bars resolved.

A daily series has at most one row per company and day. The calendar bounds its size regardless of how many bars a
company has, so a plain window partitioned by company is safe. Tick series need `quotemill.plans.series`.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import to_day
from quotemill.schemas import UNKNOWN_ID

# SQL window spec for a company's daily series.
DAILY_WINDOW_SPEC = "PARTITION BY cid ORDER BY day"


def by_day() -> WindowSpec:
    """Return a window partitioned by company and ordered by day."""
    return Window.partitionBy("cid").orderBy("day")


def filter_known_companies(rows: DataFrame) -> DataFrame:
    """Drop rows assigned to the unknown company id."""
    return rows.filter(f"cid != {UNKNOWN_ID}")


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ``cid``, ``date`` and ``value`` for ticks with a non-null value."""
    return ticks.filter("value IS NOT NULL").select("cid", "date", "value")


def mean_prices(ticks: DataFrame) -> DataFrame:
    """Return the mean tick value per company and timestamp as ``price``."""
    return aggregate(ticks, ["cid", "date"], price="avg(value)")


def highest_prices(ticks: DataFrame) -> DataFrame:
    """Return the maximum tick value per company and timestamp as ``price``."""
    return aggregate(ticks, ["cid", "date"], price="max(value)")


def daily_prices(bars: DataFrame) -> DataFrame:
    """Return the maximum positive close per known company and ``day`` as ``price``."""
    return aggregate(
        filter_known_companies(bars).filter("close > 0"),
        ["cid", to_day("date")],
        price="max(close)",
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the company's previous daily price, regardless of gaps; null on its first day."""
    return extend(
        prices, daily_return=f"price / lag(price) OVER ({DAILY_WINDOW_SPEC}) - 1"
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``cid``, ``day``, ``price`` and ``daily_return`` for days with a non-null return."""
    return with_returns(daily_prices(bars)).filter("daily_return IS NOT NULL")


def trading_days(bars: DataFrame) -> list[date]:
    """Collect the sorted, distinct days that have a bar. There are at most 366 per year, regardless of table size."""
    return sorted(day for (day,) in bars.select(to_day("date")).distinct().collect())


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Return `trading_days` as a DataFrame of ``day`` and consecutive ``session`` numbers, with a broadcast hint."""
    days = trading_days(bars)
    calendar = pa.table(
        {
            "day": pa.array(days, pa.date32()),
            "session": pa.array(range(len(days)), pa.int64()),
        }
    )
    return broadcast(bars.sparkSession.createDataFrame(calendar))
