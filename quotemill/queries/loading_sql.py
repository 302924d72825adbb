"""DuckDB reference SQL for the loading queries."""

from collections.abc import Callable

from quotemill.queries.common_sql import (
    CLOSED_LISTINGS,
    USABLE_QUOTES,
    decimal_comma,
    printed,
)

CLEAN_SNAPSHOTS = f"""
SELECT date, substr(symbol, 1, 3) AS prefix, substr(symbol, 4) AS symbol, name, last, volume FROM {USABLE_QUOTES}
"""

_LISTINGS_WITH_NEW_LINES = f"""
SELECT date, name, isin, ticker, market, currency, open, close, high, low, price, last_trade_time, volume, turnover,
       coalesce(upper(currency) = 'EUR', false) AS pea
FROM {CLOSED_LISTINGS}
WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND ticker IS NOT NULL
"""

CLEAN_LISTINGS = f"{_LISTINGS_WITH_NEW_LINES} AND NOT ends_with(ticker, 'NV')"


def _companies_sql(listings_query: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY coalesce(q.symbol, l.ticker), q.name, q.prefix, l.isin, l.name) - 1 AS id,
           coalesce(q.name, l.name) AS name,
           coalesce((SELECT min(id) FROM markets m WHERE substr(m.prefix, 1, 3) = q.prefix), -1) AS mid,
           coalesce(q.symbol, l.ticker) AS symbol, l.isin, q.prefix, l.ticker,
           false AS pea, '' AS sector1, '' AS sector2, '' AS sector3
    FROM (SELECT DISTINCT name, symbol, prefix FROM ({CLEAN_SNAPSHOTS})) q
    FULL JOIN (SELECT DISTINCT name, isin, ticker FROM ({listings_query})) l ON q.symbol = l.ticker
    """


def _ticks_sql(companies_table: str, to_number: Callable[[str], str]) -> str:
    return f"""
    SELECT date, c.id AS cid, {to_number("last")} AS value, volume FROM {USABLE_QUOTES} JOIN {companies_table} c USING (name)
    """


def _bars_sql(
    listings_query: str, companies_table: str, to_number: Callable[[str], str]
) -> str:
    return f"""
    SELECT * FROM (
        SELECT date, coalesce(c.id, -1) AS cid, {to_number("open")} AS open, {to_number("close")} AS close, high, low,
               {to_number("volume")} AS volume, (high + low) / 2 AS mean, high - low AS std
        FROM ({listings_query}) LEFT JOIN {companies_table} c USING (isin)
    ) WHERE open IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    """


BUILD_COMPANIES = _companies_sql(CLEAN_LISTINGS)

BUILD_TICKS = _ticks_sql("companies", printed)

BUILD_DAILY_BARS = _bars_sql(CLEAN_LISTINGS, "companies", printed)

DECIMAL_COMMA_LOAD = f"""
WITH built AS ({_companies_sql(_LISTINGS_WITH_NEW_LINES)})
SELECT f.*, c.symbol, c.mid
FROM (
    SELECT 'stocks' AS source, date, cid, value AS price, volume FROM ({_ticks_sql("built", decimal_comma)})
    UNION ALL
    SELECT 'daystocks', date, cid, close, volume FROM ({_bars_sql(_LISTINGS_WITH_NEW_LINES, "built", decimal_comma)})
) f LEFT JOIN built c ON c.id = f.cid
"""

BACKFILL_SNAPSHOT_ISIN = f"""
SELECT q.*, l.isin, coalesce(l.candidates, 0) AS candidates
FROM ({CLEAN_SNAPSHOTS}) q LEFT JOIN (
    SELECT name, max(isin) AS isin, count(DISTINCT isin) AS candidates FROM ({CLEAN_LISTINGS}) GROUP BY name
) l ON l.name = q.name
"""

MERGE_FEEDS = f"""
SELECT 'snapshots' AS feed, date, name, isin, volume, prefix, symbol, last
FROM ({BACKFILL_SNAPSHOT_ISIN}) WHERE candidates > 0
UNION ALL BY NAME
SELECT 'listings' AS feed, * REPLACE ({printed("volume")} AS volume) FROM ({CLEAN_LISTINGS})
"""

FEED_INVENTORY = """
WITH delivered AS (
    SELECT feed, regexp_replace(path, '/?[^/]*$', '') AS parent, octet_length(content) AS size, modified
    FROM (SELECT 'snapshots' AS feed, * FROM snapshot_files UNION ALL SELECT 'listings', * FROM listing_files)
)
SELECT feed, if(is_total, '*', parent) AS folder, is_total, count(*) AS files, sum(size)::BIGINT AS bytes,
       count(*) FILTER (size = 0) AS empty_files, min(modified) AS first_modified, max(modified) AS last_modified
FROM (SELECT *, unnest([false, true]) AS is_total FROM delivered) GROUP BY ALL
"""

FILE_BATCHES = """
SELECT path, row_number() OVER (ORDER BY path) - 1 AS position,
       (row_number() OVER (ORDER BY path) - 1) // 5000 AS batch,
       count(*) AS row_count, min(date) AS date
FROM snapshots WHERE path NOT IN (SELECT name FROM file_done) GROUP BY path
"""

NAME_SEARCH = """
SELECT feed, name, row_number() OVER (PARTITION BY feed, name ORDER BY date, code, price)::INT AS position,
       date, code, price
FROM (
    SELECT 'snapshots' AS feed, name, date, symbol AS code, last AS price FROM snapshots
    UNION ALL SELECT 'listings', name, date, ticker, price FROM listings
)
WHERE starts_with(name, 'AL') AND date BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2024-12-31'
QUALIFY position <= 20
"""
