"""DuckDB reference SQL for the table maintenance queries."""

from quotemill.queries.audits_sql import MARKET_PREFIX_AUDIT, TICK_SPIKES
from quotemill.queries.common_sql import USABLE_QUOTES, printed
from quotemill.queries.loading_sql import BUILD_COMPANIES, BUILD_DAILY_BARS, BUILD_TICKS

PARTITION_FACT_TABLES = """
SELECT source, strftime(date, '%Y-%m') AS month, cid, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, sum(price) AS price_sum, sum(volume) AS volume_sum
FROM (
    SELECT 'stocks' AS source, date, cid, value AS price, volume FROM stocks
    UNION ALL SELECT 'daystocks', date, cid, close, volume FROM daystocks
) GROUP BY ALL
"""

RESUME_TICK_LOAD = f"""
SELECT cid, date::DATE AS day, count(*) AS ticks, count(value) AS priced, sum(value) AS value_sum,
       sum(volume) AS volume_sum, max(date) AS last_date
FROM (
    SELECT date, cid, value, volume FROM stocks
    UNION ALL
    SELECT date, c.id, {printed("last")}, volume FROM {USABLE_QUOTES} JOIN companies c USING (name)
    WHERE path NOT IN (SELECT name FROM file_done)
) GROUP BY ALL
"""

RELOAD_DATE_RANGE = f"""
SELECT source, date::DATE AS day, cid, count(*) AS row_count, sum(price) AS price_sum, sum(volume) AS volume_sum
FROM (
    SELECT 'stocks' AS source, false AS reloaded, date, cid, value AS price, volume FROM stocks
    UNION ALL SELECT 'stocks', true, date, cid, value, volume FROM ({BUILD_TICKS})
    UNION ALL SELECT 'daystocks', false, date, cid, close, volume FROM daystocks
    UNION ALL SELECT 'daystocks', true, date, cid, close, volume FROM ({BUILD_DAILY_BARS})
)
WHERE reloaded = (
    date >= if(source = 'stocks', TIMESTAMP '2024-03-28 14:00:00', TIMESTAMP '2024-03-26')
    AND date < TIMESTAMP '2024-04-08'
)
GROUP BY ALL
"""

UPSERT_COMPANIES = f"""
SELECT *, false AS is_new FROM companies
UNION ALL
SELECT (SELECT coalesce(max(id), -1) FROM companies) + row_number() OVER (ORDER BY symbol, name, prefix, isin, ticker),
       *, true
FROM (SELECT DISTINCT * EXCLUDE (id) FROM ({BUILD_COMPANIES})) n
WHERE NOT EXISTS (
    SELECT 1 FROM companies c
    WHERE c.name IS NOT DISTINCT FROM n.name AND c.symbol IS NOT DISTINCT FROM n.symbol
      AND c.isin IS NOT DISTINCT FROM n.isin AND c.prefix IS NOT DISTINCT FROM n.prefix
      AND c.ticker IS NOT DISTINCT FROM n.ticker
)
"""

UPSERT_COMPANIES_FROM_PARTIAL_FEEDS = f"""
{UPSERT_COMPANIES} AND NOT EXISTS (
    SELECT 1 FROM companies c
    WHERE n.isin IS NULL AND c.symbol IS NOT DISTINCT FROM n.symbol AND c.name IS NOT DISTINCT FROM n.name
      AND c.prefix IS NOT DISTINCT FROM n.prefix
) AND NOT EXISTS (
    SELECT 1 FROM companies c WHERE n.prefix IS NULL AND c.isin = n.isin AND c.ticker IS NOT DISTINCT FROM n.ticker
)
"""

UPSERT_DAILY_BARS = f"""
WITH fresh AS (SELECT DISTINCT * FROM ({BUILD_DAILY_BARS}) WHERE cid <> -1)
SELECT *, 'kept' AS status FROM daystocks ANTI JOIN fresh USING (cid, date)
UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN daystocks USING (cid, date)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN daystocks USING (cid, date)
"""

COMPACT_TICKS = """
SELECT cid, date, avg(value) AS value, avg(volume) AS volume, count(*) AS copies FROM stocks GROUP BY cid, date
"""

REFRESH_PEA_FLAGS = """
WITH latest AS (
    SELECT isin, date AS as_of, bool_or(upper(currency) = 'EUR') AS eligible
    FROM listings WHERE date IS NOT NULL AND currency IS NOT NULL GROUP BY isin, date
    QUALIFY date = max(date) OVER (PARTITION BY isin)
)
SELECT c.id, c.isin, coalesce(eligible, c.pea) AS pea, as_of, coalesce(eligible, c.pea) <> c.pea AS changed
FROM companies c LEFT JOIN latest l ON l.isin = c.isin
"""

EXPORT_TO_DATABASE = """
SELECT 'markets' AS table_name, id, 1::BIGINT AS row_count, name,
       NULL::TIMESTAMP AS last_date, NULL::DOUBLE AS price_sum
FROM markets
UNION ALL SELECT 'companies', id, 1, name, NULL, NULL FROM companies
UNION ALL SELECT 'stocks', cid, count(*), NULL, max(date), sum(value) FROM stocks GROUP BY cid
UNION ALL SELECT 'daystocks', cid, count(*), NULL, max(date), sum(close) FROM daystocks GROUP BY cid
"""

CORRECT_STORED_ROWS = f"""
SELECT source, date::DATE AS day, cid, count(*) AS row_count, sum(price) AS price_sum, sum(volume) AS volume_sum,
       sum(if(high < low, low, high)) AS high_sum, sum(if(high < low, high, low)) AS low_sum,
       sum(if(high < low, low - high, std)) AS std_sum
FROM (
    SELECT 'stocks' AS source, value AS price, * FROM stocks ANTI JOIN ({TICK_SPIKES}) USING (cid, date, value)
    UNION ALL BY NAME SELECT 'daystocks' AS source, close AS price, * FROM daystocks
) GROUP BY ALL
"""

MERGE_COMPANY_HISTORIES = f"""
WITH RECURSIVE snapshots AS (
    SELECT prefix || symbol AS symbol FROM companies
), coded AS (
    SELECT id, isin, coalesce(c.ticker, r.ticker) AS code
    FROM companies c LEFT JOIN ({MARKET_PREFIX_AUDIT}) r ON r.symbol = c.prefix || c.symbol
), links AS (
    SELECT a.id AS a, b.id AS b FROM coded a JOIN coded b ON a.isin = b.isin AND a.isin <> ''
    UNION SELECT a.id, b.id FROM coded a JOIN coded b ON a.code = b.code AND a.code <> ''
), reach AS (
    SELECT id, id AS other FROM companies UNION SELECT id, b FROM reach JOIN links ON a = other
), moved AS (
    SELECT f.* REPLACE (coalesce(group_id, cid) AS cid), coalesce(members, 0) AS members
    FROM (
        SELECT 'stocks' AS source, value AS price, * FROM stocks
        UNION ALL BY NAME SELECT 'daystocks' AS source, close AS price, * FROM daystocks
    ) f LEFT JOIN (SELECT id, min(other) AS group_id, count(*) AS members FROM reach GROUP BY id) ON id = cid
)
SELECT source, strftime(date, '%Y-%m') AS month, cid, members, count(*) AS row_count, sum(price) AS price_sum,
       sum(volume) AS volume_sum
FROM (SELECT DISTINCT * FROM moved WHERE cid <> -1 UNION ALL SELECT * FROM moved WHERE cid = -1)
GROUP BY ALL
"""
