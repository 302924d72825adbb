"""DuckDB reference SQL for the terminal queries."""

SQL_TERMINAL = """
WITH t AS (SELECT * FROM stocks WHERE date >= TIMESTAMP '2024-01-01'),
     b AS (SELECT * FROM daystocks WHERE date >= TIMESTAMP '2024-01-01')
SELECT c.id AS cid, c.name, (SELECT alias FROM markets m WHERE m.id = c.mid) AS market,
       (SELECT count(*) FROM t WHERE t.cid = c.id) AS ticks, (SELECT max(date) FROM t WHERE t.cid = c.id) AS last_tick,
       (SELECT count(*) FROM b WHERE b.cid = c.id) AS bars, (SELECT max(date) FROM b WHERE b.cid = c.id) AS last_bar,
       (SELECT sum(close * volume) FROM b WHERE b.cid = c.id) AS turnover
FROM companies c
"""

SQL_MARKET_ROLLUP = """
SELECT level, if(level < 2, venue, 'all') AS market, if(level < 1, strftime(date, '%Y-%m'), 'all') AS month,
       count(*) AS bars, count(DISTINCT nullif(cid, -1)) AS companies, sum(volume) AS volume,
       sum(close * volume) AS turnover
FROM (
    SELECT b.*, coalesce(m.alias, 'unknown') AS venue, unnest([0, 1, 2]) AS level
    FROM daystocks b LEFT JOIN companies c ON c.id = b.cid LEFT JOIN markets m ON m.id = c.mid
    WHERE date BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2024-12-31'
) GROUP BY ALL
"""

SQL_TABLE_COMMANDS = """
SELECT if(date < TIMESTAMP '2024-01-01', 'bars_archive', 'bars_recent') AS table_name, cid, count(*) AS bars,
       min(date) AS first_date, max(date) AS last_date, sum(volume) AS volume
FROM daystocks GROUP BY ALL
"""

SQL_TIME_PRUNING = """
SELECT source, cid, (SELECT name FROM companies WHERE id = cid) AS name, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date, min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT 'stocks' AS source, cid, date, value AS price FROM stocks
    WHERE date BETWEEN TIMESTAMP '2024-02-26 12:00:00' AND TIMESTAMP '2024-03-05'
    UNION ALL SELECT 'daystocks', cid, date, close FROM daystocks
    WHERE date BETWEEN TIMESTAMP '2023-10-16' AND TIMESTAMP '2024-01-15'
) GROUP BY source, cid
"""
