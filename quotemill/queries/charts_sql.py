"""DuckDB reference SQL for the chart queries."""

from quotemill.queries.common_sql import (
    DATED_PICKS,
    HIGHEST_PRICES,
    rolling_aggregate,
    pearson,
)

CHART_SERIES = f"""
WITH points AS (
    SELECT p.*, 'daystocks' AS source, date, close AS value, open, high, low, volume, mean, std
    FROM {DATED_PICKS} p JOIN daystocks b ON b.cid = p.cid AND date BETWEEN since AND until
    WHERE picks = 1 AND (candles OR long)
    UNION ALL BY NAME
    SELECT p.*, 'stocks' AS source, date, value
    FROM {DATED_PICKS} p JOIN stocks t ON t.cid = p.cid AND date BETWEEN since AND until
    WHERE NOT (picks = 1 AND (candles OR long))
), banded AS (
    SELECT *,
           CASE WHEN bands AND picks = 1 THEN if(long, mean, {rolling_aggregate("avg", "value")}) END AS centre,
           if(long, std, {rolling_aggregate("stddev_samp", "value")}) AS spread
    FROM points WINDOW series AS (PARTITION BY request_id ORDER BY date, value, open, high, low)
)
SELECT request_id, source, cid, date, value, if(candles, open, NULL) AS open, if(candles, high, NULL) AS high,
       if(candles, low, NULL) AS low, if(candles AND long, volume, NULL) AS volume,
       centre, centre - 2 * spread AS lower, centre + 2 * spread AS upper
FROM banded
"""

_COMPARED_PRICES = f"""(
    SELECT request_id, p.cid, date, avg(value) AS price
    FROM {DATED_PICKS} p JOIN stocks t ON t.cid = p.cid AND date BETWEEN since AND until
    WHERE picks > 1 GROUP BY ALL
)"""

COMPARE_COMPANIES = f"""
WITH prices AS {_COMPARED_PRICES}, members AS (SELECT DISTINCT request_id, cid FROM prices)
SELECT request_id, cid_a, cid_b, coalesce(points, 0) AS points, corr
FROM (SELECT request_id, a.cid AS cid_a, b.cid AS cid_b FROM members a JOIN members b USING (request_id))
LEFT JOIN (
    SELECT request_id, a.cid AS cid_a, b.cid AS cid_b, count(*) AS points, {pearson("a.price", "b.price")} AS corr
    FROM prices a JOIN prices b USING (request_id, date)
    WHERE a.price IS NOT NULL AND b.price IS NOT NULL GROUP BY ALL
) USING (request_id, cid_a, cid_b)
"""

PRICE_MATRIX = f"""
WITH prices AS {_COMPARED_PRICES}
SELECT request_id, date, list(cid ORDER BY cid) AS cids, list(price ORDER BY cid) AS prices
FROM (SELECT DISTINCT request_id, date FROM prices)
JOIN {DATED_PICKS} USING (request_id)
LEFT JOIN prices USING (request_id, date, cid)
GROUP BY request_id, date
"""

_FIGURES = "min(low) AS min_low, max(high) AS max_high, open AS begin_price, close AS end_price, mean, std"

DAILY_SUMMARY = f"""
SELECT request_id, date, b.cid, {_FIGURES}
FROM {DATED_PICKS} p JOIN daystocks b ON b.cid = p.cid AND date BETWEEN since AND until GROUP BY ALL
"""

DAILY_REPORT = f"""
SELECT strftime(date, '%Y-%m-%d') AS day, cid, printf('%.2f', COLUMNS(* EXCLUDE (date, cid)))
FROM (SELECT date, cid, {_FIGURES} FROM daystocks GROUP BY ALL)
"""

COMPANY_DIRECTORY = """
SELECT id, name, symbol, name || '-' || symbol AS label, row_number() OVER (ORDER BY name, id) AS position
FROM companies
"""

CHART_DOWNSAMPLE = f"""
SELECT cid, date, price AS value, bucket, count(*) OVER slot AS points
FROM (
    SELECT *, (50 * (micros - min(micros) OVER company)
               // (max(micros) OVER company - min(micros) OVER company + 1))::INT AS bucket
    FROM (SELECT *, epoch_us(date)::HUGEINT AS micros FROM {HIGHEST_PRICES}) WINDOW company AS (PARTITION BY cid)
)
WINDOW slot AS (PARTITION BY cid, bucket)
QUALIFY 1 IN (
    row_number() OVER (slot ORDER BY date), row_number() OVER (slot ORDER BY date DESC),
    row_number() OVER (slot ORDER BY price, date), row_number() OVER (slot ORDER BY price DESC, date)
)
"""
