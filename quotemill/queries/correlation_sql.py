"""DuckDB reference SQL for the correlation queries."""

from quotemill.queries.common_sql import (
    COMPARED_PAIRS,
    DAILY_RETURNS,
    DATED_PICKS,
    MEAN_PRICES,
    pearson,
)

CORRELATION_ALL_PAIRS = f"""
SELECT a.cid AS cid_a, b.cid AS cid_b, count(*) AS points, {pearson("a.price", "b.price")} AS corr
FROM {MEAN_PRICES} a JOIN {MEAN_PRICES} b ON a.date = b.date AND a.cid < b.cid
GROUP BY ALL HAVING count(*) >= 2
"""

_PEERS = f"""(
    SELECT unnest([cid_a, cid_b]) AS cid, unnest([cid_b, cid_a]) AS peer_cid, points, corr
    FROM ({CORRELATION_ALL_PAIRS}) WHERE points >= 20 AND corr IS NOT NULL
)"""

TOP_CORRELATED_PEERS = f"""
SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY round(corr, 6) DESC, peer_cid)::INT AS position,
       peer_cid, points, corr
FROM {_PEERS} QUALIFY position <= 5
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT cid AS a, peer_cid AS b FROM {_PEERS} WHERE round(corr, 6) >= 0.9),
reach AS (SELECT DISTINCT cid, cid AS other FROM stocks UNION SELECT cid, b FROM reach JOIN links ON a = other)
SELECT cid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cid
"""

ROLLING_RETURN_CORRELATION = f"""
WITH daily AS MATERIALIZED {DAILY_RETURNS}
SELECT cid_a, cid_b, a.day, {pearson("a.daily_return", "b.daily_return", "OVER recent")} AS corr
FROM {COMPARED_PAIRS}
JOIN daily a ON a.cid = cid_a
JOIN daily b ON b.cid = cid_b AND b.day = a.day
WINDOW recent AS (PARTITION BY cid_a, cid_b ORDER BY a.day ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
"""

ALIGNED_TICK_CORRELATION = f"""
WITH picks AS {DATED_PICKS}, hourly AS (
    SELECT request_id, p.cid, date_trunc('hour', date) AS hour, last(value ORDER BY date, value) AS price
    FROM picks p JOIN stocks t ON t.cid = p.cid AND date BETWEEN since AND until WHERE value > 0 GROUP BY ALL
), steps AS (
    SELECT request_id, a.cid AS cid_a, b.cid AS cid_b,
           a.price / lag(a.price) OVER pair - 1 AS step_a, b.price / lag(b.price) OVER pair - 1 AS step_b
    FROM hourly a JOIN hourly b USING (request_id, hour) WHERE a.cid < b.cid
    WINDOW pair AS (PARTITION BY request_id, a.cid, b.cid ORDER BY hour)
)
SELECT request_id, cid_a, cid_b, count(step_a) AS points, {pearson("step_a", "step_b")} AS corr
FROM (
    SELECT request_id, a.cid AS cid_a, b.cid AS cid_b FROM picks a JOIN picks b USING (request_id) WHERE a.cid < b.cid
)
LEFT JOIN steps USING (request_id, cid_a, cid_b)
GROUP BY request_id, cid_a, cid_b
"""
