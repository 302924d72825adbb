"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from quotemill.queries.common_sql import (
    COMPARED_PAIRS,
    HIGHEST_PRICES,
    MEAN_PRICES,
    rolling_aggregate,
    pearson,
)
from quotemill.queries.loading_sql import BUILD_DAILY_BARS

STREAM_DAILY_BARS = BUILD_DAILY_BARS

STREAM_DISTINCT_QUOTES = """
SELECT DISTINCT date, symbol, name, last, volume FROM snapshots WHERE date IS NOT NULL AND symbol IS NOT NULL
"""

STREAM_HOURLY_CANDLES = """
SELECT cid, date_trunc('hour', date) AS hour_start, first(value ORDER BY date, value) AS open, max(value) AS high,
       min(value) AS low, last(value ORDER BY date, value) AS close, count(*) AS ticks, max(volume) AS day_volume
FROM stocks WHERE value IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
SELECT cid, name, date, price AS value,
       lag(date) OVER company AS previous_date, lag(price) OVER company AS previous_value
FROM {HIGHEST_PRICES} LEFT JOIN companies ON id = cid
WINDOW company AS (PARTITION BY cid ORDER BY date)
QUALIFY lead(date) OVER company IS NULL
"""

STREAM_BAND_ALERTS = f"""
SELECT cid, date, price, if(price > sma, 'above', 'below') AS side,
       sma, sma - 2 * spread AS lower, sma + 2 * spread AS upper
FROM (
    SELECT *, {rolling_aggregate("avg", "price")} AS sma, {rolling_aggregate("stddev_samp", "price")} AS spread
    FROM {MEAN_PRICES} WINDOW series AS (PARTITION BY cid ORDER BY date)
) WHERE abs(price - sma) > 2 * spread + 1e-6 * abs(sma)
"""

STREAM_QUOTE_SESSIONS = """
WITH instants AS (
    SELECT cid, date, count(*) AS ticks, min(value) AS low, max(value) AS high,
           date > lag(date) OVER (PARTITION BY cid ORDER BY date) + INTERVAL 3 HOUR AS after_gap
    FROM stocks GROUP BY cid, date
)
SELECT cid, min(date) AS first_date, max(date) AS last_date,
       sum(ticks)::BIGINT AS ticks, min(low) AS low, max(high) AS high
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cid ORDER BY date) AS gaps FROM instants)
GROUP BY cid, gaps
"""

STREAM_RANGE_VIOLATIONS = """
SELECT t.cid, date, value, if(value < bar_low, 'below', 'above') AS side, bar_low, bar_high, count(*) AS ticks
FROM stocks t JOIN (
    SELECT cid, date::DATE AS day, min(low) AS bar_low, max(high) AS bar_high
    FROM daystocks WHERE cid <> -1 GROUP BY ALL
) r ON r.cid = t.cid AND r.day = date::DATE
WHERE value < bar_low OR value > bar_high GROUP BY ALL
"""

STREAM_PAIR_CORRELATION = f"""
SELECT cid_a, cid_b, count(*) AS points, max(a.date) AS last_date, {pearson("a.price", "b.price")} AS corr
FROM {COMPARED_PAIRS}
JOIN {MEAN_PRICES} a ON a.cid = cid_a
JOIN {MEAN_PRICES} b ON b.cid = cid_b AND b.date = a.date
GROUP BY cid_a, cid_b
"""
