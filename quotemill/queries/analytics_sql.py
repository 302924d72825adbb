"""DuckDB reference SQL for the analytics queries."""

from quotemill.queries.common_sql import (
    DAILY_PRICES,
    DAILY_RETURNS,
    TRADING_DAYS,
    rolling_aggregate,
    pearson,
)

ROLLING_BANDS_TICKS = f"""
SELECT *, sma - 2 * std AS lower, sma + 2 * std AS upper
FROM (
    SELECT cid, position, date, value, {rolling_aggregate("avg", "value")} AS sma, {rolling_aggregate("stddev_samp", "value")} AS std
    FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY date, value) AS position FROM stocks)
    WINDOW series AS (PARTITION BY cid ORDER BY position)
)
"""

ROLLING_BANDS_DAILY = f"""
SELECT cid, position, date, close,
       mean AS stored_centre, mean - 2 * std AS stored_lower, mean + 2 * std AS stored_upper,
       sma, sma - 2 * spread AS lower, sma + 2 * spread AS upper
FROM (
    SELECT *, {rolling_aggregate("avg", "close")} AS sma, {rolling_aggregate("stddev_samp", "close")} AS spread
    FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY date, close, mean, std) AS position FROM daystocks)
    WHERE cid <> -1 WINDOW series AS (PARTITION BY cid ORDER BY position)
)
"""

BAND_BREAKOUTS = f"""
WITH banded AS (
    SELECT *, {rolling_aggregate("avg", "price")} AS sma, {rolling_aggregate("stddev_samp", "price")} AS spread,
           lead(price, 5) OVER series / price - 1 AS later, row_number() OVER series AS position
    FROM {DAILY_PRICES} WINDOW series AS (PARTITION BY cid ORDER BY day)
), outside AS (
    SELECT *, if(price > sma, 'above', 'below') AS side FROM banded WHERE abs(price - sma) > 2 * spread + 1e-6 * price
)
SELECT cid, min(day) AS first_day, max(day) AS last_day, side, count(*) AS days,
       first(price ORDER BY day) AS entry_price, first(later ORDER BY day) AS later_return
FROM (SELECT *, position - row_number() OVER (PARTITION BY cid, side ORDER BY day) AS run FROM outside)
GROUP BY cid, side, run
"""

BARS_FROM_TICKS = """
SELECT cid, date::DATE AS day, first(value ORDER BY date, value) AS open, max(value) AS high, min(value) AS low,
       last(value ORDER BY date, value) AS close, avg(value) AS mean, stddev_samp(value) AS std, max(volume) AS volume,
       count(*) AS ticks
FROM stocks WHERE value IS NOT NULL GROUP BY ALL
"""

DAILY_VWAP = """
WITH peaks AS (
    SELECT cid, date, date::DATE AS day, avg(value) AS price,
           max(max(volume)) OVER (PARTITION BY cid, date::DATE ORDER BY date) AS peak
    FROM stocks WHERE value > 0 AND volume > 0 GROUP BY cid, date
)
SELECT cid, day, sum(price * quantity) / sum(quantity) AS vwap, sum(quantity) AS volume,
       count(*) FILTER (quantity > 0) AS active_points
FROM (SELECT *, peak - lag(peak, 1, 0) OVER (PARTITION BY cid, day ORDER BY date) AS quantity FROM peaks)
GROUP BY cid, day
"""

PERIOD_CANDLES = """
WITH daily AS (
    SELECT *, date::DATE AS day FROM daystocks WHERE cid <> -1
    QUALIFY row_number() OVER (
        PARTITION BY cid, day ORDER BY volume DESC, close DESC, open DESC, high DESC NULLS LAST, low DESC NULLS LAST
    ) = 1
)
SELECT cid, period, date_trunc(period, day)::DATE AS period_start, first(open ORDER BY day) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY day) AS close, sum(volume) AS volume, count(*) AS days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM daily) GROUP BY ALL
"""

TICK_CHANGE_FROM_LAST_BAR = f"""
SELECT t.cid, date, value, p.day AS bar_day, price AS previous_close, value / price - 1 AS change
FROM stocks t ASOF LEFT JOIN {DAILY_PRICES} p ON p.cid = t.cid AND t.date::DATE > p.day
"""

FILLED_CLOSE_GRID = f"""
WITH prices AS {DAILY_PRICES}, grid AS (
    SELECT cid, day FROM (SELECT cid, min(day) AS since, max(day) AS until FROM prices GROUP BY cid)
    JOIN {TRADING_DAYS} ON day BETWEEN since AND until
)
SELECT g.cid, g.day, price, p.day AS priced_on, p.day <> g.day AS filled
FROM grid g ASOF JOIN prices p ON p.cid = g.cid AND g.day >= p.day
"""

RETURNS_AND_VOLATILITY = f"""
SELECT *, sqrt(252) * {rolling_aggregate("stddev_samp", "daily_return")} AS volatility
FROM (
    SELECT *, price / lag(price) OVER company - 1 AS daily_return, (day - lag(day) OVER company)::INT AS gap_days
    FROM {DAILY_PRICES} WINDOW company AS (PARTITION BY cid ORDER BY day)
) WINDOW series AS (PARTITION BY cid ORDER BY day)
"""

TRAILING_RETURNS = f"""
WITH prices AS {DAILY_PRICES}
SELECT cid, last_day, last_price,
       last_price / arg_max(price, day) FILTER (day <= last_day - 7) - 1 AS return_1w,
       last_price / arg_max(price, day) FILTER (day <= last_day - INTERVAL 1 MONTH) - 1 AS return_1m,
       last_price / arg_max(price, day) FILTER (day <= last_day - INTERVAL 3 MONTH) - 1 AS return_3m,
       last_price / arg_max(price, day) FILTER (day <= last_day - INTERVAL 6 MONTH) - 1 AS return_6m,
       last_price / arg_min(price, day) - 1 AS return_all
FROM prices
JOIN (SELECT cid, max(day) AS last_day, arg_max(price, day) AS last_price FROM prices GROUP BY cid) USING (cid)
GROUP BY cid, last_day, last_price
"""

MAX_DRAWDOWN = f"""
WITH peaks AS (SELECT *, max(price) OVER (PARTITION BY cid ORDER BY day) AS peak FROM {DAILY_PRICES}),
troughs AS (
    SELECT cid, drawdown, min(day) FILTER (drawdown > 0) AS trough_day, arg_min(peak, day) FILTER (drawdown > 0) AS peak
    FROM (SELECT *, max(1 - price / peak) OVER (PARTITION BY cid) AS drawdown FROM peaks)
    WHERE drawdown - (1 - price / peak) <= 1e-12 GROUP BY cid, drawdown
)
SELECT cid, drawdown, (SELECT min(day) FROM peaks p WHERE p.cid = t.cid AND p.price = t.peak) AS peak_day, trough_day,
       (SELECT min(day) FROM peaks p WHERE p.cid = t.cid AND p.day > trough_day AND p.price >= t.peak) AS recovery_day
FROM troughs t
"""

_MARKET_RETURNS = f"""(
    SELECT r.*, coalesce(c.mid, -1) AS mid, c.name FROM {DAILY_RETURNS} r LEFT JOIN companies c ON c.id = r.cid
)"""

TOP_MOVERS = f"""
SELECT day, mid, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY day, mid, side ORDER BY round(abs(daily_return), 9) DESC, cid)::INT AS position,
       cid, name, price, daily_return
FROM {_MARKET_RETURNS} WHERE daily_return <> 0 QUALIFY position <= 5
"""

MARKET_INDEX = f"""
SELECT mid, day, count(*) AS members, count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners, avg(daily_return) AS mean_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY mid ORDER BY day) AS index_level
FROM {_MARKET_RETURNS} GROUP BY mid, day
"""

MARKET_BETA = f"""
SELECT cid, count(*) AS days,
       CASE WHEN max(others) - min(others) > 1e-9 THEN regr_slope(daily_return, others) END AS beta,
       CASE WHEN max(others) - min(others) > 1e-9 THEN regr_intercept(daily_return, others) END AS alpha,
       pow({pearson("daily_return", "others")}, 2) AS r_squared
FROM (
    SELECT *, avg(daily_return) OVER (
        PARTITION BY day ORDER BY cid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS others
    FROM {DAILY_RETURNS}
) WHERE others IS NOT NULL GROUP BY cid HAVING count(*) >= 20
"""
