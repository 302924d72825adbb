"""DuckDB reference SQL for the audit queries."""

from quotemill.queries.common_sql import (
    CLOSED_LISTINGS,
    HIGHEST_PRICES,
    TRADING_DAYS,
    USABLE_QUOTES,
    decimal_comma,
    printed,
)

CLEANING_AUDIT = f"""
SELECT feed, coalesce(strftime(date, '%Y-%m-%d'), 'undated') AS day, outcome, count(*) AS row_count
FROM (
    SELECT 'snapshots' AS feed, date,
           CASE WHEN date IS NULL THEN 'undated' WHEN symbol IS NULL THEN 'no_symbol'
                WHEN ends_with(substr(symbol, 4), 'NV') THEN 'new_line' WHEN volume = 0 THEN 'zero_volume'
                ELSE 'kept' END AS outcome
    FROM snapshots
    UNION ALL
    SELECT 'listings', date, if(date IS NULL, 'undated', 'no_isin') FROM listings WHERE date IS NULL OR isin IS NULL
    UNION ALL
    SELECT 'listings', date, 'repeated' FROM listings WHERE date IS NOT NULL AND isin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY isin, date, name, ticker, market, currency,
                     open, high, low, price, last_trade_time, volume, turnover
    ) > 1
    UNION ALL
    SELECT 'listings', date,
           CASE WHEN close IS NULL THEN 'no_close' WHEN high IS NULL OR low IS NULL THEN 'no_range'
                WHEN ticker IS NULL THEN 'no_ticker' WHEN ends_with(ticker, 'NV') THEN 'new_line' ELSE 'kept' END
    FROM {CLOSED_LISTINGS}
) GROUP BY ALL
"""

UNMATCHED_TICKS = f"""
SELECT *, (SELECT min(id) FROM companies c WHERE c.prefix || c.symbol = u.symbol) AS likely_cid
FROM (
    SELECT symbol, name, count(*) AS ticks, min(date) AS first_date, max(date) AS last_date
    FROM {USABLE_QUOTES} ANTI JOIN companies USING (name) GROUP BY ALL
) u
"""

JOIN_FANOUT_AUDIT = """
SELECT *, feed_rows * (companies - 1) AS extra_rows
FROM (
    SELECT 'name' AS kind, name AS value, count(*) AS companies, min(id) AS first_id,
           (SELECT count(*) FROM snapshots s WHERE s.name = c.name) AS feed_rows
    FROM companies c GROUP BY name
    UNION ALL
    SELECT 'isin', isin, count(*), min(id), (SELECT count(*) FROM listings l WHERE l.isin = c.isin)
    FROM companies c GROUP BY isin
) WHERE value IS NOT NULL AND companies > 1
"""

MARKET_PREFIX_AUDIT = r"""
WITH patterns AS (
    SELECT id, length(prefix) AS size,
           '(?s)^' || regexp_replace(regexp_escape(if(contains(prefix, '*'), prefix, prefix || '*')), '\\\*', '(.+)')
           || '$' AS pattern
    FROM markets
), resolved AS (
    SELECT symbol,
           coalesce((SELECT min(id) FROM markets WHERE substr(prefix, 1, 3) = substr(symbol, 1, 3)), -1) AS split_mid,
           substr(symbol, 4) AS split_ticker, coalesce(p.id, -1) AS mid, regexp_extract(symbol, pattern, 1) AS ticker
    FROM (SELECT DISTINCT symbol FROM snapshots WHERE symbol IS NOT NULL)
    LEFT JOIN patterns p ON regexp_full_match(symbol, pattern)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY size DESC, p.id) = 1
)
SELECT *, EXISTS (SELECT 1 FROM listings l WHERE l.ticker = r.ticker) AS listed,
       mid <> split_mid OR ticker IS DISTINCT FROM split_ticker AS differs
FROM resolved r
"""

DECIMAL_COMMA_PRICES = f"""
SELECT *, comma_value IS DISTINCT FROM default_value AS differs
FROM (
    SELECT last, count(*) AS row_count, {decimal_comma("last")} AS comma_value, {printed("last")} AS default_value
    FROM snapshots WHERE last IS NOT NULL GROUP BY last
)
"""

LISTING_HISTORY = """
WITH daily AS (
    SELECT isin, date, name, ticker FROM listings
    WHERE isin IS NOT NULL AND date IS NOT NULL AND name IS NOT NULL AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin, date ORDER BY name, ticker) = 1
), runs AS (
    SELECT isin, name, ticker, min(date) AS valid_from, count(*) AS days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY isin ORDER BY date)
                  - row_number() OVER (PARTITION BY isin, name, ticker ORDER BY date) AS run
        FROM daily
    ) GROUP BY isin, name, ticker, run
)
SELECT isin, (row_number() OVER share)::INT AS version, name, ticker, valid_from,
       lead(valid_from) OVER share AS valid_to, days
FROM runs WINDOW share AS (PARTITION BY isin ORDER BY valid_from)
"""

COMPANY_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.id AS a, b.id AS b FROM companies a JOIN companies b ON a.name = b.name AND a.name <> ''
    UNION SELECT a.id, b.id FROM companies a JOIN companies b ON a.isin = b.isin AND a.isin <> ''
    UNION SELECT a.id, b.id FROM companies a JOIN companies b ON a.ticker = b.ticker AND a.ticker <> ''
), reach AS (
    SELECT id, id AS other FROM companies UNION SELECT id, b FROM reach JOIN links ON a = other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
"""

BAR_INTEGRITY_AUDIT = """
SELECT cid, cid IN (SELECT id FROM companies) AS known, count(*) AS bars, count(*) - count(DISTINCT bar) AS repeated,
       count(DISTINCT date) FILTER (variants > 1) AS conflicting_dates,
       count(*) FILTER (high IS NULL OR low IS NULL) AS missing_range,
       count(*) FILTER (high < low) AS inverted,
       count(*) FILTER (open <= 0 OR close <= 0) AS non_positive,
       count(*) FILTER (low <= high AND (open < low OR open > high)) AS open_outside,
       count(*) FILTER (low <= high AND (close < low OR close > high)) AS close_outside
FROM (SELECT *, b AS bar, count(DISTINCT b) OVER (PARTITION BY cid, date) AS variants FROM daystocks b)
GROUP BY cid
"""

ERROR_DATES = """
WITH counts AS (
    SELECT source, date::DATE AS day, count(DISTINCT cid) FILTER (cid <> -1) AS companies
    FROM (SELECT 'stocks' AS source, date, cid FROM stocks UNION ALL SELECT 'daystocks', date, cid FROM daystocks)
    GROUP BY ALL
), calendar AS (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts GROUP BY source
), compared AS (
    SELECT source, day, coalesce(companies, 0) AS companies, (
        SELECT coalesce(max(e.companies), 0) FROM counts e
        WHERE e.source = d.source AND e.day BETWEEN d.day - 7 AND d.day - 1
    ) AS expected
    FROM calendar d LEFT JOIN counts USING (source, day) WHERE isodow(day) <= 5
)
SELECT source, day, if(companies = 0, 'empty', 'thin') AS kind, companies, expected
FROM compared WHERE companies = 0 OR companies < expected / 2
"""

MISSING_BAR_GAPS = f"""
SELECT cid, last_seen, next_seen, count(*) AS missing_days
FROM (
    SELECT cid, day AS last_seen, lead(day) OVER (PARTITION BY cid ORDER BY day) AS next_seen
    FROM (SELECT DISTINCT cid, date::DATE AS day FROM daystocks WHERE cid <> -1)
) JOIN {TRADING_DAYS} ON day > last_seen AND day < next_seen
GROUP BY ALL
"""

RECONCILE_TICKS_WITH_BARS = """
WITH listed AS (
    SELECT cid, date::DATE AS day, count(*) AS bars, min(low) AS bar_low, max(high) AS bar_high
    FROM daystocks GROUP BY ALL
), quoted AS (
    SELECT t.cid, date::DATE AS day, count(*) AS ticks, min(value) AS tick_low, max(value) AS tick_high,
           count(*) FILTER (value < bar_low OR value > bar_high) AS outside
    FROM stocks t LEFT JOIN listed l ON l.cid = t.cid AND l.day = date::DATE GROUP BY ALL
)
SELECT cid, day, coalesce(q.ticks, 0) AS ticks, coalesce(l.bars, 0) AS bars, tick_low, tick_high, bar_low, bar_high,
       coalesce(q.outside, 0) AS outside,
       CASE WHEN q.ticks IS NULL THEN 'no_ticks' WHEN l.bars IS NULL THEN 'no_bar'
            WHEN q.outside > 0 THEN 'outside' ELSE 'ok' END AS status
FROM quoted q FULL JOIN listed l USING (cid, day)
WHERE cid <> -1
  AND day BETWEEN (SELECT min(day) FROM quoted) AND (SELECT max(day) FROM quoted)
  AND day BETWEEN (SELECT min(day) FROM listed) AND (SELECT max(day) FROM listed)
"""

STALE_QUOTES = f"""
SELECT cid, min(date) AS first_date, max(date) AS last_date, price, count(*) AS points, bool_or(latest) AS ongoing
FROM (
    SELECT *, date = max(date) OVER (PARTITION BY cid) AS latest,
           row_number() OVER (PARTITION BY cid ORDER BY date)
           - row_number() OVER (PARTITION BY cid, price ORDER BY date) AS run
    FROM {HIGHEST_PRICES}
) GROUP BY cid, price, run HAVING count(*) >= 10
"""

TICK_SPIKES = """
SELECT t.cid, date, value, volume, median, value / median AS ratio
FROM stocks t JOIN (
    SELECT cid, date::DATE AS day, list(value ORDER BY value)[(count(*) + 1) // 2] AS median
    FROM stocks WHERE value > 0 GROUP BY ALL HAVING count(*) >= 3
) m ON m.cid = t.cid AND m.day = date::DATE
WHERE value > 10 * median OR value * 10 < median
"""

DUPLICATE_TICK_SERIES = """
SELECT cid, original_cid, (sum(count(*)) OVER (PARTITION BY cid))::BIGINT AS ticks, count(*) AS copied_ticks
FROM (
    SELECT cid, min(cid) OVER (PARTITION BY date, value, volume) AS original_cid
    FROM (SELECT DISTINCT * FROM stocks WHERE value IS NOT NULL)
) GROUP BY cid, original_cid QUALIFY cid <> original_cid AND copied_ticks > ticks / 2
"""
