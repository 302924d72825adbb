"""DuckDB SQL fragments shared by the reference queries."""

DECIMAL = r"'[-+]?[0-9]*\.?[0-9]+'"


def printed(text: str) -> str:
    """Return SQL that extracts the first number from ``text``, ignoring spaces and commas."""
    return f"try_cast(regexp_extract(replace(replace({text}, ' ', ''), ',', ''), {DECIMAL}) AS DOUBLE)"


def strict_number(text: str) -> str:
    """Return SQL that casts ``text`` to a double, yielding null unless the entire string is numeric."""
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL}) THEN try_cast({text} AS DOUBLE) END"


def decimal_comma(text: str) -> str:
    """Return SQL that parses all of ``text`` as a number with a comma as the decimal separator."""
    return strict_number(f"replace(replace({text}, ' ', ''), ',', '.')")


def pearson(col_a: str, col_b: str, over: str = "") -> str:
    """Return SQL for the Pearson correlation of two columns, yielding null if either is constant."""
    both_vary = " AND ".join(
        f"max({column}) {over} - min({column}) {over} > 1e-9"
        for column in (col_a, col_b)
    )
    return f"CASE WHEN {both_vary} THEN corr({col_a}, {col_b}) {over} END"


def rolling_aggregate(agg_func: str, column: str) -> str:
    """Return SQL for a 20-row rolling aggregate over the ``series`` window, null unless all 20 values are present."""
    frame = "OVER (series ROWS 19 PRECEDING)"
    return (
        f"CASE WHEN count({column}) {frame} = 20 THEN {agg_func}({column}) {frame} END"
    )


USABLE_QUOTES = """(
    SELECT * FROM snapshots
    WHERE date IS NOT NULL AND NOT ends_with(substr(symbol, 4), 'NV') AND volume IS DISTINCT FROM 0
)"""

CLOSED_LISTINGS = f"""(
    SELECT * REPLACE ({strict_number("trim(high, ' ')")} AS high, {strict_number("trim(low, ' ')")} AS low)
    FROM (
        SELECT *, lead(open) OVER (
            PARTITION BY isin
            ORDER BY date, name, ticker, market, currency, open, high, low, price, last_trade_time, volume, turnover
        ) AS close
        FROM (SELECT DISTINCT * EXCLUDE (path, closing_price_datetime) FROM listings)
        WHERE isin IS NOT NULL AND date IS NOT NULL
    )
)"""

MEAN_PRICES = "(SELECT cid, date, avg(value) AS price FROM stocks WHERE value IS NOT NULL GROUP BY ALL)"

HIGHEST_PRICES = "(SELECT cid, date, max(value) AS price FROM stocks WHERE value IS NOT NULL GROUP BY ALL)"

DAILY_PRICES = """(
    SELECT cid, date::DATE AS day, max(close) AS price FROM daystocks WHERE cid <> -1 AND close > 0 GROUP BY ALL
)"""

DAILY_RETURNS = f"""(
    SELECT *, price / lag(price) OVER (PARTITION BY cid ORDER BY day) - 1 AS daily_return
    FROM {DAILY_PRICES} QUALIFY daily_return IS NOT NULL
)"""

TRADING_DAYS = "(SELECT DISTINCT date::DATE AS day FROM daystocks)"

DATED_PICKS = """(
    SELECT request_id, cid, start_date::TIMESTAMP AS since, end_date::TIMESTAMP AS until,
           coalesce(candles, false) AS candles, coalesce(bands, false) AS bands,
           end_date - start_date > 4 AS long, count(*) OVER (PARTITION BY request_id) AS picks
    FROM chart_requests JOIN (SELECT DISTINCT * FROM chart_picks) USING (request_id)
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)"""

COMPARED_PAIRS = """(
    SELECT DISTINCT a.cid AS cid_a, b.cid AS cid_b
    FROM chart_picks a JOIN chart_picks b ON a.request_id = b.request_id AND a.cid < b.cid
)"""
