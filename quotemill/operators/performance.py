"""Historical price performance per company. Only `split_adjusted_closes` adjusts for stock splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, product

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import moving_statistics
from quotemill.functions.times import to_day
from quotemill.operators.prices import (
    DAILY_WINDOW_SPEC,
    by_day,
    daily_prices,
    filter_known_companies,
    trading_calendar,
    with_returns,
)
from quotemill.plans.skew import join_lookup

TRADING_DAYS_PER_YEAR = 252

# SQL expressions for the start date of each standard chart range.
_RANGE_STARTS = {
    "1w": "date_sub(last_day, 7)",
    "1m": "add_months(last_day, -1)",
    "3m": "add_months(last_day, -3)",
    "6m": "add_months(last_day, -6)",
}

# Common split ratios, in new shares per old share. 100 is excluded because it indicates a misparsed decimal comma.
SPLIT_RATIOS = (1.5, 2, 2.5, 3, 4, 5, 8, 10, 20, 25, 50)

# A price level is the median over this many days, most of which must have data.
# A price jump that reverts within a month is treated as a data error.
_PRICE_LEVEL_WINDOW_DAYS = 5
_PRICE_ANOMALY_WINDOW_DAYS = 20

# A news-driven price move as large as a split increases turnover by more than this factor.
_TURNOVER_SPIKE_FACTOR = 5

# Drawdowns within this tolerance are treated as equal.
_DRAWDOWN_TOLERANCE = 1e-12


def returns_and_volatility(bars: DataFrame, length: int = 20) -> DataFrame:
    """Compute daily returns, the calendar days each spans, and the annualised volatility of the last ``length`` returns."""
    returns = extend(
        with_returns(daily_prices(bars)),
        gap_days=f"datediff(day, lag(day) OVER ({DAILY_WINDOW_SPEC}))",
    )
    rolling_stddev = moving_statistics("daily_return", by_day(), length)["deviation"]
    return returns.withColumn("volatility", rolling_stddev * TRADING_DAYS_PER_YEAR**0.5)


def trailing_returns(bars: DataFrame) -> DataFrame:
    """Compute each company's 1-week, 1-, 3- and 6-month, and all-time returns as of its own latest price."""
    prices = extend(daily_prices(bars), last_day="max(day) OVER (PARTITION BY cid)")
    last_price_sql = "max_by(price, day)"
    return_exprs = {
        f"return_{name}": f"{last_price_sql} / max_by(price, if(day <= {start}, day, NULL)) - 1"
        for name, start in _RANGE_STARTS.items()
    }
    return_exprs["return_all"] = f"{last_price_sql} / min_by(price, day) - 1"
    return aggregate(
        prices, ["cid", "last_day"], last_price=last_price_sql, **return_exprs
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each company's maximum drawdown, with its peak, trough and recovery dates."""
    window_sql = "OVER (PARTITION BY cid)"
    prices = extend(
        daily_prices(bars), fall=f"1 - price / max(price) OVER ({DAILY_WINDOW_SPEC})"
    )
    prices = extend(prices, drawdown=f"max(fall) {window_sql}")
    prices = extend(
        prices,
        trough_day=f"min(if(drawdown > 0 AND drawdown - fall <= {_DRAWDOWN_TOLERANCE}, day, NULL)) {window_sql}",
    )
    prices = extend(
        prices, peak=f"max(if(day <= trough_day, price, NULL)) {window_sql}"
    )
    return aggregate(
        prices,
        ["cid"],
        drawdown="max(drawdown)",
        peak_day="min(if(price = peak, day, NULL))",
        trough_day="max(trough_day)",
        recovery_day="min(if(day > trough_day AND price >= peak, day, NULL))",
    )


def split_adjusted_closes(bars: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Back-adjust daily prices for stock splits, which are inferred because the feed does not report them.

    A day has a ``split`` of n new shares per old share, where n or 1/n is in `SPLIT_RATIOS`, if

    - the price is divided by n that day, within ``tolerance``, and so is the weekly median, within twice that;
    - no day within a month has the inverse jump, which would mark the start or end of a run of bad prices;
    - turnover does not spike, as it would in a crash or a takeover.
    """

    def build_window_sql(start: int, end: int) -> str:
        bounds = (
            f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
            for offset in (start, end)
        )
        return f"OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN {' AND '.join(bounds)})"

    def build_median_sql(array_col: str) -> str:
        return f"if(2 * size({array_col}) > {_PRICE_LEVEL_WINDOW_DAYS}, sort_array({array_col})[size({array_col}) DIV 2], NULL)"

    valid_bars = filter_known_companies(bars).filter("close > 0")
    daily_stats = aggregate(
        valid_bars,
        ["cid", to_day("date")],
        price="max(close)",
        turnover="max(nullif(open * volume, 0))",
    )
    price_changes = extend(
        daily_stats,
        step=f"lag(price) OVER ({DAILY_WINDOW_SPEC}) / price",
        earlier=f"collect_list(price) {build_window_sql(-_PRICE_LEVEL_WINDOW_DAYS, -1)}",
        later=f"collect_list(price) {build_window_sql(0, _PRICE_LEVEL_WINDOW_DAYS - 1)}",
        surge=f"try_divide(avg(turnover) {build_window_sql(0, 2)}, avg(turnover) {build_window_sql(-_PRICE_ANOMALY_WINDOW_DAYS, -1)})",
    )
    ratios_sql = ", ".join(f"{ratio}D, 1 / {ratio}D" for ratio in SPLIT_RATIOS)
    candidates = extend(
        price_changes,
        ratio=f"get(filter(array({ratios_sql}), n -> abs(step / n - 1) <= {float(tolerance)}), 0)",
        level_step=f"{build_median_sql('earlier')} / {build_median_sql('later')}",
        big_steps=f"collect_list(if(step NOT BETWEEN 0.8 AND 1.25, step, NULL)) {build_window_sql(-_PRICE_ANOMALY_WINDOW_DAYS, _PRICE_ANOMALY_WINDOW_DAYS)}",
    )
    is_split_sql = f"""abs(level_step / ratio - 1) <= {2.0 * tolerance} AND coalesce(surge, 1) <= {_TURNOVER_SPIKE_FACTOR}
        AND NOT exists(big_steps, other -> abs(other * ratio - 1) <= {2.0 * tolerance})"""
    splits = candidates.selectExpr(
        "cid", "day", "price", f"if({is_split_sql}, ratio, NULL) AS split"
    )
    later_days_window = (
        Window.partitionBy("cid")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.withColumn(
        "adjusted_price",
        col("price") / coalesce(product("split").over(later_days_window), lit(1.0)),
    )


def filled_close_grid(bars: DataFrame) -> DataFrame:
    """Return each company's price on every trading day of its history, forward-filling missing days."""
    calendar = trading_calendar(bars)
    prices = daily_prices(bars).join(calendar, "day")
    # Explode each price up to the session before the next price, which avoids a cross join of companies and days.
    price_intervals = extend(
        prices, until=f"coalesce(lead(session) OVER ({DAILY_WINDOW_SPEC}) - 1, session)"
    )
    forward_filled = price_intervals.selectExpr(
        "cid",
        "price",
        "day AS priced_on",
        "explode(sequence(session, until)) AS session",
    )
    grid = forward_filled.join(calendar, "session")
    return grid.selectExpr(
        "cid", "day", "price", "priced_on", "day != priced_on AS filled"
    )


def change_from_last_bar(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each tick with the company's latest close from an earlier day, and the relative change since then.

    The as-of lookup runs once per company and day, so the ticks themselves need only an equi-join.
    """
    ticks_with_day = ticks.select("cid", "date", "value", to_day("date"))
    timeline = (
        ticks_with_day.select("cid", "day")
        .distinct()
        .unionByName(daily_prices(bars), allowMissingColumns=True)
    )
    # A tick day's placeholder row has a null price and sorts before that day's bar, so its frame has only earlier bars.
    window_sql = f"IGNORE NULLS OVER ({DAILY_WINDOW_SPEC}, price NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    previous_closes = extend(
        timeline,
        bar_day=f"last(if(price IS NULL, NULL, day)) {window_sql}",
        previous_close=f"last(price) {window_sql}",
    ).filter("price IS NULL")
    joined = join_lookup(
        ticks_with_day, previous_closes.drop("price"), ["cid", "day"], "left"
    )
    return extend(joined.drop("day"), change="value / previous_close - 1")
