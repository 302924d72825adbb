"""Analytics queries over the full price history: Bollinger bands, candles, returns and market metrics."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import bands, candles, market, performance
from quotemill.sources.datasets import read_table, read_tables


def rolling_bands_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-tick moving average and Bollinger bands for each tick."""
    return bands.rolling_tick_bands(read_table(spark, data_dir, "stocks"))


def rolling_bands_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its stored bands and computed 20-bar Bollinger bands."""
    return bands.rolling_daily_bands(read_table(spark, data_dir, "daystocks"))


def exponential_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and bands (span 20) for each tick series."""
    return bands.exponential_bands(read_table(spark, data_dir, "stocks"))


def backtest_band_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying below the lower band and selling above the average, listing trades with compounded returns."""
    return bands.band_trades(read_table(spark, data_dir, "daystocks"))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the daily close stays outside its 20-day Bollinger bands."""
    return bands.band_breakouts(read_table(spark, data_dir, "daystocks"))


def bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily OHLC bars with the mean and standard deviation of the tick prices."""
    return candles.bars_from_ticks(read_table(spark, data_dir, "stocks"))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) per company and day."""
    return candles.daily_vwap(read_table(spark, data_dir, "stocks"))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly candles for long-range charts."""
    return candles.period_candles(read_table(spark, data_dir, "daystocks"))


def tick_change_from_last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its relative change from the company's previous close."""
    return performance.change_from_last_bar(
        *read_tables(spark, data_dir, "stocks", "daystocks")
    )


def filled_close_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each company's closes to the shared trading calendar, forward-filling missing days."""
    return performance.filled_close_grid(read_table(spark, data_dir, "daystocks"))


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their annualised 20-day volatility."""
    return performance.returns_and_volatility(read_table(spark, data_dir, "daystocks"))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's trailing returns over the standard chart ranges."""
    return performance.trailing_returns(read_table(spark, data_dir, "daystocks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's maximum drawdown and its recovery date."""
    return performance.max_drawdown(read_table(spark, data_dir, "daystocks"))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stock splits from daily closes and back-adjust the closes to the current share basis."""
    return performance.split_adjusted_closes(read_table(spark, data_dir, "daystocks"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers per market and day."""
    return market.top_movers(*read_tables(spark, data_dir, "daystocks", "companies"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index for each market."""
    return market.market_index(*read_tables(spark, data_dir, "daystocks", "companies"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta of each company's daily returns against the rest of the market."""
    return market.market_beta(read_table(spark, data_dir, "daystocks"))
