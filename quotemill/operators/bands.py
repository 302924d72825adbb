"""Bollinger bands and breakout detection over full price histories."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, product
from pyspark.sql.types import StructType

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import (
    BAND_LENGTH,
    BAND_TOLERANCE,
    band_breakout_side,
    moving_statistics,
    with_bands,
)
from quotemill.operators.prices import (
    DAILY_WINDOW_SPEC,
    by_day,
    daily_prices,
    filter_known_companies,
    mean_prices,
    filter_priced_ticks,
)
from quotemill.plans.series import Series
from quotemill.schemas import NUMBER, schema


def rolling_tick_bands(ticks: DataFrame, length: int = BAND_LENGTH) -> DataFrame:
    """Compute each tick's moving average, standard deviation and bands over the company's last ``length`` ticks.

    Duplicates and nulls count towards the window size, and any window containing a null yields null.
    """
    tick_bands = _rolling_bands(ticks, "value", order=["date", "value"], length=length)
    return tick_bands.selectExpr(
        "cid", "position", "date", "value", "sma", "deviation AS std", "lower", "upper"
    )


def rolling_daily_bands(bars: DataFrame, length: int = BAND_LENGTH) -> DataFrame:
    """Return each close with both the bands stored on its bar and bands computed over a rolling window."""
    daily_bands = _rolling_bands(
        filter_known_companies(bars),
        "close",
        order=["date", "close", "mean", "std"],
        length=length,
    )
    all_bands = with_bands(
        daily_bands, "mean", "std", prefix="stored_"
    ).withColumnRenamed("mean", "stored_centre")
    return all_bands.select(
        "cid",
        "position",
        "date",
        "close",
        "stored_centre",
        "stored_lower",
        "stored_upper",
        "sma",
        "lower",
        "upper",
    )


def daily_band_breakouts(bars: DataFrame) -> DataFrame:
    """Return daily prices with their rolling bands and the breakout ``side``, if any."""
    daily_bands = with_bands(
        daily_prices(bars).withColumns(moving_statistics("price", by_day()))
    )
    return daily_bands.withColumn("side", band_breakout_side("price", scale="price"))


def band_trades(bars: DataFrame) -> DataFrame:
    """Backtest buying below the lower band and selling above the moving average, filling at the next daily price.

    Open trades are valued at the last price. ``equity`` compounds a company's trade returns, ignoring trading costs.
    """
    tolerance = f"{BAND_TOLERANCE} * price"
    # Buy and sell signals are mutually exclusive, so a position is held exactly when the latest signal was a buy.
    signal_expr = f"CASE WHEN side = 'below' THEN true WHEN price - sma > {tolerance} THEN false END"
    positions = extend(
        daily_band_breakouts(bars),
        holding=f"coalesce(last({signal_expr}) IGNORE NULLS OVER ({DAILY_WINDOW_SPEC}), false)",
        entry_day=f"lead(day) OVER ({DAILY_WINDOW_SPEC})",
        entry_price=f"lead(price) OVER ({DAILY_WINDOW_SPEC})",
        last_price="max_by(price, day) OVER (PARTITION BY cid)",
    )
    signals = extend(
        positions, turns=f"holding != lag(holding, 1, false) OVER ({DAILY_WINDOW_SPEC})"
    ).filter("turns")
    exit_exprs = {
        f"exit_{name}": f"lead(entry_{name}) OVER ({DAILY_WINDOW_SPEC})"
        for name in ("day", "price")
    }
    with_exits = extend(signals.filter("entry_day IS NOT NULL"), **exit_exprs)
    trades = extend(
        with_exits.filter("holding"),
        trade_return="coalesce(exit_price, last_price) / entry_price - 1",
    )
    equity = product(1 + col("trade_return")).over(by_day()).alias("equity")
    return trades.select(
        "cid",
        "entry_day",
        "entry_price",
        "exit_day",
        "exit_price",
        "trade_return",
        equity,
    )


def band_breakouts(bars: DataFrame, holding_days: int = 5) -> DataFrame:
    """Group consecutive priced days outside the same band into breakouts.

    ``later_return`` is the forward return over ``holding_days`` priced days from the start of each breakout.
    """
    daily_bands = extend(
        daily_band_breakouts(bars),
        turns=f"NOT side <=> lag(side) OVER ({DAILY_WINDOW_SPEC})",
        later_return=f"lead(price, {holding_days}) OVER ({DAILY_WINDOW_SPEC}) / price - 1",
    )
    breakout_days = extend(
        daily_bands.filter("side IS NOT NULL"),
        first_day=f"max(if(turns, day, NULL)) OVER ({DAILY_WINDOW_SPEC})",
    )
    return aggregate(
        breakout_days,
        ["cid", "first_day", "side"],
        last_day="max(day)",
        days="count(*)",
        entry_price="min_by(price, day)",
        later_return="min_by(later_return, day)",
    ).select(
        "cid", "first_day", "last_day", "side", "days", "entry_price", "later_return"
    )


def exponential_bands(ticks: DataFrame, span: int = BAND_LENGTH) -> DataFrame:
    """Compute the exponential moving average (EMA) and bands of each company's mean price per timestamp."""
    if span < 2:
        raise ValueError("the span must be at least 2")
    alpha = 2 / (span + 1)
    # A price's weight underflows after this many rows, so a chunk of a skewed company's series
    # with this much lookback gives the same results as its full history.
    lookback = math.ceil(math.log(sys.float_info.min) / math.log(1 - alpha))

    def compute_ema(prices: DataFrame) -> DataFrame:
        output_schema = StructType(
            [*prices.schema, *schema(ema=NUMBER, deviation=NUMBER)]
        )
        return prices.mapInArrow(
            lambda batches: _append_ema(batches, alpha), output_schema
        )

    smoothed = (
        Series.split(filter_priced_ticks(ticks), ["cid"])
        .combine(["date"], mean_prices)
        .scan(["date"], compute_ema, before=lookback)
    )
    return with_bands(smoothed, centre="ema").select(
        "cid", "date", "price", "ema", "lower", "upper"
    )


def _rolling_bands(
    rows: DataFrame, column: str, order: list[str], length: int
) -> DataFrame:
    """Return ``cid`` and the ``order`` columns with each row's ``position`` and the rolling bands of ``column``."""
    series = Series.split(rows.select("cid", *order), ["cid"])
    rolling_stats = series.slide(
        order,
        lambda window: moving_statistics(column, window, length),
        before=length - 1,
        position="position",
    )
    return with_bands(rolling_stats.rows())


def _append_ema(
    batches: Iterator[pa.RecordBatch], alpha: float
) -> Iterator[pa.RecordBatch]:
    """Append ``ema`` and ``deviation`` columns, carrying state across batches."""
    last_ema = last_variance = 0.0
    for batch in filter(len, batches):
        price = batch["price"].to_numpy()
        decay = np.where(
            batch["restart"].to_numpy(zero_copy_only=False), 0.0, 1 - alpha
        )
        ema = _solve_linear_recurrence(last_ema, decay, (1 - decay) * price)
        residual = price - np.append(last_ema, ema[:-1])
        variance = _solve_linear_recurrence(
            last_variance, decay, decay * alpha * residual * residual
        )
        last_ema, last_variance = ema[-1], variance[-1]
        yield batch.append_column("ema", pa.array(ema)).append_column(
            "deviation", pa.array(np.sqrt(variance))
        )


def _solve_linear_recurrence(
    initial: float, decay: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Solve ``x[i] = decay[i] * x[i - 1] + inputs[i]`` with a vectorized prefix scan (recursive doubling)."""
    decay, total = decay.copy(), inputs.copy()
    stride = 1
    while stride < len(total):
        total[stride:] += decay[stride:] * total[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return total + decay * initial
