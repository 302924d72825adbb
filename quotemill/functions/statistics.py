"""Rolling statistics, Bollinger bands and correlation, with shared edge-case handling."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    row_number,
    stddev_samp,
    when,
)

from quotemill.functions.aggregates import extend

# Bollinger bands: the 20-period moving average, plus and minus two standard deviations.
BAND_LENGTH = 20
BAND_STD_MULTIPLIER = 2

# Relative tolerance for band breakouts; smaller differences are floating-point noise.
BAND_TOLERANCE = 1e-6

# A series whose range is no greater than this is treated as constant, so its correlation is undefined.
CONSTANT_RANGE_TOLERANCE = 1e-9


def moving_statistics(
    column: str, window: WindowSpec, length: int = BAND_LENGTH
) -> dict[str, Column]:
    """Return ``sma`` and sample ``deviation`` over the last ``length`` rows; null unless all of them have a value.

    Spark recomputes the aggregate for every window frame. Replacing null with NaN propagates a missing value to
    every frame that contains it, avoiding the cost of a count or a null check on each addition.
    """
    frame = window.rowsBetween(1 - length, 0)
    value = coalesce(column, lit(math.nan))
    has_full_window = row_number().over(window) >= length
    statistics = {
        "sma": F.sum(value).over(frame) / length,
        "deviation": stddev_samp(value).over(frame),
    }
    return {
        name: when(has_full_window, nanvl(statistic, lit(None)))
        for name, statistic in statistics.items()
    }


def with_bands(
    rows: DataFrame, centre: str = "sma", spread: str = "deviation", prefix: str = ""
) -> DataFrame:
    """Add ``lower`` and ``upper`` band columns at ``centre`` minus and plus twice the ``spread``."""
    return extend(
        rows,
        **{
            f"{prefix}lower": f"{centre} - {BAND_STD_MULTIPLIER} * {spread}",
            f"{prefix}upper": f"{centre} + {BAND_STD_MULTIPLIER} * {spread}",
        },
    )


def band_breakout_side(price: str, scale: str) -> Column:
    """Return 'above' or 'below' if the price is outside its ``lower`` and ``upper`` bands, otherwise null."""
    tolerance = f"{BAND_TOLERANCE} * abs({scale})"
    return expr(
        f"CASE WHEN {price} - upper > {tolerance} THEN 'above' WHEN lower - {price} > {tolerance} THEN 'below' END"
    )


def correlation_aggregates(a: str, b: str) -> dict[str, str]:
    """Return the SQL aggregates that `correlation` requires for two non-null columns."""
    return {
        "points": "count(*)",
        "mean_a": f"avg({a})",
        "mean_b": f"avg({b})",
        "variance_a": f"var_pop({a})",
        "variance_b": f"var_pop({b})",
        "covariance": f"covar_pop({a}, {b})",
        "low_a": f"min({a})",
        "low_b": f"min({b})",
        "high_a": f"max({a})",
        "high_b": f"max({b})",
    }


def correlation() -> Column:
    """Compute the Pearson correlation ``corr`` from `correlation_aggregates`; null if either series is constant.

    Spark's built-in ``corr`` raises on a constant series in ANSI mode, and returns noise for a nearly constant one.
    """
    return expr(
        f"CASE WHEN high_a - low_a > {CONSTANT_RANGE_TOLERANCE} AND high_b - low_b > {CONSTANT_RANGE_TOLERANCE} "
        "THEN greatest(-1D, least(1D, covariance / (sqrt(variance_a) * sqrt(variance_b)))) END AS corr"
    )
