"""Return profiles: each company's recent daily returns as a vector whose dot products are correlations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemill.functions.aggregates import aggregate
from quotemill.operators.prices import daily_returns, trading_days
from quotemill.plans.scratch import stage_with_count


@dataclass(frozen=True)
class ReturnProfiles:
    """Normalized return vectors, one per company.

    ``rows`` has ``size`` rows with columns ``cid``, ``returns`` (the return count) and ``profile``
    (an array of ``length`` elements).
    """

    rows: DataFrame
    size: int
    length: int


def build_return_profiles(
    bars: DataFrame, days: int = 60, min_returns: int = 40
) -> ReturnProfiles:
    """Build mean-centred, L2-normalized return vectors over the latest ``days`` trading days.

    Missing returns are filled with 0. Companies with constant returns or fewer than ``min_returns``
    returns in the window are excluded.
    """
    recent_days = trading_days(bars)[-days:]
    length = max(len(recent_days), 1)
    in_window = col("day") >= recent_days[0] if recent_days else lit(False)
    mean_expr = f"sum(daily_return) / {length}"
    # Sum of squared deviations: that of the observed returns, plus a correction for the zero-filled days.
    sum_of_squares = f"count(*) * (var_pop(daily_return) + pow(avg(daily_return), 2) * (1 - count(*) / {length}))"
    return_stats = aggregate(
        daily_returns(bars).filter(in_window),
        ["cid"],
        returns="count(*)",
        varies="max(daily_return) > min(daily_return)",
        centre=mean_expr,
        norm=f"sqrt({sum_of_squares})",
        by_day="map_from_entries(collect_list(struct(day, daily_return)))",
    ).filter(f"returns >= {min_returns} AND varies")
    days_expr = f"CAST(array({', '.join(repr(str(day)) for day in recent_days)}) AS ARRAY<DATE>)"
    profile_expr = f"transform({days_expr}, day -> (coalesce(by_day[day], 0) - centre) / norm) AS profile"
    return ReturnProfiles(
        *stage_with_count(return_stats.selectExpr("cid", "returns", profile_expr)),
        length,
    )


def as_matrix(profiles: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of profiles to a NumPy matrix with one row per profile."""
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)
