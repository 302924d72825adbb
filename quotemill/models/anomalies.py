"""Per-company anomaly detection on trading days."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import to_day
from quotemill.functions.vectors import double_literal
from quotemill.operators.prices import DAILY_WINDOW_SPEC, filter_known_companies
from quotemill.plans.scratch import stage_with_metrics

# The minimum scale of each daily measure, so that an inactive stock's first small move is not flagged.
_MEASURE_MIN_SCALES = {"return": 0.002, "range": 0.01, "volume": 0.1, "activity": 0.15}

# A normal distribution's interquartile range, in standard deviations.
_NORMAL_IQR = 1.349

# Z-scores are clipped to this magnitude when estimating the correlation, so that outliers do not distort it.
_Z_SCORE_CLIP = 3

# Shrinkage of the correlation matrix towards the identity, which keeps it invertible.
_SHRINKAGE = 0.05

# The Mahalanobis distance exceeded on one day in 10,000, given four normally distributed measures.
ANOMALY_THRESHOLD = 4.85


def score_daily_anomalies(
    bars: DataFrame,
    ticks: DataFrame,
    min_days: int = 20,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute an anomaly score for each company and day with a price, relative to that company's typical day.

    Return, range, volume and tick activity each get a robust z-score from the company's median and quartiles;
    it is null if the measure is missing or the company has fewer than ``min_days`` observations. ``score`` is
    their Mahalanobis distance under the market-wide correlation matrix, so a rare combination, such as a wide
    range on no volume, scores higher than a common one. On ``unusual`` days, ``cause`` names the measure with
    the largest absolute z-score.
    """
    z = {name: f"coalesce({name}_z, 0)" for name in _MEASURE_MIN_SCALES}
    clipped = {
        name: f"greatest(least({z[name]}, {_Z_SCORE_CLIP}), -{_Z_SCORE_CLIP})"
        for name in _MEASURE_MIN_SCALES
    }
    pairs = list(product(_MEASURE_MIN_SCALES, repeat=2))
    daily, moments = stage_with_metrics(
        _compute_z_scores(_compute_daily_measures(bars, ticks), min_days),
        **{
            f"{a}_{b}": f"coalesce(avg({clipped[a]} * {clipped[b]}), 0)"
            for a, b in pairs
        },
    )
    weights = _inverse_correlation(
        np.reshape(
            [moments[f"{a}_{b}"] for a, b in pairs], (len(_MEASURE_MIN_SCALES), -1)
        )
    )
    terms = [
        f"{double_literal(weight)} * {z[a]} * {z[b]}"
        for weight, (a, b) in zip(weights.flat, pairs, strict=True)
    ]
    scored = extend(daily, score=f"sqrt({' + '.join(terms)})").withColumn(
        "unusual", col("score") > threshold
    )
    magnitudes = ", ".join(
        f"struct(abs({z[name]}) AS size, '{name}' AS name)"
        for name in _MEASURE_MIN_SCALES
    )
    return extend(scored, cause=f"if(unusual, greatest({magnitudes}).name, NULL)")


def _compute_daily_measures(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the four measures for each company and day with a price, transformed to be roughly normal."""
    daily = aggregate(
        filter_known_companies(bars).filter("close > 0"),
        ["cid", to_day("date")],
        price="max(close)",
        range="sqrt(max(if(0 < low AND low <= high, 2 * (high - low) / (high + low), NULL)))",
        volume="ln(1 + greatest(max(volume), 0))",
    )
    log_counts = aggregate(
        filter_known_companies(ticks), ["cid", to_day("date")], activity="ln(count(*))"
    )
    # The feed's capture rate changes over time, so activity is relative to the daily median, which is robust to
    # a spike in one company. There is one median per calendar day, which bounds the broadcast size.
    medians = broadcast(
        aggregate(log_counts, ["day"], usual="percentile_approx(activity, 0.5)")
    )
    activity = log_counts.join(medians, "day").selectExpr(
        "cid", "day", "activity - usual AS activity"
    )
    measures = daily.join(activity, ["cid", "day"], "left")
    return measures.withColumn(
        "return", expr(f"ln(price / lag(price) OVER ({DAILY_WINDOW_SPEC}))")
    )


def _compute_z_scores(measures: DataFrame, min_days: int) -> DataFrame:
    window = "OVER (PARTITION BY cid)"
    quartiles, z_scores = {}, []
    for name, min_scale in _MEASURE_MIN_SCALES.items():
        has_min_days = f"count(`{name}`) {window} >= {min_days}"
        quartiles[f"{name}_q"] = (
            f"if({has_min_days}, percentile(`{name}`, array(0.25, 0.5, 0.75)) {window}, NULL)"
        )
        scale = f"greatest(({name}_q[2] - {name}_q[0]) / {_NORMAL_IQR}, {min_scale})"
        z_scores.append(f"(`{name}` - {name}_q[1]) / {scale} AS {name}_z")
    return extend(measures, **quartiles).selectExpr("cid", "day", *z_scores)


def _inverse_correlation(moments: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(np.diag(moments), 1e-12))
    correlation = (1 - _SHRINKAGE) * moments / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1.0)
    return np.linalg.inv(correlation)
