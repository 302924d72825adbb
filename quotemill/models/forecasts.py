"""Next-day forecasts of the trading range and of the probability of a Bollinger band breakout.

Both models are shared by all companies. They are trained on the days before a cutoff, then applied to
and evaluated on the days from the cutoff onwards. Features use only earlier days.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import BAND_LENGTH, BAND_STD_MULTIPLIER
from quotemill.functions.times import to_day
from quotemill.functions.vectors import dot_product, double_literal
from quotemill.operators.bands import daily_band_breakouts
from quotemill.operators.prices import (
    DAILY_WINDOW_SPEC,
    filter_known_companies,
    with_returns,
)
from quotemill.plans.scratch import stage_with_metrics

log = logging.getLogger(__name__)

# Days of history required before a company is forecast.
WARM_UP_DAYS = 20


@dataclass(frozen=True)
class Forecast:
    """Predictions for the held-out days, with their evaluation metrics and the ``method`` used."""

    rows: DataFrame
    quality: dict[str, float | str | None]


def forecast_daily_range(bars: DataFrame, cutoff: date) -> Forecast:
    """Predict each day's range relative to its mid-price, with the previous day's range as the ``baseline``.

    The model regresses on the last day, week, month and quarter (Corsi, 2009). It uses square roots to
    reduce the effect of outliers, and excludes ``close``, which would leak the next day's open.
    """
    daily = aggregate(
        filter_known_companies(bars).filter("0 < low AND low <= high"),
        ["cid", to_day("date")],
        actual="(max(high) - min(low)) / ((max(high) + min(low)) / 2)",
        activity="ln(1 + greatest(max(volume), 0))",
    )
    features = [
        f"avg(sqrt(actual)) {_trailing_window(days)}" for days in (1, 5, 20, 60)
    ]
    features.append(
        f"avg(activity) {_trailing_window(1)} - avg(activity) {_trailing_window(20)}"
    )
    labelled = extend(
        daily, baseline=f"lag(actual) OVER ({DAILY_WINDOW_SPEC})", label="sqrt(actual)"
    )
    examples, train_stats = _stage_examples(
        labelled, features, ["actual", "baseline"], cutoff
    )
    if train_stats["size"]:
        method = "linear regression"
        score = _fit(LinearRegression(solver="normal", regParam=1e-6), examples, cutoff)
    else:
        method = "last month's level"
        score = "features[2]"
        log.warning(
            "range forecast: no day before %s to learn from, so the forecast is the %s",
            cutoff,
            method,
        )
    predictions = examples.filter(col("day") >= cutoff).selectExpr(
        "cid", "day", "actual", "baseline", f"pow(greatest({score}, 0), 2) AS predicted"
    )
    errors = aggregate(
        predictions,
        [],
        model_error="avg(abs(predicted - actual))",
        baseline_error="avg(abs(baseline - actual))",
    )
    metrics = errors.first().asDict() | {"method": method}
    log.info("range forecast, held-out mean absolute errors: %s", metrics)
    return Forecast(predictions, metrics)


def predict_band_exit(bars: DataFrame, cutoff: date) -> Forecast:
    """Predict the ``probability`` that each daily price is ``outside`` its 20-day Bollinger bands.

    Nineteen of the window's prices are known the day before, which determines the breakout thresholds for the
    twentieth. A logistic regression is trained on the distances to those thresholds, in typical daily moves.
    """
    lookback = BAND_LENGTH - 1
    # Solving |price - mean| = multiplier * stddev for the new price gives this many stddevs of the known prices.
    exit_stddevs = BAND_STD_MULTIPLIER * math.sqrt(
        (lookback - 1)
        / lookback
        / ((lookback / BAND_LENGTH) ** 2 - BAND_STD_MULTIPLIER**2 / BAND_LENGTH)
    )
    prev_price = f"lag(price) OVER ({DAILY_WINDOW_SPEC})"
    labelled = extend(
        with_returns(daily_band_breakouts(bars)),
        label="CAST(side IS NOT NULL AS DOUBLE)",
        room=f"{exit_stddevs} * stddev_samp(price) {_trailing_window(lookback)}",
        lean=f"abs({prev_price} - avg(price) {_trailing_window(lookback)})",
        move=f"{prev_price} * avg(least(abs(daily_return), 0.2)) {_trailing_window(40)}",
    )
    # Clip the distances to the nearer and the farther band where the outcome is almost certain.
    near, far = (
        f"greatest(least(try_divide(room {sign} lean, move), 12), -6)" for sign in "-+"
    )
    examples, train_stats = _stage_examples(
        labelled, [near, f"asinh({near})", f"asinh({far})"], [], cutoff
    )
    if train_stats["varies"]:
        method = "logistic regression"
        score = _fit(
            LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=30), examples, cutoff
        )
    else:
        method = "fixed curve"
        score = "-1.3 * features[0]"
        log.warning(
            "band exit model: the days before %s do not show both outcomes, so a %s stands in",
            cutoff,
            method,
        )
    held_out = extend(
        examples.filter(col("day") >= cutoff), probability=f"1 / (1 + exp(-({score})))"
    )
    metrics = (
        aggregate(
            held_out,
            [],
            outside_share="avg(label)",
            mean_probability="avg(probability)",
        )
        .first()
        .asDict()
    )
    has_both_labels = 0 < (metrics["outside_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics["area_under_roc"] = (
        evaluator.evaluate(held_out) if has_both_labels else None
    )
    metrics["method"] = method
    log.info("band exit model, held-out quality: %s", metrics)
    return Forecast(
        held_out.selectExpr("cid", "day", "label = 1 AS outside", "probability"),
        metrics,
    )


def _trailing_window(days: int) -> str:
    """Return a SQL window over a company's previous ``days`` rows, excluding the current one."""
    return f"OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def _stage_examples(
    df: DataFrame, features: list[str], extra_cols: list[str], cutoff: date
) -> tuple[DataFrame, dict]:
    """Stage the rows past the warm-up period with their features.

    Also returns the training set's ``size`` and whether its label ``varies``.
    """
    featurized = extend(
        df,
        features=f"array({', '.join(features)})",
        age=f"row_number() OVER ({DAILY_WINDOW_SPEC})",
    )
    examples = featurized.filter(col("age") > WARM_UP_DAYS).select(
        "cid", "day", "label", *extra_cols, "features"
    )
    train_label = f"if(day < DATE '{cutoff.isoformat()}', label, NULL)"
    return stage_with_metrics(
        examples,
        size=f"count({train_label})",
        varies=f"min({train_label}) < max({train_label})",
    )


def _fit(
    estimator: LinearRegression | LogisticRegression, examples: DataFrame, cutoff: date
) -> str:
    """Train on the days before the cutoff, and return the model's linear score as SQL."""
    training = examples.filter(col("day") < cutoff).select(
        "label", array_to_vector("features").alias("features")
    )
    model = estimator.fit(training)
    return f"{double_literal(model.intercept)} + {dot_product('features', model.coefficients.toArray())}"
