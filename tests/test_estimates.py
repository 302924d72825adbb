"""Check recurrences and sketches against brute-force results, since they have no exact SQL equivalent."""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from quotemill import schemas, settings
from quotemill.operators.bands import exponential_bands
from quotemill.plans.series import SCAN_CHUNK_FACTOR
from quotemill.queries import analytics, audits
from quotemill.queries.common_sql import MEAN_PRICES
from quotemill.session import derived_session
from tests.building import at, create_df
from tests.comparing import assert_same_rows, run_duckdb_query

parametrize_datasets = pytest.mark.parametrize(
    ("session", "data"), [("spark", "sample_dir"), ("at_scale", "awkward_dir")]
)


def _compute_expected_ema(prices: list[dict], span: int) -> pa.Table:
    alpha, state_by_cid, rows = 2 / (span + 1), {}, []
    for row in sorted(prices, key=lambda row: row["date"]):
        ema, variance = state_by_cid.get(row["cid"], (row["price"], 0.0))
        delta = row["price"] - ema
        ema, variance = state_by_cid[row["cid"]] = ema + alpha * delta, (1 - alpha) * (
            variance + alpha * delta**2
        )
        rows.append(
            row
            | {
                "ema": ema,
                "lower": ema - 2 * math.sqrt(variance),
                "upper": ema + 2 * math.sqrt(variance),
            }
        )
    return pa.Table.from_pylist(rows)


@parametrize_datasets
def test_exponential_bands_match_reference_recurrence(request, session, data):
    spark, data_dir = map(request.getfixturevalue, (session, data))
    expected = _compute_expected_ema(
        run_duckdb_query(data_dir, f"FROM {MEAN_PRICES}").to_pylist(), span=20
    )
    assert_same_rows(analytics.exponential_bands(spark, data_dir), expected)


def test_chunking_hot_key_series_longer_than_ema_lookback_preserves_results(at_scale):
    session = derived_session(
        at_scale, {settings.CHUNK_ROWS.key: 500 // SCAN_CHUNK_FACTOR}
    )
    values = np.random.default_rng(5).normal(10, 1, 4000)
    values[[499, 1500, 2990]] = 1e12
    prices = [
        {"cid": 1, "date": at("2024-01-02") + timedelta(seconds=n), "price": value}
        for n, value in enumerate(values)
    ]
    ticks_df = create_df(
        session, schemas.TICKS, [(row["date"], 1, row["price"], None) for row in prices]
    )
    assert_same_rows(
        exponential_bands(ticks_df, span=3), _compute_expected_ema(prices, span=3)
    )


@parametrize_datasets
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    request, session, data
):
    spark, data_dir = map(request.getfixturevalue, (session, data))
    ticks = run_duckdb_query(
        data_dir,
        "SELECT cid, strftime(date, '%Y-%m') AS month, value FROM stocks WHERE value IS NOT NULL",
    )
    monthly_prices = {
        key: np.sort(group.value)
        for key, group in ticks.to_pandas().groupby(["cid", "month"])
    }
    estimates = audits.approx_price_quantiles(spark, data_dir).collect()
    assert sorted((row.cid, row.month) for row in estimates) == sorted(monthly_prices)
    for row in estimates:
        values = monthly_prices[row.cid, row.month]
        assert row.ticks == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


@parametrize_datasets
def test_coverage_estimates_are_within_five_percent(request, session, data):
    spark, data_dir = map(request.getfixturevalue, (session, data))
    exact_counts = run_duckdb_query(
        data_dir,
        """SELECT period, count(*) AS ticks, count(DISTINCT cid) AS companies, count(DISTINCT date) AS captures
           FROM (SELECT *, unnest([strftime(date, '%Y-%m-%d'), strftime(date, '%Y-%m'), 'all']) AS period FROM stocks)
           GROUP BY period ORDER BY period""",
    )
    for actual, expected in zip(
        sorted(audits.approx_feed_coverage(spark, data_dir).collect()),
        exact_counts.to_pylist(),
        strict=True,
    ):
        assert (actual.period, actual.ticks) == (expected["period"], expected["ticks"])
        assert (actual.companies, actual.captures) == pytest.approx(
            (expected["companies"], expected["captures"]), rel=0.05, abs=2
        )
