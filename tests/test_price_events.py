"""Test stock split and duplicate series detection on synthetic data, and the band backtest against a simulation."""

from datetime import timedelta
from statistics import mean, stdev

import pytest

from quotemill import schemas
from quotemill.operators.performance import split_adjusted_closes
from quotemill.operators.tick_audits import find_duplicate_series
from quotemill.queries.analytics import backtest_band_strategy
from quotemill.queries.common_sql import DAILY_PRICES
from tests.building import arrow, at, create_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_duckdb_query

START = at("2024-01-01")

# Each scenario is (closing prices, volume from the eleventh day onwards, expected split ratio).
SPLIT_SCENARIOS = {
    "two for one": ([100] * 10 + [50] * 10, 200, 2),
    "three for two": ([90] * 10 + [60] * 10, 150, 1.5),
    "one for ten": ([2] * 10 + [20] * 10, 10, 0.1),
    "crash": ([100] * 10 + [17] * 10, 100, None),
    "crash to exactly half": ([100] * 10 + [50] * 10, 3000, None),
    "two bad days at the end": ([10, 10, 10, 10, 1000, 1000, 10], 100, None),
    "a bad week": ([10] * 10 + [100] * 6 + [10] * 10, 100, None),
}


def test_detects_splits_and_ignores_crashes_and_bad_prices(spark):
    bars = [
        {
            "date": START + timedelta(day),
            "cid": cid,
            "open": close,
            "close": close * (1 + day % 3 / 100),
        }
        | {"volume": volume if day >= 10 else 100}
        for cid, (closes, volume, _) in enumerate(SPLIT_SCENARIOS.values())
        for day, close in enumerate(closes)
    ]
    actual = (
        split_adjusted_closes(create_df(spark, schemas.BARS, bars))
        .toPandas()
        .sort_values("day")
    )
    for cid, (name, (_, _, split_ratio)) in enumerate(SPLIT_SCENARIOS.items()):
        company_pdf = actual[actual.cid == cid].reset_index()
        assert company_pdf.split.dropna().to_dict() == (
            {10: split_ratio} if split_ratio else {}
        ), name
        expected_factors = [
            split_ratio if split_ratio and day < 10 else 1 for day in company_pdf.index
        ]
        assert (
            company_pdf.price / company_pdf.adjusted_price
        ).tolist() == pytest.approx(expected_factors)


def test_detects_duplicate_series_with_null_volumes(at_scale):
    ticks = [
        (START + timedelta(minutes=minute), cid, 1.0 + minute, None)
        for minute in range(30)
        for cid in (1, 2)
    ]
    assert collect_sorted_tuples(
        find_duplicate_series(
            create_df(at_scale, schemas.TICKS, ticks + ticks[:2] * 40)
        )
    ) == [(2, 1, 30, 30)]


def _simulate_trades(cid: int, days: list, prices: list[float]) -> list[dict]:
    trades, in_position, equity = [], False, 1.0
    for day_index in range(19, len(prices) - 1):
        price = prices[day_index]
        window = prices[day_index - 19 : day_index + 1]
        if in_position and price - mean(window) > 1e-6 * price:
            trades[-1] |= {
                "exit_day": days[day_index + 1],
                "exit_price": prices[day_index + 1],
            }
            in_position = False
        elif (
            not in_position and mean(window) - 2 * stdev(window) - price > 1e-6 * price
        ):
            trades.append(
                {
                    "cid": cid,
                    "entry_day": days[day_index + 1],
                    "entry_price": prices[day_index + 1],
                }
            )
            in_position = True
    for trade in trades:
        growth_factor = trade.get("exit_price", prices[-1]) / trade["entry_price"]
        equity *= growth_factor
        trade |= {"trade_return": growth_factor - 1, "equity": equity}
    return trades


def test_backtest_matches_day_by_day_simulation(spark, sample_dir):
    history_sql = f"SELECT cid, list(day ORDER BY day), list(price ORDER BY day) FROM {DAILY_PRICES} GROUP BY cid"
    price_histories = run_duckdb_query(sample_dir, history_sql)
    expected_trades = [
        trade
        for row in price_histories.to_pylist()
        for trade in _simulate_trades(*row.values())
    ]
    actual_df = backtest_band_strategy(spark, sample_dir)
    assert len(expected_trades) > 100
    assert_same_rows(actual_df, arrow(actual_df.schema, expected_trades))
