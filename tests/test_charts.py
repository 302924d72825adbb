"""Tests for the entry points that build a single chart, comparison or summary."""

from datetime import timedelta

import pytest

from quotemill import schemas
from quotemill.operators import charts, correlation, summaries
from quotemill.operators.requests import Selection
from quotemill.queries import charts as chart_queries
from quotemill.queries.charts_sql import CHART_SERIES
from quotemill.sources.datasets import read_tables
from tests.building import at, create_df, records, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_duckdb_query

MARKET_OPEN = at("2024-01-02 09:00")


def _make_ticks_df(spark, prices_by_cid: dict[int, list]):
    rows = [
        (MARKET_OPEN + timedelta(minutes=minute), cid, price, 1)
        for cid, prices in prices_by_cid.items()
        for minute, price in enumerate(prices)
    ]
    return create_df(spark, schemas.TICKS, rows[::-1])


def test_price_chart_matches_reference_sql_on_every_code_path(spark, awkward_dir):
    ticks_df, bars_df = read_tables(spark, awkward_dir, "stocks", "daystocks")
    picks = records(awkward_dir, "chart_picks")
    cases_by_path = {}
    for request in records(awkward_dir, "chart_requests"):
        cids = [
            pick["cid"] for pick in picks if pick["request_id"] == request["request_id"]
        ]
        selection = Selection.of(cids, request["start_date"], request["end_date"])
        flags = selection.is_long, bool(request["candles"]), bool(request["bands"])
        code_path = selection.is_complete and (len(selection.cids) > 1 or flags)
        cases_by_path.setdefault(code_path, (request, selection))
    assert len(cases_by_path) >= 8
    for request, selection in cases_by_path.values():
        reference_sql = f"SELECT * EXCLUDE (request_id) FROM ({CHART_SERIES}) WHERE request_id = {request['request_id']}"
        chart = charts.price_chart(
            ticks_df, bars_df, selection, request["candles"], request["bands"]
        ).toArrow()
        assert chart["date"].to_pylist() == sorted(chart["date"].to_pylist())
        assert_same_rows(chart, run_duckdb_query(awkward_dir, reference_sql))


def test_bollinger_bands_require_twenty_values_in_range(spark):
    ticks_df = _make_ticks_df(spark, {1: [*range(1, 22), None]})
    bars_df = create_df(spark, schemas.BARS, [])
    chart = charts.price_chart(
        ticks_df, bars_df, Selection.of([1], "2024-01-02", "2024-01-03"), bands=True
    ).collect()
    assert [point.centre for point in chart] == [None] * 19 + [10.5, 11.5, None]
    assert (chart[19].lower, chart[19].upper) == pytest.approx((-1.332160, 22.332160))


def test_end_date_without_time_defaults_to_start_of_day(spark):
    ticks_df = _make_ticks_df(spark, {1: [1, 2]})
    assert Selection.of([1], "2024-01-02", "2024-01-02").rows_of(ticks_df).count() == 0
    assert Selection.of([1], "2024-01-02", MARKET_OPEN).rows_of(ticks_df).count() == 1


def test_correlation_skips_nulls_and_is_null_for_constant_series(spark):
    ticks_df = _make_ticks_df(
        spark, {1: [1, 2, 3], 2: [2, 4, 6], 3: [3, None, 1], 4: [5, 5, 5], 5: [9, 8, 7]}
    )
    matrix = correlation.correlation_matrix(
        ticks_df, Selection.of([1, 2, 3, 4, 404], "2024-01-01", "2024-01-03")
    ).collect()
    assert [cell.corr for cell in matrix] == pytest.approx(
        [1, 1, -1, None] * 2 + [-1, -1, 1, None] + [None] * 4
    )
    assert [cell.points for cell in matrix[:4]] == [3, 3, 2, 3]


def test_price_table_averages_duplicates_and_leaves_missing_prices_null(spark):
    ticks_df = _make_ticks_df(spark, {1: [1, 2], 2: [5]}).union(
        _make_ticks_df(spark, {1: [3]})
    )
    prices_df = charts.price_table(
        ticks_df, Selection.of([2, 1, 9], "2024-01-01", "2024-01-03")
    )
    assert prices_df.columns == ["date", "1", "2", "9"]
    assert collect_sorted_tuples(prices_df.drop("date")) == [
        (2, 5, None),
        (2, None, None),
    ]


def test_summary_deduplicates_rows_and_formats_to_two_decimals(spark):
    bar = (at("2024-01-03"), 1, 2.675, 0.125, 4, None, 9, None, -0.001)
    bars_df = create_df(
        spark,
        schemas.BARS,
        [bar, bar, (at("2024-01-02"), *bar[1:]), (at("2024-01-04"), *bar[1:])],
    )
    report_df = summaries.format_report(
        summaries.selection_summary(
            bars_df, Selection.of([1], "2024-01-02", "2024-01-03")
        )
    )
    expected_values = (1, None, "4.00", "2.67", "0.12", None, "-0.00")
    assert report_df.collect() == [
        ("2024-01-02", *expected_values),
        ("2024-01-03", *expected_values),
    ]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (chart_queries.chart_series, ["request_id", "date"]),
        (chart_queries.daily_summary, ["request_id", "date"]),
        (chart_queries.daily_report, ["day"]),
    ],
)
def test_query_results_are_sorted_by_date(spark, sample_dir, query, order):
    actual = query(spark, sample_dir).toArrow().select(order)
    assert actual.equals(actual.sort_by([(column, "ascending") for column in order]))
