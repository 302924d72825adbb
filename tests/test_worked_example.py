"""Tests for each step of the load, using a small synthetic dataset with hand-calculated expected results."""

import pytest

from quotemill import schemas
from quotemill.operators import charts, cleaning, companies, facts, feeds
from quotemill.operators.requests import Selection
from quotemill.sources.markets import default_markets
from tests.building import at, create_df, collect_sorted_tuples

NINE = at("2020-01-02 09:00:00.1")
TEN_PAST = at("2020-01-02 09:10:00.2")
THURSDAY = at("2020-01-02")
FRIDAY = at("2020-01-03")
MONDAY = at("2020-01-06")


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [
        (NINE, "1rPAAA", "ALPHA", "10.00(c)", 100),
        (NINE, "1rABBB", "BETA", "1 234.50", 50),
        (NINE, "1rPAAANV", "ALPHA NV", "9.00", 10),
        (NINE, "FF11_CCC", "GAMMA", "5.00", 20),
        (NINE, "1rPDDD", "DELTA", "7.00", 0),
        (TEN_PAST, "1rPAAA", "ALPHA", "10.50", 150),
        (TEN_PAST, "1rABBB", "BETA", "-", 60),
        (TEN_PAST, "1zEEE", "EPSILON", "3,25", None),
    ]
    return cleaning.clean_snapshots(
        create_df(spark, schemas.SNAPSHOTS, [("file", *row) for row in rows])
    )


@pytest.fixture(scope="module")
def listed(spark):
    alpha = "ALPHA SA", "FR0000000001", "AAA", "EUR"
    beta = "BETA", "NL0000000002", "BBB", "USD"
    gamma = "GAMMA", "BE0000000003", "CCC", "eur"
    rows = [
        (THURSDAY, "Banner line"),
        (THURSDAY, *alpha, "10", "12", "9", "1000"),
        (THURSDAY, *alpha, "10", "12", "9", "1000"),
        (FRIDAY, *alpha, "11", "13", "10", "1,500"),
        (MONDAY, *alpha, "14", "15", "13", "900"),
        (THURSDAY, *beta, "20", "22", "19", "300"),
        (FRIDAY, *beta, "-", "-", "-", "-"),
        (MONDAY, *beta, "21", "23", "20", "400"),
        (THURSDAY, *gamma, "5", "6", "4", "70"),
        (FRIDAY, *gamma, "5.5", "6", "5", "80"),
    ]
    columns = "date name isin ticker currency open high low volume".split()
    return cleaning.clean_listings(
        create_df(
            spark,
            schemas.LISTINGS,
            [dict(zip(columns, row, strict=False)) for row in rows],
        )
    )


@pytest.fixture(scope="module")
def built(spark, quotes, listed):
    return companies.build_companies(quotes, listed, default_markets(spark))


def test_long_prefix_duplicates_company_and_short_prefix_truncates_symbol(built):
    assert collect_sorted_tuples(
        built.select("id", "name", "mid", "symbol", "isin", "prefix", "ticker")
    ) == [
        (0, "GAMMA", 8, "1_CCC", None, "FF1", None),
        (1, "ALPHA", 6, "AAA", "FR0000000001", "1rP", "AAA"),
        (2, "BETA", 5, "BBB", "NL0000000002", "1rA", "BBB"),
        (3, "GAMMA", -1, "CCC", "BE0000000003", None, "CCC"),
        (4, "EPSILON", -1, "EE", None, "1zE", None),
    ]


def test_quote_produces_one_tick_per_company_with_matching_name(quotes, built):
    assert collect_sorted_tuples(facts.build_ticks(quotes, built)) == [
        (NINE, 0, 5, 20),
        (NINE, 1, 10, 100),
        (NINE, 2, 1234.5, 50),
        (NINE, 3, 5, 20),
        (TEN_PAST, 1, 10.5, 150),
        (TEN_PAST, 2, None, 60),
        (TEN_PAST, 4, 325, None),
    ]


def test_bar_close_equals_next_open(listed, built):
    assert collect_sorted_tuples(facts.build_bars(listed, built)) == [
        (THURSDAY, 1, 10, 11, 12, 9, 1000, 10.5, 3),
        (THURSDAY, 3, 5, 5.5, 6, 4, 70, 5, 2),
        (FRIDAY, 1, 11, 14, 13, 10, 1500, 11.5, 3),
    ]


@pytest.mark.parametrize(
    ("listed_only", "size", "with_isin"), [(True, 7, 7), (False, 10, 7)]
)
def test_merge_feeds_keeps_unlisted_names_only_when_requested(
    quotes, listed, listed_only, size, with_isin
):
    merged_df = feeds.merge_feeds(quotes, listed, listed_only)
    assert collect_sorted_tuples(merged_df.selectExpr("count(*)", "count(isin)")) == [
        (size, with_isin)
    ]


def test_long_range_chart_computes_bands_from_stored_high_low_range(
    quotes, listed, built
):
    january = Selection.of([1], "2020-01-01", "2020-01-31")
    chart_df = charts.price_chart(
        facts.build_ticks(quotes, built),
        facts.build_bars(listed, built),
        january,
        bands=True,
    )
    assert [(row.value, row.lower, row.upper) for row in chart_df.collect()] == [
        (11, 4.5, 16.5),
        (14, 5.5, 17.5),
    ]
