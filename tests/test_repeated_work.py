"""Test that jobs avoid redundant reads, shuffles and writes, and handle edge cases consistently across code paths."""

from datetime import timedelta
from math import nan

import pytest

from quotemill import schemas
from quotemill.operators.tick_audits import tick_spikes
from quotemill.queries import streams, streams_sql
from quotemill.session import derived_session
from quotemill.sources.datasets import read_table, stream_table
from quotemill.sources.tables import STOCKS
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import alerts, correlation
from quotemill.streaming.history import StreamHistory
from tests.building import at, create_df, collect_sorted_tuples, write_dataset
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.measuring import measured

MARKET_OPEN = at("2024-04-02 09:00")

# Four companies have 500 ticks per day each for three days. Every 100th price is a spike.
TICKS = [
    (
        MARKET_OPEN + timedelta(day, minutes=minute),
        cid,
        500 if minute % 100 == 99 else 10 + minute * cid % 7,
        1,
    )
    for day in range(3)
    for minute in range(500)
    for cid in range(1, 5)
]


def test_pair_correlation_stream_writes_ticks_once_and_shuffles_twice(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, stocks=TICKS, chart_picks=[(1, cid) for cid in range(1, 5)]
    )
    with measured(spark) as metrics:
        actual_df = streams.stream_pair_correlation(spark, data_dir)
    assert len(TICKS) <= metrics.written < 1.5 * len(TICKS)
    assert metrics.shuffled < 3 * len(TICKS)
    assert_same_rows(
        actual_df.toArrow(),
        run_duckdb_query(data_dir, streams_sql.STREAM_PAIR_CORRELATION),
    )


@pytest.mark.parametrize("limits", ["spark", "at_scale"])
def test_pair_correlation_stream_averages_duplicates_and_skips_missing_prices(
    request, tmp_path, limits
):
    session = request.getfixturevalue(limits)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    picks_df = create_df(
        session, schemas.CHART_PICKS, [(1, 1), (1, 1), (1, 2), (1, None)]
    )
    days = [MARKET_OPEN + timedelta(day) for day in range(4)]
    ticks = [
        (day, cid, (n + 1) * cid, 1) for n, day in enumerate(days[:3]) for cid in (1, 2)
    ]
    ticks += [(days[3], 1, None, 1), (days[3], 2, 5, 1), (days[3], None, 5, 1)]
    # With the at_scale settings, the tick count exceeds the tile width even though there are only two companies.
    ticks += [
        (at("2024-04-02 10:00"), cid, value, 1)
        for cid, value in [(1, nan), *[(2, 5)] * 6]
    ]
    late_ticks = [(days[0], 1, 6, 1)] * 4
    # The late-arriving ticks change the first company's average prices from 1, 2, 3 to 5, 2, 3.
    for batch, corr in (
        (ticks, 1),
        ([(MARKET_OPEN, 9, 1, 1)], 1),
        (late_ticks, -((3 / 7) ** 0.5)),
    ):
        create_df(session, schemas.TICKS, batch).coalesce(1).write.parquet(
            str(tmp_path / "stocks"), mode="append"
        )
        correlation.pair_correlation(
            stream_table(session, str(tmp_path), "stocks"), picks_df
        ).catch_up(warehouse.location)
        assert collect_sorted_tuples(warehouse.read(correlation.PAIR_CORRELATIONS)) == [
            (1, 2, 3, days[2], pytest.approx(corr))
        ]


@pytest.mark.parametrize("broadcast_limit", ["1kb", -1])
def test_spike_detection_reads_ticks_twice(spark, tmp_path, broadcast_limit):
    session = derived_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    ticks_df = read_table(session, write_dataset(tmp_path, stocks=TICKS), "stocks")
    with measured(session) as metrics:
        spikes = collect_sorted_tuples(tick_spikes(ticks_df).select(*ticks_df.columns))
    assert metrics.read == 2 * len(TICKS)
    assert spikes == [tick for tick in TICKS if tick[2] == 500]


@pytest.mark.parametrize("limits", ["spark", "at_scale"])
def test_spike_detection_keeps_duplicates_and_skips_null_company_or_date(
    request, limits
):
    session = request.getfixturevalue(limits)
    values = [10] * 30 + [None, 0, 500, 500]
    ticks = [
        (date, cid, value, None)
        for date, cid in ((MARKET_OPEN, 1), (MARKET_OPEN, None), (None, 1))
        for value in values
    ]
    flat_ticks = [(MARKET_OPEN, 2, 10, None)] * 40
    assert collect_sorted_tuples(
        tick_spikes(create_df(session, schemas.TICKS, ticks + flat_ticks))
    ) == [(1, MARKET_OPEN, value, None, 10, value / 10) for value in (0, 500, 500)]
    for spike_free_ticks in (flat_ticks, [(MARKET_OPEN, 1, None, None)], []):
        assert (
            collect_sorted_tuples(
                tick_spikes(create_df(session, schemas.TICKS, spike_free_ticks))
            )
            == []
        )


def test_bands_are_computed_once_with_broadcast_disabled(spark, tmp_path):
    session = derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    data_dir = write_dataset(tmp_path, stocks=TICKS)
    with measured(session) as metrics:
        actual_df = streams.stream_band_alerts(session, data_dir)
    # Expect one shuffle to write the ticks and one to partition them for the window functions.
    assert 2 * len(TICKS) <= metrics.shuffled < 2.5 * len(TICKS)
    assert_same_rows(
        actual_df.toArrow(), run_duckdb_query(data_dir, streams_sql.STREAM_BAND_ALERTS)
    )


def test_hot_key_detection_counts_both_incoming_and_stored_rows(at_scale):
    batch_counts_df = create_df(
        at_scale, "cid BIGINT, arrived BIGINT", [(1, 10), (2, 10), (3, 1), (None, 20)]
    )
    stored_df = create_df(at_scale, "cid BIGINT", [(1,)] * 10 + [(3,)] * 19)
    hot_keys = StreamHistory(STOCKS, "cid").hot_keys(batch_counts_df, stored_df)
    assert collect_sorted_tuples(
        batch_counts_df.filter(hot_keys.matches()).select("cid")
    ) == [(1,), (3,), (None,)]
    assert (hot_keys.hot_size, hot_keys.ordinary_size) == (60, 10)


@pytest.mark.parametrize("limits", ["spark", "at_scale"])
def test_band_alerts_average_duplicates_and_skip_null_price_or_company(
    request, tmp_path, limits
):
    session = request.getfixturevalue(limits)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    jump_time = at("2024-04-02 10:00")
    flat_ticks = [
        (MARKET_OPEN + timedelta(minutes=minute), cid, 10, 1)
        for minute in range(19)
        for cid in (1, None)
    ]
    jump_ticks = [
        (jump_time, cid, value, 1) for cid in (1, None) for value in (20, 20, 50, None)
    ]
    for batch in ([(MARKET_OPEN, 1, None, 1)], flat_ticks, jump_ticks):
        create_df(session, schemas.TICKS, batch).coalesce(1).write.parquet(
            str(tmp_path / "stocks"), mode="append"
        )
        alerts.band_alerts(stream_table(session, str(tmp_path), "stocks")).catch_up(
            warehouse.location
        )
    alerts_df = warehouse.read(alerts.BAND_ALERTS).drop("lower", "upper")
    assert collect_sorted_tuples(alerts_df) == [(1, jump_time, 30, "above", 11)]
