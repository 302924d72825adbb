"""Streams end with the batch result, whatever the arrival order, the batching and the stops in between."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.jobs.incremental import resume_tick_load
from quotemill.queries import streams_sql
from quotemill.sources.datasets import SCHEMAS, read_table, stream_table
from quotemill.sources.deliveries import read_delivery
from quotemill.sources.folders import Folder, OwnFolder
from quotemill.sources.snapshot_files import decode_snapshots
from quotemill.sources.tables import COMPANIES, FILE_DONE, REJECTED_FILES, STOCKS, Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import alerts, bars, correlation, quotes, rollups
from quotemill.streaming.history import StreamHistory, read_since
from tests.building import (
    arrow,
    at,
    create_df,
    make_quote_file,
    records,
    collect_sorted_tuples,
    write_files,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.stopping import stopped_at

# Each job with its streamed tables, its fixed tables and the table that it keeps.
JOBS = {
    bars.daily_bars: (["listings"], ["companies"], bars.LIVE_BARS),
    quotes.distinct_quotes: (["snapshots"], [], quotes.DISTINCT_QUOTES),
    quotes.latest_quotes: (["stocks"], ["companies"], quotes.LATEST_QUOTES),
    rollups.hourly_candles: (["stocks"], [], rollups.HOURLY_CANDLES),
    rollups.quote_sessions: (["stocks"], [], rollups.QUOTE_SESSIONS),
    alerts.band_alerts: (["stocks"], [], alerts.BAND_ALERTS),
    alerts.range_violations: (["stocks", "daystocks"], [], alerts.RANGE_VIOLATIONS),
    correlation.pair_correlation: (
        ["stocks"],
        ["chart_picks"],
        correlation.PAIR_CORRELATIONS,
    ),
}
NUM_BATCHES = 3
MARKET_OPEN = at("2024-04-02 09:00")


def _write_batch(folder: Path, name: str, rows: list) -> None:
    table = folder / f"{name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow(SCHEMAS[name], rows), table / f"{len(list(table.iterdir()))}.parquet"
    )


def _make_out_of_order_batches(rows: list[dict]) -> list[list[dict]]:
    """Rows in rough date order, one in eight coming too early or too late."""
    random = Random(11)
    parts = [[] for _ in range(NUM_BATCHES)]
    for place, row in enumerate(
        sorted(rows, key=lambda row: row["date"] or datetime.min)
    ):
        parts[
            (
                random.randrange(NUM_BATCHES)
                if random.random() < 1 / 8
                else place * NUM_BATCHES // len(rows)
            )
        ].append(row)
    return parts


@pytest.fixture(scope="module")
def kept_tables(spark, awkward_dir, tmp_path_factory):
    """All jobs at once on one warehouse, each restarted for every delivery."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("streamed")))

    def follow(job, folder: Path) -> pa.Table:
        streamed, fixed, table = JOBS[job]
        for delivery in range(NUM_BATCHES):
            for name in streamed:
                _write_batch(
                    folder,
                    name,
                    _make_out_of_order_batches(records(awkward_dir, name))[delivery],
                )
            streams = [stream_table(spark, str(folder), name) for name in streamed]
            job(
                *streams, *(read_table(spark, awkward_dir, name) for name in fixed)
            ).catch_up(warehouse.location)
        return warehouse.read(table).toArrow()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            job: pool.submit(follow, job, tmp_path_factory.mktemp(job.__name__))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_late_rows_and_restarts_do_not_change_the_result(kept_tables, awkward_dir, job):
    expected = run_duckdb_query(
        awkward_dir, getattr(streams_sql, f"STREAM_{job.__name__.upper()}")
    )
    assert_same_rows(kept_tables[job].result().select(expected.column_names), expected)


@pytest.mark.parametrize(
    "stop",
    [
        (Folder, "move", 1),
        (Folder, "move", 2),
        (Folder, "move", 3),
        (Folder, "supersede", 1),
        (OwnFolder, "remove", 1),
    ],
)
def test_a_batch_that_is_replayed_after_a_stop_counts_once(
    spark, warehouse, tmp_path, stop
):
    _write_batch(tmp_path, "stocks", [(MARKET_OPEN, 1, 5, 1)])
    job = rollups.hourly_candles(stream_table(spark, str(tmp_path), "stocks"))
    job.catch_up(warehouse.location)
    _write_batch(
        tmp_path,
        "stocks",
        [(MARKET_OPEN, 1, 4, 2), (MARKET_OPEN + timedelta(days=1), 1, 6, None)],
    )
    with stopped_at(*stop):
        job.catch_up(warehouse.location)
    job.catch_up(warehouse.location)
    candles = warehouse.read(rollups.HOURLY_CANDLES).select(
        "open", "close", "ticks", "day_volume"
    )
    assert collect_sorted_tuples(candles) == [(4, 5, 2, 2), (6, 6, 1, None)]


def test_a_late_tick_joins_two_sessions_across_midnight(spark, warehouse, tmp_path):
    evening = at("2024-04-02 22:00")
    for hours, expected in (((0, 6), [(1,), (1,)]), ((3,), [(3,)])):
        _write_batch(
            tmp_path,
            "stocks",
            [(evening + timedelta(hours=hour), 1, None, None) for hour in hours],
        )
        rollups.quote_sessions(stream_table(spark, str(tmp_path), "stocks")).catch_up(
            warehouse.location
        )
        assert (
            collect_sorted_tuples(
                warehouse.read(rollups.QUOTE_SESSIONS).select("ticks")
            )
            == expected
        )


def test_a_tick_waits_for_its_bar_and_a_wider_bar_withdraws_the_violation(
    spark, warehouse, tmp_path
):
    _write_batch(tmp_path, "stocks", [(MARKET_OPEN, 1, 12, 1)])
    for highs, expected in (([], []), ([11], [("above", 11)]), ([12], [])):
        _write_batch(
            tmp_path,
            "daystocks",
            [{"date": at("2024-04-02"), "cid": 1, "high": high} for high in highs],
        )
        streams = (
            stream_table(spark, str(tmp_path), name) for name in ("stocks", "daystocks")
        )
        alerts.range_violations(*streams).catch_up(warehouse.location)
        assert (
            collect_sorted_tuples(
                warehouse.read(alerts.RANGE_VIOLATIONS).select("side", "bar_high")
            )
            == expected
        )


def test_a_repeat_adds_to_its_violation_without_the_stored_ticks_being_read(
    spark, warehouse, tmp_path
):
    _write_batch(
        tmp_path, "daystocks", [{"date": at("2024-04-02"), "cid": 1, "high": 11}]
    )
    for copies in (1, 2):
        _write_batch(tmp_path, "stocks", [(MARKET_OPEN, 1, 12, 1)])
        streams = (
            stream_table(spark, str(tmp_path), name) for name in ("stocks", "daystocks")
        )
        alerts.range_violations(*streams).catch_up(warehouse.location)
        assert collect_sorted_tuples(
            warehouse.read(alerts.RANGE_VIOLATIONS).select("ticks")
        ) == [(copies,)]
        # The damage is made up for the test: reading these ticks again would fail.
        next(tmp_path.glob("*/range_check_ticks/*/*.parquet")).write_bytes(
            b"unreadable"
        )


def test_history_reaches_far_back_only_for_the_keys_that_need_it(spark, warehouse):
    history = StreamHistory(
        Table("seen", schemas.PRICED_TICKS, ("cid", "date"), "day"), "cid"
    )
    days_ago = {1: [1, 2, 300], 2: [1, 30, 300], 3: [300], 4: [1]}
    stored = [
        (cid, MARKET_OPEN - timedelta(days=days), days)
        for cid, ages in days_ago.items()
        for days in ages
    ]
    with warehouse.change() as change:
        history.record(
            warehouse, change, create_df(spark, schemas.PRICED_TICKS, stored)
        )
    with warehouse.change() as change:
        touched = history.record(
            warehouse,
            change,
            create_df(
                spark,
                schemas.PRICED_TICKS,
                [(cid, MARKET_OPEN, 0) for cid in (1, 2, 3, 5)],
            ),
        )
        context = collect_sorted_tuples(
            history.context(warehouse, touched, dates_before=2).select("cid", "value")
        )
    assert context == [(1, 1), (1, 2), (2, 1), (2, 30), (3, 300)]


def test_the_watched_folder_loads_each_file_once_and_quarantines_bad_ones(
    spark, warehouse, tmp_path, caplog
):
    # The files are made up for the test; two are damaged on purpose.
    content = make_quote_file(
        [
            ("1rPAAA", "ALPHA", "3,25", 1),
            ("1rPAAA", "ALPHA", "1", 0),
            ("1rPBBB", "BETA", "2", 1),
        ]
    )
    names = [
        f"{folder}/top 2024-04-02 09:00:00.0.bz2"
        for folder in ("loaded", "day", ".resent")
    ]
    damaged = {
        "cut 2024-04-02 09:00:00.0.bz2": content[:30],
        "empty 2024-04-02 09:00:00.0.bz2": b"",
    }
    folder = write_files(tmp_path / "feed", dict.fromkeys(names, content) | damaged)
    warehouse.write(
        FILE_DONE, create_df(spark, schemas.LEDGER, [(f"feed/{names[0]}",)])
    )
    companies = create_df(spark, schemas.COMPANIES, [{"id": 7, "name": "ALPHA"}])
    with stopped_at(Folder, "supersede", 2):
        quotes.watch_quotes(warehouse, folder, companies, batch_files=2)
    write_files(tmp_path / "feed", {"_late/_top 2024-01-02 09:00:00.0.bz2": content})
    for _ in range(2):
        quotes.watch_quotes(warehouse, folder, companies, batch_files=2)
        assert collect_sorted_tuples(warehouse.read(STOCKS)) == [
            (at("2024-01-02 09:00"), 7, 325, 1),
            (MARKET_OPEN, 7, 325, 1),
            (MARKET_OPEN, 7, 325, 1),
        ]
    assert (
        collect_sorted_tuples(warehouse.read(REJECTED_FILES).select("reason"))
        == [("unreadable",)] * 2
    )
    assert "1 quotes have no company" in caplog.text


def test_a_batch_load_takes_over_from_a_stream_that_was_stopped_between_ticks_and_ledger(
    spark, warehouse, tmp_path
):
    # The file is made up for the test.
    content = make_quote_file([("1rPAAA", "ALPHA", "3", 1)])
    folder = write_files(tmp_path / "feed", {"top 2024-04-02 09:00:00.0.bz2": content})
    warehouse.write(
        COMPANIES, create_df(spark, schemas.COMPANIES, [{"id": 7, "name": "ALPHA"}])
    )
    with stopped_at(Folder, "move", 5):
        quotes.watch_quotes(warehouse, folder, warehouse.read(COMPANIES))
    assert warehouse.exists(STOCKS) and not warehouse.exists(FILE_DONE)
    resume_tick_load(warehouse, decode_snapshots(read_delivery(spark, folder)).rows)
    quotes.watch_quotes(warehouse, folder, warehouse.read(COMPANIES))
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == [(MARKET_OPEN, 7, 3, 1)]


def test_streaming_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "stocks")


def test_a_stream_that_has_lost_its_progress_refuses_to_go_on(
    spark, warehouse, tmp_path
):
    _write_batch(tmp_path, "stocks", [(MARKET_OPEN, 1, 5, 1)])
    job = rollups.hourly_candles(stream_table(spark, str(tmp_path), "stocks"))
    job.catch_up(warehouse.location)
    next(tmp_path.glob("*/_streams")).rename(tmp_path / "mislaid")
    with pytest.raises(Exception, match="LostProgressError"):
        job.catch_up(warehouse.location)


def test_a_live_tick_updates_a_correlation_without_the_settled_days_being_read(
    spark, warehouse, tmp_path
):
    picks = create_df(spark, schemas.CHART_PICKS, [(1, 1), (1, 2)])
    job = correlation.pair_correlation
    _write_batch(
        tmp_path,
        "stocks",
        [
            (MARKET_OPEN - timedelta(days), cid, days * cid, 1)
            for days in range(6)
            for cid in (1, 2)
        ],
    )
    job(stream_table(spark, str(tmp_path), "stocks"), picks).catch_up(
        warehouse.location
    )
    # The damage is made up for the test: reading these days again would fail.
    for file in tmp_path.glob("*/pair_*/period=2024-03-*/*.parquet"):
        file.write_bytes(b"unreadable")
    for points, hours in enumerate((1, 24, 25), start=7):
        _write_batch(
            tmp_path,
            "stocks",
            [
                (MARKET_OPEN + timedelta(hours=hours), cid, hours * cid, 1)
                for cid in (1, 2)
            ],
        )
        job(stream_table(spark, str(tmp_path), "stocks"), picks).catch_up(
            warehouse.location
        )
        stored = warehouse.read(correlation.PAIR_CORRELATIONS)
        assert collect_sorted_tuples(stored.select("points", "corr")) == [
            (points, pytest.approx(1))
        ]


def test_one_late_key_does_not_have_every_key_read_back_as_far(spark, warehouse):
    ticks = [
        (MARKET_OPEN - timedelta(days), cid, 1, 1)
        for days in range(8)
        for cid in range(1000)
    ]
    warehouse.write(STOCKS, create_df(spark, schemas.TICKS, ticks))
    cutoffs = [
        (cid, MARKET_OPEN - timedelta(7 if cid == 500 else 0)) for cid in range(1000)
    ]
    read = read_since(
        warehouse,
        STOCKS,
        "cid",
        create_df(spark, "cid BIGINT, since TIMESTAMP_NTZ", cutoffs),
    )
    assert read.filter("cid = 500 OR day(date) = 2").count() == 1007
    assert read.count() < 2000


@pytest.mark.parametrize(
    "job",
    [rollups.hourly_candles, rollups.quote_sessions],
    ids=lambda job: job.__name__,
)
def test_a_late_tick_leaves_the_files_of_other_key_buckets_alone(
    spark, warehouse, tmp_path, job
):
    files = []
    for ticks in (
        [
            (MARKET_OPEN + timedelta(days), cid, 1, 1)
            for days in (0, 1)
            for cid in range(20)
        ],
        [(MARKET_OPEN, 1, 2, 1)],
    ):
        _write_batch(tmp_path, "stocks", ticks)
        job(stream_table(spark, str(tmp_path), "stocks")).catch_up(warehouse.location)
        files.append(set(warehouse.read(JOBS[job][2]).inputFiles()))
    assert (
        len({Path(url).parent.name for url in files[0] ^ files[1]}) == 1
        and files[0] & files[1]
    )
