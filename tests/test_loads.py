"""Tests for full and incremental loads, including failure recovery and idempotency."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.jobs import incremental, maintenance
from quotemill.jobs.loading import TickCounts, load_warehouse, write_ticks
from quotemill.jobs.sql import run_sql
from quotemill.operators.cleaning import clean_snapshots
from quotemill.queries import loading, loading_sql
from quotemill.sources.datasets import SCHEMAS, read_table
from quotemill.sources.folders import Folder
from quotemill.sources.markets import default_markets
from quotemill.sources.tables import (
    COMPANIES,
    DAYSTOCKS,
    FILE_DONE,
    MARKETS,
    REJECTED_FILES,
    STOCKS,
    TICK_SPIKES,
    UNMATCHED_BARS,
)
from quotemill.streaming.quotes import watch_quotes
from tests.building import (
    at,
    create_df,
    make_quote_file,
    records,
    encode_tsv,
    collect_sorted_tuples,
    write_dataset,
    write_files,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.stopping import stopped_at

MARKET_OPEN = at("2024-04-02 09:00")
ALPHA = (7, "ALPHA", 6, "AAA", "X1", "1rP", "AAA", False, "a", None, "")


@pytest.fixture(scope="module")
def decoded(spark, sample_dir) -> dict[str, list]:
    """Return the sample dataset with its staged feeds replaced by rows decoded from the raw files."""
    return {name: records(sample_dir, name) for name in SCHEMAS} | {
        "snapshots": loading.ingest_snapshot_files(spark, sample_dir)
        .toArrow()
        .to_pylist(),
        "listings": loading.ingest_listing_files(spark, sample_dir)
        .toArrow()
        .to_pylist(),
    }


@pytest.fixture
def stocked(spark, warehouse):
    maintenance.import_tables(
        warehouse,
        {
            COMPANIES: create_df(spark, schemas.COMPANIES, [ALPHA]),
            MARKETS: default_markets(spark),
        },
    )
    return warehouse


def _write_dataset_with_companies(
    folder: Path, tables: dict, companies_sql: str
) -> str:
    data_dir = write_dataset(folder, **tables)
    pq.write_table(
        run_duckdb_query(data_dir, companies_sql), folder / "companies.parquet"
    )
    return data_dir


def _make_listings_df(spark, *rows):
    common_fields = {
        "name": "ALPHA",
        "ticker": "AAA",
        "currency": "EUR",
        "high": "9",
        "low": "1",
        "volume": "5",
    }
    return create_df(
        spark,
        schemas.LISTINGS,
        [
            {"date": at(day), "isin": isin, "open": open_price} | common_fields
            for day, isin, open_price in rows
        ],
    )


def _write_feed_files(folder: Path, *days: int) -> tuple[str, str]:
    """Write a synthetic quote file and listing file for each given day in May and return both feed directories."""
    header = ["Name", "ISIN", "Symbol", "Open", "High", "Low", "Volume"]
    quote_files = {
        f"top 2024-05-0{day} 09:00:00.0.bz2": make_quote_file(
            [("1rPAAA", "ALPHA", str(day), 1)]
        )
        for day in days
    }
    listing_files = {
        f"Exchange_Equities_2024-05-0{day}.csv": encode_tsv(
            header, ["ALPHA", "X1", "AAA", str(day), "9", "1", "5"]
        )
        for day in days
    }
    return write_files(folder / "snapshots", quote_files), write_files(
        folder / "listings", listing_files
    )


@pytest.mark.parametrize("stop", [1, 3, 8])
def test_interrupted_full_refresh_never_mixes_old_and_new_data_and_can_be_retried(
    spark, stocked, tmp_path, stop
):
    stocked.write(STOCKS, create_df(spark, schemas.TICKS, [(MARKET_OPEN, 7, 1, 1)]))
    stocked.write(
        TICK_SPIKES,
        create_df(spark, TICK_SPIKES.schema, [{"date": MARKET_OPEN, "cid": 7}]),
    )
    (warehouse_dir,) = tmp_path.iterdir()
    write_files(warehouse_dir, {"_streams/old/metadata": b""})
    load_args = (
        spark,
        *_write_feed_files(warehouse_dir / "feeds", 1, 2),
        stocked.location,
    )
    with stopped_at(Folder, "move", stop):
        load_warehouse(*load_args, full_refresh=True)
    assert (
        stocked.read(COMPANIES).filter("id = 0").isEmpty()
        or stocked.read(STOCKS).filter("cid = 7").isEmpty()
    )
    load_warehouse(*load_args, full_refresh=stop == 1)
    assert collect_sorted_tuples(stocked.read(STOCKS).select("cid", "value")) == [
        (0, 1),
        (0, 2),
    ]
    assert not stocked.exists(TICK_SPIKES) and not (warehouse_dir / "_streams").exists()


def test_interrupted_initial_load_can_be_retried_without_purging_tables(
    spark, warehouse, tmp_path
):
    warehouse.write(
        TICK_SPIKES, create_df(spark, TICK_SPIKES.schema, [{"date": MARKET_OPEN}])
    )
    load_args = spark, *_write_feed_files(tmp_path, 1), warehouse.location
    with stopped_at(Folder, "move", 3):
        load_warehouse(*load_args)
    load_warehouse(*load_args)
    assert (warehouse.read(STOCKS).count(), warehouse.read(TICK_SPIKES).count()) == (
        1,
        1,
    )


def test_update_decodes_each_file_once_and_backfills_close_from_late_listing(
    stocked, tmp_path
):
    feed_dirs = _write_feed_files(tmp_path, 1, 3)
    assert incremental.update_warehouse(stocked, *feed_dirs).files == 4
    bar_files = stocked.read(DAYSTOCKS).inputFiles()
    assert incremental.update_warehouse(stocked, *feed_dirs).files == 0
    assert stocked.read(DAYSTOCKS).inputFiles() == bar_files
    assert (
        incremental.update_warehouse(stocked, *_write_feed_files(tmp_path, 2)).files
        == 2
    )
    assert collect_sorted_tuples(stocked.read(DAYSTOCKS).select("open", "close")) == [
        (1, 2),
        (2, 3),
    ]


def test_updates_after_full_load_handle_feeds_arriving_separately(
    spark, warehouse, tmp_path
):
    snapshots_dir, listings_dir = _write_feed_files(tmp_path / "first", 1, 2)
    load_warehouse(spark, snapshots_dir, listings_dir, warehouse.location)
    new_snapshots_dir, new_listings_dir = _write_feed_files(tmp_path / "later", 3)
    assert (
        incremental.update_warehouse(warehouse, new_snapshots_dir, listings_dir).files
        == 1
    )
    assert (
        incremental.update_warehouse(warehouse, snapshots_dir, new_listings_dir).files
        == 1
    )
    assert collect_sorted_tuples(
        warehouse.read(COMPANIES).select("id", "prefix", "isin")
    ) == [(0, "1rP", "X1")]
    assert collect_sorted_tuples(warehouse.read(STOCKS).select("cid", "value")) == [
        (0, 1),
        (0, 2),
        (0, 3),
    ]
    assert collect_sorted_tuples(
        warehouse.read(DAYSTOCKS).select("cid", "open", "close")
    ) == [(0, 1, 2), (0, 2, 3)]


def test_stream_does_not_requarantine_previously_rejected_files(
    spark, stocked, tmp_path
):
    stocked.write(
        REJECTED_FILES,
        create_df(
            spark,
            REJECTED_FILES.schema,
            [{"feed": "snapshots", "path": "snapshots/old"}],
        ),
    )
    watch_quotes(
        stocked,
        write_files(tmp_path / "snapshots", {"old": b"", "new": b""}),
        stocked.read(COMPANIES),
    )
    assert collect_sorted_tuples(stocked.read(REJECTED_FILES).select("path")) == [
        ("snapshots/new",),
        ("snapshots/old",),
    ]


def test_full_load_produces_same_tables_from_directories_and_packed_deliveries(
    spark, sample_dir, decoded, warehouse, tmp_path
):
    files = {
        file["path"]: file["content"]
        for file in decoded["snapshot_files"] + decoded["listing_files"]
    }
    delivery_dir = write_files(tmp_path / "delivered", files)
    load_args = (
        spark,
        f"{delivery_dir}/snapshots",
        f"{delivery_dir}/listings",
        warehouse.location,
    )
    warehouse.write(STOCKS, create_df(spark, schemas.TICKS, [(MARKET_OPEN, 1, 1, 1)]))
    with pytest.raises(FileExistsError):
        load_warehouse(*load_args)
    report = load_warehouse(
        *load_args, markets=read_table(spark, sample_dir, "markets"), full_refresh=True
    )

    expected_dir = _write_dataset_with_companies(
        tmp_path / "expected", decoded, loading_sql.BUILD_COMPANIES
    )
    assert_same_rows(
        warehouse.read(COMPANIES), run_duckdb_query(expected_dir, "FROM companies")
    )
    assert_same_rows(
        run_sql(spark, "SELECT * FROM stocks"),
        run_duckdb_query(expected_dir, loading_sql.BUILD_TICKS),
    )
    assert_same_rows(
        warehouse.read(DAYSTOCKS),
        run_duckdb_query(expected_dir, loading_sql.BUILD_DAILY_BARS),
    )
    assert (report.files, report.rejected_files) == (
        len(files),
        warehouse.read(REJECTED_FILES).count(),
    )
    assert report.ticks.stored == warehouse.read(STOCKS).count()

    enriched_prices_sql = f"""
        SELECT f.*, c.name, c.symbol, c.isin, m.alias AS market FROM (
            SELECT 'stocks' AS source, date, cid, value AS price, volume FROM ({loading_sql.BUILD_TICKS})
            UNION ALL SELECT 'daystocks', date, cid, close, volume FROM ({loading_sql.BUILD_DAILY_BARS})
        ) f LEFT JOIN companies c ON c.id = f.cid LEFT JOIN markets m ON m.id = c.mid"""
    assert_same_rows(
        loading.load_warehouse(spark, sample_dir),
        run_duckdb_query(expected_dir, enriched_prices_sql),
    )


def test_unmatched_quotes_are_counted_when_no_ticks_are_stored(spark, stocked):
    quotes_df = clean_snapshots(
        create_df(
            spark,
            schemas.SNAPSHOTS,
            [("f", MARKET_OPEN, "1rPZZZ", name, "1", 1) for name in ("Z", None)],
        )
    )
    assert write_ticks(stocked, quotes_df, stocked.read(COMPANIES)) == TickCounts(
        stored=0, without_company=2
    )


@pytest.mark.parametrize("stop", [1, 2, 3, 4, 6, 9])
def test_resumed_tick_load_ingests_each_file_exactly_once(spark, stocked, stop):
    quotes = [
        (f"file {n}", MARKET_OPEN + timedelta(minutes=n), "1rPAAA", "ALPHA", str(n), 1)
        for n in range(8)
        for _ in "ab"
    ]
    snapshots_df = create_df(
        spark,
        schemas.SNAPSHOTS,
        [*quotes, ("file without ticks", None, None, None, None, None)],
    )
    stocked.write(FILE_DONE, create_df(spark, schemas.LEDGER, [("file 3",)]))
    with stopped_at(Folder, "move", stop):
        incremental.resume_tick_load(
            stocked, snapshots_df, batch_files=2, batches_per_pass=2
        )
    incremental.resume_tick_load(stocked, snapshots_df, batch_files=3)
    assert incremental.resume_tick_load(stocked, snapshots_df) == TickCounts()
    assert collect_sorted_tuples(stocked.read(STOCKS)) == [
        (quote[1], 7, float(quote[4]), 1) for quote in quotes if quote[0] != "file 3"
    ]
    assert collect_sorted_tuples(stocked.read(FILE_DONE)) == collect_sorted_tuples(
        snapshots_df.select("path").distinct()
    )


def test_reload_overwrites_only_requested_range_and_can_be_retried(spark, stocked):
    start, end = MARKET_OPEN, at("2024-04-04 12:00")
    out_of_range_ticks = [
        (start - timedelta(microseconds=1), 7, 1.0, 1.0),
        (end, 7, 2.0, 1.0),
    ]
    stocked.write(
        STOCKS,
        create_df(
            spark,
            schemas.TICKS,
            [*out_of_range_ticks, (start, 7, 3, 1), (at("2024-04-03"), 8, 4, 1)],
        ),
    )
    snapshots_df = create_df(
        spark,
        schemas.SNAPSHOTS,
        [
            ("f", timestamp, "1rPAAA", "ALPHA", "9", 1)
            for timestamp in (start, start, end)
        ],
    )
    with stopped_at(Folder, "move", 2):
        incremental.reload_range(stocked, start, end, "snapshots", snapshots_df)
    incremental.reload_range(stocked, start, end, "snapshots", snapshots_df)
    assert collect_sorted_tuples(stocked.read(STOCKS)) == collect_sorted_tuples(
        [*out_of_range_ticks, (start, 7, 9.0, 1.0), (start, 7, 9.0, 1.0)]
    )
    with pytest.raises(ValueError, match="feed"):
        incremental.reload_range(stocked, start, end, "quotes", snapshots_df)


def test_upsert_companies_is_idempotent(spark, stocked):
    snapshots_df = create_df(
        spark,
        schemas.SNAPSHOTS,
        [
            ("f", MARKET_OPEN, *quote, "1", 1)
            for quote in (("1rPAAA", "ALPHA"), ("1rABBB", None))
        ],
    )
    listings_df = _make_listings_df(
        spark, ("2024-04-01", "X1", "1"), ("2024-04-02", "X1", "1")
    )
    inserted_df = incremental.upsert_companies(stocked, snapshots_df, listings_df)
    assert collect_sorted_tuples(inserted_df.select("id", "mid", "symbol")) == [
        (8, 5, "BBB")
    ]
    assert incremental.upsert_companies(stocked, snapshots_df, listings_df).isEmpty()
    assert collect_sorted_tuples(stocked.read(COMPANIES))[:-1] == [ALPHA]


@pytest.mark.parametrize(
    "partial, added", [(False, [("AAA",), ("BBB",)]), (True, [("BBB",)])]
)
def test_partial_key_match_inserts_new_company_unless_feeds_are_partial(
    spark, stocked, partial, added
):
    quotes = [
        ("f", MARKET_OPEN, symbol, "ALPHA", "1", 1) for symbol in ("1rPAAA", "1rPBBB")
    ]
    inserted_df = incremental.upsert_companies(
        stocked,
        create_df(spark, schemas.SNAPSHOTS, quotes),
        _make_listings_df(spark),
        partial,
    )
    assert collect_sorted_tuples(inserted_df.select("symbol")) == added


def test_upsert_bars_is_idempotent(spark, stocked):
    existing_bars = [
        {"date": at(day), "cid": cid, "close": 0}
        for day, cid in [("2024-03-28", 7), ("2024-03-29", -1), ("2024-03-29", 7)] * 2
    ]
    stocked.write(DAYSTOCKS, create_df(spark, schemas.BARS, existing_bars))
    open_by_day = {"2024-03-29": "1", "2024-04-02": "2", "2024-04-03": "3"}
    listings_df = _make_listings_df(
        spark,
        *(
            (day, isin, open_price)
            for day, open_price in open_by_day.items()
            for isin in ("X1", "X2")
        ),
    )
    with stopped_at(Folder, "move", 3):
        incremental.upsert_bars(stocked, listings_df)
    incremental.upsert_bars(stocked, listings_df)
    merged_bars = collect_sorted_tuples(
        stocked.read(DAYSTOCKS).selectExpr("day(date)", "cid", "close")
    )
    assert merged_bars == [
        (2, 7, 3),
        (28, 7, 0),
        (28, 7, 0),
        (29, -1, 0),
        (29, -1, 0),
        (29, 7, 2),
    ]
    assert collect_sorted_tuples(
        stocked.read(UNMATCHED_BARS).select("isin", "close")
    ) == [("X2", 2), ("X2", 3)]


def test_refresh_pea_flags_leaves_other_columns_unchanged(spark, stocked):
    maintenance.refresh_pea_flags(
        stocked, _make_listings_df(spark, ("2024-04-01", "X1", "1"))
    )
    assert collect_sorted_tuples(stocked.read(COMPANIES)) == [
        (*ALPHA[:7], True, *ALPHA[8:])
    ]
