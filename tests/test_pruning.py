"""Test partition pruning for SQL statements and chart requests."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.jobs.sql import register_temp_views, run_on_tables, run_sql
from quotemill.queries.catalog import QUERIES
from quotemill.session import derived_session
from quotemill.sources.datasets import SCHEMAS
from quotemill.sources.tables import DAYSTOCKS, STOCKS
from quotemill.sources.warehouse import Warehouse
from tests.building import arrow, at, create_df, collect_sorted_tuples

DAYS = range(8, 14)
TIMES = [at(f"2024-03-{day:02} {time}") for day in DAYS for time in ("00:00", "02:30")]
TICKS = [(time, cid, time.day * cid, 1) for time in TIMES for cid in (1, 2)]


def _create_populated_warehouse(spark, warehouse_dir: Path) -> Warehouse:
    warehouse = Warehouse(spark, str(warehouse_dir))
    warehouse.write(STOCKS, create_df(spark, schemas.TICKS, TICKS))
    bars = [
        {"date": at(day), "cid": 1, "close": 1, "volume": 1}
        for day in ("2018-12-31", "2024-03-11")
    ]
    warehouse.write(DAYSTOCKS, create_df(spark, schemas.BARS, bars))
    return warehouse


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    return _create_populated_warehouse(
        derived_session(spark, {}), tmp_path_factory.mktemp("the warehouse")
    )


@pytest.mark.parametrize(
    ("condition", "days"),
    [
        ("date BETWEEN :start AND '2024-03-11'", [10, 11]),
        ("date < DATE '2024-03-10' OR :start + INTERVAL 3 DAYS <= DATE", [8, 9, 13]),
        ("CAST(date AS DATE) = '2024-03-10' AND cid = 1", [10]),
        ("date IN (:start, TIMESTAMP_NTZ '2024-03-12 00:00:00', NULL)", [10, 12]),
        (
            "date = :start AND value < (SELECT max(value) FROM stocks WHERE date >= '2024-03-13')",
            [10, 13],
        ),
        ("date = :start AND cid IN (SELECT cid FROM stocks)", DAYS),
        ("date = :start OR hour(date) = 2", DAYS),
        ("date > '2030-01-01';", []),
    ],
)
def test_sql_predicates_prune_partitions(stocked, condition, days):
    statement = f"SELECT * FROM stocks WHERE {condition}"
    args = {"start": at("2024-03-10 02:30")}
    pruned_df = run_on_tables(stocked.spark, stocked.location, statement, args)
    assert sorted(
        {int(Path(url).parent.name[-2:]) for url in pruned_df.inputFiles()}
    ) == list(days)
    assert not stocked.spark.catalog.tableExists("stocks")
    register_temp_views(stocked.core_tables())
    assert collect_sorted_tuples(pruned_df) == collect_sorted_tuples(
        run_sql(stocked.spark, statement, args)
    )


def test_sql_command_runs_once_on_unpruned_tables(stocked):
    run_on_tables(
        stocked.spark,
        stocked.location,
        "CREATE TABLE tick_copies USING parquet AS SELECT * FROM stocks",
    )
    run_on_tables(
        stocked.spark, stocked.location, "FROM stocks INSERT INTO tick_copies SELECT *"
    )
    assert stocked.spark.table("tick_copies").count() == 2 * len(TICKS)


def test_chart_requests_and_rollups_skip_unneeded_partitions(spark, tmp_path, capsys):
    _create_populated_warehouse(spark, tmp_path)
    tables = {
        "chart_requests": [
            {
                "request_id": 1,
                "start_date": date(2024, 3, 10),
                "end_date": date(2024, 3, 12),
            }
        ],
        "chart_picks": [(1, 1), (1, 2)],
        "companies": [],
        "markets": [],
    }
    for name, rows in tables.items():
        pq.write_table(arrow(SCHEMAS[name], rows), tmp_path / f"{name}.parquet")
    # Deliberately corrupt these partitions so that any query that reads them fails.
    for partition in (
        "stocks/period=2024-03-09",
        "stocks/period=2024-03-13",
        "daystocks/period=2018-12-01",
    ):
        next((tmp_path / partition).glob("*.parquet")).write_bytes(b"unreadable")
    session = derived_session(spark, {})
    for (
        name
    ) in "chart_series compare_companies price_matrix aligned_tick_correlation sql_market_rollup".split():
        assert QUERIES[name](session, str(tmp_path)).collect()
    summary_df = QUERIES["daily_summary"](session, str(tmp_path))
    summary_df.explain("formatted")
    assert summary_df.count() == 1 and "In(cid, [1,2])" in capsys.readouterr().out
