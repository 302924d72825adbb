"""Storing, laying out and changing the warehouse's tables."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quotemill import schemas
from quotemill.jobs.maintenance import compact_files
from quotemill.plans import scratch
from quotemill.session import run_concurrently
from quotemill.sources import changes
from quotemill.sources.datasets import read_table
from quotemill.sources.tables import DAYSTOCKS, FILE_DONE, STOCKS
from tests.building import at, create_df, collect_sorted_tuples
from tests.stopping import stopped_at

TICKS = [
    (at("2024-03-09 23:59:59.999999"), 2**40, 1.0, None),
    (at("2024-03-10 02:30"), 7, None, 2.0),
    (at("2024-03-10 02:30"), 7, None, 2.0),
    (at("2024-03-10 09:00"), -1, 3.0, 3.0),
    (at("2024-03-11"), 1, 4.0, 4.0),
]


@pytest.fixture
def ticks(spark):
    return create_df(spark, schemas.TICKS, TICKS)


def test_write_appends_unless_another_mode_is_given(warehouse, ticks):
    assert warehouse.read(STOCKS).isEmpty()
    warehouse.write(STOCKS, ticks)
    warehouse.write(
        STOCKS, ticks.selectExpr("volume", "'ignored' AS note", "value", "cid", "date")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warehouse.write(STOCKS, ticks, "fail")
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == collect_sorted_tuples(
        TICKS * 2
    )
    warehouse.write(STOCKS, ticks.filter("cid = 1"), "replace")
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == TICKS[-1:]


def test_write_rejects_schema_mismatch_invalid_mode_and_null_date(
    spark, warehouse, ticks
):
    with pytest.raises(AnalysisException, match="open"):
        warehouse.write(DAYSTOCKS, ticks)
    with pytest.raises(ValueError, match="mode"):
        warehouse.write(STOCKS, ticks, "overwrite")
    with pytest.raises(Exception, match="has no date"):
        warehouse.write(STOCKS, create_df(spark, schemas.TICKS, [{"cid": 1}]))


def test_range_read_prunes_partitions_and_files_are_sorted_by_company(
    warehouse, ticks, tmp_path
):
    warehouse.write(STOCKS, ticks)
    morning_df = warehouse.read(STOCKS, "2024-03-10 02:30", "2024-03-10 08:00")
    assert collect_sorted_tuples(morning_df) == TICKS[1:3]
    assert [Path(url).parent.name for url in morning_df.inputFiles()] == [
        "period=2024-03-10"
    ]
    (file,) = tmp_path.glob("*/stocks/period=2024-03-10/*.parquet")
    assert pq.read_table(file)["cid"].to_pylist() == [-1, 7, 7]


def test_transaction_overwrites_clears_and_adds_partitions_while_reading_same_table(
    warehouse, ticks
):
    warehouse.write(STOCKS, ticks)
    unaffected_files = warehouse.read(STOCKS, end="2024-03-09").inputFiles()
    partition_dates = [date(2024, 3, 10), date(2024, 3, 11)]
    with warehouse.change() as change:
        shifted_df = warehouse.read_periods(STOCKS, partition_dates).selectExpr(
            "date + INTERVAL 1 DAY AS date", "cid", "value", "volume"
        )
        change.replace_periods(STOCKS, shifted_df, partition_dates)
    assert [
        timestamp.day for timestamp, *_ in collect_sorted_tuples(warehouse.read(STOCKS))
    ] == [9, 11, 11, 11, 12]
    assert warehouse.read(STOCKS, end="2024-03-09").inputFiles() == unaffected_files


def test_transaction_rolls_back_on_query_failure(spark, warehouse, ticks, tmp_path):
    with pytest.raises(Exception, match="broken"), warehouse.change("doomed") as change:
        change.append(STOCKS, ticks)
        change.append(
            FILE_DONE, spark.range(1).selectExpr("raise_error('broken') AS name")
        )
    assert not warehouse.has_applied("doomed")
    assert list(tmp_path.rglob("*.parquet")) == []


def test_committed_transaction_is_recovered_after_partial_write(
    warehouse, ticks, tmp_path
):
    warehouse.write(STOCKS, ticks)
    with stopped_at(changes, "_publish"), warehouse.change("dedupe") as change:
        change.replace(STOCKS, warehouse.read(STOCKS).distinct())
    # Corrupt a file to simulate an interrupted overwrite.
    next(tmp_path.glob("*/stocks/period=2024-03-10/*.parquet")).write_bytes(b"torn")
    assert warehouse.has_applied("dedupe")
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == collect_sorted_tuples(
        set(TICKS)
    )


def test_intermediate_results_are_staged_in_shared_checkpoint_dir(spark, ticks):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in url for url in scratch.stage(ticks).inputFiles())
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("kept", [["a"], []])
def test_transaction_overwrites_unpartitioned_table_while_reading_it(
    spark, warehouse, kept
):
    warehouse.write(FILE_DONE, create_df(spark, schemas.LEDGER, zip("ab")))
    with warehouse.change() as change:
        ledger_df = warehouse.read(FILE_DONE)
        change.replace(FILE_DONE, ledger_df.filter(ledger_df.name.isin(kept)))
    assert collect_sorted_tuples(warehouse.read(FILE_DONE)) == collect_sorted_tuples(
        zip(kept)
    )


def test_write_recovers_interrupted_transaction_only_if_it_affects_same_table(
    spark, warehouse, ticks
):
    with stopped_at(changes, "_publish"), warehouse.change() as change:
        change.append(STOCKS, ticks)
    warehouse.write(FILE_DONE, create_df(spark, schemas.LEDGER, zip("a")))
    assert not warehouse.exists(STOCKS)
    warehouse.write(STOCKS, ticks)
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == collect_sorted_tuples(
        TICKS * 2
    )


def test_file_compaction_preserves_rows_and_other_partitions(warehouse, ticks):
    for _ in range(2):
        warehouse.write(STOCKS, ticks)
    compact_files(warehouse, STOCKS, "2024-03-10", "2024-03-11")
    assert [
        len(warehouse.read_periods(STOCKS, [day]).inputFiles())
        for day in warehouse.periods(STOCKS)
    ] == [2, 1, 1]
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == collect_sorted_tuples(
        TICKS * 2
    )


def test_warehouse_can_be_read_as_dataset(spark, warehouse, ticks):
    warehouse.write(STOCKS, ticks)
    assert collect_sorted_tuples(
        read_table(spark, warehouse.location, "stocks")
    ) == collect_sorted_tuples(TICKS)
    with pytest.raises(FileNotFoundError, match="daystocks"):
        read_table(spark, warehouse.location, "daystocks")


def test_scratch_scope_deletes_only_files_staged_by_its_threads(spark, ticks):
    def stage_ticks() -> Path:
        return Path(urlparse(scratch.stage(ticks).inputFiles()[0]).path)

    unscoped_file = stage_ticks()
    with scratch.scope(spark):
        scoped_files = run_concurrently(spark, stage_ticks, stage_ticks)
        assert all(file.exists() for file in scoped_files)
    assert [file.exists() for file in (unscoped_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_transaction_can_truncate_partitioned_table(warehouse, ticks):
    warehouse.write(STOCKS, ticks)
    with warehouse.change() as change:
        change.replace(STOCKS, ticks.limit(0))
    assert warehouse.read(STOCKS).isEmpty()


def test_overwrite_writes_files_once_and_retains_only_latest_transaction_marker(
    warehouse, ticks, tmp_path
):
    warehouse.write(STOCKS, ticks)
    compact_files(warehouse, STOCKS)
    with stopped_at(changes, "_publish"):
        compact_files(warehouse, STOCKS)
    staged_inodes = {
        file.stat().st_ino for file in tmp_path.glob("*/_changes/staged-*/**/*.parquet")
    }
    warehouse.recover()
    assert {
        file.stat().st_ino for file in tmp_path.glob("*/stocks/*/*.parquet")
    } == staged_inodes
    assert len(list(tmp_path.glob("*/_changes/applied/*/[!.]*"))) == 1
