"""Check physical plans for performance problems that small datasets would not expose."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill.operators import charts
from quotemill.operators.requests import Selection
from quotemill.plans.series import Series
from quotemill.queries.catalog import QUERIES
from quotemill.session import derived_session
from quotemill.sources.datasets import read_table, read_tables
from quotemill.sources.snapshot_files import decode_snapshots


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_snapshots", 0),
        ("clean_listings", 1),
        ("rolling_bands_ticks", 1),
        ("stale_quotes", 1),
        ("chart_downsample", 1),
        ("daily_vwap", 1),
        ("bars_from_ticks", 1),
        ("band_breakouts", 2),
        ("max_drawdown", 2),
        ("approx_feed_coverage", 2),
    ],
)
def test_queries_stay_in_jvm_and_reuse_partitioning(
    spark, sample_dir, explain, name, shuffles
):
    plan = explain(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["name_search", "top_movers", "top_correlated_peers"])
def test_rank_limits_apply_before_shuffle(spark, sample_dir, explain, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain(QUERIES[name](spark, sample_dir))
    )


def test_price_chart_scans_one_table_with_predicate_pushdown(
    spark, sample_dir, explain
):
    selection = Selection.of([3, 4], "2024-03-01", "2024-03-02")
    plan = explain(
        charts.price_chart(
            *read_tables(spark, sample_dir, "stocks", "daystocks"), selection
        )
    )
    (filters,) = re.findall("PushedFilters: (.*)", plan)
    assert all(
        predicate in filters
        for predicate in (
            "In(cid, [3,4])",
            "GreaterThanOrEqual(date",
            "LessThanOrEqual(date",
        )
    )
    assert "ReadSchema: struct<date:timestamp_ntz,cid:bigint,value:double>" in plan


def test_hot_key_filter_is_pushed_down_to_scan(at_scale, awkward_dir, explain):
    series = Series.split(read_table(at_scale, awkward_dir, "stocks"), ["cid"])
    assert "EqualTo(cid,0)" in re.search("PushedFilters: (.*)", explain(series.hot))[1]


def test_all_pairs_correlation_shuffles_ticks_snapshots_and_result_once_each(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["correlation_all_pairs"](spark, sample_dir))
    assert re.findall(r"^Arguments: hashpartitioning\((\w+)", plan, re.MULTILINE)[
        ::2
    ] == ["date", "cid_a"]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3


def test_rolling_correlation_windows_are_distributed_across_partitions(
    spark, sample_dir
):
    session = derived_session(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16kb"}
    )
    correlation_df = QUERIES["rolling_return_correlation"](session, sample_dir)
    partition_sizes = [
        size
        for _, size in correlation_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) / sum(partition_sizes) < 0.4


@pytest.mark.parametrize(("task_bytes", "shuffled"), [("128mb", True), ("100b", False)])
def test_files_are_repartitioned_only_if_scan_parallelism_is_low(
    spark, sample_dir, explain, task_bytes, shuffled
):
    session = derived_session(spark, {"spark.sql.files.maxPartitionBytes": task_bytes})
    plan = explain(
        decode_snapshots(read_table(session, sample_dir, "snapshot_files")).rows
    )
    assert ("Exchange" in plan) == shuffled
