"""Task count scales with the number of ticks and task size stays bounded, even with few shuffle partitions."""

import pytest
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from quotemill.jobs import maintenance
from quotemill.operators import bands, candles, charts, facts, tick_audits
from quotemill.operators.prices import mean_prices
from quotemill.plans.series import Series
from quotemill.session import derived_session
from quotemill.sources.tables import COMPACT_STOCKS
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import alerts
from tests.building import collect_sorted_tuples

TARGET_TASK_ROWS = 500

# Hash partitioning and sampled range boundaries are uneven, so some tasks get more rows than the average.
MAX_TASK_ROWS = 2 * TARGET_TASK_ROWS


@pytest.fixture(scope="module")
def small_tasks(at_scale):
    return derived_session(
        at_scale,
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.quotemill.taskRows": TARGET_TASK_ROWS,
        },
    )


def _make_ticks_df(spark, cid: str = "if(id < 2400, 0, id DIV 24)"):
    """Generate 6000 ticks for one day, with a price spike at every 12th tick.

    By default the data is skewed: company 0 has 2400 ticks and the others have 24 each.
    """
    return spark.range(0, 6000, 1, 4).selectExpr(
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-04 09:00:00') AS date",
        f"bigint({cid}) AS cid",
        "double(10 + id DIV 12 % 2 + if(id % 12 = 11, 50, 0)) AS value",
        "double(id + 1) AS volume",
    )


def _get_max_partition_size(rows, weight: str = "1") -> int:
    return max(
        size
        for _, size in rows.groupBy(spark_partition_id())
        .agg(expr(f"sum({weight})"))
        .collect()
    )


def test_downsample_limits_task_size(spark, small_tasks):
    downsampled_df = charts.downsample(_make_ticks_df(small_tasks))
    assert _get_max_partition_size(downsampled_df) <= MAX_TASK_ROWS
    assert collect_sorted_tuples(downsampled_df) == collect_sorted_tuples(
        charts.downsample(_make_ticks_df(spark))
    )


def test_hot_key_is_aggregated_by_timestamp_across_multiple_tasks(small_tasks):
    ticks_df = _make_ticks_df(small_tasks, cid="id DIV 6000")
    prices_df = Series.split(ticks_df, ["cid"]).combine(["date"], mean_prices).rows()
    assert _get_max_partition_size(prices_df) <= MAX_TASK_ROWS
    assert collect_sorted_tuples(prices_df) == collect_sorted_tuples(
        mean_prices(ticks_df)
    )


def test_every_key_exceeding_task_size_is_split(small_tasks):
    series = Series.split(_make_ticks_df(small_tasks, cid="id % 5"), ["cid"])
    numbered_df = series.slide(["date"], lambda window: {}, position="position").rows()
    assert _get_max_partition_size(numbered_df) <= MAX_TASK_ROWS
    assert collect_sorted_tuples(numbered_df.select("cid", "position")) == [
        (cid, n) for cid in range(5) for n in range(1, 1201)
    ]


def _get_max_rows_per_file(rows) -> int:
    return max(size for _, size in rows.groupBy(input_file_name()).count().collect())


def test_large_micro_batch_is_written_by_multiple_tasks(spark, small_tasks, tmp_path):
    ticks_df = _make_ticks_df(spark)
    feed_dir = str(tmp_path / "feed")
    ticks_df.write.parquet(feed_dir)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "plain"))
    split_warehouse = Warehouse(small_tasks, str(tmp_path / "divided"))
    for warehouse in (baseline_warehouse, split_warehouse):
        alerts.band_alerts(
            warehouse.spark.readStream.schema(ticks_df.schema).parquet(feed_dir)
        ).catch_up(warehouse.location)
    stored_df = spark.read.parquet(
        f"{split_warehouse.location}/band_alert_ticks"
    ).select("cid", "date", "value")
    assert _get_max_rows_per_file(stored_df) <= MAX_TASK_ROWS
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        ticks_df.select(*stored_df.columns)
    )
    assert (
        collect_sorted_tuples(split_warehouse.read(alerts.BAND_ALERTS))
        == collect_sorted_tuples(baseline_warehouse.read(alerts.BAND_ALERTS))
        != []
    )


def test_exponential_bands_limit_task_size(spark, small_tasks):
    actual_df, expected_df = (
        bands.exponential_bands(_make_ticks_df(session), span=2)
        for session in (small_tasks, spark)
    )
    assert _get_max_partition_size(actual_df) <= MAX_TASK_ROWS
    for actual, expected in zip(
        collect_sorted_tuples(actual_df),
        collect_sorted_tuples(expected_df),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=1e-9)


def test_stale_quote_detection_limits_task_size(spark, small_tasks):
    stale_runs_df = tick_audits.stale_quotes(_make_ticks_df(small_tasks))
    assert _get_max_partition_size(stale_runs_df, weight="points") <= MAX_TASK_ROWS
    assert collect_sorted_tuples(stale_runs_df) == collect_sorted_tuples(
        tick_audits.stale_quotes(_make_ticks_df(spark))
    )


def test_tick_compaction_limits_aggregation_and_write_task_size(small_tasks, tmp_path):
    distinct_df = _make_ticks_df(small_tasks)
    duplicates_df = (
        distinct_df.filter("volume = 1")
        .withColumn("copy", expr("explode(sequence(1, 3000))"))
        .drop("copy")
    )
    ticks_df = distinct_df.union(duplicates_df)
    warehouse = Warehouse(small_tasks, str(tmp_path))
    assert _get_max_partition_size(facts.compact_ticks(ticks_df)) <= MAX_TASK_ROWS
    maintenance.compact_ticks(warehouse, ticks_df)
    stored_df = warehouse.read(COMPACT_STOCKS)
    assert _get_max_rows_per_file(stored_df) <= MAX_TASK_ROWS
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        distinct_df.selectExpr(
            "cid", "date", "value", "volume", "if(volume = 1, 3001, 1)"
        )
    )


def test_daily_vwap_limits_task_size(spark, small_tasks):
    vwap_df = candles.daily_vwap(_make_ticks_df(small_tasks))
    # Exclude the hot key: its single output row is merged from the partial sums of several tasks.
    assert (
        _get_max_partition_size(vwap_df, weight="if(cid = 0, 0, active_points)")
        <= MAX_TASK_ROWS
    )
    assert collect_sorted_tuples(vwap_df) == collect_sorted_tuples(
        candles.daily_vwap(_make_ticks_df(spark))
    )
