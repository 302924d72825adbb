"""Test Spark sessions, their settings and concurrent job execution."""

from threading import Barrier

import pytest
from pyspark.sql import SparkSession

from quotemill import settings
from quotemill.session import derived_session, run_concurrently


def test_derived_session_inherits_settings_without_modifying_parent(spark):
    parent = derived_session(spark, {settings.TILE_WIDTH.key: 7})
    child = derived_session(parent, {settings.CHUNK_ROWS.key: 9})
    assert (settings.TILE_WIDTH.get(child), settings.CHUNK_ROWS.get(child)) == (7, 9)
    assert settings.CHUNK_ROWS.get(parent) == settings.CHUNK_ROWS.default


def test_derived_session_tolerates_core_config_set_after_startup(spark):
    parent = SparkSession.builder.config("spark.task.maxFailures", "7").getOrCreate()
    assert (
        settings.TILE_WIDTH.get(derived_session(parent, {settings.TILE_WIDTH.key: 7}))
        == 7
    )


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("100b", 100), ("4KB", 4096), ("1g", 2**30)]
)
def test_broadcast_limit_parses_size_units(spark, text, size):
    assert (
        settings.broadcast_limit(
            derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": text})
        )
        == size
    )


def test_zero_size_setting_is_rejected(spark):
    with pytest.raises(ValueError, match=settings.CHUNK_ROWS.key):
        settings.CHUNK_ROWS.get(derived_session(spark, {settings.CHUNK_ROWS.key: 0}))


def test_actions_run_concurrently_and_propagate_exceptions(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
