"""Helpers for creating Spark sessions and running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Performance tuning only; correctness does not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_THREADS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get a session with the recommended settings. Without ``master``, ``spark-submit`` chooses the cluster."""
    builder = SparkSession.builder.appName("quotemill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derived_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same cluster with the config of ``spark`` plus ``overrides``; ``spark`` is unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        # `getOrCreate` can add static configs to a running session, but these cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, str(value))
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_THREADS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
