"""Tuning settings read from the Spark session. They control how work is partitioned and never affect results."""

import math
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Skew threshold: a key is split across tasks if its row count exceeds both this and one task's share of the table.
HOT_KEY_ROWS = Setting("spark.quotemill.hotKeyRows", 100_000)

# Target rows per sort or aggregation task. Larger tables get more tasks rather than larger ones.
TASK_ROWS = Setting("spark.quotemill.taskRows", 500_000)

# Rows per chunk when evaluating a window over a hot key.
CHUNK_ROWS = Setting("spark.quotemill.chunkRows", 5_000)

# Number of companies compared in a single matrix multiplication. Larger groups are tiled.
TILE_WIDTH = Setting("spark.quotemill.tileWidth", 512)

# Distributed graph contraction runs until at most this many edges remain; a single task processes the rest.
TASK_EDGES = Setting("spark.quotemill.taskEdges", 200_000)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count that limits rows per task to `TASK_ROWS` and keeps cores busy, or None if one task suffices.

    By default, Spark sizes tasks by compressed bytes, but the data is many times larger when sorted or grouped.
    """
    min_tasks = math.ceil(row_count / TASK_ROWS.get(spark))
    if min_tasks <= 1:
        return None
    return max(
        min_tasks, min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def scan_task_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per file scan partition."""
    return _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
