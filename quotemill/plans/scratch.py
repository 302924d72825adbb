"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from quotemill.sources.folders import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: WeakKeyDictionary[SparkContext, dict[str, OwnFolder]] = (
    WeakKeyDictionary()
)
_scope_folder: ContextVar[OwnFolder | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate data. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the active `scope`, or under this application's run folder if there is none."""
    parent = _scope_folder.get() or _get_run_folder(spark)
    return f"{parent.url}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged in the block on exit, so that long-running streams do not accumulate scratch files."""
    folder = OwnFolder(Folder(spark, _get_run_folder(spark).url), "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's data under `new_scratch_folder` paths, invalidating DataFrames that read from them."""
    for folder in _run_folders.pop(spark.sparkContext, {}).values():
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a reliable checkpoint, preserving their partitioning and order."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer its actual size, which matters
    in loops, where estimation errors compound.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Run `stage` and also return the given SQL aggregates, which are observed during the write."""
    observation = Observation()
    staged = stage(
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )
    )
    return staged, observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run `stage` and also return the row count."""
    staged, metrics = stage_with_metrics(rows, size="count(*)")
    return staged, metrics["size"]


def _get_run_folder(spark: SparkSession) -> OwnFolder:
    shared_path = get_shared_folder(spark)
    folders = _run_folders.setdefault(spark.sparkContext, {})
    return folders.get(shared_path) or folders.setdefault(
        shared_path, OwnFolder(Folder(spark, shared_path), "quotemill")
    )
