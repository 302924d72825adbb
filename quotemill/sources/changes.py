"""Crash-safe writes to Parquet tables: an interruption never loses or duplicates data.

A job writes all output to a staging directory, records a commit manifest, and only then modifies
the tables. Publishing is idempotent, so the next job completes any commit that an interrupted job
left pending. A warehouse supports one writer per table at a time.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import run_concurrently
from quotemill.sources.folders import Folder, OwnFolder
from quotemill.sources.tables import PERIOD, PeriodBucket, Table

_STAGING = "_changes/staged"
_PENDING = "_changes/pending"
_APPLIED = "_changes/applied"

# Directories for streaming checkpoints and for the old warehouse archived by a full refresh.
STREAMS = "_streams"
RETIRED = "_retired"

# Rows with this column are published one batch at a time, in ascending order.
BATCH = "batch"


@dataclass(frozen=True)
class _TableWrite:
    """A write to one table: an append, a partition overwrite or a full overwrite."""

    table: Table
    rows: DataFrame
    replaced_partitions: list[str] = field(default_factory=list)
    replaces_table: bool = False
    in_batches: bool = False
    size: int = 0


@dataclass(frozen=True)
class _StagedWrite:
    """Manifest entry for a staged `_TableWrite`, or one of its batches, that another application can publish."""

    table: str
    depth: int
    replaced_partitions: list[str]
    replaces_table: bool
    source: str
    batch: int = 0


class Transaction:
    """Writes to one or more tables that are committed together. The new rows may be derived from those tables.

    Only the ``version`` of the latest commit is retained for each transaction name.
    """

    def __init__(self, spark: SparkSession, folder: Folder, writer: str, name: str):
        self._spark = spark
        self._folder = folder
        self._writer = writer
        self._name = name
        self.version = ""
        self._retired: list[str] = []
        self._writes: list[_TableWrite] = []
        self._followers: list[Callable[[], object]] = []

    def start_afresh(self, spared: Iterable[str] = ()) -> None:
        """First take every table out of the warehouse, whoever wrote it, along with all other jobs' progress.

        They are kept under `RETIRED` until someone deletes them. Folders that hold a ``spared`` address stay.
        """
        excluded_dirs = {
            f"{url}/".removeprefix(self._folder.url_of("")).partition("/")[0]
            for url in spared
        }
        pending_dirs = (
            f"{_PENDING}/{writer}"
            for writer in self._folder.names(_PENDING)
            if writer != self._writer
        )
        tables = (name for name in self._folder.names("") if name not in excluded_dirs)
        self._retired = [
            *pending_dirs,
            *filter(self._folder.exists, (STREAMS, _APPLIED)),
            *tables,
        ]

    def retire(self, tables: Iterable[Table]) -> None:
        """First take only these tables out of the warehouse, as `start_afresh` does with all."""
        self._retired = [
            table.name for table in tables if self._folder.exists(table.name)
        ]

    def append(
        self, table: Table, rows: DataFrame, in_batches: bool = False, size: int = 0
    ) -> None:
        """Append ``rows``. With ``in_batches``, each `BATCH` is published to all tables before the next one starts.

        See `Table.save` for ``size``.
        """
        self._writes.append(_TableWrite(table, rows, in_batches=in_batches, size=size))

    def replace_periods(
        self, table: Table, rows: DataFrame, periods: Iterable[date]
    ) -> None:
        """Truncate the given period partitions and append ``rows``, which may also belong to other periods."""
        self._writes.append(
            _TableWrite(
                table,
                rows,
                replaced_partitions=[f"{PERIOD}={period}" for period in periods],
            )
        )

    def replace_parts(
        self, table: Table, rows: DataFrame, buckets: Iterable[PeriodBucket]
    ) -> None:
        """Overwrite the given buckets. Equivalent to `replace_periods` for a bucketed table."""
        self._writes.append(
            _TableWrite(
                table, rows, replaced_partitions=[bucket.folder for bucket in buckets]
            )
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._writes.append(
            _TableWrite(table, rows, replaces_table=self._folder.exists(table.name))
        )

    def afterwards(self, action: Callable[[], object]) -> None:
        """Register ``action`` as a post-commit callback, for example to generate a report."""
        self._followers.append(action)

    def commit(self) -> None:
        """Stage all writes against the current table state, then publish them."""
        staging = OwnFolder(self._folder, _STAGING)
        jobs = [
            partial(self._stage, write, f"{staging.path}/{index}")
            for index, write in enumerate(self._writes)
        ]
        try:
            steps = sorted(
                chain.from_iterable(run_concurrently(self._spark, *jobs)),
                key=lambda step: step.batch,
            )
        except Exception:
            staging.remove()
            raise
        archive_dir = OwnFolder(self._folder, f"{RETIRED}/warehouse").path
        archive_paths = {path: f"{archive_dir}/{path}" for path in self._retired}
        manifest = {
            "version": self.version,
            "retired": archive_paths,
            "steps": [asdict(step) for step in steps],
        }
        self._folder.write_text(f"{staging.path}/steps", json.dumps(manifest))
        # This rename is the commit point, regardless of which job ends up publishing the transaction.
        self._folder.move(
            f"{staging.path}/steps", f"{_PENDING}/{self._writer}/{self._name}"
        )
        publish_pending_writes(self._spark, self._folder, self._writer)
        staging.remove()
        for action in self._followers:
            action()

    def _stage(self, write: _TableWrite, source: str) -> list[_StagedWrite]:
        table = write.table
        table.save(
            write.rows,
            self._folder.url_of(source),
            "error",
            [BATCH] if write.in_batches else [],
            write.size,
        )
        make_step = partial(
            _StagedWrite,
            table=table.name,
            depth=len(table.partition_columns),
            replaced_partitions=write.replaced_partitions,
            replaces_table=write.replaces_table,
        )
        if not write.in_batches:
            return [make_step(source=source)]
        return [
            make_step(
                source=f"{source}/{name}", batch=int(name.removeprefix(f"{BATCH}="))
            )
            for name in self._folder.names(source)
        ]


def is_pending(folder: Folder, writer: str, name: str) -> bool:
    """Return whether the writer committed the named transaction but did not finish publishing it."""
    return folder.exists(f"{_PENDING}/{writer}/{name}")


def applied_version(folder: Folder, writer: str, name: str) -> str | None:
    """Return the version of the writer's last published transaction with this name, or None."""
    path = f"{_APPLIED}/{writer}/{name}"
    return (
        json.loads(folder.read_text(path))["version"] if folder.exists(path) else None
    )


def publish_pending_writes(
    spark: SparkSession, folder: Folder, writer: str, table: Table | None = None
) -> None:
    """Publish the writer's pending transactions, optionally only those that affect ``table``."""
    for name in folder.names(f"{_PENDING}/{writer}"):
        manifest = json.loads(folder.read_text(f"{_PENDING}/{writer}/{name}"))
        steps = [_StagedWrite(**step) for step in manifest["steps"]]
        if table is not None and table.name not in [
            *manifest["retired"],
            *(step.table for step in steps),
        ]:
            continue
        for path, archive_path in manifest["retired"].items():
            if not folder.exists(archive_path):
                folder.move(path, archive_path)
        for step in steps:
            _publish(spark, folder, step)
        folder.supersede(f"{_PENDING}/{writer}/{name}", f"{_APPLIED}/{writer}/{name}")


def _publish(spark: SparkSession, folder: Folder, step: _StagedWrite) -> None:
    """Truncate the table or partitions being overwritten, then move the staged files in without rewriting rows."""
    paths = (
        [step.table]
        if step.replaces_table
        else [f"{step.table}/{name}" for name in step.replaced_partitions]
    )
    # The marker file prevents a retry from truncating directories that already contain published files.
    if paths and not folder.exists(f"{step.source}-emptied"):
        run_concurrently(
            spark,
            *(
                partial(_overwrite_with_empty, spark, folder.url_of(path))
                for path in paths
            ),
        )
        folder.write_text(f"{step.source}-emptied", "")
    moves = _plan_moves(folder, step.source, step.table, step.depth, step.batch)
    run_concurrently(
        spark, *(partial(folder.move, source, target) for source, target in moves)
    )


def _plan_moves(
    folder: Folder, source: str, target: str, depth: int, batch: int
) -> Iterator[tuple[str, str]]:
    """Yield (source, target) moves for the whole staged directory, or its remaining contents if ``target`` exists."""
    if not folder.exists(target):
        yield source, target
        return
    for name in folder.names(source):
        if depth:
            yield from _plan_moves(
                folder, f"{source}/{name}", f"{target}/{name}", depth - 1, batch
            )
        else:
            # A task uses the same file name in every batch, so prefix the batch number to avoid collisions.
            yield f"{source}/{name}", f"{target}/{batch}-{name}"


def _overwrite_with_empty(spark: SparkSession, url: str) -> None:
    # Use a partitioned write because an unpartitioned one would leave an empty part file behind.
    empty_df = spark.range(0).selectExpr("id", f"id AS {PERIOD}")
    empty_df.write.option("partitionOverwriteMode", "static").parquet(
        url, mode="overwrite", partitionBy=PERIOD
    )
