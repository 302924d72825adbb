"""The warehouse: a directory of plain, time-partitioned Parquet tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.times import DateTimeLike, wall_clock
from quotemill.sources import changes
from quotemill.sources.changes import Transaction
from quotemill.sources.folders import Folder
from quotemill.sources.tables import CORE_TABLES, PERIOD, PeriodBucket, Table

WriteMode = Literal["append", "replace", "fail"]

# The writer name shared by all batch jobs.
BATCH_WRITER = "jobs"

_SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "error"}


def save_mode(mode: WriteMode) -> str:
    """Convert a write mode to the corresponding Spark save mode."""
    if mode not in _SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(_SAVE_MODES)}, got {mode!r}")
    return _SAVE_MODES[mode]


class Warehouse:
    """Reads and writes the tables under ``location``.

    ``writer`` identifies the job writing to them. Batch jobs share one writer name and run sequentially. Each
    stream has its own, so streams that maintain different tables can run concurrently.
    """

    def __init__(self, spark: SparkSession, location: str, writer: str = BATCH_WRITER):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._writer = writer
        self.location = self._folder.url

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._folder.exists(table.name)

    def periods(
        self,
        table: Table,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
    ) -> list[date]:
        """List the existing period partitions that overlap the inclusive range."""
        first_period = date.min if start is None else table.period_of(start)
        last_period = date.max if end is None else table.period_of(end)
        existing = (
            date.fromisoformat(name.removeprefix(f"{PERIOD}="))
            for name in self._folder.names(table.name)
        )
        return [period for period in existing if first_period <= period <= last_period]

    def touched_periods(
        self, table: Table, rows: DataFrame, time_column: str | None = None
    ) -> list[date]:
        """List the existing period partitions affected by ``rows``. Collects only one row per calendar period."""
        existing = self.periods(table)
        if not existing:
            return []
        affected = {
            period
            for (period,) in rows.select(table.period_column(time_column))
            .distinct()
            .collect()
        }
        return [period for period in existing if period in affected]

    def stored_parts(
        self, table: Table, partitions: Iterable[PeriodBucket]
    ) -> list[PeriodBucket]:
        """Filter ``partitions`` to those that exist in the table."""
        return [
            partition
            for partition in partitions
            if self._folder.exists(f"{table.name}/{partition.folder}")
        ]

    def touched_parts(self, table: Table, rows: DataFrame) -> list[PeriodBucket]:
        """List the existing (period, bucket) partitions of a bucketed table that are affected by ``rows``."""
        if not self.exists(table):
            return []
        affected = (
            rows.select(table.period_column(), table.bucket_column())
            .distinct()
            .collect()
        )
        return self.stored_parts(table, map(PeriodBucket._make, affected))

    def read(
        self,
        table: Table,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
    ) -> DataFrame:
        """Read a table (empty if missing). Partitions outside the inclusive range are pruned before file listing."""
        if start is None and end is None:
            return self._scan(table, [table.name] if self.exists(table) else [])
        rows = self.read_periods(table, self.periods(table, start, end))
        if start is not None:
            rows = rows.filter(col(table.time) >= wall_clock(start))
        if end is not None:
            rows = rows.filter(col(table.time) <= wall_clock(end))
        return rows

    def read_periods(self, table: Table, periods: Iterable[date]) -> DataFrame:
        """Read the given period partitions, which must exist."""
        return self._scan(
            table, [f"{table.name}/{PERIOD}={period}" for period in periods]
        )

    def read_parts(self, table: Table, partitions: Iterable[PeriodBucket]) -> DataFrame:
        """Read the given (period, bucket) partitions, which must exist."""
        return self._scan(
            table, [f"{table.name}/{partition.folder}" for partition in partitions]
        )

    def write(
        self, table: Table, rows: DataFrame, mode: WriteMode = "append", size: int = 0
    ) -> None:
        """Write ``rows``, matching columns by name and creating the table if it does not exist.

        Use `change` instead if the rows are read from this table, or if the write must be idempotent.
        See `Table.save` for ``size``.
        """
        spark_mode = save_mode(mode)
        changes.publish_pending_writes(self.spark, self._folder, self._writer, table)
        table.save(rows, self._folder.url_of(table.name), spark_mode, size=size)

    @contextmanager
    def change(self, name: str = "change") -> Iterator[Transaction]:
        """Open a transaction whose writes commit together when the block exits. Read the tables inside the block."""
        self.recover()
        txn = Transaction(self.spark, self._folder, self._writer, name)
        yield txn
        txn.commit()

    def has_applied(self, name: str) -> bool:
        """Return whether a transaction with this name has been applied."""
        return self.applied_version(name) is not None

    def applied_version(self, name: str) -> str | None:
        """Return the version of the latest transaction with this name, recovering it first if it was interrupted."""
        self.recover()
        return changes.applied_version(self._folder, self._writer, name)

    def is_pending(self, name: str) -> bool:
        """Return whether a transaction with this name was interrupted after its commit point."""
        return changes.is_pending(self._folder, self._writer, name)

    def recover(self) -> None:
        """Roll forward this writer's interrupted transaction, if any."""
        changes.publish_pending_writes(self.spark, self._folder, self._writer)

    def core_tables(
        self, start: DateTimeLike | None = None, end: DateTimeLike | None = None
    ) -> dict[str, DataFrame]:
        """Read `CORE_TABLES`, keyed by name, with ``stocks`` and ``daystocks`` filtered to the inclusive range."""
        return {
            table.name: (
                self.read(table, start, end) if table.grain else self.read(table)
            )
            for table in CORE_TABLES
        }

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        rows = reader.parquet(*map(self._folder.url_of, paths))
        return rows if paths else rows.limit(0)
