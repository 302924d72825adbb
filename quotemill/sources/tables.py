"""Definitions of the warehouse's tables and of how their rows are laid out in files."""

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotemill import schemas, settings
from quotemill.functions.times import DateTimeLike, as_datetime
from quotemill.schemas import DAY, INTEGER, NUMBER, TEXT, TIME, schema

# The partition column: the first day of the period that a row falls into.
PERIOD = "period"

# The second partition column of a bucketed table.
BUCKET = "bucket"

# Minimum shuffle partitions for a partitioned write, so that two large periods rarely hash to the same task.
_MIN_SLOTS = 128


class PeriodBucket(NamedTuple):
    """A partition of a bucketed table, identified by period and hash bucket."""

    period: date
    bucket: int

    @property
    def folder(self) -> str:
        """The partition path, relative to the table root."""
        return f"{PERIOD}={self.period}/{BUCKET}={self.bucket}"


@dataclass(frozen=True)
class Table:
    """A Parquet table. If ``grain`` is set, it is partitioned by the day or month of its ``time`` column.

    Files are sorted by ``order``, so that lookups can skip data using Parquet's page index.
    ``file_rows`` limits the rows per file (0 means no limit). If ``buckets`` is set, each period is subpartitioned by
    a hash of the leading sort key, so that updating a few keys rewrites only their buckets.
    """

    name: str
    schema: StructType
    order: tuple[str, ...]
    grain: Literal["day", "month"] | None = None
    time: str = "date"
    file_rows: int = 0
    buckets: int = 0

    @property
    def partition_columns(self) -> list[str]:
        """`PERIOD` if the table has a grain, followed by `BUCKET` if it is bucketed."""
        return [
            name
            for name, is_used in ((PERIOD, self.grain), (BUCKET, self.buckets))
            if is_used
        ]

    def period_of(self, timestamp: DateTimeLike) -> date:
        """Return the start date of the period containing ``timestamp``."""
        day = as_datetime(timestamp).date()
        return day.replace(day=1) if self.grain == "month" else day

    def span_of(self, period: date) -> tuple[datetime, datetime]:
        """Return the inclusive start and end timestamps of a period."""
        last_day = (
            period.replace(day=monthrange(period.year, period.month)[1])
            if self.grain == "month"
            else period
        )
        return as_datetime(period), datetime.combine(last_day, datetime.max.time())

    def period_column(self, time_column: str | None = None) -> Column:
        """Return an expression for each row's period, based on ``time_column`` (default: the table's time column)."""
        day_expr = f"CAST(`{time_column or self.time}` AS DATE)"
        return expr(
            f"trunc({day_expr}, 'month')" if self.grain == "month" else day_expr
        )

    def bucket_column(self) -> Column:
        """Return an expression for each row's hash bucket."""
        key_field = self.schema[self.order[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(self.buckets)
        ).cast("int")

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the table's columns by name in schema order and cast them. Fails if a column is missing."""
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in types.items()
            ),
            *extra_columns,
        )

    def save(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        outer_partitions: Sequence[str] = (),
        size: int = 0,
    ) -> None:
        """Write ``rows`` to ``path`` with the table's partitioning and sort order.

        Rebalancing writes one file for a small period and splits a large one across as many tasks as needed.
        Those tasks sort millions of rows each. Given ``size``, an upper bound on the row count, a large write is
        range-partitioned into tasks of `settings.TASK_ROWS` rows instead, at the cost of an extra sampling pass.
        """
        rows = self.conform(rows, *outer_partitions)
        if self.grain:
            null_time_error = expr(
                f"raise_error('a row for {self.name} has no {self.time}')"
            )
            rows = rows.withColumn(
                PERIOD, coalesce(self.period_column(), null_time_error)
            )
        if self.buckets:
            rows = rows.withColumn(BUCKET, self.bucket_column())
        partition_keys = [*outer_partitions, *self.partition_columns]
        num_tasks = settings.get_task_count(rows.sparkSession, size)
        if num_tasks:
            # Salt with the source partition ID, so that a large run of identical sort keys is also split.
            salted_df = rows.withColumn("_origin", spark_partition_id())
            repartitioned_df = salted_df.repartitionByRange(
                num_tasks, *partition_keys, *self.order, "_origin"
            ).drop("_origin")
        else:
            num_partitions = max(
                settings.shuffle_partitions(rows.sparkSession),
                _MIN_SLOTS if partition_keys else 1,
            )
            repartitioned_df = rows.hint("rebalance", num_partitions, *partition_keys)
        sorted_df = repartitioned_df.sortWithinPartitions(*partition_keys, *self.order)
        writer = sorted_df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=self.file_rows
        )
        writer.parquet(path, mode=mode, partitionBy=partition_keys or None)


MARKETS = Table("markets", schemas.MARKETS, order=("id",))
COMPANIES = Table("companies", schemas.COMPANIES, order=("id",))
STOCKS = Table("stocks", schemas.TICKS, order=("cid", "date"), grain="day")
DAYSTOCKS = Table("daystocks", schemas.BARS, order=("cid", "date"), grain="month")

CORE_TABLES = (MARKETS, COMPANIES, STOCKS, DAYSTOCKS)

# The quote files that have been loaded.
FILE_DONE = Table("file_done", schemas.LEDGER, order=("name",))

# The listing files that have been loaded.
LISTING_DONE = Table("listing_done", schemas.LEDGER, order=("name",))

# Maps each company to the canonical company that its rows were merged into.
COMPANY_GROUPS = Table(
    "company_groups",
    schema(id=INTEGER, group_id=INTEGER, group_size=INTEGER),
    order=("id",),
)

# Ticks deduplicated by averaging.
COMPACT_STOCKS = Table(
    "compact_stocks",
    schema(cid=INTEGER, date=TIME, value=NUMBER, volume=NUMBER, copies=INTEGER),
    order=("cid", "date"),
    grain="day",
)

# Quarantine and monitoring tables.
REJECTED_FILES = Table(
    "rejected_files",
    schema(feed=TEXT, path=TEXT, reason=TEXT, detail=TEXT),
    order=("feed", "path"),
)
UNMATCHED_BARS = Table(
    "unmatched_bars", schemas.LISTED_BARS, order=("isin", "date"), grain="month"
)
TICK_SPIKES = Table(
    "tick_spikes",
    schema(
        cid=INTEGER, date=TIME, value=NUMBER, volume=NUMBER, median=NUMBER, ratio=NUMBER
    ),
    order=("cid", "date"),
    grain="month",
)
ERROR_DATES = Table(
    "error_dates",
    schema(source=TEXT, day=DAY, kind=TEXT, companies=INTEGER, expected=INTEGER),
    order=("source", "day"),
)
