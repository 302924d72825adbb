"""Streaming state for results that depend on a key's adjacent rows, where rows can arrive arbitrarily late."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quotemill.functions.aggregates import aggregate
from quotemill.functions.times import wall_clock
from quotemill.plans.scratch import stage, stage_with_count, stage_with_metrics
from quotemill.plans.skew import HotKeys, join_lookup, filter_counts_and_find_hot_keys
from quotemill.schemas import TIME, schema
from quotemill.sources.changes import Transaction
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse

# Multiplier applied to the lookback window for keys that need more history.
_LOOKBACK_GROWTH_FACTOR = 8

# Limits how many keys, earliest cutoff first, are listed in a scan's IN filter.
_MAX_FILTER_KEYS = 100


@dataclass(frozen=True)
class StreamHistory:
    """All rows that a stream has received, stored by date, plus a table of each key's first date.

    ``first_reach`` is the initial lookback, usually enough for an active key. It only affects how much is read at first.
    """

    table: Table
    key: str
    first_reach: timedelta = timedelta(days=5)

    @property
    def _starts(self) -> Table:
        starts_schema = StructType(
            [self.table.schema[self.key], *schema(first_date=TIME)]
        )
        return Table(f"{self.table.name}_starts", starts_schema, (self.key,))

    def contents(self, rows: DataFrame) -> dict[Table, DataFrame]:
        """Return the contents of each table for a history initialized with ``rows``."""
        return {
            self.table: rows,
            self._starts: aggregate(rows, [self.key], first_date="min(date)"),
        }

    def record(
        self, warehouse: Warehouse, txn: Transaction, new_rows: DataFrame
    ) -> DataFrame:
        """Append the new rows and return each affected key with its new row count (``arrived``) and earliest new date (``since``)."""
        first_dates = aggregate(
            warehouse.read(self._starts), [self.key], first_date="min(first_date)"
        )
        starts_earlier = "first_date IS NULL OR since < first_date"
        affected_keys, metrics = stage_with_metrics(
            aggregate(new_rows, [self.key], since="min(date)", arrived="count(*)").join(
                first_dates, self.key, "left"
            ),
            new_starts=f"count_if({starts_earlier})",
            size="coalesce(sum(arrived), 0)",
        )
        txn.append(self.table, new_rows, size=metrics["size"])
        # Most batches have no new keys. Avoid writing an empty file that every later batch would have to open.
        if metrics["new_starts"]:
            txn.append(
                self._starts,
                affected_keys.filter(starts_earlier).selectExpr(
                    self.key, "since AS first_date"
                ),
            )
        return affected_keys

    def context(
        self, warehouse: Warehouse, affected_keys: DataFrame, dates_before: int
    ) -> DataFrame:
        """Return the affected keys' stored rows, starting at least ``dates_before`` distinct dates before ``since``.

        The initial lookback covers active keys. Older periods are read only for keys that have too few
        dates in that window and are known to have earlier rows, such as a stock that resumes after a trading halt.
        """
        result = warehouse.read_periods(self.table, [])
        pending_keys = affected_keys.filter("first_date IS NOT NULL").drop("arrived")
        lookback = self.first_reach
        remaining = warehouse.exists(self.table)
        while remaining:
            window_start = col("since") - lit(lookback)
            recent_rows = read_since(
                warehouse, self.table, self.key, pending_keys, lookback
            )
            rows = stage(
                join_lookup(recent_rows, pending_keys, [self.key]).filter(
                    col("date") >= window_start
                )
            )
            date_counts = aggregate(
                rows.filter("date < since"), [self.key], dates="count(DISTINCT date)"
            )
            incomplete_keys = (
                pending_keys.join(date_counts, self.key, "left")
                .filter(f"coalesce(dates, 0) < {dates_before}")
                .drop("dates")
            )
            pending_keys, remaining = stage_with_count(
                incomplete_keys.filter(col("first_date") < window_start)
            )
            resolved_rows = (
                join_lookup(
                    rows, pending_keys.select(self.key), [self.key], "left_anti"
                )
                if remaining
                else rows
            )
            result = result.unionByName(resolved_rows.select(*result.columns))
            lookback *= _LOOKBACK_GROWTH_FACTOR
        return result

    def hot_keys(self, affected_keys: DataFrame, context: DataFrame) -> HotKeys:
        """Find the hot keys across the new rows and their `context`, without rescanning the new rows."""
        counts = affected_keys.join(
            aggregate(context, [self.key], stored="count(*)"), self.key, "left"
        )
        key_sizes = counts.selectExpr(self.key, "arrived + coalesce(stored, 0) AS size")
        _, hot_keys = filter_counts_and_find_hot_keys(
            key_sizes, [self.key], "size", wanted="false"
        )
        return hot_keys


def get_min_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the earliest timestamp in a column, or None if there are no rows."""
    return rows.selectExpr(f"min({column})").first()[0]


def read_since(
    warehouse: Warehouse,
    table: Table,
    key: str,
    cutoffs: DataFrame,
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Read each key in ``cutoffs`` from ``lookback`` before its ``since`` onwards. The result may include extra rows.

    The keys with the earliest cutoffs are filtered by value, so a few late keys do not widen the scan for all keys.
    """
    earliest_cutoffs = (
        cutoffs.select(key, "since").orderBy("since").take(_MAX_FILTER_KEYS + 1)
    )
    if not earliest_cutoffs:
        return warehouse.read_periods(table, [])
    scan_start, other_keys_start = (
        since - min(lookback, since - datetime.min)
        for since in (earliest_cutoffs[0].since, earliest_cutoffs[-1].since)
    )
    predicate = col(key).isin([row[key] for row in earliest_cutoffs])
    if len(earliest_cutoffs) > _MAX_FILTER_KEYS:
        predicate |= col(table.time) >= wall_clock(other_keys_start)
    return warehouse.read(table, start=scan_start).filter(predicate)


def replace_since(
    warehouse: Warehouse,
    txn: Transaction,
    table: Table,
    key: str,
    cutoffs: DataFrame,
    recomputed: DataFrame,
    hot_keys: HotKeys | None = None,
) -> None:
    """For each key in ``cutoffs``, replace its rows in a bucketed table from ``since`` onwards with recomputed rows.

    If ``hot_keys`` is given, ``recomputed`` is evaluated only once, even when ``cutoffs`` is too large to broadcast.
    """
    cutoffs = cutoffs.select(key, "since")

    def join_cutoffs(rows: DataFrame, how: str) -> DataFrame:
        return join_lookup(rows, cutoffs, [key], how)

    partitions = []
    if warehouse.exists(table):
        stale_rows = join_cutoffs(
            read_since(warehouse, table, key, cutoffs), "inner"
        ).filter("date >= since")
        partitions = warehouse.touched_parts(table, stale_rows)
    unchanged_rows = join_cutoffs(
        warehouse.read_parts(table, partitions), "left"
    ).filter("since IS NULL OR date < since")
    updated_rows = join_lookup(recomputed, cutoffs, [key], hot_keys=hot_keys).filter(
        "date >= since"
    )
    txn.replace_parts(
        table,
        table.conform(updated_rows).unionByName(table.conform(unchanged_rows)),
        partitions,
    )
