"""Skew-aware window functions.

A standard window sends all rows of a key to one task, which becomes a straggler when one stock has a third of
the ticks. `Series` uses a standard window for ordinary keys and splits hot keys into overlapping chunks, each
with copies of the few rows it needs from adjacent chunks. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, row_number

from quotemill import settings
from quotemill.functions.aggregates import aggregate
from quotemill.plans.numbering import ascending, number_rows
from quotemill.plans.skew import HotKeys, find_hot_keys, join_lookup

Transform = Callable[[DataFrame], DataFrame]

# A scan needs far more overlap than a window does, so its chunks are larger by this factor.
SCAN_CHUNK_FACTOR = 10


@dataclass(frozen=True)
class Series:
    """Rows grouped by non-null ``keys``, with hot keys in a separate DataFrame.

    Ordinary keys are shuffled once, in `split`; every later step reuses that partitioning.
    For both kinds of keys the task count scales with the row count, so memory per task does not grow with the table.
    """

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None
    hot_tasks: int | None = None

    @classmethod
    def split(
        cls, rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
    ) -> "Series":
        """Group ``rows`` by ``keys``. Pass ``hot_keys`` if they are cheaper to detect in an upstream table."""
        hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
        tasks = settings.get_task_count(rows.sparkSession, hot_keys.ordinary_size)
        partitioning = [tasks, *keys] if tasks else keys
        if not hot_keys:
            return cls(list(keys), rows.repartition(*partitioning), None)
        is_hot = hot_keys.matches()
        hot_tasks = settings.get_task_count(rows.sparkSession, hot_keys.hot_size)
        return cls(
            list(keys),
            rows.filter(~is_hot).repartition(*partitioning),
            rows.filter(is_hot),
            hot_tasks,
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, func: Transform) -> "Series":
        """Apply a filter, projection or aggregation that preserves the keys."""
        return self._apply(func, func)

    def combine(self, within: Sequence[str], func: Transform) -> "Series":
        """Apply an aggregation grouped by the keys and ``within``, distributing a hot key's groups across tasks."""

        def transform_hot(rows: DataFrame) -> DataFrame:
            return Series.split(rows, [*self.keys, *within]).transform(func).rows()

        return self._apply(func, transform_hot if self.hot_tasks else func)

    def attach(self, **aggregates: str) -> "Series":
        """Add per-key SQL aggregates as columns on every row."""
        key_window = Window.partitionBy(*self.keys)
        return self._apply(
            lambda rows: rows.withColumns(
                {name: expr(sql).over(key_window) for name, sql in aggregates.items()}
            ),
            lambda rows: join_lookup(
                rows, aggregate(rows, self.keys, **aggregates), self.keys
            ),
        )

    def slide(
        self,
        order_by: Sequence[str],
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
        position: str | None = None,
    ) -> "Series":
        """Add window columns whose frames span at most ``before`` preceding and ``after`` following rows.

        ``position`` names an optional column holding the 1-based row number within each key.
        """

        def transform_ordinary(rows: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*ascending(order_by))
            position_column = (
                {position: row_number().over(window).cast("bigint")} if position else {}
            )
            return rows.withColumns({**position_column, **build_columns(window)})

        def transform_hot(rows: DataFrame) -> DataFrame:
            numbered = self._numbered(rows, order_by)
            if position:
                key_offsets = aggregate(numbered, self.keys, _first="min(_place)")
                numbered = join_lookup(numbered, key_offsets, self.keys).withColumn(
                    position, expr("_place - _first + 1")
                )
            windowed = self._chunks(numbered, before, after).withColumns(
                build_columns(self._chunk_window())
            )
            return windowed.filter("NOT _borrowed").drop(
                "_first", "_place", "_chunk", "_borrowed"
            )

        return self._apply(transform_ordinary, transform_hot)

    def earlier_max(
        self, order_by: Sequence[str], input_col: str, output_col: str
    ) -> "Series":
        """Add the running maximum of ``input_col`` per key, excluding the current row; null on a key's first row."""

        def preceding_max(column: str, window: WindowSpec) -> Column:
            return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

        key_window = Window.partitionBy(*self.keys)

        def transform_hot(rows: DataFrame) -> DataFrame:
            chunks = self._chunks(self._numbered(rows, order_by))
            chunk_maxima = aggregate(
                chunks, [*self.keys, "_chunk"], _peak=f"max({input_col})"
            )
            prior_chunk_maxima = chunk_maxima.withColumn(
                "_peak", preceding_max("_peak", key_window.orderBy("_chunk"))
            )
            return (
                chunks.join(prior_chunk_maxima, [*self.keys, "_chunk"])
                .withColumn(
                    output_col,
                    greatest("_peak", preceding_max(input_col, self._chunk_window())),
                )
                .drop("_peak", "_place", "_chunk", "_borrowed")
            )

        return self._apply(
            lambda rows: rows.withColumn(
                output_col,
                preceding_max(input_col, key_window.orderBy(*ascending(order_by))),
            ),
            transform_hot,
        )

    def scan(
        self, order_by: Sequence[str], func: Transform, *, before: int
    ) -> DataFrame:
        """Run a sequential, per-partition ``func`` whose result depends on at most ``before`` preceding rows.

        ``func`` receives sorted partitions. It must reset its state wherever the ``restart`` column is
        true, and preserve its input columns.
        """

        def add_restart_flag(rows: DataFrame, window: WindowSpec) -> DataFrame:
            return rows.withColumn("restart", row_number().over(window) == 1)

        def transform_hot(rows: DataFrame) -> DataFrame:
            chunks = self._chunks(
                self._numbered(rows, order_by), before, stretch=SCAN_CHUNK_FACTOR
            )
            scanned = func(
                add_restart_flag(chunks, self._chunk_window()).drop("_place", "_chunk")
            )
            return scanned.filter("NOT _borrowed").drop("_borrowed")

        window = Window.partitionBy(*self.keys).orderBy(*ascending(order_by))
        return (
            self._apply(
                lambda rows: func(add_restart_flag(rows, window)), transform_hot
            )
            .rows()
            .drop("restart")
        )

    def _apply(self, ordinary: Transform, hot: Transform) -> "Series":
        return Series(
            self.keys,
            ordinary(self.ordinary),
            None if self.hot is None else hot(self.hot),
            self.hot_tasks,
        )

    def _numbered(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return number_rows(
            rows, [*self.keys, *order_by], "_place", tasks=self.hot_tasks
        )

    def _chunk_window(self) -> WindowSpec:
        return Window.partitionBy("_chunk", *self.keys).orderBy("_place")

    def _chunks(
        self, numbered: DataFrame, before: int = 0, after: int = 0, stretch: int = 1
    ) -> DataFrame:
        """Split numbered rows into equal-sized chunks, replicating each row to the chunks whose window frames need it."""
        spark = numbered.sparkSession
        chunk_size = stretch * settings.CHUNK_ROWS.get(spark)
        chunk_ids_expr = f"sequence(greatest(_place - {after}, 0) DIV {chunk_size}, (_place + {before}) DIV {chunk_size})"
        replicated = numbered.selectExpr("*", f"explode({chunk_ids_expr}) AS _chunk")
        partitioned = replicated.repartition(
            max(settings.shuffle_partitions(spark), self.hot_tasks or 1),
            "_chunk",
            *self.keys,
        )
        return partitioned.selectExpr(
            "*", f"_chunk != _place DIV {chunk_size} AS _borrowed"
        )
