"""Streaming alerts on ticks. Late data may insert, update or retract alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.statistics import (
    BAND_LENGTH,
    band_breakout_side,
    moving_statistics,
    with_bands,
)
from quotemill.functions.times import to_day
from quotemill.operators.bar_audits import daily_ranges
from quotemill.operators.prices import (
    filter_known_companies,
    mean_prices,
    filter_priced_ticks,
)
from quotemill.plans.series import Series
from quotemill.plans.skew import join_lookup
from quotemill.schemas import INTEGER, NUMBER, PRICED_TICKS, TEXT, TIME, schema
from quotemill.sources.changes import Transaction
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.history import StreamHistory, replace_since
from quotemill.streaming.runner import KEY_BUCKETS, StreamJob

BAND_ALERTS = Table(
    "band_alerts",
    schema(
        cid=INTEGER,
        date=TIME,
        price=NUMBER,
        side=TEXT,
        sma=NUMBER,
        lower=NUMBER,
        upper=NUMBER,
    ),
    order=("cid", "date"),
    grain="day",
    buckets=KEY_BUCKETS,
)

RANGE_VIOLATIONS = Table(
    "range_violations",
    schema(
        cid=INTEGER,
        date=TIME,
        value=NUMBER,
        side=TEXT,
        bar_low=NUMBER,
        bar_high=NUMBER,
        ticks=INTEGER,
    ),
    order=("cid", "date"),
    grain="day",
)

# With one snapshot every ten minutes, a four-hour lookback covers a full band window.
_BAND_TICKS = StreamHistory(
    Table("band_alert_ticks", PRICED_TICKS, order=("cid", "date"), grain="day"),
    key="cid",
    first_reach=timedelta(hours=4),
)

_RANGE_TICKS = Table(
    "range_check_ticks", PRICED_TICKS, order=("cid", "date"), grain="day"
)
_RANGE_BARS = Table(
    "range_check_bars",
    schema(cid=INTEGER, date=TIME, low=NUMBER, high=NUMBER),
    order=("date", "cid"),
    grain="month",
)


def band_alerts(ticks: DataFrame) -> StreamJob:
    """Maintain `BAND_ALERTS`: every timestamp at which a company's mean price is outside its 20-tick bands.

    A company's alerts are recomputed from its earliest new tick onward, using the previous 19 timestamps as lookback.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        affected_keys = _BAND_TICKS.record(warehouse, txn, batch)
        history = _BAND_TICKS.context(
            warehouse, affected_keys, dates_before=BAND_LENGTH - 1
        )
        hot_keys = _BAND_TICKS.hot_keys(affected_keys, history)
        prices = Series.split(batch.unionByName(history), ["cid"], hot_keys).combine(
            ["date"], mean_prices
        )
        rolling_stats = prices.slide(
            ["date"],
            lambda window: moving_statistics("price", window),
            before=BAND_LENGTH - 1,
        )
        alerts = (
            with_bands(rolling_stats.rows())
            .withColumn("side", band_breakout_side("price", scale="sma"))
            .filter("side IS NOT NULL")
        )
        replace_since(
            warehouse, txn, BAND_ALERTS, "cid", affected_keys, alerts, hot_keys
        )

    return StreamJob("band_alerts", filter_priced_ticks(ticks), process_batch)


def range_violations(ticks: DataFrame, bars: DataFrame) -> StreamJob:
    """Maintain `RANGE_VIOLATIONS`: ticks outside the listed low-high range for their day.

    Ticks and bars may arrive in either order, so both are stored. New ticks are checked against the bars
    received so far. Stored ticks are reprocessed only for days that receive a new bar.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        new_ticks = filter_priced_ticks(batch)
        new_bars = batch.filter("value IS NULL").drop("value")
        periods_to_recheck = warehouse.touched_periods(_RANGE_TICKS, new_bars)
        periods_to_rewrite = warehouse.touched_periods(RANGE_VIOLATIONS, batch)
        detected = _find_range_violations(
            new_ticks.unionByName(
                warehouse.read_periods(_RANGE_TICKS, periods_to_recheck)
            ),
            new_bars.unionByName(
                warehouse.read_periods(
                    _RANGE_BARS, warehouse.touched_periods(_RANGE_BARS, batch)
                )
            ),
        )
        existing = warehouse.read_periods(
            RANGE_VIOLATIONS, set(periods_to_rewrite) - set(periods_to_recheck)
        )
        violations = aggregate(
            detected.unionByName(existing),
            detected.drop("ticks").columns,
            ticks="sum(ticks)",
        )
        txn.append(_RANGE_TICKS, new_ticks)
        txn.append(_RANGE_BARS, new_bars)
        txn.replace_periods(RANGE_VIOLATIONS, violations, periods_to_rewrite)

    # Union ticks and bars into one stream so that they share a checkpoint. Rows with a null value are bars.
    ticks_and_bars = filter_priced_ticks(ticks).unionByName(
        bars.select("cid", "date", "low", "high"), allowMissingColumns=True
    )
    return StreamJob(
        "range_violations", filter_known_companies(ticks_and_bars), process_batch
    )


def _find_range_violations(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one `RANGE_VIOLATIONS` row for each tick outside its daily range."""
    ticks_with_ranges = join_lookup(
        ticks.select("*", to_day("date")),
        daily_ranges(bars).drop("bars"),
        ["cid", "day"],
    )
    side_expr = (
        "CASE WHEN value < bar_low THEN 'below' WHEN value > bar_high THEN 'above' END"
    )
    return RANGE_VIOLATIONS.conform(
        extend(ticks_with_ranges, side=side_expr, ticks="1").filter("side IS NOT NULL")
    )
