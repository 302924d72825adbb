"""Incremental tick rollups that merge new ticks into the stored result and need no other state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.times import to_day, hour_start
from quotemill.operators.candles import candles_from_ticks
from quotemill.schemas import INTEGER, NUMBER, TIME, schema
from quotemill.sources.changes import Transaction
from quotemill.sources.tables import PeriodBucket, Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import KEY_BUCKETS, StreamJob

HOURLY_CANDLES = Table(
    "hourly_candles",
    schema(
        cid=INTEGER,
        hour_start=TIME,
        open=NUMBER,
        high=NUMBER,
        low=NUMBER,
        close=NUMBER,
        ticks=INTEGER,
        day_volume=NUMBER,
        opened=TIME,
        closed=TIME,
    ),
    order=("cid", "hour_start"),
    grain="day",
    time="hour_start",
    buckets=KEY_BUCKETS,
)

QUOTE_SESSIONS = Table(
    "quote_sessions",
    schema(
        cid=INTEGER,
        first_date=TIME,
        last_date=TIME,
        ticks=INTEGER,
        low=NUMBER,
        high=NUMBER,
    ),
    order=("cid", "first_date"),
    grain="day",
    time="last_date",
    buckets=KEY_BUCKETS,
)


def hourly_candles(ticks: DataFrame) -> StreamJob:
    """Maintain one candle per company and clock hour in `HOURLY_CANDLES`.

    Each candle stores its ``opened`` and ``closed`` timestamps, so a late tick can still become its open or close.
    """
    group_keys = ["cid", "hour_start"]

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        partitions = warehouse.touched_parts(HOURLY_CANDLES, batch)
        candles = candles_from_ticks(
            batch, group_keys, opened="min(date)", closed="max(date)"
        )
        candles = candles.withColumnRenamed("volume", "day_volume")
        if partitions:
            candles = aggregate(
                candles.unionByName(warehouse.read_parts(HOURLY_CANDLES, partitions)),
                group_keys,
                open="min(struct(opened, open)).open",
                high="max(high)",
                low="min(low)",
                close="max(struct(closed, close)).close",
                ticks="sum(ticks)",
                day_volume="max(day_volume)",
                opened="min(opened)",
                closed="max(closed)",
            )
        txn.replace_parts(HOURLY_CANDLES, candles, partitions)

    ticks_with_hour = ticks.filter("value IS NOT NULL").withColumn(
        "hour_start", hour_start("date")
    )
    return StreamJob("hourly_candles", ticks_with_hour, process_batch)


def quote_sessions(ticks: DataFrame, gap_hours: int = 3) -> StreamJob:
    """Sessionize each company's ticks into `QUOTE_SESSIONS`. A gap over ``gap_hours`` is an outage and ends a session.

    Sessions are partitioned by their end day. A tick can only extend or merge sessions that end
    within one gap before it, or later, so on-time ticks only affect the latest days.
    """
    if gap_hours < 1:
        raise ValueError("the gap must be at least one hour")

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        # Ticks in the same gap-sized window share a session, so pre-aggregating them bounds the rows per company.
        window_keys = ["cid", to_day("date"), expr(f"hour(date) DIV {gap_hours}")]
        partial_sessions = aggregate(
            batch,
            window_keys,
            first_date="min(date)",
            last_date="max(date)",
            ticks="count(*)",
            low="min(value)",
            high="max(value)",
        )
        bucket_starts = aggregate(
            batch, [QUOTE_SESSIONS.bucket_column()], since="min(date)"
        )
        candidate_partitions = [
            PeriodBucket(day, bucket)
            for bucket, since in (
                bucket_starts.collect() if warehouse.exists(QUOTE_SESSIONS) else []
            )
            for day in warehouse.periods(
                QUOTE_SESSIONS, start=since - timedelta(hours=gap_hours)
            )
        ]
        partitions = warehouse.stored_parts(QUOTE_SESSIONS, candidate_partitions)
        partial_sessions = QUOTE_SESSIONS.conform(partial_sessions).unionByName(
            warehouse.read_parts(QUOTE_SESSIONS, partitions)
        )
        txn.replace_parts(
            QUOTE_SESSIONS,
            _merge_partial_sessions(partial_sessions, gap_hours),
            partitions,
        )

    return StreamJob(
        "quote_sessions", ticks.select("cid", "date", "value"), process_batch
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap_hours: int) -> DataFrame:
    window_spec = "PARTITION BY cid ORDER BY first_date, last_date"
    previous_end = f"max(last_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = extend(
        partial_sessions,
        after_gap=f"first_date - {previous_end} > INTERVAL {gap_hours} HOURS",
    )
    return aggregate(
        extend(flagged, session=f"count_if(after_gap) OVER ({window_spec})"),
        ["cid", "session"],
        first_date="min(first_date)",
        last_date="max(last_date)",
        ticks="sum(ticks)",
        low="min(low)",
        high="max(high)",
    )
