"""Streaming jobs for the quote feed: file ingestion, deduplication and latest prices."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dense_rank, desc, spark_partition_id

from quotemill.functions.aggregates import aggregate
from quotemill.functions.times import wall_clock
from quotemill.jobs.loading import ObservedTicks, filter_unloaded_files
from quotemill.operators.cleaning import filter_valid_quotes
from quotemill.operators.facts import match_quotes, join_company_columns
from quotemill.operators.prices import highest_prices, filter_priced_ticks
from quotemill.plans.scratch import stage_with_count
from quotemill.schemas import INTEGER, NUMBER, TEXT, TIME, schema
from quotemill.sources import tables, trees
from quotemill.sources.changes import Transaction
from quotemill.sources.datasets import BATCH_FILES, file_stream_options
from quotemill.sources.deliveries import feed_url
from quotemill.sources.snapshot_files import decode_snapshots
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import BATCH_WRITER, Warehouse
from quotemill.streaming.history import get_min_timestamp
from quotemill.streaming.runner import StreamJob

ARRIVED_FILES = Table(
    "arrived_files", schema(path=TEXT, modified=TIME, size=INTEGER), order=("path",)
)

DISTINCT_QUOTES = Table(
    "distinct_quotes",
    schema(date=TIME, symbol=TEXT, name=TEXT, last=TEXT, volume=NUMBER),
    order=("symbol", "date"),
    grain="day",
)

LATEST_QUOTES = Table(
    "latest_quotes",
    schema(
        cid=INTEGER,
        name=TEXT,
        date=TIME,
        value=NUMBER,
        previous_date=TIME,
        previous_value=NUMBER,
    ),
    order=("cid",),
)


def watch_quotes(
    warehouse: Warehouse,
    folder: str,
    companies: DataFrame,
    interval: str | None = None,
    batch_files: int = BATCH_FILES,
) -> None:
    """Ingest new files from a directory tree until all are loaded or, with an ``interval``, until a stream terminates.

    One stream records new files in `ARRIVED_FILES`, and `tick_load` consumes that table, at most ``batch_files`` at a
    time. Spark therefore tracks one file name per batch instead of one per input file. Files must appear atomically,
    for example by a rename from outside the tree.
    """
    spark = warehouse.spark
    folder = feed_url(warehouse.spark, folder)
    discovery_job = file_arrivals(spark, folder, batch_files)
    discovery_job.catch_up(warehouse.location)
    reader = spark.readStream.schema(ARRIVED_FILES.schema).options(
        **file_stream_options(1)
    )
    arrived_files = reader.parquet(f"{warehouse.location}/{ARRIVED_FILES.name}")
    load_job = tick_load(trees.with_content(arrived_files, folder), companies)
    queries = [
        job.start(warehouse.location, interval)
        for job in ([load_job, discovery_job] if interval else [load_job])
    ]
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def file_arrivals(
    spark: SparkSession, folder: str, batch_files: int = BATCH_FILES
) -> StreamJob:
    """List a directory tree on the executors at every trigger, and append new files to `ARRIVED_FILES`."""
    table = replace(ARRIVED_FILES, file_rows=batch_files)

    def process_batch(
        listed_files: DataFrame, warehouse: Warehouse, txn: Transaction
    ) -> None:
        new_files, count = stage_with_count(
            listed_files.join(warehouse.read(table), "path", "left_anti")
        )
        if count or not warehouse.exists(table):
            txn.append(table, new_files)

    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return StreamJob("file_arrivals", trees.list_tree(triggers, folder), process_batch)


def tick_load(files: DataFrame, companies: DataFrame) -> StreamJob:
    """Append each new quote file's ticks to the tick table exactly once, matched against a static company table.

    Invalid files are quarantined once each. The processed-file table is shared with the batch loads, so streaming
    and batch loads can take over from each other on the same directory, even after an interruption.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        decoded = decode_snapshots(filter_unloaded_files(warehouse, batch)).staged()
        ticks = ObservedTicks(
            match_quotes(filter_valid_quotes(decoded.rows), companies)
        )
        txn.append(tables.STOCKS, ticks.rows)
        txn.append(tables.FILE_DONE, decoded.readable_paths.toDF("name"))
        if decoded.rejected_files:
            quarantined = warehouse.read(tables.REJECTED_FILES)
            txn.append(
                tables.REJECTED_FILES,
                decoded.rejects.join(quarantined, ["feed", "path"], "left_anti"),
            )
        txn.afterwards(ticks.report)

    return StreamJob("tick_load", files, process_batch, BATCH_WRITER)


def distinct_quotes(snapshots: DataFrame) -> StreamJob:
    """Deduplicate timestamped quotes into `DISTINCT_QUOTES`, no matter how late the duplicates arrive.

    A duplicate has the same timestamp as the original, so a batch is compared only with the day partitions it
    affects, and only with quotes at or after its earliest timestamp.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        days = warehouse.touched_periods(DISTINCT_QUOTES, batch)
        stored_quotes = warehouse.read_periods(DISTINCT_QUOTES, days)
        if days:
            stored_quotes = stored_quotes.filter(
                col("date") >= wall_clock(get_min_timestamp(batch, "date"))
            )
        combined = batch.selectExpr("*", "false AS stored").unionByName(
            stored_quotes.selectExpr("*", "true AS stored")
        )
        txn.append(
            DISTINCT_QUOTES,
            aggregate(combined, batch.columns, stored="bool_or(stored)").filter(
                "NOT stored"
            ),
        )

    quotes = snapshots.filter("date IS NOT NULL AND symbol IS NOT NULL").select(
        *DISTINCT_QUOTES.schema.names
    )
    return StreamJob("distinct_quotes", quotes, process_batch)


def latest_quotes(ticks: DataFrame, companies: DataFrame) -> StreamJob:
    """Maintain each company's prices at its two latest timestamps in `LATEST_QUOTES`. Older ticks never overwrite them."""

    def process_batch(batch: DataFrame, warehouse: Warehouse, txn: Transaction) -> None:
        stored_ticks = warehouse.read(LATEST_QUOTES).selectExpr(
            "cid",
            "stack(2, date, value, previous_date, previous_value) AS (date, value)",
        )
        # Rank within each input partition first, so only its latest ticks are shuffled and duplicates stay distributed.
        recent_ticks = _get_latest_two_per_key(
            batch.withColumn("origin", spark_partition_id()), "cid", "origin"
        ).drop("origin")
        latest_prices = aggregate(
            _get_latest_two_per_key(
                highest_prices(
                    recent_ticks.unionByName(filter_priced_ticks(stored_ticks))
                ),
                "cid",
            ),
            ["cid"],
            date="max(date)",
            value="max_by(price, date)",
            previous_date="if(count(*) > 1, min(date), NULL)",
            previous_value="if(count(*) > 1, min_by(price, date), NULL)",
        )
        txn.replace(
            LATEST_QUOTES, join_company_columns(latest_prices, companies, "name")
        )

    return StreamJob("latest_quotes", filter_priced_ticks(ticks), process_batch)


def _get_latest_two_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the rows at each key's two latest dates. Spark also applies this rank limit before the shuffle."""
    recency_rank = dense_rank().over(Window.partitionBy(*keys).orderBy(desc("date")))
    return rows.withColumn("age", recency_rank).filter("age <= 2").drop("age")
