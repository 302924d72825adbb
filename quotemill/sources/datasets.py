"""Readers for input datasets: directories containing one Parquet file or subdirectory per table.

A table is stored as ``<name>.parquet`` or ``<name>``, so a warehouse is also a valid dataset.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.plans.pruning import PeriodTest
from quotemill.sources.folders import Folder
from quotemill.sources.tables import PERIOD, Table
from quotemill.sources.warehouse import Warehouse

# Maximum number of files per incremental batch.
BATCH_FILES = 5000

SCHEMAS = {
    "snapshot_files": schemas.DELIVERED_FILES,
    "listing_files": schemas.DELIVERED_FILES,
    "snapshots": schemas.SNAPSHOTS,
    "listings": schemas.LISTINGS,
    "markets": schemas.MARKETS,
    "companies": schemas.COMPANIES,
    "stocks": schemas.TICKS,
    "daystocks": schemas.BARS,
    "file_done": schemas.LEDGER,
    "chart_requests": schemas.CHART_REQUESTS,
    "chart_picks": schemas.CHART_PICKS,
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the URL of a table in the dataset. Raises `FileNotFoundError` if the table does not exist."""
    folder = Folder(spark, data_dir)
    for path in (f"{name}.parquet", name):
        if folder.exists(path):
            return folder.url_of(path)
    raise FileNotFoundError(f"{folder.url} holds no table named {name}")


def delivery_locations(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the locations of the raw quote files and listing files."""
    return [
        table_location(spark, data_dir, name)
        for name in ("snapshot_files", "listing_files")
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping any extra partition columns."""
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_location(spark, data_dir, name))
        .selectExpr(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stored_periods(spark: SparkSession, data_dir: str, table: Table) -> list[date]:
    """Return the table's period partitions, or an empty list if it does not use the warehouse layout."""
    names = Folder(spark, data_dir).names(table.name) if table.grain else []
    is_partitioned = names and all(name.startswith(f"{PERIOD}=") for name in names)
    return Warehouse(spark, data_dir).periods(table) if is_partitioned else []


def read_periods(
    spark: SparkSession, data_dir: str, table: Table, period_filter: PeriodTest
) -> DataFrame:
    """Read the `stored_periods` that match ``period_filter``, skipping file listing for pruned partitions."""
    periods = (
        period
        for period in stored_periods(spark, data_dir, table)
        if period_filter(*table.span_of(period))
    )
    return Warehouse(spark, data_dir).read_periods(table, periods)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = BATCH_FILES
) -> DataFrame:
    """Read a table as a file stream that picks up part files as they arrive."""
    schema = SCHEMAS[name]
    parent, basename = table_location(spark, data_dir, name).rsplit("/", 1)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **file_stream_options(files_per_batch)
    )
    # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
    return reader.parquet(f"{parent}/{{{basename}}}")


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return options for streaming files of any age. By default, Spark ignores files a week older than the newest."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
