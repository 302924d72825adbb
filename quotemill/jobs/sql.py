"""Ad-hoc SQL over the warehouse, in Spark's dialect.

Arguments are always bound as values, and a bad statement raises instead of passing for an empty result.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from typing import Any

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from quotemill import schemas
from quotemill.functions.times import DateTimeLike, as_datetime, wall_clock
from quotemill.plans.pruning import wanted_periods
from quotemill.plans.scratch import checkpoint
from quotemill.sources.datasets import read_periods, read_table, stored_periods
from quotemill.sources.tables import CORE_TABLES, PERIOD
from quotemill.sources.warehouse import Warehouse

SqlParameters = Mapping[str, Any] | Sequence[Any]

ARCHIVE_TABLE = "bars_archive"
RECENT_TABLE = "bars_recent"

# Trading activity per market and month between :start and :end, with subtotals. Bars are pre-aggregated by
# company and month to keep the joins and the rollup small and avoid skew on the company key.
MARKET_ROLLUP_SQL = f"""
WITH company_months AS (
    SELECT cid, trunc(CAST(date AS DATE), 'month') AS month,
           count(*) AS bars, sum(volume) AS volume, sum(close * volume) AS turnover
    FROM daystocks
    WHERE date BETWEEN :start AND :end
    GROUP BY ALL
), placed AS (
    SELECT coalesce(m.alias, 'unknown') AS market, left(CAST(b.month AS STRING), 7) AS month,
           nullif(b.cid, {schemas.UNKNOWN_ID}) AS cid, b.bars, b.volume, b.turnover
    FROM company_months b
    LEFT JOIN companies c ON c.id = b.cid
    LEFT JOIN markets m ON m.id = c.mid
), rolled AS (
    SELECT CAST(grouping(market) + grouping(month) AS INT) AS level, market, month,
           sum(bars) AS bars, count(DISTINCT cid) AS companies, sum(volume) AS volume, sum(turnover) AS turnover
    FROM placed
    GROUP BY ROLLUP (market, month)
)
SELECT level, coalesce(market, 'all') AS market, coalesce(month, 'all') AS month, bars, companies, volume, turnover
FROM rolled
"""

# Tick and bar coverage per company from :since onwards.
COMPANY_COVERAGE_SQL = """
SELECT c.id AS cid, c.name, m.alias AS market,
       coalesce(t.ticks, 0) AS ticks, t.last_tick, coalesce(b.bars, 0) AS bars, b.last_bar, b.turnover
FROM companies c
LEFT JOIN markets m ON m.id = c.mid
LEFT JOIN (
    SELECT cid, count(*) AS ticks, max(date) AS last_tick FROM stocks WHERE date >= :since GROUP BY cid
) t ON t.cid = c.id
LEFT JOIN (
    SELECT cid, count(*) AS bars, max(date) AS last_bar, sum(close * volume) AS turnover
    FROM daystocks WHERE date >= :since GROUP BY cid
) b ON b.cid = c.id
"""

# Row count, date range and price range per company, for ticks between :ticks_from and :ticks_until
# and for bars between :bars_from and :bars_until.
PRICE_RANGES_SQL = """
SELECT source, cid, c.name, row_count, first_date, last_date, min_price, max_price
FROM (
    SELECT source, cid, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
           min(price) AS min_price, max(price) AS max_price
    FROM (
        SELECT 'stocks' AS source, cid, date, value AS price FROM stocks WHERE date BETWEEN :ticks_from AND :ticks_until
        UNION ALL
        SELECT 'daystocks', cid, date, close FROM daystocks WHERE date BETWEEN :bars_from AND :bars_until
    )
    GROUP BY source, cid
) LEFT JOIN companies c ON c.id = cid
"""


class SqlError(Exception):
    """Raised when a SQL statement fails.

    Holds Spark's message without the query plan or stack trace. ``condition`` is the Spark error class.
    """

    def __init__(self, message: str, condition: str | None):
        super().__init__(message)
        self.condition = condition


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temp view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_catalog_tables(warehouse: Warehouse, database: str) -> None:
    """Register the four core tables in the catalog so other applications can query them. No data is copied.

    Unlike the temp views, these external tables support ``INSERT`` and expose the ``period`` column for partition
    pruning. Rerun this after a load to register new partitions.
    """
    run_sql(warehouse.spark, "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for table in filter(warehouse.exists, CORE_TABLES):
        qualified_name = f"{database}.{table.name}"
        partition_clause = f"PARTITIONED BY ({PERIOD} DATE)" if table.grain else ""
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION ?"
        run_sql(
            warehouse.spark,
            create_sql,
            [qualified_name, f"{warehouse.location}/{table.name}"],
        )
        refresh_sql = (
            "REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS"
            if table.grain
            else "REFRESH TABLE IDENTIFIER(?)"
        )
        run_sql(warehouse.spark, refresh_sql, [qualified_name])


def run_sql(spark: SparkSession, statement: str, args: SqlParameters = ()) -> DataFrame:
    """Run a query or command, binding ``args`` to its ``:name`` or ``?`` markers. Datetimes are wall-clock times."""
    if isinstance(args, Mapping):
        params = {name: _to_sql_parameter(value) for name, value in args.items()}
    else:
        params = [_to_sql_parameter(value) for value in args]
    with plain_errors():
        return spark.sql(statement, args=params or None)


def run_on_tables(
    spark: SparkSession, data_dir: str, statement: str, args: SqlParameters = ()
) -> DataFrame:
    """Register the core tables that exist in a warehouse or dataset as temp views, then call `run_sql`.

    A query lists and reads only the partitions matching its ``date`` predicates. To find them, it is first planned
    against one partition of each table. Commands execute eagerly when planned, so they get no partition pruning.
    """
    warehouse = Warehouse(spark, data_dir)
    periods_by_table = {
        table: stored_periods(spark, data_dir, table) for table in CORE_TABLES
    }
    prunable_tables = [
        table
        for table, periods in periods_by_table.items()
        if periods and _is_query(spark, statement)
    ]
    for table, periods in periods_by_table.items():
        if table in prunable_tables:
            register_temp_views(
                {table.name: warehouse.read_periods(table, periods[:1])}
            )
        else:
            with suppress(FileNotFoundError):
                register_temp_views(
                    {table.name: read_table(spark, data_dir, table.name)}
                )
    try:
        initial_df = run_sql(spark, statement, args)
        for table in prunable_tables:
            with plain_errors():
                required_periods = wanted_periods(
                    initial_df, f"{warehouse.location}/{table.name}"
                )
            register_temp_views(
                {table.name: read_periods(spark, data_dir, table, required_periods)}
            )
        return run_sql(spark, statement, args) if prunable_tables else initial_df
    finally:
        # Drop the pruned views so later statements cannot silently read partial tables.
        for table in prunable_tables:
            spark.catalog.dropTempView(table.name)


def fetch_rows(df: DataFrame) -> Iterator[Row]:
    """Materialize a result for display and fetch it one partition at a time. Raise `SqlError` if execution fails."""
    with plain_errors():
        return checkpoint(df).toLocalIterator()


def split_bars(
    spark: SparkSession, cutoff: DateTimeLike, database: str, location: str
) -> dict[str, str]:
    """Rebuild the archive (before ``cutoff``) and recent bar tables in the catalog from the ``daystocks`` view.

    ``database`` is created at ``location`` if it does not exist. Returns each table's qualified name.
    """
    qualified_names = {
        table: f"{database}.{table}" for table in (ARCHIVE_TABLE, RECENT_TABLE)
    }
    run_sql(
        spark,
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [database, location],
    )
    for table, comparison in ((ARCHIVE_TABLE, "<"), (RECENT_TABLE, ">=")):
        run_sql(spark, "DROP TABLE IF EXISTS IDENTIFIER(?)", [qualified_names[table]])
        run_sql(
            spark,
            f"CREATE TABLE IDENTIFIER(?) ({schemas.BARS.toDDL()}) USING parquet",
            [qualified_names[table]],
        )
        insert_sql = f"INSERT INTO IDENTIFIER(?) BY NAME SELECT * FROM daystocks WHERE date {comparison} ?"
        run_sql(spark, insert_sql, [qualified_names[table], as_datetime(cutoff)])
    return qualified_names


def _is_query(spark: SparkSession, statement: str) -> bool:
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\r\n")
        )
    except ParseException:
        return False
    # The parser ignores input after a complete query, so ``FROM t INSERT ...`` also parses as one.
    return not re.search(r"(?i)\binsert\b", statement)


def _to_sql_parameter(value: Any) -> Any:
    return (
        wall_clock(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


@contextmanager
def plain_errors() -> Iterator[None]:
    """Re-raise PySpark exceptions from the block as `SqlError`."""
    try:
        yield
    except PySparkException as error:
        message = str(error).strip().split("\n\nJVM stacktrace:")[0].split(";\n")[0]
        raise SqlError(message, error.getCondition()) from error
