"""SQL statements and commands over the dataset's warehouse tables."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.functions.aggregates import aggregate
from quotemill.functions.times import DateTimeLike, as_datetime
from quotemill.jobs import sql
from quotemill.plans.scratch import new_scratch_folder, stage
from quotemill.queries.sandbox import create_sandbox_warehouse
from quotemill.session import derived_session
from quotemill.sources.datasets import read_table
from quotemill.sources.tables import COMPANIES, DAYSTOCKS, STOCKS


def sql_terminal(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    args: sql.SqlParameters = (),
) -> DataFrame:
    """Run a SQL statement against the four tables. Defaults to data coverage per company since 2024."""
    if statement is None:
        statement = sql.COMPANY_COVERAGE_SQL
        args = {"since": datetime(2024, 1, 1)}
    return sql.run_on_tables(spark, data_dir, statement, args)


def sql_time_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's tick and bar price ranges over separate time ranges, with partition pruning."""
    warehouse = create_sandbox_warehouse(spark, data_dir, STOCKS, DAYSTOCKS, COMPANIES)
    time_bounds = {
        "ticks_from": datetime(2024, 2, 26, 12),
        "ticks_until": datetime(2024, 3, 5),
        "bars_from": datetime(2023, 10, 16),
        "bars_until": datetime(2024, 1, 15),
    }
    # Use a separate session so that the sandbox tables do not replace the caller's temp views.
    return sql.run_on_tables(
        derived_session(spark, {}),
        warehouse.location,
        sql.PRICE_RANGES_SQL,
        time_bounds,
    )


def sql_market_rollup(
    spark: SparkSession,
    data_dir: str,
    start: DateTimeLike = "2019-01-01",
    end: DateTimeLike = "2024-12-31",
) -> DataFrame:
    """Roll up trading activity by market and month (level 0), by market (1) and overall (2)."""
    return sql_terminal(
        spark,
        data_dir,
        sql.MARKET_ROLLUP_SQL,
        {"start": as_datetime(start), "end": as_datetime(end)},
    )


def sql_table_commands(
    spark: SparkSession, data_dir: str, cutoff: DateTimeLike = "2024-01-01"
) -> DataFrame:
    """Split the bars into archive and recent tables using SQL commands, then summarize each per company."""
    database = f"quotemill_{uuid.uuid4().hex}"
    sql.register_temp_views(
        {DAYSTOCKS.name: read_table(spark, data_dir, DAYSTOCKS.name)}
    )
    try:
        table_names = sql.split_bars(
            spark, cutoff, database, new_scratch_folder(spark, "database")
        )
        table_dfs = (
            spark.table(name).withColumn("table_name", lit(table))
            for table, name in table_names.items()
        )
        metrics = {
            "bars": "count(*)",
            "first_date": "min(date)",
            "last_date": "max(date)",
            "volume": "sum(volume)",
        }
        return stage(
            aggregate(
                reduce(DataFrame.unionByName, table_dfs),
                ["table_name", "cid"],
                **metrics,
            )
        )
    finally:
        sql.run_sql(spark, "DROP DATABASE IF EXISTS IDENTIFIER(?) CASCADE", [database])
