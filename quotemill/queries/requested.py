"""Read the input tables for chart requests, with partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.requests import build_period_filter
from quotemill.sources.datasets import (
    read_periods,
    read_table,
    read_tables,
    stored_periods,
)
from quotemill.sources.tables import Table


def read_requested_tables(
    spark: SparkSession, data_dir: str, *fact_tables: Table
) -> list[DataFrame]:
    """Read the requests, their picks and the given fact tables, pruning partitions that overlap no request."""
    requests, picks = read_tables(spark, data_dir, "chart_requests", "chart_picks")

    def read_fact_table(table: Table) -> DataFrame:
        if stored_periods(spark, data_dir, table):
            return read_periods(spark, data_dir, table, build_period_filter(requests))
        return read_table(spark, data_dir, table.name)

    return [requests, picks, *map(read_fact_table, fact_tables)]
