"""Temporary warehouses that let queries run jobs without modifying their input."""

from pyspark.sql import SparkSession

from quotemill.jobs.maintenance import import_tables
from quotemill.plans.scratch import new_scratch_folder
from quotemill.sources.datasets import read_table
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch directory and copy the given dataset tables into it."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    import_tables(
        warehouse, {table: read_table(spark, data_dir, table.name) for table in tables}
    )
    return warehouse
