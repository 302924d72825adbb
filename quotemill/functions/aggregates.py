"""Helpers for aggregating DataFrames and adding columns with named SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **aggregates: str
) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute one column per named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})
