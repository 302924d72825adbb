"""Gapless row numbers in a global order, without sorting everything in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from quotemill.plans.scratch import stage


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions for the library's standard order: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Add a bigint row number that begins at ``start`` and follows the `ascending` order of ``order_by``.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    Only one row per partition is collected. If ``tasks`` is omitted, Spark chooses the number of partitions.
    """
    sort_exprs = ascending(order_by)
    partition_args = [tasks] if tasks else []
    # The source partition id breaks ties, so a large run of equal rows is split too. Staging pins the
    # sampled range boundaries, so the partition row counts stay valid when the rows are read again.
    staged = stage(
        rows.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*partition_args, *sort_exprs, "_origin")
        .sortWithinPartitions(*sort_exprs)
        .selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        staged.groupBy("_part").agg(expr("min(_serial)"), expr("count(*)")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = start - first_serial
        start += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return staged.selectExpr(
        "* EXCEPT (_part, _serial)", f"_serial + {offset_expr} AS `{output_col}`"
    )
