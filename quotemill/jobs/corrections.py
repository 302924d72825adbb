"""Delete or update stored rows, and merge the histories of companies that represent the same security."""

import hashlib
import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from quotemill.functions.aggregates import aggregate
from quotemill.jobs import sql
from quotemill.operators.companies import group_by_security
from quotemill.plans.scratch import stage
from quotemill.plans.skew import join_lookup
from quotemill.schemas import UNKNOWN_ID
from quotemill.sources import tables
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# SQL predicate matching ticks that have been quarantined as spikes.
SPIKE_CONDITION = """EXISTS (
    SELECT 1 FROM tick_spikes s
    WHERE s.cid = stocks.cid AND s.date = stocks.date AND s.value = stocks.value AND s.volume <=> stocks.volume
)"""


@dataclass(frozen=True)
class CorrectionReport:
    """Counts of the rows deleted and updated by a correction."""

    deleted: int = 0
    changed: int = 0

    def __str__(self) -> str:
        return f"{self.deleted} rows deleted, {self.changed} changed"


def correct_rows(
    warehouse: Warehouse,
    table: Table,
    condition: str,
    assignments: Mapping[str, str] | None,
    args: Mapping[str, Any] | None = None,
) -> CorrectionReport:
    """Update the rows matching the SQL ``condition``, or delete them if ``assignments`` is None.

    ``assignments`` maps columns to SQL expressions over the original row. These expressions and the condition may use
    ``:name`` parameters bound from ``args``, and may query the four core tables and ``tick_spikes``. Only partitions
    with affected rows are rewritten. An invalid correction raises without changing any data. Rerunning an
    interrupted correction completes it without applying it twice.
    """
    if table not in tables.CORE_TABLES:
        raise ValueError(
            f"{table.name} is derived from other tables; correct those instead"
        )
    if assignments is not None and not (
        assignments and assignments.keys() <= set(table.schema.names)
    ):
        raise ValueError(
            f"values must name some of the columns {', '.join(table.schema.names)}"
        )
    txn_name = (
        "correction-"
        + hashlib.sha256(
            repr((table.name, condition, assignments, args)).encode()
        ).hexdigest()[:16]
    )
    if warehouse.is_pending(txn_name):
        return CorrectionReport(**json.loads(warehouse.applied_version(txn_name)))

    columns = table.schema.names
    new_row_sql = ", ".join(
        f"CAST(({(assignments or {}).get(field.name, field.name)}\n) AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )

    def select_with_new_values(source: str) -> DataFrame:
        # The newlines terminate any line comment in the user-supplied SQL.
        statement = f"SELECT *, if(({condition}\n), struct({new_row_sql}), NULL) AS new FROM {source} AS {table.name}"
        query = (
            f"{statement} WHERE ({condition}\n)" if source == table.name else statement
        )
        return sql.run_on_tables(warehouse.spark, warehouse.location, query, args or {})

    with sql.plain_errors(), warehouse.change(txn_name) as txn:
        sql.register_temp_views(
            {tables.TICK_SPIKES.name: warehouse.read(tables.TICK_SPIKES)}
        )
        affected = select_with_new_values(table.name).filter(
            lit(assignments is None) | ~col("new").eqNullSafe(struct(*columns))
        )
        partition_counts = dict(
            affected.groupBy(table.period_column() if table.grain else lit(None))
            .count()
            .collect()
        )
        report = CorrectionReport(
            **{"changed" if assignments else "deleted": sum(partition_counts.values())}
        )
        txn.version = json.dumps(asdict(report))
        if partition_counts:
            view = f"affected_{uuid.uuid4().hex}"
            sql.register_temp_views(
                {
                    view: (
                        warehouse.read_periods(table, partition_counts)
                        if table.grain
                        else warehouse.read(table)
                    )
                }
            )
            df = select_with_new_values(view)
            warehouse.spark.catalog.dropTempView(view)
            df = df.withColumn("row", coalesce("new", struct(*columns)))
            df = df.select("row.*") if assignments else df.filter("new IS NULL")
            if table.grain:
                txn.replace_periods(table, df, partition_counts)
            else:
                txn.replace(table, df)
    log.info("%s: %s", table.name, report)
    return report


def merge_company_histories(warehouse: Warehouse) -> CorrectionReport:
    """Remap each security's ticks and bars to its lowest company id, then drop exact duplicates.

    Conflicting rows and rows of the unknown company are all kept. ``company_groups`` records the id mapping.
    The report counts remapped rows as changed and dropped duplicates as deleted.
    """
    fact_tables = (tables.STOCKS, tables.DAYSTOCKS)
    initial_count = 0
    remapped_count = 0
    with warehouse.change() as txn:
        groups = stage(
            group_by_security(
                warehouse.read(tables.COMPANIES), warehouse.read(tables.MARKETS)
            )
        )
        id_mapping = groups.filter("id != group_id").selectExpr("id AS cid", "group_id")
        for table in fact_tables:
            df = join_lookup(warehouse.read(table), id_mapping, ["cid"], "left")
            counts = aggregate(
                df, [], stored="count(*)", moved="count(group_id)"
            ).first()
            initial_count, remapped_count = (
                initial_count + counts.stored,
                remapped_count + counts.moved,
            )
            df = table.conform(df.withColumn("cid", coalesce("group_id", "cid")))
            is_unknown = col("cid").eqNullSafe(UNKNOWN_ID)
            txn.replace(
                table, df.filter(~is_unknown).distinct().union(df.filter(is_unknown))
            )
        txn.replace(tables.COMPANY_GROUPS, groups)
    report = CorrectionReport(
        initial_count - sum(warehouse.read(table).count() for table in fact_tables),
        remapped_count,
    )
    log.info("merged company histories: %s", report)
    return report
