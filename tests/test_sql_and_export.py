"""Test ad-hoc SQL execution and the creation of catalog tables."""

import pytest

from quotemill import schemas
from quotemill.jobs.sql import (
    SqlError,
    register_catalog_tables,
    fetch_rows,
    register_temp_views,
    run_sql,
    split_bars,
)
from quotemill.queries.terminal import sql_terminal
from quotemill.sources.tables import COMPANIES, STOCKS
from tests.building import at, create_df, collect_sorted_tuples

TICKS = [(at("2024-03-10 02:30:00.000001"), 2**62, 0.1, None)] * 2 + [
    (at("2024-03-11"), -1, None, 1e300)
]


def test_parameter_binding_prevents_sql_injection(spark, awkward_dir):
    # Synthetic SQL injection payload, which must be treated as a literal value.
    payload = "x' OR '1' = '1"
    assert sql_terminal(
        spark,
        awkward_dir,
        "SELECT * FROM companies WHERE name = :name",
        {"name": payload},
    ).isEmpty()
    assert collect_sorted_tuples(
        run_sql(spark, "SELECT ?, ?, '{x}'", [payload, TICKS[0][0]])
    ) == [(payload, TICKS[0][0], "{x}")]


@pytest.mark.parametrize(
    ("statement", "condition"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM nowhere", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT :missing", "UNBOUND_SQL_PARAMETER"),
        ("SELECT 1 / id FROM range(2)", "DIVIDE_BY_ZERO"),
    ],
)
def test_invalid_statement_raises_concise_sql_error(spark, statement, condition):
    with pytest.raises(SqlError) as exc_info:
        list(fetch_rows(run_sql(spark, statement)))
    assert exc_info.value.condition == condition
    assert "org.apache" not in str(exc_info.value)


def test_split_bars_is_idempotent(spark, tmp_path):
    timestamps = [at("2023-12-31 23:59:59.999999"), at("2024-01-01"), at("2024-01-01")]
    register_temp_views(
        {
            "daystocks": create_df(
                spark, schemas.BARS, [{"date": ts} for ts in timestamps]
            )
        }
    )
    for _ in range(2):
        archive_table, recent_table = split_bars(
            spark, "2024-01-01", "split_test", str(tmp_path / "it's here")
        ).values()
        assert collect_sorted_tuples(
            spark.table(archive_table).select("date")
        ) == collect_sorted_tuples(zip(timestamps[:1]))
        assert collect_sorted_tuples(
            spark.table(recent_table).select("date")
        ) == collect_sorted_tuples(zip(timestamps[1:]))


def test_catalog_tables_reflect_warehouse_and_support_inserts(spark, warehouse):
    warehouse.write(COMPANIES, create_df(spark, schemas.COMPANIES, [{"id": 1}]))
    for ticks in (TICKS[:2], TICKS[2:]):
        warehouse.write(STOCKS, create_df(spark, schemas.TICKS, ticks))
        register_catalog_tables(warehouse, "declared")
    run_sql(
        spark,
        "INSERT INTO declared.stocks SELECT * FROM declared.stocks WHERE period = ?",
        [TICKS[2][0].date()],
    )
    assert collect_sorted_tuples(warehouse.read(STOCKS)) == [*TICKS, TICKS[2]]
    assert collect_sorted_tuples(
        run_sql(spark, "SELECT id FROM declared.companies")
    ) == [(1,)]
