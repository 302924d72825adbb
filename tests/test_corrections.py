"""Tests for deleting and correcting stored rows and merging company histories."""

import pytest

from quotemill import schemas
from quotemill.jobs.corrections import (
    SPIKE_CONDITION,
    CorrectionReport,
    correct_rows,
    merge_company_histories,
)
from quotemill.jobs.maintenance import quarantine_spikes
from quotemill.jobs.sql import SqlError
from quotemill.sources.folders import Folder
from quotemill.sources.markets import default_markets
from quotemill.sources.tables import COMPANIES, COMPANY_GROUPS, MARKETS, STOCKS
from tests.building import at, create_df, collect_sorted_tuples
from tests.stopping import stopped_at

BASELINE_TICKS = [
    (at(f"2024-04-0{day} 09:0{minute}"), 1, 5.0, None)
    for day in (1, 2)
    for minute in range(4)
]
SPIKE_TICK = (at("2024-04-02 10:00"), 1, 500.0, None)
NULL_PRICE_TICK = (at("2024-04-02 11:00"), 1, None, 1.0)


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.write(
        STOCKS,
        create_df(
            spark,
            schemas.TICKS,
            [*BASELINE_TICKS, SPIKE_TICK, SPIKE_TICK, NULL_PRICE_TICK],
        ),
    )
    return warehouse


def test_deleting_spikes_rewrites_only_affected_partition(stocked):
    quarantine_spikes(stocked, stocked.read(STOCKS))
    unaffected_files = stocked.read(STOCKS, end="2024-04-01").inputFiles()
    assert correct_rows(stocked, STOCKS, SPIKE_CONDITION, None) == CorrectionReport(
        deleted=2
    )
    assert correct_rows(stocked, STOCKS, SPIKE_CONDITION, None) == CorrectionReport()
    assert collect_sorted_tuples(stocked.read(STOCKS)) == [
        *BASELINE_TICKS,
        NULL_PRICE_TICK,
    ]
    assert stocked.read(STOCKS, end="2024-04-01").inputFiles() == unaffected_files


@pytest.mark.parametrize("stop", [("move", 1), ("move", 2), ("supersede", 1)])
def test_interrupted_correction_is_applied_exactly_once_on_retry(stocked, stop):
    correction_args = (
        stocked,
        STOCKS,
        "date = :time -- one tick",
        {"value": "value / :by"},
        {"time": SPIKE_TICK[0], "by": 100},
    )
    with stopped_at(Folder, *stop):
        correct_rows(*correction_args)
    assert correct_rows(*correction_args) == CorrectionReport(changed=2)
    assert collect_sorted_tuples(stocked.read(STOCKS)) == [
        *BASELINE_TICKS,
        *[(SPIKE_TICK[0], 1, 5.0, None)] * 2,
        NULL_PRICE_TICK,
    ]


def test_invalid_correction_raises_and_leaves_table_unchanged(stocked):
    original_files = sorted(stocked.read(STOCKS).inputFiles())
    invalid_corrections = [
        ("nothing > 1", None),
        ("value +", None),
        ("true", {"value": "1 / (cid - 1)"}),
        ("true", {"date": "NULL"}),
    ]
    for condition, assignments in invalid_corrections:
        with pytest.raises(SqlError):
            correct_rows(stocked, STOCKS, condition, assignments)
    with pytest.raises(ValueError, match="columns"):
        correct_rows(stocked, STOCKS, "true", {"price": "1"})
    assert sorted(stocked.read(STOCKS).inputFiles()) == original_files


def test_corrects_unpartitioned_table_with_bound_string_parameter(spark, warehouse):
    warehouse.write(
        COMPANIES,
        create_df(
            spark, schemas.COMPANIES, [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]
        ),
    )
    correct_rows(warehouse, COMPANIES, "id = 2", {"name": ":name"}, {"name": "L'B"})
    assert collect_sorted_tuples(warehouse.read(COMPANIES).select("id", "name")) == [
        (1, "A"),
        (2, "L'B"),
    ]


def test_merging_histories_drops_duplicates_and_keeps_conflicts(spark, warehouse):
    companies = [
        {"id": 4, "ticker": "AAA"},
        {"id": 9, "prefix": "1rP", "symbol": "AAA"},
        {"id": 2, "ticker": ""},
    ]
    ticks = [
        (SPIKE_TICK[0], cid, value, None)
        for cid, value in [(4, 1), (9, 1), (9, 2), (-1, 1), (-1, 1)]
    ]
    warehouse.write(COMPANIES, create_df(spark, schemas.COMPANIES, companies))
    warehouse.write(MARKETS, default_markets(spark))
    warehouse.write(STOCKS, create_df(spark, schemas.TICKS, ticks))
    assert merge_company_histories(warehouse) == CorrectionReport(deleted=1, changed=2)
    assert merge_company_histories(warehouse) == CorrectionReport()
    assert collect_sorted_tuples(warehouse.read(STOCKS).select("cid", "value")) == [
        (-1, 1),
        (-1, 1),
        (4, 1),
        (4, 2),
    ]
    assert collect_sorted_tuples(warehouse.read(COMPANY_GROUPS)) == [
        (2, 2, 1),
        (4, 4, 2),
        (9, 4, 2),
    ]
