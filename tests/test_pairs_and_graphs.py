"""Test pairwise statistics and graph algorithms against brute-force references."""

import statistics
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quotemill import schemas, settings
from quotemill.operators.correlation import pair_correlations
from quotemill.plans.graphs import connected_components, spanning_forest
from quotemill.plans.moments import daily_moments
from quotemill.plans.panels import pairwise_moments, summarise_panels
from quotemill.queries.correlation import correlation_spanning_forest
from quotemill.queries.correlation_sql import CORRELATION_ALL_PAIRS
from quotemill.session import derived_session
from tests.building import at, create_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_duckdb_query


def _build_spanning_forest(
    edges: list[tuple[int, int]],
) -> tuple[list[bool], dict[int, set]]:
    """Run Kruskal's algorithm in the given edge order; return the forest's edge mask and each node's component."""
    components = {node: {node} for edge in edges for node in edge}
    edge_mask = []
    for a, b in edges:
        edge_mask.append(b not in components[a])
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return edge_mask, components


def test_moments_are_numerically_stable_when_overlapping_rows_are_far_from_mean():
    rng = np.random.default_rng(3)
    prices = rng.normal(100, 0.001, (60, 6))
    prices[:40, 0] += 1e6
    prices[:40, 1] = np.nan
    prices[:, 2] = 0.1
    prices[rng.random(prices.shape) < 0.1] = np.nan
    indices_a, indices_b, moments = pairwise_moments(
        prices, np.triu(np.ones((6, 6), bool), 1)
    )
    assert list(zip(indices_a, indices_b, strict=True)) == list(
        combinations(range(6), 2)
    )
    for pair_index, pair in enumerate(combinations(range(6), 2)):
        a, b = prices[~np.isnan(prices[:, pair]).any(axis=1)][:, pair].T.tolist()
        actual = {name: values[pair_index] for name, values in moments.items()}
        assert (actual["points"], actual["low_a"], actual["high_b"]) == (
            len(a),
            min(a),
            max(b),
        )
        assert actual["variance_a"] == pytest.approx(
            statistics.pvariance(a), rel=1e-10, abs=1e-25
        )
        assert actual["covariance"] == pytest.approx(
            statistics.covariance(a, b) * (1 - 1 / len(a)), rel=1e-8, abs=1e-20
        )


def test_panel_does_not_pair_companies_from_unrelated_snapshots():
    snapshots = [
        [{"cid": 2 * n + offset, "band": 0, "price": 1.0} for offset in (0, 1)]
        for n in range(200)
    ]
    keys = ["scope", "band_a", "band_b"]
    batch = pa.record_batch({**dict.fromkeys(keys, [0] * 200), "members": snapshots})
    pairs = pa.Table.from_batches(summarise_panels(iter([batch]), keys))
    assert pairs["cid_a"].to_pylist() == list(range(0, 400, 2))
    assert pairs["cid_b"].to_pylist() == list(range(1, 400, 2))


def test_single_market_wide_timestamp_does_not_generate_all_pairs(spark):
    noon = at("2024-01-02 12:00")
    market_wide_df = spark.range(200_000).selectExpr(
        f"TIMESTAMP_NTZ '{noon}' AS date", "id AS cid", "1D AS value", "1D AS volume"
    )
    later_df = create_df(
        spark,
        schemas.TICKS,
        [(noon + timedelta(hours=1), cid, value, 1) for cid, value in ((5, 2), (9, 0))],
    )
    assert collect_sorted_tuples(pair_correlations(market_wide_df.union(later_df))) == [
        (5, 9, 2, pytest.approx(-1))
    ]


@pytest.mark.parametrize(("tile_width", "joins_on_time"), [(512, False), (4, True)])
def test_daily_moments_join_on_timestamp_only_above_tile_width(
    spark, capsys, tile_width, joins_on_time
):
    session = derived_session(spark, {settings.TILE_WIDTH.key: tile_width})
    rng = Random(6)
    times = [at("2024-03-09 20:30") + timedelta(hours=hours) for hours in range(40)]
    prices = {
        (cid, time): rng.random()
        for time in times
        for cid in range(7)
        if rng.random() < 0.6
    }
    pairs = [*rng.sample(list(combinations(range(7), 2)), 12), (3, 99)]
    expected = []
    for a, b in pairs:
        for day in {time.date() for time in times}:
            if overlap := [
                time
                for time in times
                if time.date() == day and {(a, time), (b, time)} <= prices.keys()
            ]:
                prices_a, prices_b = (
                    [prices[cid, time] for time in overlap] for cid in (a, b)
                )
                covariance = pytest.approx(np.cov(prices_a, prices_b, bias=True)[0, 1])
                expected.append(
                    (
                        a,
                        b,
                        overlap[-1],
                        len(overlap),
                        min(prices_a),
                        max(prices_b),
                        covariance,
                    )
                )
    moments_df = daily_moments(
        create_df(
            session,
            "cid BIGINT, date TIMESTAMP_NTZ, price DOUBLE",
            [(*key, prices[key]) for key in prices],
        ),
        create_df(session, "cid_a BIGINT, cid_b BIGINT", pairs),
    ).select("cid_a", "cid_b", "last_date", "points", "low_a", "high_b", "covariance")
    assert sorted(map(tuple, moments_df.collect())) == sorted(expected)
    moments_df.explain()
    assert ("partner_price" in capsys.readouterr().out) == joins_on_time


def test_connected_components_of_chain_star_and_isolated_nodes(at_scale):
    session = derived_session(at_scale, {settings.TASK_EDGES.key: 20})
    nodes = Random(2).sample(range(-50, 10_000), 330)
    edges = list(zip(nodes[:199], nodes[1:200], strict=True)) + [
        (nodes[200], leaf) for leaf in nodes[200:320]
    ]
    components = {node: {node} for node in nodes} | _build_spanning_forest(edges)[1]
    actual_df = connected_components(
        create_df(session, "node BIGINT", zip(nodes)),
        create_df(session, "a BIGINT, b BIGINT", edges),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_spanning_forest_by_contraction_matches_kruskal(spark):
    session = derived_session(spark, {settings.TASK_EDGES.key: 12})
    rng = Random(4)
    edges = rng.sample(list(combinations(range(40), 2)), 90) + [
        (50, 51),
        (51, 52),
        (50, 52),
    ]
    ranked_df = create_df(
        session,
        "rank INT, a BIGINT, b BIGINT",
        [(rank, *edge) for rank, edge in enumerate(edges)],
    )
    expected = [
        (rank,)
        for rank, in_forest in enumerate(_build_spanning_forest(edges)[0])
        if in_forest
    ]
    assert collect_sorted_tuples(spanning_forest(ranked_df, ["rank"])) == expected


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_correlation_forest_is_maximum_spanning_forest(request, spark, data):
    data_dir = request.getfixturevalue(data)
    edges = run_duckdb_query(
        data_dir,
        f"""SELECT cid_a, cid_b, corr FROM ({CORRELATION_ALL_PAIRS}) WHERE points >= 20 AND corr IS NOT NULL
            ORDER BY round(corr, 6) DESC, cid_a, cid_b""",
    )
    edge_mask, _ = _build_spanning_forest(
        list(zip(edges["cid_a"].to_pylist(), edges["cid_b"].to_pylist(), strict=True))
    )
    assert_same_rows(
        correlation_spanning_forest(spark, data_dir), edges.filter(edge_mask)
    )
