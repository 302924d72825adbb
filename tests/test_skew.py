"""Test that skew-aware plans match plain Spark results and distribute hot keys across partitions."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, row_number, spark_partition_id

from quotemill.plans.numbering import number_rows
from quotemill.plans.series import Series
from quotemill.plans.skew import (
    find_hot_keys,
    skew_aware_full_join,
    join_lookup,
    filter_counts_and_find_hot_keys,
)
from quotemill.plans.tiles import member_pairs, build_tiles
from quotemill.session import derived_session
from tests.building import create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(at_scale):
    """Return a skewed DataFrame where key 0 has half of the rows and key 1 has a quarter."""
    key = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 ELSE id % 97 + 2 END"
    return at_scale.range(0, 2000, 1, 8).selectExpr(
        f"CAST({key} AS BIGINT) AS key", "id AS t", "hash(id) % 1000 AS x"
    )


def _get_max_partition_fraction(rows) -> float:
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _get_physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_only_keys_above_skew_threshold_are_hot(skewed):
    assert collect_sorted_tuples(
        skewed.filter(find_hot_keys(skewed, ["key"]).matches()).select("key").distinct()
    ) == [(0,), (1,)]
    assert not find_hot_keys(skewed, ["t"])


def test_hot_keys_are_detected_from_counts_even_when_filtered_out(skewed):
    filtered_df, hot_keys = filter_counts_and_find_hot_keys(
        skewed.groupBy("key").count(), ["key"], "count", "key = 5"
    )
    assert collect_sorted_tuples(filtered_df.select("key")) == [(5,)]
    assert hot_keys == find_hot_keys(skewed, ["key"])
    assert (hot_keys.hot_size, hot_keys.ordinary_size) == (1500, 500)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, skewed, how):
    lookup_df = create_df(
        at_scale, "key INT, label STRING", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "_lane" in _get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_skew_aware_full_join_matches_plain_join(at_scale, skewed, hot_side):
    input_dfs = [
        create_df(
            at_scale,
            "key BIGINT, label STRING",
            [(0, "a"), (0, "b"), (-5, "c"), (None, "d")],
        )
    ]
    input_dfs.insert(hot_side, skewed)
    joined_df = skew_aware_full_join(*input_dfs, ["key"])
    assert "FullOuter" not in _get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        input_dfs[0].join(input_dfs[1], "key", "full_outer")
    )


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    session = derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4kb"})
    fact_df = session.range(5000)
    lookup_df = session.range(5000).filter("id < 20")
    assert "Broadcast" in _get_physical_plan(
        join_lookup(fact_df, lookup_df.selectExpr("id", "'short' AS text"), ["id"])
    )
    assert "Broadcast" not in _get_physical_plan(
        join_lookup(
            fact_df, lookup_df.selectExpr("id", "repeat('long', 100) AS text"), ["id"]
        )
    )


def test_duplicate_rows_are_distributed_across_partitions(at_scale):
    session = derived_session(at_scale, {"spark.sql.adaptive.enabled": "false"})
    duplicates_df = session.range(0, 4000, 1, 32).selectExpr(
        "id DIV 4000 AS key", "id DIV 5000 AS t"
    )
    numbered_df = (
        Series.split(duplicates_df, ["key"])
        .slide(["t"], lambda w: {"p": lag("t").over(w)}, before=1, position="n")
        .rows()
    )
    assert _get_max_partition_fraction(numbered_df.filter("p IS NOT NULL")) < 0.3
    assert collect_sorted_tuples(numbered_df.select("n")) == [
        (n,) for n in range(1, 4001)
    ]
    assert (
        _get_max_partition_fraction(
            join_lookup(duplicates_df, session.range(3).toDF("key"), ["key"])
        )
        < 0.3
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (30, 15)])
def test_chunked_windows_match_plain_windows(skewed, before, after):
    def build_columns(window):
        return {"total": F.sum("x").over(window.rowsBetween(-before, after))}

    plain_window = Window.partitionBy("key").orderBy("t")
    expected_df = skewed.withColumns(
        {"position": row_number().over(plain_window), **build_columns(plain_window)}
    )
    chunked = Series.split(skewed, ["key"]).slide(
        ["t"], build_columns, before=before, after=after, position="position"
    )
    assert collect_sorted_tuples(chunked.rows()) == collect_sorted_tuples(expected_df)


def test_running_maximum_and_totals_span_chunk_boundaries(skewed):
    expected_df = skewed.selectExpr(
        "*",
        "max(x) OVER (PARTITION BY key ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "sum(x) OVER (PARTITION BY key)",
    )
    series = (
        Series.split(skewed, ["key"])
        .earlier_max(["t"], "x", "peak")
        .attach(total="sum(x)")
    )
    assert collect_sorted_tuples(series.rows()) == collect_sorted_tuples(expected_df)


def test_rows_are_numbered_by_code_point_with_nulls_last(at_scale):
    session = derived_session(at_scale, {"spark.sql.adaptive.enabled": "false"})
    texts = sorted(
        f"{letter}{number}" for letter in "aZé￮\U0001f600" for number in range(40)
    ) + [None]
    unsorted_df = create_df(
        session, "text STRING", zip(Random(1).sample(texts, len(texts)))
    )
    assert collect_sorted_tuples(number_rows(unsorted_df, ["text"], "n", start=7)) == [
        (text, n) for n, text in enumerate(texts, 7)
    ]


def test_tiles_have_bounded_size_and_produce_each_pair_once(at_scale):
    groups = {1: range(40), 2: range(3), 3: range(1)}
    members_df = create_df(
        at_scale,
        "g INT, cid BIGINT",
        [(group, cid) for group, cids in groups.items() for cid in cids],
    )
    assert (
        build_tiles(members_df, ["g"]).selectExpr("max(size(members))").first()[0] <= 16
    )
    expected = [
        (group, *pair)
        for group, cids in groups.items()
        for pair in combinations(cids, 2)
    ]
    assert collect_sorted_tuples(member_pairs(members_df, ["g"])) == expected
