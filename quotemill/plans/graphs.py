"""Connected components and spanning forests by iterative graph contraction.

Each iteration merges adjacent nodes across the cluster and writes the contracted graph to the shared
folder, so losing an executor costs at most one iteration. Once the counted edges fit within
`settings.TASK_EDGES`, a single task processes the rest. Edges are rows with bigint endpoints ``a`` and ``b``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill import settings
from quotemill.functions.aggregates import aggregate
from quotemill.plans.scratch import stage, stage_with_count
from quotemill.plans.series import Series
from quotemill.plans.skew import join_lookup


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node id in it) and the component's ``size``."""
    labels = component_labels(stage(edges.select("a", "b").filter("a != b")))
    labelled = stage(
        nodes.join(labels, "node", "left").selectExpr(
            "node", "coalesce(label, node) AS label"
        )
    )
    return (
        Series.split(labelled, ["label"])
        .attach(component="min(node)", size="count(*)")
        .rows()
        .drop("label")
    )


def spanning_forest(edges: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the edges of the minimum spanning forest, using Borůvka's algorithm.

    The ``order_by`` columns must rank the edges without ties, lowest cost first. ``a`` and ``b`` are not returned.
    Each iteration selects the minimum edge of every node and contracts those edges, which at least
    halves the number of nodes.
    """
    max_task_edges = settings.TASK_EDGES.get(edges.sparkSession)
    fields = ", ".join(
        [*order_by, *(column for column in edges.columns if column not in order_by)]
    )

    def select_min_edges(rows: DataFrame, *keys: str) -> DataFrame:
        return aggregate(
            rows, [expr(key) for key in keys], best=f"min(struct({fields}))"
        ).select("best.*")

    edges, edge_count = stage(edges), math.inf
    forest: list[DataFrame] = []
    while edge_count > max_task_edges:
        endpoints = edges.selectExpr("*", "explode(array(a, b)) AS node")
        selected, selected_count = stage_with_count(
            select_min_edges(endpoints, "node").distinct()
        )
        forest.append(selected)
        contracted = _relabel_edges(
            edges, stage(component_labels(selected.select("a", "b"), selected_count))
        )
        edges, edge_count = stage_with_count(
            select_min_edges(contracted, "least(a, b)", "greatest(a, b)")
        )
    if edge_count:
        forest.append(
            edges.coalesce(1)
            .sortWithinPartitions(*order_by)
            .mapInArrow(_filter_acyclic_edges, edges.schema)
        )
    return reduce(DataFrame.unionByName, forest).drop("a", "b")


def component_labels(edges: DataFrame, edge_count: float = math.inf) -> DataFrame:
    """Assign a ``label`` to each ``node`` that has an edge. Nodes share a label if and only if they are connected.

    Each iteration relabels a node with the id that has the smallest hash among itself and its neighbours. Rehashing
    shrinks any graph, including long chains, by a constant fraction per iteration (Łącki et al., 2018).
    """
    max_task_edges = settings.TASK_EDGES.get(edges.sparkSession)
    levels: list[DataFrame] = []
    while edge_count > max_task_edges:
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        levels.append(
            stage(
                aggregate(
                    candidates,
                    ["node"],
                    label=f"min_by(other, xxhash64({len(levels)}, other))",
                )
            )
        )
        contracted = _relabel_edges(edges, levels[-1]).selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = stage_with_count(contracted.distinct())
    if edge_count or not levels:
        levels.append(
            edges.coalesce(1).mapInArrow(
                _label_nodes_by_root, "node BIGINT, label BIGINT"
            )
        )
    # The labels of each level are the nodes of the next, so propagate the final labels back through the levels.
    labels = levels.pop()
    for level in reversed(levels):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = join_lookup(level, final_labels, ["label"], "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels and drop the resulting self-loops."""
    for endpoint in "ab":
        endpoint_labels = labels.withColumnRenamed("node", endpoint)
        edges = (
            join_lookup(edges, endpoint_labels, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges.filter("a != b")


def _find_root(parents: dict[int, int], node: int) -> int:
    while parents.setdefault(node, node) != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _union_edges(parents: dict[int, int], batch: pa.RecordBatch) -> list[bool]:
    """Add edges to a union-find forest and return whether each one merged two trees."""
    merged = []
    for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
        root_a = _find_root(parents, a)
        root_b = _find_root(parents, b)
        parents[root_a] = root_b
        merged.append(root_a != root_b)
    return merged


def _label_nodes_by_root(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in the edge batches with its union-find root."""
    parents: dict[int, int] = {}
    for batch in batches:
        _union_edges(parents, batch)
    if parents:
        yield pa.record_batch(
            {
                "node": list(parents),
                "label": [_find_root(parents, node) for node in parents],
            }
        )


def _filter_acyclic_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the edges that do not create a cycle (Kruskal's algorithm). The input must be sorted."""
    parents: dict[int, int] = {}
    for batch in batches:
        yield batch.filter(pa.array(_union_edges(parents, batch), pa.bool_()))
