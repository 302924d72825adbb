"""Approximate nearest neighbours by inner product, using greedy beam search on a graph built by NN-descent.

NN-descent (Dong, Charikar and Li, 2011) starts from a random graph. Each round runs a local join that compares every
node's forward and reverse neighbours with each other, and each node keeps its best candidates. A search traverses the
graph from a few entry points, expanding the best nodes found until the results stop improving.

Both run as rounds of Spark joins, each staged to shared storage. No task holds more than one block of vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, row_number, xxhash64

from quotemill import settings
from quotemill.functions.aggregates import aggregate
from quotemill.llm import arrays
from quotemill.llm.batches import flatten_lists, to_list_array, to_struct_array
from quotemill.llm.embeddings import as_matrix, select_valid_vectors
from quotemill.llm.frames import top_n_per_key, settled
from quotemill.plans.numbering import number_rows
from quotemill.plans.scratch import stage, stage_with_metrics

# Maximum number of vector components a task holds at a time.
BLOCK_VALUES = settings.Setting("spark.quotemill.vectorBlockValues", 2**24)

# Number of nearest candidates the local join proposes for each member of a neighbourhood.
_LOCAL_JOIN_CANDIDATES = 6

# Number of random edges per node. They connect clusters that share no nearest neighbours.
_SHORTCUT_EDGES = 2


@dataclass(frozen=True)
class NeighbourIndex:
    """A search graph with one ``node`` per distinct ``vector``, numbered from 0, and its adjacency list in ``links``.

    ``members`` maps the ``id`` of every indexed row to its ``vector``.
    """

    graph: DataFrame
    members: DataFrame
    size: int
    dimensions: int


def build_index(
    rows: DataFrame,
    *,
    degree: int = 32,
    tolerance: float = 0.15,
    max_rounds: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourIndex:
    """Build an index that links each vector to about ``degree`` nearest neighbours and as many reverse neighbours.

    Stops once a round improves at most a ``tolerance`` fraction of the edges, or after ``max_rounds``. Identical
    vectors are deduplicated into one node so they cannot fill a neighbourhood. Rows with a null id are skipped, as are
    vectors that are null, zero, or contain a null or non-finite component. Shorter vectors are treated as zero-padded.
    """
    members = select_valid_vectors(rows, id_column, vector_column)
    distinct_vectors = aggregate(members, ["vector"], id="min(id)")
    nodes, metrics = stage_with_metrics(
        number_rows(distinct_vectors, ["id", "vector"], "node").drop("id"),
        size="count(*)",
        dimensions="max(size(vector))",
    )
    size = metrics["size"]
    dimensions = metrics["dimensions"] or 1
    return NeighbourIndex(
        _run_nn_descent(nodes, size, dimensions, degree, tolerance, max_rounds),
        members,
        size,
        dimensions,
    )


@settled
def search(
    queries: DataFrame,
    index: NeighbourIndex,
    k: int,
    *,
    beam: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the inner product of the original vectors in double precision, and ties are broken by the smaller id.
    Rows with the query's own id are excluded. ``beam`` is the number of best nodes a search keeps and expands, by
    default about ``16 * log2(index.size)``. A wider beam improves recall.

    Queries that `build_index` would skip return no rows, and neither does an empty index. Duplicate rows count once.
    If a query id or indexed id has multiple vectors, its best score is used.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    valid_queries = select_valid_vectors(queries, id_column, vector_column).distinct()
    beams = _beam_search(
        valid_queries.select("vector").distinct(),
        index,
        max(beam or 16 * index.size.bit_length(), k + 1),
    )
    nearest = beams.selectExpr("vector", f"inline(slice(beam, 1, {2 * k + 1}))")
    # When many rows share a vector, only the k + 1 smallest ids can appear in the results.
    members = top_n_per_key(index.members.distinct(), "vector", k + 1, "id").join(
        index.graph, "vector"
    )
    hits = (
        valid_queries.join(nearest, "vector")
        .join(members.selectExpr("node", "id AS vec_id"), "node")
        .filter("id != vec_id")
    )
    scores = aggregate(hits, ["id", "vec_id"], score="max(-distance)")
    ranked = scores.withColumn(
        "rank",
        row_number().over(Window.partitionBy("id").orderBy(desc("score"), "vec_id")),
    )
    return ranked.filter(col("rank") <= k).selectExpr(
        "id AS query_id", "rank", "vec_id", "score"
    )


def _random_nodes(seed: str, count: int, size: int) -> str:
    """Return SQL that samples ``count`` node ids by hashing ``seed``, or lists every node if ``size <= count``."""
    node_expr = "i" if size <= count else f"pmod(xxhash64({seed}, i), {size})"
    return f"transform(sequence(0L, {max(min(count, size), 1) - 1}L), i -> {node_expr})"


def _choose_num_blocks(rows: DataFrame, num_values: int) -> int:
    """Choose a block count for ``num_values`` vector components. Small graphs are split too, but not into tiny blocks."""
    spark = rows.sparkSession
    min_blocks = min(
        2 * spark.sparkContext.defaultParallelism, math.ceil(num_values / 2**14)
    )
    return max(1, min_blocks, math.ceil(num_values / BLOCK_VALUES.get(spark)))


@settled
def _run_nn_descent(
    nodes: DataFrame,
    size: int,
    dimensions: int,
    degree: int,
    tolerance: float,
    max_rounds: int,
) -> DataFrame:
    """Build the search graph. Between rounds, each node stores its neighbours (``near``) and ``scores``, best first."""
    random_graph = nodes.selectExpr(
        "*", f"{_random_nodes('node', degree, size)} AS near"
    )
    graph = random_graph.selectExpr(
        "*", "array_repeat(float('-inf'), size(near)) AS scores"
    )
    blocks = _choose_num_blocks(nodes, size * 2 * degree * dimensions)
    for iteration in range(max_rounds):
        neighbourhoods = _build_neighbourhoods(
            graph, degree, xxhash64("node", "admirer", lit(iteration))
        )
        candidates = _run_local_join(graph, neighbourhoods, blocks, degree, dimensions)
        candidates_by_node = aggregate(
            candidates, ["node"], offers="collect_list(struct(near, scores))"
        )
        updated_graph = graph.join(candidates_by_node, "node", "left").mapInArrow(
            partial(_merge_candidates, degree=degree),
            f"{nodes.select('node', 'vector').schema.toDDL()}, near ARRAY<BIGINT>, scores ARRAY<FLOAT>, gained BIGINT",
        )
        graph, metrics = stage_with_metrics(
            updated_graph, gained="coalesce(sum(gained), 0)"
        )
        if metrics["gained"] <= tolerance * size * degree:
            break
    neighbourhoods = _build_neighbourhoods(graph, degree, desc("score"))
    links_expr = f"array_union(circle, {_random_nodes('-1 - node', _SHORTCUT_EDGES, size)}) AS links"
    return neighbourhoods.join(nodes, "node").selectExpr("node", "vector", links_expr)


def _build_neighbourhoods(graph: DataFrame, degree: int, order_by: Column) -> DataFrame:
    """Return each node's neighbourhood (``circle``): itself, its neighbours and up to ``degree`` reverse neighbours."""
    edges = graph.selectExpr(
        "node AS admirer", "inline(arrays_zip(near, scores)) AS (node, score)"
    )
    reverse_neighbours = top_n_per_key(edges, "node", degree, order_by, "admirer")
    reverse_neighbours = aggregate(
        reverse_neighbours, ["node"], admirers="collect_list(admirer)"
    )
    neighbourhood_expr = "sort_array(array_union(array_append(near, node), coalesce(admirers, array()))) AS circle"
    return graph.join(reverse_neighbours, "node", "left").selectExpr(
        "node", neighbourhood_expr
    )


def _run_local_join(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    blocks: int,
    degree: int,
    dimensions: int,
) -> DataFrame:
    """Cogroup neighbourhoods with their members' vectors and compare them. Each vector is shuffled once per block."""
    neighbourhoods = stage(neighbourhoods).withColumn(
        "block", (col("node") % blocks).cast("int")
    )
    block_nodes = neighbourhoods.select(
        "block", explode("circle").alias("node")
    ).distinct()
    members = graph.selectExpr(
        "node", "vector", f"coalesce(get(scores, {degree - 1}), float('-inf')) AS worst"
    )

    def compare_block(neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
        return _find_candidates(
            neighbourhoods["circle"].combine_chunks(),
            members.sort_by("node"),
            degree,
            dimensions,
        )

    # Both sides share lineage, so rename the grouping key to stop Spark from treating it as ambiguous.
    block_vectors = block_nodes.join(members, "node").withColumnRenamed(
        "block", "target"
    )
    by_block = neighbourhoods.repartitionById(blocks, "block").groupBy("block")
    cogrouped = by_block.cogroup(
        block_vectors.repartitionById(blocks, "target").groupBy("target")
    )
    return cogrouped.applyInArrow(
        compare_block, "node BIGINT, near ARRAY<BIGINT>, scores ARRAY<FLOAT>"
    )


def _find_candidates(
    neighbourhoods: pa.Array, members: pa.Table, degree: int, dimensions: int
) -> pa.Table:
    """Return each member's top candidates from its neighbourhoods that score above its ``worst`` current neighbour."""
    node_ids = members["node"].to_numpy()
    worst_scores = members["worst"].to_numpy()
    vectors = as_matrix(members["vector"].combine_chunks(), dimensions)
    flat_nodes, offsets = flatten_lists(neighbourhoods)
    width = np.diff(offsets).max()
    valid_mask = np.arange(width) < np.diff(offsets)[:, None]
    member_indices = np.zeros(valid_mask.shape, np.int32)
    member_indices[valid_mask] = np.searchsorted(node_ids, flat_nodes.to_numpy())
    candidates = []
    for chunk in arrays.chunk_by_weight(
        np.full(len(member_indices), width * max(width, dimensions)), 2**17
    ):
        chunk_indices = member_indices[chunk]
        chunk_mask = valid_mask[chunk]
        chunk_vectors = vectors[chunk_indices]
        with np.errstate(over="ignore"):
            products = (chunk_vectors @ chunk_vectors.transpose(0, 2, 1)).astype(
                np.float32
            )
        np.copyto(
            products, -np.inf, where=~chunk_mask[:, None, :] | np.eye(width, dtype=bool)
        )
        products = products[chunk_mask]
        sources = chunk_indices[chunk_mask]
        neighbourhood_indices = np.nonzero(chunk_mask)[0]
        for _ in range(_LOCAL_JOIN_CANDIDATES):
            rows = np.arange(len(products))
            best_columns = products.argmax(axis=1)
            scores, products[rows, best_columns] = products[rows, best_columns], -np.inf
            is_better = scores > worst_scores[sources]
            candidates.append(
                (
                    sources[is_better],
                    chunk_indices[
                        neighbourhood_indices[is_better], best_columns[is_better]
                    ],
                    scores[is_better],
                )
            )
    sources, targets, scores = map(np.concatenate, zip(*candidates, strict=True))
    top_indices = _top_k_indices(sources, targets, scores, degree)
    group_offsets = arrays.run_offsets(sources[top_indices])
    neighbours = to_list_array(node_ids[targets[top_indices]], group_offsets)
    scores = to_list_array(scores[top_indices], group_offsets)
    return pa.table(
        {
            "node": node_ids[sources[top_indices][group_offsets[:-1]]],
            "near": neighbours,
            "scores": scores,
        }
    )


def _top_k_indices(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's top ``k`` edges, by source then descending score. Duplicates keep the first."""
    edge_keys = sources.astype(np.int64) * (int(targets.max(initial=0)) + 1) + targets
    unique_indices = np.unique(edge_keys, return_index=True)[1]
    # Flip the lower 31 bits of positive floats so that sorting as unsigned integers gives descending order.
    bits = scores[unique_indices].view(np.uint32)
    descending_keys = np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF)
    order = unique_indices[
        np.argsort(
            sources[unique_indices].astype(np.int64) << 32 | descending_keys,
            kind="stable",
        )
    ]
    group_offsets = arrays.run_offsets(sources[order])
    return order[
        arrays.concat_ranges(group_offsets[:-1], np.minimum(np.diff(group_offsets), k))
    ]


def _merge_candidates(
    batches: Iterable[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    """Keep the top ``degree`` of each node's neighbours and candidates, and count the new neighbours in ``gained``."""
    for batch in batches:
        (neighbours, offsets), (candidate_lists, list_offsets) = flatten_lists(
            batch["near"]
        ), flatten_lists(batch["offers"])
        candidates, candidate_offsets = flatten_lists(candidate_lists.field("near"))
        sources = np.concatenate(
            [
                arrays.offsets_to_row_indices(offsets),
                arrays.offsets_to_row_indices(candidate_offsets[list_offsets]),
            ]
        )
        targets = np.concatenate([neighbours.to_numpy(), candidates.to_numpy()])
        scores = np.concatenate(
            [
                batch["scores"].flatten().to_numpy(),
                candidate_lists.field("scores").flatten().to_numpy(),
            ]
        )
        scored_indices = np.flatnonzero(scores > -np.inf)
        top_indices = scored_indices[
            _top_k_indices(
                sources[scored_indices],
                targets[scored_indices],
                scores[scored_indices],
                degree,
            )
        ]
        merged_offsets = np.searchsorted(sources[top_indices], np.arange(len(offsets)))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "vector": batch["vector"],
                "near": to_list_array(targets[top_indices], merged_offsets),
                "scores": to_list_array(scores[top_indices], merged_offsets),
                "gained": np.diff(
                    arrays.lengths_to_offsets(top_indices >= len(neighbours))[
                        merged_offsets
                    ]
                ),
            }
        )


def _beam_search(vectors: DataFrame, index: NeighbourIndex, width: int) -> DataFrame:
    """Return each query ``vector`` with its final ``beam``: nodes sorted by ``distance``, the negated inner product.

    A search starts from random nodes, plus the query's own node if its vector is indexed. Queries are routed to the
    blocks that hold their frontier nodes, so a round shuffles each indexed vector once, however many queries visit it.
    """
    graph = index.graph
    blocks = _choose_num_blocks(graph, index.size * index.dimensions)
    entry_points_expr = f"array_union({_random_nodes('vector', width, index.size)}, coalesce(links, array())) AS frontier"
    with_links = vectors.join(graph, "vector", "left")
    initial_state = with_links.selectExpr(
        "monotonically_increasing_id() AS query", "vector", entry_points_expr
    )
    empty_beam_expr = (
        "CAST(array() AS array<struct<distance: double, node: bigint>>) AS beam"
    )
    state = stage(initial_state.selectExpr("*", empty_beam_expr))
    frontiers = state.select("query", "frontier")
    finished = []
    while True:
        active_queries = state.select("query", "vector", "beam").hint("merge")
        max_distance_expr = (
            f"coalesce(get(beam, {width - 1}).distance, double('inf')) AS worst"
        )
        frontier_expr = "array_except(frontier, beam.node) AS frontier"
        query_frontiers = active_queries.join(frontiers, "query").selectExpr(
            "query", "vector", max_distance_expr, frontier_expr
        )
        hits = aggregate(
            _score_frontier(query_frontiers, index, blocks, width),
            ["query"],
            hits="flatten(collect_list(hits))",
        )
        next_beam_expr = f"slice(sort_array(concat(beam, coalesce(hits, array()))), 1, {width}) AS best"
        merged = active_queries.join(hits, "query", "left").selectExpr(
            "*", next_beam_expr
        )
        # A node is expanded in the round after it enters the beam, and can never enter it twice.
        next_state = merged.selectExpr(
            "query",
            "vector",
            "best AS beam",
            "array_except(best.node, beam.node) AS open",
        )
        state, metrics = stage_with_metrics(
            next_state, running="count_if(size(open) > 0)"
        )
        finished.append(state.filter("size(open) = 0"))
        if not metrics["running"]:
            return reduce(DataFrame.union, finished)
        state = state.filter("size(open) > 0")
        expanded = state.select("query", explode("open").alias("node")).join(
            graph.hint("merge"), "node"
        )
        frontiers = aggregate(
            expanded, ["query"], frontier="flatten(collect_list(links))"
        )


def _score_frontier(
    query_frontiers: DataFrame, index: NeighbourIndex, blocks: int, width: int
) -> DataFrame:
    """Return the top ``hits`` per query and block among ``frontier`` nodes whose distance is at most ``worst``."""
    schema = f"{query_frontiers.drop('frontier').schema.toDDL()}, block INT, nodes ARRAY<BIGINT>"
    requests = query_frontiers.mapInArrow(
        partial(_build_block_requests, blocks=blocks), schema
    )
    indexed_vectors = index.graph.selectExpr(
        "vector", f"int(node % {blocks}) AS block", "array(node) AS nodes"
    )
    # Indexed vectors have a null query and nulls sort first, so each block's vectors are read before its requests.
    partitioned = requests.unionByName(
        indexed_vectors, allowMissingColumns=True
    ).repartitionById(blocks, "block")
    return partitioned.sortWithinPartitions("block", "query").mapInArrow(
        partial(
            _score_block_requests,
            blocks=blocks,
            rows=index.size // blocks + 1,
            dimensions=index.dimensions,
            width=width,
        ),
        "query BIGINT, hits ARRAY<STRUCT<distance: DOUBLE, node: BIGINT>>",
    )


def _build_block_requests(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_by_weight(
            pc.list_value_length(batch["frontier"]).to_numpy(), 2**18
        ):
            nodes, offsets = flatten_lists(batch["frontier"][chunk])
            keys = (
                arrays.offsets_to_row_indices(offsets) * blocks
                + nodes.to_numpy() % blocks
            )
            order = np.argsort(keys)
            group_offsets = arrays.run_offsets(keys[order])
            rows, block_ids = np.divmod(keys[order[group_offsets[:-1]]], blocks)
            requests = (
                batch[chunk]
                .drop_columns("frontier")
                .take(rows)
                .append_column("block", block_ids.astype(np.int32))
            )
            yield requests.append_column(
                "nodes", to_list_array(nodes.take(order), group_offsets)
            )


def _score_block_requests(
    batches: Iterable[pa.RecordBatch],
    blocks: int,
    rows: int,
    dimensions: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    block_vectors = np.zeros((rows, dimensions))
    for batch in batches:
        is_request = batch["query"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            arrays.run_offsets(batch["block"].to_numpy(), is_request)
        ):
            chunk = batch[start:stop]
            vectors, (nodes, offsets) = as_matrix(
                chunk["vector"], dimensions
            ), flatten_lists(chunk["nodes"])
            nodes = nodes.to_numpy()
            if not is_request[start]:
                block_vectors[nodes // blocks] = vectors
                continue
            distances, hits = np.empty(len(nodes)), []
            for vector, max_distance, (first, last) in zip(
                vectors, chunk["worst"].to_numpy(), pairwise(offsets), strict=True
            ):
                distances[first:last] = -np.einsum(
                    "ij,j->i",
                    block_vectors.take(nodes[first:last] // blocks, axis=0),
                    vector,
                )
                candidates = first + np.flatnonzero(
                    distances[first:last] <= max_distance
                )
                if len(candidates) > width:
                    candidates = candidates[
                        np.lexsort((nodes[candidates], distances[candidates]))[:width]
                    ]
                hits.append(candidates)
            hit_indices = np.concatenate(hits)
            hit_counts = list(map(len, hits))
            hit_lists = to_list_array(
                to_struct_array(
                    distance=distances[hit_indices], node=nodes[hit_indices]
                ),
                arrays.lengths_to_offsets(hit_counts),
            )
            yield pa.record_batch({"query": chunk["query"], "hits": hit_lists})
