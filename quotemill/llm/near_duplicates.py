"""Near-duplicate detection using SetSketch MinHash and LSH, with every edge verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes that match on a band of registers share an LSH *bucket*.
3. Each node is paired with the most central node of its bucket. Pairs are verified on the full sets unless their
   estimated similarity is far below the threshold. This resolves a cluster with one comparison per member.
4. A bucket that still spans multiple connected components may contain more edges. Nodes that share too few shingles
   with other components to meet the threshold are pruned, and the rest are compared exactly in tiles of bounded size.

Bucket sizes are not capped, and the full list of pairs in a bucket is never materialized.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh3_128_digest

from quotemill import settings
from quotemill.functions.aggregates import aggregate
from quotemill.llm import arrays, setsketch, shingles
from quotemill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    make_text_udf,
    to_struct_array,
    align_batches_to_groups,
)
from quotemill.llm.frames import (
    DOC_KEY_COLUMNS,
    nest_columns,
    identity,
    settled,
    unnest_columns,
)
from quotemill.plans.batches import coalesce_batches
from quotemill.plans.graphs import component_labels
from quotemill.plans.scratch import stage, stage_with_count

# Approximate limits on the shingles and sets in one side of a tile. Whichever is reached first applies.
TILE_SHINGLES = settings.Setting("spark.quotemill.tileShingles", 2**18)
_TILE_SETS = 128

# Skip exact verification only if a pair's estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Sketches use enough bands of ``band_size`` registers that a pair exactly at the threshold shares no band with
    probability below ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    band_size: int = 7
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and self.width >= 1
            and self.band_size >= 1
        ):
            raise ValueError(
                f"rates must lie between 0 and 1, and sizes be at least 1: {self}"
            )

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_size))
        )

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_size

    def reached(self, intersection_size, left_size, right_size):
        """Return whether two sets with ``intersection_size`` shingles in common meet the Jaccard threshold."""
        return shingles.meets_jaccard_threshold(
            intersection_size,
            left_size,
            right_size,
            Fraction(self.threshold).limit_denominator(),
        )


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if the row has that id.
    A text that is null or has no words has no shingles and matches nothing. Duplicate rows get the same result.
    A row with a null id is kept only if every id in its component is null. Empty input produces an empty result.
    """
    return _assign_components(docs, likeness, id_column, text_column).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `group_near_duplicates` component, preserving all columns.

    Ties on id are broken by the smaller text hash. If both are equal, one row is chosen arbitrarily.
    """
    components = _assign_components(docs, likeness, id_column, text_column)
    canonical_keys = components.filter("serial = first.serial").select(*DOC_KEY_COLUMNS)
    canonical_docs = nest_columns(docs, *identity(id_column, text_column)).join(
        canonical_keys, DOC_KEY_COLUMNS, "left_semi"
    )
    return unnest_columns(canonical_docs.dropDuplicates(DOC_KEY_COLUMNS))


@settled
def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's key, unique ``serial``, shingle set ``size`` and its component's canonical row (``first``)."""
    keys = identity(id_column, text_column)
    sketch_udf = make_text_udf(
        partial(_compute_sketches, likeness=likeness),
        "struct<digest: binary, size: bigint, sketch: binary>",
    )
    sketched = docs.select(
        *keys, col(id_column).alias("doc_id"), sketch_udf(text_column).alias("set")
    )
    rows = stage(
        sketched.selectExpr(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "monotonically_increasing_id() AS serial",
            "set.*",
        )
    )
    rows = rows.withColumn("own", struct(*DOC_KEY_COLUMNS, "serial", "doc_id"))

    distinct_sets = aggregate(
        rows.filter("size > 0"),
        ["digest"],
        first="min(own)",
        size="min(size)",
        sketch="first(sketch)",
    )
    nodes = stage(distinct_sets.withColumn("node", col("first.serial")))
    labels = _find_linked_components(
        nodes, docs.select(*keys, col(text_column).alias("text")), likeness
    )

    labelled = stage(
        _with_component_labels(nodes, labels).select("digest", "label", "first")
    )
    canonical_rows = stage(aggregate(labelled, ["label"], first="min(first)"))
    assignments = rows.join(
        labelled.drop("first").join(canonical_rows, "label"), "digest", "left"
    )
    return assignments.selectExpr(
        *DOC_KEY_COLUMNS, "doc_id", "serial", "size", "coalesce(first, own) AS first"
    )


def _find_linked_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has at least one edge."""
    members = _assign_lsh_buckets(nodes, likeness)
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "size", "first.id", "first.variant"
    )
    shingle_udf = make_text_udf(
        lambda texts: to_binary_array(*shingles.shingle_sets(texts, likeness.width)),
        "binary",
    )
    shingle_sets = (
        texts.join(candidates, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("node", "size", shingle_udf("text").alias("set"))
    )
    shingle_sets = stage(shingle_sets)

    edges, edge_count = stage_with_count(
        _link_to_bucket_centres(members, nodes, shingle_sets, likeness)
    )
    labels = stage(component_labels(edges, edge_count))
    cross_edges, cross_edge_count = stage_with_count(
        _find_cross_component_edges(
            _with_component_labels(members, labels), shingle_sets, likeness
        )
    )
    return (
        stage(component_labels(edges.union(cross_edges), edge_count + cross_edge_count))
        if cross_edge_count
        else labels
    )


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _compute_sketches(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    shingle_hashes, offsets = shingles.shingle_sets(texts, likeness.width)
    registers = setsketch.sketch(shingle_hashes, offsets, likeness.registers)
    return to_struct_array(
        digest=pa.array(
            [
                xxh3_128_digest(shingle_hashes[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
        ),
        size=np.diff(offsets),
        sketch=to_binary_array(
            registers.ravel(), np.arange(len(offsets)) * likeness.registers
        ),
    )


def _assign_lsh_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and LSH ``bucket``, with the bucket size as ``crowd``. Drop singleton buckets."""
    band_size = likeness.band_size
    banded = nodes.selectExpr(
        "node", "sketch", f"explode(sequence(0, {likeness.bands - 1})) AS band"
    )
    buckets = banded.selectExpr(
        "node",
        f"xxhash64(band, substring(sketch, band * {band_size} + 1, {band_size})) AS bucket",
    )
    # Stage aggregates before joining them, here and below. Otherwise Spark cannot split the join's skewed keys.
    bucket_sizes = stage(
        aggregate(buckets, ["bucket"], crowd="count(*)").filter("crowd > 1")
    )
    return stage(buckets.join(bucket_sizes, "bucket"))


def _link_to_bucket_centres(
    members: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return verified edges from nodes to their bucket's centre, the member with the most collisions over all bands."""
    with_collisions = members.join(
        aggregate(members, ["node"], meetings="sum(crowd - 1)"), "node"
    )
    centres = stage(
        aggregate(with_collisions, ["bucket"], b="max(struct(meetings, node)).node")
    )
    pairs = (
        members.join(centres, "bucket")
        .selectExpr("node AS a", "b")
        .filter("a != b")
        .distinct()
    )

    standard_error = math.sqrt(
        likeness.threshold * (1 - likeness.threshold) / likeness.registers
    )
    pairs_with_sketches = _join_pair_attributes(pairs, nodes, "size", "sketch")
    candidates = pairs_with_sketches.filter(
        _estimate_similarity(likeness.registers)
        >= likeness.threshold - _STANDARD_ERRORS * standard_error
    )

    def count_shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.intersection_size(a.as_py(), b.as_py())
                for a, b in zip(left, right, strict=True)
            ],
            pa.int64(),
        )

    pairs_with_sets = _join_pair_attributes(
        stage(candidates.select("a", "b")), shingle_sets, "size", "set"
    )
    intersection_size = arrow_udf(count_shared_shingles, "bigint")("a_set", "b_set")
    return pairs_with_sets.filter(
        likeness.reached(intersection_size, col("a_size"), col("b_size"))
    ).select("a", "b")


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        renamed = (f"`{name}` AS {side}_{name}" for name in columns)
        pairs = pairs.join(nodes.selectExpr(f"node AS {side}", *renamed), side)
    return pairs


def _estimate_similarity(num_registers: int) -> Column:
    def estimate_batch(
        a_sketch: pa.Array, b_sketch: pa.Array, a_size: pa.Array, b_size: pa.Array
    ) -> pa.Array:
        left, right = (
            flatten_bytes(side)[0].reshape(-1, num_registers)
            for side in (a_sketch, b_sketch)
        )
        return pa.array(
            setsketch.estimate_jaccard(
                left, right, a_size.to_numpy(), b_size.to_numpy()
            )
        )

    return arrow_udf(estimate_batch, "double")(
        "a_sketch", "b_sketch", "a_size", "b_size"
    )


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough edges between labels to connect all components that have a matching pair within a bucket."""
    # Skip buckets of two nodes, whose only pair has already been compared.
    unresolved = stage(
        _filter_multi_component_buckets(stage(members.filter("crowd > 2")))
    )
    shingle_sets = stage(
        shingle_sets.join(unresolved.select("node", "label").distinct(), "node")
    )

    node_shingles = shingle_sets.selectExpr(
        "node", "label", "set", "explode(sequence(0, int(size) - 1)) AS place"
    )
    node_shingles = node_shingles.selectExpr(
        "node", "label", "xxhash64(substring(set, 8 * place + 1, 8)) AS shingle"
    )
    shared_shingles = stage(_find_multi_component_keys(node_shingles, "shingle"))
    shared_counts = aggregate(
        node_shingles.join(shared_shingles, "shingle"), ["node"], shared="count(*)"
    )
    shared_counts = shared_counts.join(shingle_sets.select("node", "size"), "node")
    candidates = shared_counts.filter(
        likeness.reached(col("shared"), col("size"), col("shared"))
    )
    candidates = stage(unresolved.join(candidates, "node"))
    # Prune on a similarity upper bound: at best, all of a node's shared shingles are in the bucket's smallest set.
    with_min_size = candidates.join(
        stage(aggregate(candidates, ["bucket"], smallest="min(size)")), "bucket"
    )
    filtered_candidates = stage(
        with_min_size.filter(
            likeness.reached(col("shared"), col("size"), col("smallest"))
        )
    )

    tiles = _assign_tiles(filtered_candidates).join(
        shingle_sets.select("node", "set"), "node"
    )
    partitioned = tiles.repartition("bucket", "low", "high").sortWithinPartitions(
        "bucket", "low", "high", "block"
    )
    return partitioned.mapInArrow(
        partial(_find_edges_in_tiles, likeness=likeness), "a BIGINT, b BIGINT"
    ).distinct()


def _find_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        aggregate(rows, [key], spans="min(label) < max(label)")
        .filter("spans")
        .select(key)
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    return members.join(stage(_find_multi_component_keys(members, "bucket")), "bucket")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks, and replicate each block to every tile (``low``, ``high``) that uses it.

    The last blocks are reserved for the bucket's largest component by weight. They are not paired with each other, so
    the cost of a very large near-duplicate cluster grows only with the number of nodes outside it.
    """
    block_capacity = TILE_SHINGLES.get(members.sparkSession)
    weights = aggregate(
        members,
        ["bucket", "label"],
        weight=f"sum(greatest(size, {block_capacity // _TILE_SETS}))",
    )
    layouts = aggregate(
        weights,
        ["bucket"],
        heaviest="max(struct(weight, label)).label",
        inner=f"ceil(max(weight) / {block_capacity})",
        outer=f"ceil((sum(weight) - max(weight)) / {block_capacity})",
    )
    block_expr = "if(label = heaviest, `outer` + pmod(xxhash64(node), `inner`), pmod(xxhash64(node), `outer`)) AS block"
    blocks = members.join(stage(layouts.filter("`outer` > 0")), "bucket").selectExpr(
        "*", block_expr
    )
    block_pairs = blocks.selectExpr(
        "*",
        "explode(sequence(0, `outer` + if(label = heaviest, 0, `inner`) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "bucket",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "node",
        "label",
        "size",
    )


def _find_edges_in_tiles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    keys = "bucket", "low", "high"
    return coalesce_batches(
        _find_edges_in_tile(batch[start:stop], likeness)
        for batch in align_batches_to_groups(batches, *keys)
        for start, stop in pairwise(
            arrays.run_offsets(*(batch[key].to_numpy() for key in keys))
        )
    )


def _find_edges_in_tile(
    tile: pa.RecordBatch, likeness: SimilarityConfig
) -> pa.RecordBatch:
    """Return at most one edge per label, pointing to the smallest label connected to it within the tile."""
    low, high, blocks, labels, sizes = (
        tile[name].to_numpy() for name in ("low", "high", "block", "label", "size")
    )
    left = slice(0, np.sum(blocks == low))
    right = slice(np.sum(blocks < high), len(tile))
    a, b = np.nonzero(
        likeness.reached(
            shingles.pairwise_intersection_sizes(tile["set"], left, right),
            sizes[left, None],
            sizes[right],
        )
    )
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    a = label_indices[a]
    b = label_indices[right][b]
    roots = np.arange(len(unique_labels))
    while np.any(a != b):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        a, b = roots[a], roots[b]
    is_merged = unique_labels != unique_labels[roots]
    return pa.record_batch(
        {"a": unique_labels[is_merged], "b": unique_labels[roots[is_merged]]}
    )
