"""Measure nearest-neighbour recall against brute-force search, for tuning beam width and index degree."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from quotemill.functions.aggregates import aggregate
from quotemill.llm import arrays
from quotemill.llm.embeddings import as_matrix, select_valid_vectors
from quotemill.llm.frames import top_n_per_key

# Maximum number of inner products a task holds in memory at once.
_MAX_DOT_PRODUCTS = 2**20

# Relative tolerance for floating-point differences caused by summation order.
_SCORE_TOLERANCE = 1e-9


def measure_recall(
    search_results: DataFrame,
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    max_queries: int = 1000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float | None:
    """Return the recall@k of `neighbours.search` results against the exact nearest neighbours in ``rows``.

    Up to ``max_queries`` queries are sampled by hash and compared with every row in one scan. ``rows`` is not shuffled:
    each task emits only its top ``k`` scores per query. A row that ties with the last true neighbour counts as a hit.

    Invalid vectors, null ids and duplicate rows are handled as they are in the search. Returns None if there are no
    true neighbours, for example when a table is empty.
    """
    if k < 1 or max_queries < 1:
        raise ValueError(
            f"k and max_queries must be at least 1, got {k} and {max_queries}"
        )
    valid_queries = select_valid_vectors(queries, id_column, vector_column).distinct()
    sample = (
        valid_queries.orderBy(xxhash64("id"), "vector").limit(max_queries).toArrow()
    )
    if not len(sample):
        return None
    vectors = sample["vector"].combine_chunks()
    query_matrix = as_matrix(vectors, vectors.value_lengths().to_numpy().max())
    candidates = select_valid_vectors(rows, id_column, vector_column).mapInArrow(
        partial(
            _top_k_per_partition,
            query_ids=sample["id"].to_numpy(),
            queries=query_matrix,
            k=k,
        ),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    exact_top_k = top_n_per_key(
        aggregate(candidates, ["query_id", "vec_id"], score="max(score)"),
        "query_id",
        k,
        desc("score"),
    )
    ground_truth = aggregate(
        exact_top_k, ["query_id"], wanted="count(*)", last="min(score)"
    )
    hits = aggregate(
        ground_truth.join(
            search_results.select("query_id", "score"), "query_id", "left"
        ),
        ["query_id", "wanted"],
        hits=f"count_if(score >= last - {_SCORE_TOLERANCE} * abs(last))",
    )
    return hits.selectExpr("sum(least(hits, wanted)) / sum(wanted)").first()[0]


def _top_k_per_partition(
    batches: Iterable[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    top_k = None
    thresholds = np.full(len(queries), -np.inf)
    for batch in batches:
        for chunk in arrays.chunk_by_weight(
            np.full(len(batch), len(queries)), _MAX_DOT_PRODUCTS
        ):
            ids = batch["id"][chunk].to_numpy()
            scores = queries @ as_matrix(batch["vector"][chunk], queries.shape[1]).T
            query_idx, vector_idx = np.nonzero(
                (scores > thresholds[:, None]) & (query_ids[:, None] != ids)
            )
            candidates = {
                "query_id": query_ids[query_idx],
                "vec_id": ids[vector_idx],
                "score": scores[query_idx, vector_idx],
            }
            ranked = pd.concat([top_k, pd.DataFrame(candidates)]).sort_values(
                "score", ascending=False
            )
            by_query = ranked.drop_duplicates(["query_id", "vec_id"]).groupby(
                "query_id"
            )
            top_k = by_query.head(k)
            thresholds = (
                by_query.nth(k - 1)
                .set_index("query_id")
                .score.reindex(query_ids, fill_value=-np.inf)
                .to_numpy()
            )
    if top_k is not None:
        yield pa.RecordBatch.from_pandas(top_k, preserve_index=False)
