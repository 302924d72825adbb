import numpy as np
import pytest

from quotemill.llm.recall import measure_recall
from tests.llm.corpus import documents
from tests.llm.test_neighbours import EMBEDDINGS_SCHEMA

RESULTS_SCHEMA = "query_id BIGINT, score DOUBLE"


@pytest.mark.parametrize("missed, max_queries", [(0, 100), (2, 7)])
def test_recall_is_fraction_of_true_neighbours_retrieved(crowded, missed, max_queries):
    vectors = np.random.default_rng(0).normal(size=(400, 6)).astype(np.float32)
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    scores = -np.sort(-dot_products)[:, missed : missed + 5]
    results_df = crowded.createDataFrame(
        [
            (query_id, score)
            for query_id in range(20)
            for score in scores[query_id].tolist()
        ],
        RESULTS_SCHEMA,
    )
    embeddings_df = documents(
        crowded, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    assert (
        measure_recall(
            results_df,
            embeddings_df.filter("vec_id < 20"),
            embeddings_df,
            5,
            max_queries=max_queries,
        )
        == (5 - missed) / 5
    )


def test_recall_ignores_invalid_rows_and_is_zero_for_queries_without_results(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [2.0, 1.0]),
        (4, [2.0, 5.0]),
    ]
    embeddings_df = documents(
        spark,
        [*valid_rows, (5, None), (6, [0.0]), (7, [9.0, None]), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    results_df = spark.createDataFrame([(1, 3.0), (1, 2.0)], RESULTS_SCHEMA)
    assert (
        measure_recall(
            results_df, embeddings_df.filter("vec_id IN (1, 2, 5)"), embeddings_df, 2
        )
        == 0.5
    )
    assert measure_recall(results_df, embeddings_df.limit(0), embeddings_df, 2) is None
    assert measure_recall(results_df, embeddings_df, embeddings_df.limit(0), 2) is None
