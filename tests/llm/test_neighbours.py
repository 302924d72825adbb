import numpy as np
import pytest

from quotemill.llm.neighbours import build_index, search
from tests.llm.corpus import documents

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def test_narrow_beam_search_reaches_90_percent_recall(crowded):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 12)) * rng.uniform(0.7, 1.3, (3000, 1))).astype(
        np.float32
    )
    vectors[2000:] = vectors[7]
    embeddings_df = documents(
        crowded, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(embeddings_df, degree=12)
    actual = (
        search(embeddings_df.where("vec_id % 20 = 0"), index, 10, beam=24)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )

    dot_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    assert index.size == 2000 and index.members.count() == 3000
    assert actual["rank"].tolist() == list(range(1, 11)) * 150
    assert actual.score.tolist() == pytest.approx(
        dot_products[actual.query_id, actual.vec_id], rel=1e-12
    )
    ground_truth = np.argsort(-dot_products.round(9), axis=1, kind="stable")[:, :10]
    assert (ground_truth[actual.query_id] == actual.vec_id.to_numpy()[:, None]).any(
        axis=1
    ).mean() >= 0.9


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [-2.0]),
        (5, [1.0, 2.0**127]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    embeddings_df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    actual = sorted(search(embeddings_df, build_index(embeddings_df), 20).collect())
    assert {row.query_id for row in actual} == {1, 2, 3, 4, 5} and len(actual) == 20
    assert actual[:4] == [
        (1, 1, 3, 1.0),
        (1, 2, 5, 1.0),
        (1, 3, 2, 0.0),
        (1, 4, 4, -2.0),
    ]
    assert actual[4:6] == [(2, 1, 5, 2.0**127), (2, 2, 1, 0.0)]


@pytest.mark.parametrize("indexed", [[], [(1, [2.0])]])
def test_unindexed_query_against_empty_or_single_vector_index(spark, indexed):
    index = build_index(documents(spark, indexed, EMBEDDINGS_SCHEMA))
    actual = search(
        documents(spark, [(7, [3.0, 1.0])], EMBEDDINGS_SCHEMA), index, 5
    ).collect()
    assert actual == [(7, 1, 1, 6.0)] * len(indexed)
