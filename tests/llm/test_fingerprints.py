import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quotemill.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, rows, expected = random.Random(0), [], []
    for pair_id in range(300):
        # Both texts in a pair use the same words, so they differ only in term frequency.
        left, right = (
            Counter(
                {
                    f"w{pair_id}x{word_id}": rng.choice([1, 1, 2, 9])
                    for word_id in range(30)
                }
            )
            for _ in range(2)
        )
        rows += [
            (pair_id, 0, " ".join(left.elements())),
            (pair_id, 1, " ".join(right.elements())),
        ]
        expected.append((left & right).total() / (left | right).total())
    texts_df = spark.createDataFrame(rows, "pair INT, side INT, text STRING")
    fingerprints_df = fingerprint_texts(texts_df, ["pair", "side"], samples=32)
    similarity_df = fingerprints_df.groupBy("pair").agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    errors = np.array(
        [estimate - expected[pair_id] for pair_id, estimate in similarity_df.collect()]
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < 1.15 * np.sqrt(0.25 / 32)


def test_edge_case_fingerprints_depend_only_on_term_frequencies(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "One two two"),
        (2, "two\nONE  two"),
        (3, generate_text(905, 40_000) + " end" * 40_000),
    ]
    result_df = fingerprint_texts(
        documents(spark, rows), ["doc_id", "row", "term"], samples=16
    )
    actual = result_df.collect()
    fingerprints = {row.doc_id: row.fingerprint for row in actual}
    assert len(actual) == len(set(rows))
    assert {(row.row, row.term, len(row.fingerprint)) for row in actual} == {
        ("mine", "mine", 96)
    }
    assert (
        fingerprints[900] == fingerprints[901] == fingerprints[902] != fingerprints[903]
    )
    assert fingerprints[1] == fingerprints[2] and fingerprints[3] != fingerprints[905]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_fingerprint_texts_handles_empty_input(spark):
    assert fingerprint_texts(documents(spark, []), samples=2).collect() == []
