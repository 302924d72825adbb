import numpy as np
import pytest

from quotemill.llm import toxicity
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

# Stems of synthetic toxic terms. The suffixes vary between documents.
TOXIC_STEMS = ["grobz", "Вырг"]


def generate_document(seed: int) -> tuple[str, str | None]:
    """Return a generated text and its toxic sentence, or None if it has none. Every fifth seed is toxic."""
    toxic_sentence = (
        f"{generate_text(-seed, 1).rstrip('.')} {TOXIC_STEMS[seed % 2]}{generate_text(seed, 1).rstrip('.')}"
        if seed % 5 == 0
        else None
    )
    return (
        ".\n".join(
            filter(
                None,
                [
                    generate_text(seed, 5 + seed % 90),
                    toxic_sentence,
                    generate_text(seed + 10**6, 30),
                ],
            )
        ),
        toxic_sentence,
    )


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *((seed, generate_document(seed)[0]) for seed in range(600)),
            *make_edge_case_rows(),
        ],
    )
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(600)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (900, 1), (903, 0), (10**9, 1)]
    return toxicity.fit_toxicity(docs_df, labels(spark, label_rows + edge_case_labels))


def test_classifies_unseen_texts_and_locates_toxic_sentences(spark, model):
    seeds = range(1000, 1400)
    predictions = toxicity.score_toxicity(
        documents(spark, [(seed, generate_document(seed)[0]) for seed in seeds]), model
    ).collect()
    assert [row.score >= toxicity.THRESHOLD for row in predictions] == [
        seed % 5 == 0 for seed in seeds
    ]
    for row in predictions:
        flagged_sentences = [
            row.text.encode()[span.start : span.stop].decode() for span in row.offending
        ]
        assert flagged_sentences == list(
            filter(None, generate_document(row.doc_id)[1:])
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = toxicity.ToxicityModel(model.features, model.weights / 4)
    sentences = ["“GROBZ”—ka", "ka lo", "mi выргни", "grobzka grobzlo"]
    full_text = "{}! {}\n{}。{}".format(*sentences)
    predictions = toxicity.score_toxicity(
        documents(spark, list(enumerate([full_text, *sentences]))), scaled_model
    ).collect()
    assert predictions[1].score > predictions[2].score
    assert predictions[0].score == pytest.approx(
        1 - np.prod([1 - row.score for row in predictions[1:]])
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, generate_text(1, 40_000) + " grobzka")]
    )
    result_df = toxicity.score_toxicity(docs_df, model)
    predictions = result_df.collect()
    assert {row.score for row in predictions if not (row.text or "").strip()} == {0}
    assert_columns_preserved(result_df, predictions)
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [(row.doc_id, row.text) for row in filtered_df.collect()]
        == make_edge_case_rows()
    )


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = documents(
        spark, [(seed, generate_document(seed)[0]) for seed in range(200)]
    )
    labels_df = labels(spark, [(seed, int(seed % 5 == 0)) for seed in range(200)])
    assert len(toxicity.fit_toxicity(docs_df, labels_df, max_documents=1).features) == 0
    assert (
        len(
            toxicity.fit_toxicity(
                docs_df, labels_df.filter("toxic = 1"), max_bytes=1
            ).features
        )
        == 0
    )


def test_model_trained_on_empty_input_flags_no_documents(spark):
    empty_model = toxicity.fit_toxicity(documents(spark, []), labels(spark, []))
    assert toxicity.drop_toxic(
        documents(spark, make_edge_case_rows()), empty_model
    ).count() == len(make_edge_case_rows())
    assert toxicity.score_toxicity(documents(spark, []), empty_model).collect() == []
