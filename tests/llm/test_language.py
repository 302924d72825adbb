import re
from collections import Counter

import numpy as np
import pytest

from quotemill.llm import arrays, language
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [(1, None, "xx"), (2, "12", "yy"), (3, "word", None)]
    return language.fit_languages(
        documents(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def profile(text: str, dimensions: int) -> np.ndarray:
    """Compute a reference profile by binding and bundling bipolar (+1/-1) hypervectors, one trigram at a time."""

    def encode_letter(letter: str) -> np.ndarray:
        packed_bits = arrays.random_uint64(
            arrays.mix64(np.array([ord(letter)], np.uint64)), dimensions // 64
        )
        return 1 - 2 * np.unpackbits(packed_bits.view(np.uint8)).astype(int)

    letters = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return sum(
        count.bit_length()
        * np.roll(encode_letter(a), 128)
        * np.roll(encode_letter(b), 64)
        * encode_letter(c)
        for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items()
    )


def test_prototypes_and_scores_match_brute_force(crowded):
    texts = [
        generate_text(1, 2000, "bb").upper(),
        "ab, " * 700 + generate_text(2, 9, "cc"),
    ]
    docs_df = documents(crowded, [(1, text, "xx") for text in texts], LABELLED_SCHEMA)
    fitted_model = language.fit_languages(docs_df, dimensions=256)
    profiles = [profile(text, 256) for text in texts]
    assert np.array_equal(fitted_model.prototypes, [sum(profiles)])
    cosines = [
        vector @ sum(profiles) / np.linalg.norm(vector) / np.linalg.norm(sum(profiles))
        for vector in profiles
    ]
    assert [
        row.score
        for row in language.identify_languages(docs_df, fitted_model).collect()
    ] == pytest.approx(cosines)


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = [
        (seed, generate_text(seed, 4, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 200)
    ]
    predictions = language.identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    result_df = language.identify_languages(
        documents(spark, [*make_edge_case_rows(), (1, "́"), (2, "雪")]), model
    )
    predictions = result_df.collect()
    assert len(predictions) == len(make_edge_case_rows()) + 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )
    assert_columns_preserved(result_df, predictions)


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(7, 9)),
            (2, generate_text(7, 9, "bb")),
            (3, "αυτό δεν το ξέρει κανείς"),
            (4, None),
        ],
    )
    assert [
        row.doc_id for row in language.filter_by_language(docs_df, model).collect()
    ] == [1, 2]
    filtered_df = language.filter_by_language(docs_df, model, languages=["bb"])
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2]


def test_training_and_inference_handle_empty_input(spark, model):
    empty_model = language.fit_languages(documents(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "word")])
    assert language.identify_languages(docs_df, empty_model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert language.filter_by_language(docs_df, empty_model).count() == 1
    assert language.identify_languages(documents(spark, []), model).collect() == []
