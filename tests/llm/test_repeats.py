import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.repeats import remove_repeats, deduplicate_substrings
from quotemill.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def remove_repeats_brute_force(
    rows: list[tuple], length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        content = (row[1] or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removed_mask[start : start + length] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[row] = (
            list(map(tuple, spans.tolist())),
            np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    result_df = remove_repeats(documents(spark, rows), length)
    actual = result_df.collect()
    expected = remove_repeats_brute_force(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.remaining) == expected[
            row.doc_id, row.text
        ], row.doc_id
    assert_columns_preserved(result_df, actual)


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_remove_repeats_matches_brute_force(session, request):
    passage = generate_text(1, 70)
    line = generate_text(2, 11)
    page = generate_text(3, 300, "cc")
    min_repeat = "".join(random.Random(4).choices("abcdefgh", k=100))
    texts = [
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(-seed, seed % 30)}"
            for seed in range(10, 40)
        ),
        *(
            f"{generate_text(seed, 20)}\n{line}\n{generate_text(seed + 50, 20)}"
            for seed in range(40, 70)
        ),
        *(replace_words(page, seed, seed) for seed in range(8)),
        *[
            f"<{min_repeat}>",
            f"[{min_repeat}]",
            f"({min_repeat[:99]})",
            min_repeat[:50],
            min_repeat[50:],
            min_repeat,
            min_repeat + min_repeat,
        ],
        *["ab" * 50, "ab" * 51, "z" * 101, "Was " * 200],
    ]
    rows = [
        *((idx * 37 % 499, text) for idx, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(request.getfixturevalue(session), rows, 100)


@pytest.mark.parametrize("length", [8, 13, 50])
def test_random_repetitive_texts_match_brute_force_across_min_lengths(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "b", "ab" * 9, "é"], k=rng.randrange(120)))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_substring_deduplication_never_splits_multibyte_characters(spark):
    passage = generate_text(1, 40)
    # The characters on either side of the passage differ in one of their two bytes.
    docs_df = documents(
        spark, [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, None), (4, passage)]
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: f"é{passage}é",
        2: "©è",
        3: None,
        4: "",
    }


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(st.text("ab", min_size=6, max_size=80), st.randoms())
def test_longest_previous_factors_are_independent_of_tie_order(text, rng):
    starts = np.array(rng.sample(range(len(text) - 5), len(text) - 5))
    order, lcp = build_suffix_array(np.frombuffer(text.encode(), np.uint8), starts, 6)
    expected = [
        max(
            (
                len(os.path.commonprefix([text[start:][:6], text[prev_start:]]))
                for prev_start in range(start)
            ),
            default=0,
        )
        for start in starts[order]
    ]
    assert longest_previous_factors(starts[order], lcp).tolist() == expected
