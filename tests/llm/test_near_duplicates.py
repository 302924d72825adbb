import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quotemill.llm import arrays, setsketch
from quotemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def get_shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_brute_force(rows: list[tuple], threshold_pct: int) -> Counter:
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for idx in (merged := groups[a] | groups[b]):
                groups[idx] = merged
    min_ids = [
        min((rows[idx][0] for idx in group if rows[idx][0] is not None), default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def build_sketches(*sets: np.ndarray, size: int = 1024) -> np.ndarray:
    hashes = arrays.mix64(np.concatenate(sets).astype(np.uint64))
    return setsketch.sketch(
        hashes, arrays.lengths_to_offsets([len(elements) for elements in sets]), size
    )


def test_groups_match_brute_force_near_threshold(crowded):
    template = generate_text(1, 200)
    footer = generate_text(2, 80)
    edit_chain = [generate_text(3, 200)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], step, 3))
    unique_words = [f"w{idx}" for idx in range(24)]
    texts = [
        *(replace_words(template, seed, seed % 7) for seed in range(90)),
        *(
            replace_words(replace_words(template, 1000 + seed // 3, 5), seed, 1)
            for seed in range(30)
        ),
        *(f"{generate_text(100 + seed, 12)} {footer}" for seed in range(40)),
        *edit_chain,
        " ".join(unique_words),
        " ".join(unique_words[:21]),
        " ".join(unique_words[4:]),
        "Two\tWORDS",
        " two words\n",
        "É",
        "é",
        generate_text(909, 60),
    ]
    rows = [
        *((idx * 37 % 499, text) for idx, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    actual = group_near_duplicates(
        documents(crowded, rows), SimilarityConfig(threshold=0.85)
    ).collect()
    assert Counter(map(tuple, actual)) == cluster_brute_force(rows, 85)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (3, text),
        (8, replace_words(text, 1, 2)),
        (None, text),
        (5, None),
        (6, None),
        (7, generate_text(2, 50)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in actual) == [3, 5, 6, 7]
    assert_columns_preserved(deduplicated_df, actual)


def test_group_near_duplicates_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_merged_sketches_match_sketch_of_union():
    left, right, union, empty = build_sketches(
        np.arange(3), np.arange(2, 5000), np.arange(5000), np.arange(0)
    )
    assert np.array_equal(setsketch.merge(left, right), union)
    assert not empty.any()


@pytest.mark.parametrize(
    "shared, own, other",
    [(0, 500, 500), (850, 75, 75), (17, 3, 0), (400, 0, 600), (50, 0, 0)],
)
def test_jaccard_estimate_is_unbiased_and_as_precise_as_minhash(shared, own, other):
    starts = np.arange(200) * 10_000
    left = build_sketches(
        *(start + np.arange(-own, shared) for start in starts), size=256
    )
    right = build_sketches(
        *(start + np.arange(shared + other) for start in starts), size=256
    )
    estimates = setsketch.estimate_jaccard(
        left, right, np.full(200, shared + own), np.full(200, shared + other)
    )
    expected = shared / (shared + own + other)
    assert estimates.mean() == pytest.approx(expected, abs=0.007)
    assert estimates.std() <= max(1.15 * np.sqrt(expected * (1 - expected) / 256), 0.01)


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between 0 and 1"):
        SimilarityConfig(threshold=85)
