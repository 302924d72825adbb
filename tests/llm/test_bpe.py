import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import bpe
from quotemill.llm.merging import MergeRules
from quotemill.llm.queries import get_vocabulary_path
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

EDGE_CASE_FRAGMENTS = [
    *"ab '.,!\n\t sAÉéßİΣǅд雪1٣́ͅ\xa0\x85\x1c\x00😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "'ll",
    "</w>",
]


@cache
def both_ways(name: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(get_vocabulary_path(name)), Tokenizer.from_file(
        get_vocabulary_path(name)
    )


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return both_ways(name)[1].encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, bpe.ID_TYPE).tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=4).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(name, texts):
    actual = pa.concat_arrays(
        list(both_ways(name)[0].encode(pa.array(texts)))
    ).to_pylist()
    assert list(map(unpacked, actual)) == [
        get_reference_token_ids(name, text) for text in texts
    ]


def test_round_trip_is_lossless_for_edge_case_documents(crowded):
    rows = [
        *((seed, generate_text(seed, 50, "bb")) for seed in range(100)),
        (100, "a<|endoftext|> b"),
        *make_edge_case_rows(),
    ]
    result_df = bpe.round_trip(
        documents(crowded, rows).selectExpr("*", "1 AS IDS"), get_vocabulary_path(BYTES)
    )
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert unpacked(row.ids) == get_reference_token_ids(BYTES, row.text)
        assert row.decoded == (row.text or "")
    assert_columns_preserved(result_df, actual)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    ids = [
        *get_reference_token_ids(BYTES, "😀")[:1],
        10**9,
        *get_reference_token_ids(BYTES, " ok"),
    ]
    encoded_df = spark.createDataFrame(
        [(np.array(ids, bpe.ID_TYPE).tobytes(),), (None,)], "ids BINARY"
    )
    decoded = [
        row.decoded
        for row in bpe.decode(encoded_df, get_vocabulary_path(BYTES)).collect()
    ]
    assert decoded == [both_ways(BYTES)[1].decode(ids), ""] == ["� ok", ""]


def test_encode_handles_empty_input(spark):
    assert bpe.encode(documents(spark, []), get_vocabulary_path(BYTES)).collect() == []


@pytest.mark.parametrize("copies", [1, 20])
def test_leftmost_lowest_rank_pair_merges_first(copies):
    merges = MergeRules([(1, 2, 5), (0, 0, 3), (0, 1, 4), (3, 3, 6)])
    words = [[0, 0, 0], [0, 1, 2], [0, 0, 0, 0, 0], [], [2]] * copies
    symbols, offsets = merges.apply(
        np.array(sum(words, [])), np.cumsum([0, *map(len, words)])
    )
    assert [word.tolist() for word in np.split(symbols, offsets[1:-1])] == [
        [3, 0],
        [0, 5],
        [6, 0],
        [],
        [2],
    ] * copies


def test_very_long_word_matches_reference_tokenization():
    word = "".join(filter(str.isalpha, generate_text(1, 20_000)))
    assert unpacked(
        next(both_ways(BYTES)[0].encode(pa.array([word])))[0].as_py()
    ) == get_reference_token_ids(BYTES, word)


def test_rejects_unsupported_pre_tokenizer_config(tmp_path):
    config = json.loads(Path(get_vocabulary_path(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        bpe.Codec(str(tmp_path / "other.json"))
