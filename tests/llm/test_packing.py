from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import bpe, packing
from quotemill.llm.queries import get_vocabulary_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.test_bpe import WORDS, get_reference_token_ids, unpacked

WINDOW, END = 96, 2


@given(st.lists(st.integers(1, 20)))
def test_packer_places_each_piece_in_best_fit_sequence(lengths):
    sequence_lengths = Counter()
    packer = packing.BestFitPacker(20)
    for length in lengths:
        sequence_id, offset = packer.place(length)
        assert (
            offset
            == sequence_lengths[sequence_id]
            == max(
                (used for used in sequence_lengths.values() if used + length <= 20),
                default=0,
            )
        )
        sequence_lengths[sequence_id] += length


def test_packs_each_token_exactly_once_with_high_utilisation(crowded):
    rows = [
        *((seed, generate_text(seed, seed % 70)) for seed in range(400)),
        *make_edge_case_rows(),
    ]
    encoded_df = bpe.encode(documents(crowded, rows), get_vocabulary_path(WORDS))
    pieces = packing.pack(encoded_df, WINDOW, END, lane_documents=100).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(WORDS, text), END]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + WINDOW])
            for start in range(0, len(ids), WINDOW)
        )
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, *unpacked(row.ids))
            for row in pieces
        )
        == expected
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(unpacked(piece.ids))
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == WINDOW
    assert sum(sequence_lengths.values()) > 0.99 * WINDOW * len(sequence_lengths)
    assert Counter(
        packing.pack(
            encoded_df.repartition(3), WINDOW, END, lane_documents=100
        ).collect()
    ) == Counter(pieces)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def pack_and_assemble(*tokenized_docs: list[int] | None) -> list:
        rows = [
            (doc_id, ids and np.array(ids, bpe.ID_TYPE).tobytes())
            for doc_id, ids in enumerate(tokenized_docs)
        ]
        pieces_df = packing.pack(
            documents(spark, rows, "doc_id BIGINT, ids BINARY"), 6, END
        )
        return sorted(
            (unpacked(row.ids), row.doc_ids, row.lengths)
            for row in packing.assemble_sequences(pieces_df, 6, 0).collect()
        )

    assert pack_and_assemble([7, 7, 7], None, [8] * 9) == [
        ([7, 7, 7, END], [0], [4]),
        ([8, 8, 8, END, END, 0], [2, 1], [4, 1]),
        ([8] * 6, [2], [6]),
    ]
    assert pack_and_assemble() == []
