"""Encoding and decoding with byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Token ids are stored in binary columns as packed little-endian uint32 values. Training data loaders read this format
directly, and Spark can slice, concatenate and hash it without Python. Rows are processed independently, with no shuffle.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from quotemill.llm import arrays
from quotemill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    to_struct_array,
    chunk_by_bytes,
)
from quotemill.llm.frames import nest_columns, unnest_columns
from quotemill.llm.merging import MergeRules

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Covers every kind of split point. A vocabulary is accepted only if our encoding of this text matches ``tokenizers``.
_PROBE_TEXT = "It's  an Été, isn't it?\n\nYes: 1234 times!\tCamelCase straße; 雪 é. "


def encode(
    docs: DataFrame, vocabulary_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text in full and add an ``ids`` column. Null texts are treated as empty and produce no tokens.

    No special tokens are added, but any that appear literally in a text are encoded as their ids. Truncation and
    padding settings in the vocabulary file are ignored. The file only needs to exist on the driver.
    """
    return docs.withColumn(
        "ids", _apply_codec(Codec(vocabulary_path).encode, "binary", text_column)
    )


def decode(
    rows: DataFrame, vocabulary_path: str, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    Null ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return rows.withColumn(
        "decoded", _apply_codec(Codec(vocabulary_path).decode, "string", ids_column)
    )


def round_trip(
    docs: DataFrame, vocabulary_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in one pass, to show each text as a model will see it."""
    result = _apply_codec(
        Codec(vocabulary_path).round_trip,
        "struct<ids: binary, decoded: string>",
        text_column,
    )
    return unnest_columns(
        nest_columns(docs, result.alias("both")),
        ids=col("both.ids"),
        decoded=col("both.decoded"),
    )


def _apply_codec(
    method: Callable[[pa.Array], Iterator[pa.Array]], return_type: str, column: str
) -> Column:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from method(batch)

    return arrow_udf(process_batches, return_type)(column)


class Codec:
    """BPE encoder and decoder for one vocabulary. Methods take an Arrow array and yield per-row results in batches."""

    def __init__(self, vocabulary_path: str):
        tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code_point)
            for code_point in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        if model["type"] != "BPE" or not all(
            char in vocab and char + suffix in vocab for char in alphabet
        ):
            raise ValueError(f"{vocabulary_path} is not a byte-level BPE vocabulary")

        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        added_token_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_token_regex or '(?!)'})")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        id_to_bytes = {
            token_id: _token_to_bytes(token.replace(suffix, " ") if suffix else token)
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

        probe_text = " ".join([_PROBE_TEXT, *self._added, _PROBE_TEXT])
        expected_ids = np.array(
            tokenizer.encode(probe_text, add_special_tokens=False).ids, ID_TYPE
        )
        if (
            next(self.encode(pa.array([probe_text])))[0].as_py()
            != expected_ids.tobytes()
        ):
            raise ValueError(
                f"{vocabulary_path} splits texts in a way that is not supported"
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode texts as token ids, pre-tokenizing into word-sized chunks and running BPE once per distinct chunk."""
        pretokenized = [
            _pretokenize(texts[row_slice]) for row_slice in chunk_by_bytes(texts)
        ]
        if not pretokenized:
            return
        dict_array = (
            pa.chunked_array([chunks for chunks, _ in pretokenized])
            .dictionary_encode()
            .combine_chunks()
        )
        ids = self._encode_chunks(dict_array.dictionary.cast(pa.string()))
        start = 0
        for chunks, offsets in pretokenized:
            yield _concat_bytes(
                ids.take(dict_array.indices.slice(start, len(chunks))), offsets
            )
            start += len(chunks)

    def decode(self, ids: pa.Array) -> Iterator[pa.Array]:
        """Decode token ids to text. End-of-word suffixes become spaces."""
        for row_slice in chunk_by_bytes(ids):
            data, offsets = flatten_bytes(ids[row_slice])
            token_bytes = self._spellings.take(
                np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
            )
            texts = _concat_bytes(token_bytes, offsets // ID_TYPE.itemsize).to_pylist()
            yield pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )

    def round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode and decode texts, yielding structs of token ``ids`` and ``decoded`` text."""
        for ids in self.encode(texts):
            yield to_struct_array(
                ids=ids, decoded=pa.concat_arrays(list(self.decode(ids)))
            )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk. Most are a single plain word; the rest are split using the tokenizer's own rules."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words, (probe_word, *_) = chunks.filter(is_plain), self._split(" A")
        words = words if probe_word.startswith(b" ") else pc.ascii_ltrim(words, " ")
        words = words if probe_word.endswith(b"A") else pc.utf8_lower(words)

        split_chunks = [
            self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        parts = [part for chunk in split_chunks for part in chunk]
        added_ids = [
            (
                np.array(self._added[part], ID_TYPE).tobytes()
                if isinstance(part, str)
                else None
            )
            for part in parts
        ]
        part_ids = pc.coalesce(
            pa.array(added_ids, pa.binary()),
            self._encode_words(pa.array(parts, pa.binary())),
        )
        fallback_ids = _concat_bytes(
            part_ids, arrays.lengths_to_offsets([len(chunk) for chunk in split_chunks])
        )

        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([self._encode_words(words), fallback_ids]).take(indices)

    def _split(self, chunk: str) -> list[bytes | str]:
        """Split a chunk into words (as bytes) and added tokens (as strings)."""
        parts = []
        for text in filter(None, self._added_pattern.split(chunk)):
            if text in self._added:
                parts.append(text)
            else:
                normalized = (
                    self._normalizer.normalize_str(text)
                    if self._normalizer is not None
                    else text
                )
                parts.extend(
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return parts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        ids, offsets = self._merges.apply(symbols, offsets)
        return to_binary_array(ids.astype(ID_TYPE), offsets)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1", errors="replace")


def _concat_bytes(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(parts, offsets), pa.scalar(b""))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span: between a letter and punctuation, and before whitespace.

    Returns a flat array of chunks and each text's offsets into it.
    """
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero(_IS_WORD_DELIMITER[data[2:]]) + 2
    prev_byte = data[positions - 1]
    prev_two_bytes = data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
    is_space_after_printable = (
        (data[positions] <= ord(" ")) & (prev_byte > ord(" ")) & (prev_byte < 0x7F)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        positions[_ENDS_IN_LETTER[prev_two_bytes] | is_space_after_printable]
    ] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that end a Latin, Greek or Cyrillic letter.

    Only letters that remain alphabetic when lowercased are included.
    """
    ends_in_letter = np.zeros((256, 256), bool)
    for char in map(chr, range(0x500)):
        *lead_bytes, last_byte = char.encode()
        ends_in_letter[lead_bytes or slice(None), last_byte] = char.lower().isalpha()
    return ends_in_letter.ravel()


_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" \t\r\n.,;:!?"))
_ENDS_IN_LETTER = _build_letter_end_table()
