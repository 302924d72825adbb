"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by *binding* its letter vectors: each is
permuted according to its distance from the end, and the results are multiplied. A text profile *bundles* (sums) its
trigram vectors, and a language prototype bundles the profiles of its training texts. Each text is classified as the
language with the highest cosine similarity.

Vectors are bit-packed, so binding is XOR. All sums are integers, so results do not depend on how rows are batched.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from quotemill.llm import arrays
from quotemill.llm.batches import make_text_udf, split_batches, to_struct_array
from quotemill.llm.frames import nest_columns, unnest_columns

UNDETERMINED = "und"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: ``languages`` in alphabetical order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    dimensions: int = 2048,
    max_languages: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language from the full text of every labelled row.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Each task pre-aggregates
    its rows, so only one vector per language and task is shuffled. Raises ``ValueError`` if ``dimensions`` is below 192
    or not a multiple of 64, or if there are more than ``max_languages`` languages.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError(
            f"dimensions must be a multiple of 64 from 192 on, got {dimensions}"
        )
    labelled = docs.select(
        col(language_column).alias("lang"), col(text_column).alias("text")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        partial(_sum_vectors_by_language, dimensions=dimensions),
        "lang STRING, sums ARRAY<BIGINT>",
    )
    totals = (
        partial_sums.select("lang", posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    table = (
        totals.orderBy("lang", "pos").limit(max_languages * dimensions + 1).toArrow()
    )
    if len(table) > max_languages * dimensions:
        raise ValueError(f"{language_column} names more than {max_languages} languages")
    return LanguageModel(
        table["lang"].unique().to_pylist(),
        table["total"].to_numpy().reshape(-1, dimensions),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its cosine similarity, clipped to [0, 1], as ``score``.

    Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with a score of 0, as do all
    texts if the model is empty. Each row is classified independently on its full text, without a shuffle.
    """
    predictions = nest_columns(
        docs, _predict_language(model, text_column).alias("nearest")
    )
    return unnest_columns(
        predictions, lang_pred=col("nearest.language"), score=col("nearest.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.08,
    languages: Iterable[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Unrelated vectors have a cosine similarity of about
    ``dimensions ** -0.5``. The default ``min_score`` is three to four times that, which drops texts in unknown
    languages while retaining short texts. An empty model filters out nothing.
    """
    if not model.languages:
        return docs
    allowed_languages = model.languages if languages is None else list(languages)
    predictions = nest_columns(
        docs, _predict_language(model, text_column).alias("nearest")
    )
    return unnest_columns(
        predictions.filter(
            col("nearest.language").isin(allowed_languages)
            & (col("nearest.score") >= min_score)
        )
    )


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    labels = pa.array([UNDETERMINED, *model.languages])
    prototypes = _l2_normalize(model.prototypes)

    def predict_batch(texts: pa.Array) -> pa.Array:
        trigrams = _Trigrams(texts, prototypes.shape[1])
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for row, (start, stop) in enumerate(pairwise(trigrams.bounds.tolist())):
            if start < stop and len(prototypes):
                similarities = prototypes @ _l2_normalize(
                    trigrams.bundle(
                        trigrams.codes[start:stop], trigrams.weights[start:stop]
                    )
                )
                label_indices[row], scores[row] = (
                    1 + similarities.argmax(),
                    similarities.max(),
                )
        return to_struct_array(
            language=labels.take(label_indices), score=scores.clip(0, 1)
        )

    return make_text_udf(predict_batch, "struct<language: string, score: double>")(
        text_column
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)


def _sum_vectors_by_language(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in split_batches(batches, "text"):
        trigrams = _Trigrams(batch["text"], dimensions)
        languages = batch["lang"].dictionary_encode()
        language_ids = np.repeat(languages.indices.to_numpy(), np.diff(trigrams.bounds))
        for language_id, language in enumerate(languages.dictionary.to_pylist()):
            # Bundling is linear, so sum the weights first and encode each distinct trigram once per language.
            codes = pa.array(
                trigrams.codes[language_ids == language_id]
            ).dictionary_encode()
            weights = np.bincount(
                codes.indices.to_numpy(), trigrams.weights[language_ids == language_id]
            ).astype(np.int64)
            if len(weights):
                sums[language] = sums.get(language, 0) + trigrams.bundle(
                    codes.dictionary.to_numpy(), weights
                )
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


class _Trigrams:
    """The distinct trigrams of each text in a batch, as ``codes`` and ``weights`` with per-text offsets in ``bounds``.

    Text is lowercased, and word separators collapse to a single space. Weights grow logarithmically, by 1 each time a
    trigram's count doubles, so a heavily repeated word does not dominate the profile.
    """

    def __init__(self, texts: pa.Array, dimensions: int):
        padded = [
            f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        unique_points = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in unique_points.tolist()
            ]
        )
        marks = unique_points[categories == "M"]
        letters = unique_points[categories == "L"]
        alphabet = np.concatenate([[ord(" ")], marks, letters])
        symbol_lookup = np.zeros(unique_points[-1] + 1, np.int64)
        symbol_lookup[alphabet] = np.arange(len(alphabet))
        self._bits = len(alphabet).bit_length()

        symbols = symbol_lookup[code_points]
        offsets = arrays.lengths_to_offsets(list(map(len, padded)))
        has_letter = np.maximum.reduceat(symbols, offsets[:-1]) > len(marks)
        rows = arrays.offsets_to_row_indices(offsets)
        keep_indices = np.flatnonzero(
            ((symbols > 0) | arrays.run_start_mask(symbols, rows)) & has_letter[rows]
        )
        symbols = symbols[keep_indices]
        rows = rows[keep_indices]
        keys = (
            (rows[2:] << self._bits | symbols[:-2]) << self._bits | symbols[1:-1]
        ) << self._bits | symbols[2:]
        keys = np.sort(keys[rows[2:] == rows[:-2]])
        run_offsets = arrays.run_offsets(keys)
        self.codes = keys[run_offsets[:-1]] & 8**self._bits - 1
        self.weights = np.frexp(np.diff(run_offsets))[1]
        self.bounds = np.searchsorted(
            keys[run_offsets[:-1]], np.arange(len(offsets)) << 3 * self._bits
        )

        vectors = arrays.random_uint64(
            arrays.mix64(alphabet.astype(np.uint64)), dimensions // 64
        )
        self._permuted = [np.roll(vectors, position, axis=1) for position in range(3)]

    def bundle(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the vectors for the given trigram codes."""
        last, middle, first = (
            vectors.take(codes >> position * self._bits & 2**self._bits - 1, axis=0)
            for position, vectors in enumerate(self._permuted)
        )
        trigram_vectors = (first ^ middle ^ last).view(np.uint8)
        bit_counts = np.zeros(8 * trigram_vectors.shape[1], np.int64)
        for weight_bit in range(int(weights.max()).bit_length()):
            selected = trigram_vectors.compress(weights >> weight_bit & 1, axis=0)
            # Sum up to 255 rows at a time so the counts fit in uint8, which is several times faster than wider dtypes.
            for start in range(0, len(selected), 255):
                bits = np.unpackbits(selected[start : start + 255]).reshape(
                    -1, len(bit_counts)
                )
                bit_counts += (
                    bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << weight_bit
                )
        return weights.sum() - 2 * bit_counts
