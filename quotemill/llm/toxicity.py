"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A logistic model gives each sentence a probability of being toxic. A document is toxic if any sentence is, so its score
is their noisy-OR, ``1 - prod(1 - p)``. Training on document labels attributes toxicity to individual sentences, so the
same model can also locate them.

A sentence's features are its words and their prefixes, which lets inflected and compound forms share weights.
Weights are non-negative, so padding an insult with harmless words cannot lower its score. The logistic curve is shifted
to give exactly 0 when no feature matches, so small probabilities do not accumulate over a long clean text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, sqrt, xxhash64

from quotemill.functions.aggregates import aggregate
from quotemill.llm import arrays
from quotemill.llm.batches import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    make_text_udf,
    split_batches,
    to_struct_array,
)
from quotemill.llm.frames import nest_columns, unnest_columns
from quotemill.plans.scratch import scope, stage

THRESHOLD = 0.3

# Byte lengths of the word prefixes used as features, in addition to the whole word.
_STEM_BYTES = (3, 4, 5, 6, 7, 8)

# The UTF-8 lead byte of U+2000 to U+2FFF (punctuation and symbols), and the encoded ideographic full stop.
_SYMBOL_LEAD_BYTE = 0xE2
_CJK_FULL_STOP = "。".encode()

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))

# The logit of a sentence with no matching features. Weak features have little effect until they accumulate.
_BASE_LOGIT = -4.0

# The assumed fraction of training documents labelled toxic regardless of their text.
_LABEL_NOISE = 0.003

# A feature is a candidate if its texts' toxic rate exceeds the base rate by this many standard deviations.
_MIN_ASSOCIATION = 2.5

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.25


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Hashed word ``features`` and their ``weights``. A sentence's raw score is the sum of its matching weights."""

    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 2**26,
    max_features: int = 5_000,
    l1_penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the sentence model on the documents labelled 1 or 0 in ``labels``.

    Training uses a hash-based sample of at most ``max_documents`` whole texts, stopping once their total size reaches
    ``max_bytes``. Spark selects the ``max_features`` most associated with toxic texts and encodes the sample with
    them; only that sparse matrix is collected. ``l1_penalty`` is the L1 regularization strength.

    Rows with a null id, label or text are ignored. Texts are deduplicated, and conflicting labels resolve to toxic.
    Without toxic examples the model scores everything 0.
    """
    targets = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") > 0).alias("toxic")
    ).dropna()
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    with scope(docs.sparkSession):
        sample, num_toxic, sample_size = _sample_training_data(
            texts, targets, max_documents, max_bytes
        )
        if not num_toxic:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0))
        features = _select_features(sample, num_toxic / (sample_size + 1), max_features)
        hits_udf = make_text_udf(
            partial(_build_sparse_features, features=pd.Index(features)),
            "array<struct<sentence INT, feature INT>>",
        )
        rows = sample.select("draw", "toxic", hits_udf("text").alias("hits")).toArrow()
    weights = _fit_weights(
        rows.sort_by("draw").combine_chunks().to_batches()[0], len(features), l1_penalty
    )
    is_active = weights > 1e-3
    return ToxicityModel(features[is_active], weights[is_active])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a document ``score`` from 0 to 1 and the ``offending`` sentences that individually reach ``threshold``.

    Each sentence has its own ``score`` and UTF-8 byte offsets ``start`` and ``stop``. A text that is null or has no
    words scores 0. Rows are scored independently, without a shuffle.
    """
    scored = nest_columns(
        docs, _predict_toxicity(model, threshold, text_column).alias("scored")
    )
    return unnest_columns(
        scored, score=col("scored.score"), offending=col("scored.offending")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(
        _predict_toxicity(model, threshold, text_column)["score"] < threshold
    )


class _Sentences:
    """Texts tokenized into words and sentences. A sentence ends at a line break, or at ``.!?`` before whitespace."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        in_word = _IS_WORD_BYTE[data]
        is_sentence_end = (data == ord("\n")) | (
            _IS_SENTENCE_TERMINATOR[data] & (np.roll(data, -1) <= ord(" "))
        )
        multibyte_indices = np.flatnonzero(data >= _SYMBOL_LEAD_BYTE)[
            :, None
        ] + np.arange(3)
        multibyte_indices = multibyte_indices[multibyte_indices[:, -1] < len(data)]
        is_cjk_stop = (data[multibyte_indices] == list(_CJK_FULL_STOP)).all(axis=1)
        in_word[
            multibyte_indices[
                is_cjk_stop | (data[multibyte_indices[:, 0]] == _SYMBOL_LEAD_BYTE)
            ]
        ] = False
        is_sentence_end[multibyte_indices[is_cjk_stop]] = True

        starts, lengths = arrays.find_true_runs(in_word, text_offsets)
        word_rows = arrays.offsets_to_row_indices(np.searchsorted(starts, text_offsets))
        word_offsets = arrays.run_offsets(
            np.searchsorted(np.flatnonzero(is_sentence_end), starts), word_rows
        )
        first_words = word_offsets[:-1]
        last_words = word_offsets[1:] - 1
        self.rows = word_rows[first_words]
        self.bounds = np.searchsorted(self.rows, np.arange(len(text_offsets)))
        self.starts = starts[first_words] - text_offsets[self.rows]
        self.stops = starts[last_words] + lengths[last_words] - text_offsets[self.rows]
        self.of_word = arrays.offsets_to_row_indices(word_offsets)
        # Lowercase after tokenizing, since lowercasing can change a word's byte length.
        words = pa.LargeStringArray.from_buffers(
            len(starts),
            pa.py_buffer(arrays.lengths_to_offsets(lengths)),
            pa.py_buffer(data[in_word]),
        )
        self._words = pc.utf8_lower(words).dictionary_encode()

    def features(self) -> np.ndarray:
        """Return one row of hashed features per distinct word, with zeros for prefixes longer than the word."""
        data, offsets = flatten_bytes(self._words.dictionary)
        windows = arrays.sliding_uint64(data)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        prefixes = windows[starts]
        stems = [
            np.where(lengths >= size, arrays.mix64(prefixes << 64 - 8 * size), 0)
            for size in _STEM_BYTES
        ]
        return np.column_stack(
            [arrays.hash_spans(windows, starts, lengths), *stems]
        ).view(np.int64)

    def occurrences(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and flat cell index for each occurrence of the `features` cells in ``mask``."""
        word_ids = self._words.indices.to_numpy()
        counts = mask.sum(axis=1)
        indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[word_ids], counts[word_ids]
        )
        return np.repeat(self.of_word, counts[word_ids]), np.flatnonzero(mask)[indices]

    def hits(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and vocabulary index for each occurrence of a ``vocabulary`` feature."""
        features = self.features()
        feature_ids = vocabulary.get_indexer(features.ravel())
        sentence_ids, cells = self.occurrences(
            (feature_ids >= 0).reshape(features.shape)
        )
        return sentence_ids, feature_ids[cells]


def _hazards(raw_scores: np.ndarray) -> np.ndarray:
    """Compute ``-ln(1 - p)`` for each sentence, which turns the noisy-OR into a sum."""
    return np.logaddexp(0, _BASE_LOGIT + raw_scores) - np.logaddexp(0, _BASE_LOGIT)


def _predict_toxicity(
    model: ToxicityModel, threshold: float, text_column: str
) -> Column:
    vocabulary = pd.Index(model.features)

    def score(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.hits(vocabulary)
        hazards = _hazards(
            np.bincount(sentence_ids, model.weights[feature_ids], len(sentences.rows))
        )
        probs = -np.expm1(-hazards)
        flagged = np.flatnonzero(probs >= threshold)
        offending = to_struct_array(
            start=sentences.starts[flagged],
            stop=sentences.stops[flagged],
            score=probs[flagged],
        )
        return to_struct_array(
            score=np.abs(
                np.expm1(
                    -np.bincount(sentences.rows, hazards, len(texts)), dtype=np.float64
                )
            ),
            offending=to_list_array(
                offending, np.searchsorted(flagged, sentences.bounds)
            ),
        )

    result_type = "struct<score: double, offending: array<struct<start: bigint, stop: bigint, score: double>>>"
    return make_text_udf(score, result_type)(text_column)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return a sample of distinct labelled texts with their hash (``draw``), its toxic count and its total count."""
    matched_labels = aggregate(labels, ["id"], toxic="max(toxic)").join(
        texts.select("id").distinct(), "id"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("id")).limit(max_documents)
    )
    labelled = (
        texts.where(col("text") != "")
        .join(sampled_labels, "id")
        .withColumn("draw", xxhash64("text"))
    )
    deduped = stage(
        aggregate(labelled, ["draw", "text"], toxic="max(toxic)").withColumn(
            "size", octet_length("text")
        )
    )
    sizes = (
        deduped.drop("text").orderBy("draw").limit(max_documents).toArrow().to_pandas()
    )
    selected = sizes[arrays.lengths_to_offsets(sizes["size"])[:-1] < max_bytes]
    max_hash = int(selected.draw.max()) if len(selected) else 0
    return (
        deduped.where(col("draw") <= max_hash),
        int(selected.toxic.sum()),
        len(selected),
    )


def _select_features(sample: DataFrame, base_rate: float, limit: int) -> np.ndarray:
    """Select the candidate features most strongly associated with toxic texts."""
    partial_counts = sample.mapInArrow(
        _count_features, "feature BIGINT, texts BIGINT, toxic BIGINT"
    )
    counts = aggregate(
        partial_counts, ["feature"], texts="sum(texts)", toxic="sum(toxic)"
    )
    z_score = (col("toxic") - col("texts") * base_rate) / sqrt(
        col("texts") * base_rate * (1 - base_rate)
    )
    selected = (
        counts.where((col("toxic") > 1) & (z_score > _MIN_ASSOCIATION))
        .orderBy(z_score.desc(), "feature")
        .limit(limit)
    )
    return selected.toArrow()["feature"].to_numpy()


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sentences = _Sentences(batch["text"])
        features = sentences.features()
        codes, unique_features = pd.factorize(features.ravel())
        sentence_ids, cells = sentences.occurrences(features != 0)
        pairs = np.sort(codes[cells] << 32 | sentences.rows[sentence_ids])
        codes, rows = np.divmod(pairs[arrays.run_start_mask(pairs)], 2**32)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        doc_freq, toxic_freq = (
            np.bincount(ids, minlength=len(unique_features))
            for ids in (codes, codes[is_toxic])
        )
        yield pa.record_batch(
            {"feature": unique_features, "texts": doc_freq, "toxic": toxic_freq}
        )


def _build_sparse_features(texts: pa.Array, features: pd.Index) -> pa.Array:
    sentences = _Sentences(texts)
    sentence_ids, feature_ids = sentences.hits(features)
    local_sentence_ids = sentence_ids - sentences.bounds[sentences.rows[sentence_ids]]
    hits = to_struct_array(
        sentence=local_sentence_ids.astype(np.int32),
        feature=feature_ids.astype(np.int32),
    )
    return to_list_array(hits, np.searchsorted(sentence_ids, sentences.bounds))


def _fit_weights(
    rows: pa.RecordBatch, num_features: int, l1_penalty: float
) -> np.ndarray:
    """Minimise the noisy-OR log loss with Adam, clipping negative weights to zero after every step."""
    hits, offsets = flatten_lists(rows["hits"])
    hit_rows = arrays.offsets_to_row_indices(offsets)
    feature_ids = hits.field("feature").to_numpy().astype(np.int64)
    sentence_offsets = arrays.run_offsets(hit_rows, hits.field("sentence").to_numpy())
    sentence_ids = arrays.offsets_to_row_indices(sentence_offsets)
    sentence_rows = hit_rows[sentence_offsets[:-1]]
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        raw_scores = np.bincount(sentence_ids, weights[feature_ids], len(sentence_rows))
        doc_hazards = (
            np.bincount(sentence_rows, _hazards(raw_scores), len(rows)) + _LABEL_NOISE
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(doc_hazards.clip(max=50)), 1)
        score_grad = hazard_grad[sentence_rows] / (
            1 + np.exp(-_BASE_LOGIT - raw_scores)
        )
        return (
            np.bincount(feature_ids, score_grad[sentence_ids], num_features)
            + l1_penalty
        )

    weights, first_moment, second_moment = np.zeros((3, num_features))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS))
        weights = (
            weights
            - learning_rate
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        ).clip(0)
    return weights
