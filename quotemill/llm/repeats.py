"""Exact substring deduplication using suffix arrays and longest previous factors.

Building one suffix array for the whole corpus would shuffle many times the corpus size. Instead, suffixes are
partitioned so that those starting with the same window of ``min_length`` bytes land in the same partition:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. Equal windows have equal anchors,
   and adjacent windows usually share one, so a text splits into *runs* of a few dozen windows with one anchor each.
2. A run whose anchor is unique in the corpus cannot contain a duplicate. Only anchors are shuffled to find candidates.
3. The bytes of candidate runs are shuffled by anchor. Each task builds suffix arrays over them, and a window is a
   duplicate if and only if its longest previous factor covers it.

Hashes only determine where bytes are compared, so collisions affect performance but never correctness.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, desc, struct, when
from xxhash import xxh3_64_intdigest

from quotemill import settings
from quotemill.llm import arrays
from quotemill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    split_batches,
    to_struct_array,
    chunk_by_bytes,
    align_batches_to_groups,
)
from quotemill.llm.frames import (
    DOC_KEY_COLUMNS,
    nest_columns,
    identity,
    settled,
    select_texts,
    unnest_columns,
)
from quotemill.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from quotemill.plans.batches import coalesce_batches
from quotemill.plans.scratch import stage

# To limit skew, an anchor with more runs than this (e.g. one in a common footer) is split by window hash.
HOT_ANCHOR_RUNS = settings.Setting("spark.quotemill.hotAnchorRuns", 10_000)

# Split only the most frequent anchors to bound the list size. Any other anchor has under a millionth of all runs.
_MAX_HOT_ANCHORS = 1_000_000

# Maximum number of suffixes per suffix array, unless a single anchor has more.
_SUFFIX_SORT_BATCH_SIZE = 2**13

# A span covers ``windows`` consecutive windows of a document, beginning at byte offset ``start``.
_SPAN_SCHEMA = "id BIGINT, variant INT, start INT, windows INT"
_FRAGMENT_SCHEMA = pa.schema(
    {
        "id": "int64",
        "variant": "int32",
        "start": "int32",
        "windows": "int32",
        "anchor": "int64",
        "bytes": "binary",
    }
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then byte offset. Matches never cross document boundaries, may overlap,
    and are evaluated against the original input, so the first occurrence is kept. Adds ``removed``, the maximal
    removed spans as ``start`` and ``stop`` byte offsets, and ``remaining``, the retained bytes.

    Nothing is removed from null, empty or shorter texts, and a null text has an empty ``remaining``. Rows with the same
    id and text count as one document and are not deduplicated against each other. Different texts with the same id are
    ordered by hash, and null ids sort last. Empty input returns an empty result.
    """
    results = _with_removal_results(
        docs, min_length, id_column, text_column, whole_characters=False
    )
    return unnest_columns(
        results, removed=col("cut.removed"), remaining=col("cut.remaining")
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate substrings from the text column as in `remove_repeats`, preserving all rows and columns.

    Partially matched multi-byte characters are kept, so the result is valid UTF-8. Null texts stay null.
    """
    results = _with_removal_results(
        docs, min_length, id_column, text_column, whole_characters=True
    )
    text = when(
        col("row")[text_column].isNotNull(), col("cut.remaining").cast("string")
    )
    return unnest_columns(results, **{text_column: text})


def _with_removal_results(
    docs: DataFrame,
    length: int,
    id_column: str,
    text_column: str,
    whole_characters: bool,
) -> DataFrame:
    if length < 8:
        raise ValueError(f"min_length must be at least 8, got {length}")
    duplicate_spans = _find_duplicate_spans(
        select_texts(docs, id_column, text_column), length
    )

    def remove_duplicates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in chunk_by_bytes(texts):
                yield _remove_spans(
                    texts[chunk], spans[chunk], length, whole_characters
                )

    removal_udf = arrow_udf(
        remove_duplicates,
        "struct<removed: array<struct<start: bigint, stop: bigint>>, remaining: binary>",
    )
    joined = nest_columns(docs, *identity(id_column, text_column)).join(
        duplicate_spans, DOC_KEY_COLUMNS, "left"
    )
    return joined.withColumn("cut", removal_udf(col("row")[text_column], "stretches"))


@settled
def _find_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans of duplicate windows (``stretches``) for each document that has any."""
    spark = texts.sparkSession
    runs = texts.mapInArrow(
        partial(_count_anchor_runs, length=length),
        f"{_SPAN_SCHEMA}, anchor BIGINT, runs INT",
    )
    runs_with_totals = runs.withColumn(
        "runs", F.sum("runs").over(Window.partitionBy("anchor"))
    )
    candidates = stage(runs_with_totals.filter("runs > 1"))

    hot_anchor_counts = (
        candidates.filter(col("runs") > HOT_ANCHOR_RUNS.get(spark))
        .select("anchor", "runs")
        .distinct()
    )
    hot_anchors = (
        hot_anchor_counts.orderBy(desc("runs"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )

    fragments = (
        texts.join(_group_spans_by_document(candidates), DOC_KEY_COLUMNS)
        .mapInArrow(
            partial(_extract_fragments, length=length, hot=hot_anchors),
            f"{_SPAN_SCHEMA}, anchor BIGINT, bytes BINARY",
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return _group_spans_by_document(
        fragments.mapInArrow(
            partial(_find_later_occurrences, length=length), _SPAN_SCHEMA
        )
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "windows")).alias("stretches")
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, window count and anchor of each run in the flattened texts."""
    if len(data) < length:
        return tuple(np.empty((4, 0), np.int64))
    hashes = arrays.mix64(arrays.sliding_uint64(data))
    width = 8
    while 6 * width <= length:
        hashes = (
            hashes[:-width] * (arrays.SPLITMIX_GAMMA + np.uint64(width))
            + hashes[width:]
        )
        width *= 2
    anchors = hashes = hashes[: len(data) - width + 1].view(np.int64)
    while width < length:
        step = min(length - width, len(hashes) - len(anchors) + 1)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step
    # Also end a run when its anchor leaves the window, so equal windows of a periodic text never share a run.
    is_run_start = np.append(arrays.run_start_mask(anchors), True)
    is_run_start[1:] |= anchors == hashes[: len(anchors)]
    is_run_start[np.clip([offsets, offsets - length + 1], 0, len(anchors))] = True
    boundaries = np.flatnonzero(is_run_start)
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    return (
        rows[in_bounds],
        (starts - offsets[rows])[in_bounds],
        window_counts[in_bounds],
        anchors[starts[in_bounds]],
    )


def _build_span_batch(
    documents: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    doc_keys = documents.select(DOC_KEY_COLUMNS).take(rows)
    return doc_keys.append_column("start", starts.astype(np.int32)).append_column(
        "windows", window_counts.astype(np.int32)
    )


def _count_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's first run within a slice of a batch, with its partial count in ``runs``.

    The anchor's other runs are already known to be candidates. They are merged into longer spans and emitted with
    salted anchors, so a hot anchor shuffles few rows to its task.
    """
    for batch in batches:
        buffered_runs: list[tuple[np.ndarray, ...]] = []
        for chunk in chunk_by_bytes(batch["text"]):
            rows, *rest = _find_anchor_runs(
                *flatten_bytes(batch["text"][chunk]), length
            )
            buffered_runs.append((rows + chunk.start, *rest))
            if (
                chunk.stop == len(batch)
                or sum(len(rows) for rows, *_ in buffered_runs) >= 2**19
            ):
                yield from _count_runs_in_batch(
                    batch, *map(np.concatenate, zip(*buffered_runs, strict=True))
                )
                buffered_runs = []


def _count_runs_in_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    unique_anchors, first_indices, counts = np.unique(
        anchors, return_index=True, return_counts=True
    )
    first_runs = _build_span_batch(
        batch, rows[first_indices], starts[first_indices], window_counts[first_indices]
    )
    yield first_runs.append_column("anchor", unique_anchors).append_column(
        "runs", counts.astype(np.int32)
    )

    is_later = np.ones(len(anchors), bool)
    is_later[first_indices] = False
    start_indices, run_counts = arrays.find_true_runs(
        is_later, arrays.run_offsets(rows)
    )
    offsets = arrays.lengths_to_offsets(window_counts)
    later_spans = _build_span_batch(
        batch,
        rows[start_indices],
        starts[start_indices],
        offsets[start_indices + run_counts] - offsets[start_indices],
    )
    yield later_spans.append_column("anchor", _salt_anchors(later_spans)).append_column(
        "runs", np.full(len(later_spans), 2, np.int32)
    )


def _salt_anchors(spans: pa.RecordBatch) -> np.ndarray:
    """Generate synthetic anchors for spans that only pass through a shuffle and need no co-location."""
    ids, variants, starts = (
        spans[name].to_numpy().astype(np.uint64) for name in (*DOC_KEY_COLUMNS, "start")
    )
    return arrays.mix64(arrays.mix64(ids) + (variants << 32) + starts).view(np.int64)


def _merge_spans(
    spans: pa.Array, offsets: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each text's spans by ``padding`` and merge any that overlap or touch. Return rows, flat starts and stops."""
    flat_spans, span_offsets = flatten_lists(spans)
    rows = arrays.offsets_to_row_indices(span_offsets)
    starts = offsets[rows] + flat_spans.field("start").to_numpy()
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(
        (starts + flat_spans.field("windows").to_numpy() + padding)[order]
    )
    is_span_start = arrays.run_start_mask(rows)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    return rows[is_span_start], starts[is_span_start], stops[np.roll(is_span_start, -1)]


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], length: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield candidate runs with their ``bytes``, splitting the runs of hot anchors into single windows.

    If this task has emitted the same bytes from an earlier position, the run is a known duplicate and has null bytes.
    """
    hot_anchors, first_seen = set(hot.tolist()), {}

    def emit_fragments(
        doc_key: tuple, start: int, window_count: int, anchor: int, content: bytes
    ) -> Iterator[tuple]:
        position = (*doc_key, start)
        first_seen[content] = earliest = min(
            first_seen.get(content, position), position
        )
        if earliest < position:
            yield *position, window_count, hash(position), None
        elif anchor not in hot_anchors:
            yield *position, window_count, anchor, content
        else:
            for offset in range(window_count):
                window = content[offset : offset + length]
                yield from emit_fragments(
                    doc_key, start + offset, 1, xxh3_64_intdigest(window) >> 1, window
                )

    for batch in split_batches(batches, "text"):
        if len(first_seen) > 2**17:
            first_seen.clear()
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, stops = _merge_spans(batch["stretches"], offsets, 0)
        sizes = stops - starts + length - 1
        span_data = data[arrays.concat_ranges(starts, sizes)]
        span_offsets = arrays.lengths_to_offsets(sizes)
        span_indices, run_starts, window_counts, anchors = _find_anchor_runs(
            span_data, span_offsets, length
        )
        doc_keys, content = (
            list(zip(*batch.select(DOC_KEY_COLUMNS).to_pydict().values(), strict=True)),
            span_data.tobytes(),
        )
        text_starts = (starts - offsets[rows])[span_indices] + run_starts
        content_starts = span_offsets[span_indices] + run_starts
        runs = rows[span_indices], text_starts, window_counts, anchors, content_starts
        for chunk in arrays.chunk_by_weight(window_counts, 2**19):
            fragments = [
                fragment
                for row, start, count, anchor, offset in zip(
                    *(column[chunk].tolist() for column in runs), strict=True
                )
                for fragment in emit_fragments(
                    doc_keys[row],
                    start,
                    count,
                    anchor,
                    content[offset : offset + count + length - 1],
                )
            ]
            yield pa.record_batch(list(zip(*fragments, strict=True)), _FRAGMENT_SCHEMA)


def _find_later_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Return the spans whose windows also occur at an earlier position. Fragments must be sorted by anchor."""

    def iter_duplicate_spans() -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "anchor"):
            yield batch.filter(batch["bytes"].is_null()).drop_columns(
                ["anchor", "bytes"]
            )
            fragments = batch.filter(pc.is_valid(batch["bytes"]))
            group_offsets = arrays.run_offsets(fragments["anchor"].to_numpy())
            suffix_counts = np.diff(
                arrays.lengths_to_offsets(fragments["windows"].to_numpy())[
                    group_offsets
                ]
            )
            for chunk in arrays.chunk_by_weight(suffix_counts, _SUFFIX_SORT_BATCH_SIZE):
                yield _find_previous_factor_spans(
                    fragments[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                    length,
                )

    return coalesce_batches(iter_duplicate_spans())


def _find_previous_factor_spans(
    fragments: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    ids, variants, starts, window_counts = (
        fragments[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start", "windows")
    )
    doc_order = np.lexsort((variants, ids))
    doc_ranks = np.empty(len(ids), np.int64)
    doc_ranks[doc_order] = np.cumsum(
        arrays.run_start_mask(ids[doc_order], variants[doc_order])
    )
    positions = arrays.concat_ranges((doc_ranks << 32) + starts, window_counts)

    data, offsets = flatten_bytes(fragments["bytes"])
    suffix_order, lcp = build_suffix_array(
        data, arrays.concat_ranges(offsets[:-1], window_counts), length
    )
    is_duplicate = np.empty(len(suffix_order), bool)
    is_duplicate[suffix_order] = (
        longest_previous_factors(positions[suffix_order], lcp, length) >= length
    )

    suffix_offsets = arrays.lengths_to_offsets(window_counts)
    start_indices, sizes = arrays.find_true_runs(is_duplicate, suffix_offsets)
    return _build_span_batch(
        fragments,
        np.searchsorted(suffix_offsets, start_indices, "right") - 1,
        positions[start_indices] % 2**32,
        sizes,
    )


def _remove_spans(
    texts: pa.Array, spans: pa.Array, length: int, whole_characters: bool
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    rows, starts, stops = _merge_spans(spans, offsets, length - 1)
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            stops = stops - is_continuation_byte[stops]
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return to_struct_array(
        removed=to_list_array(
            to_struct_array(start=starts - offsets[rows], stop=stops - offsets[rows]),
            span_offsets,
        ),
        remaining=to_binary_array(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
        ),
    )
