"""Build word shingle sets from texts and compare them exactly. Each shingle is stored as a 64-bit hash."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm import arrays
from quotemill.llm.batches import flatten_bytes

# Maximum number of entries in the two incidence matrices of one matrix product.
_MAX_PRODUCT_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Texts are split on ASCII whitespace, with only A-Z lowercased. A text with fewer than ``width`` words yields one
    shingle containing all of them. Null texts and texts with no words yield none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    # Zero-pad after each text's words so that short texts still form a complete shingle.
    padded_offsets = arrays.lengths_to_offsets(counts + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)] = arrays.hash_spans(
        arrays.sliding_uint64(data), starts, lengths
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(width):
        hashes = arrays.mix64(hashes + word_hashes[position : position + len(hashes)])

    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    unique_indices = np.flatnonzero(
        arrays.run_start_mask(shingles, arrays.offsets_to_row_indices(offsets))
    )
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def meets_jaccard_threshold(num_shared, left_size, right_size, threshold: Fraction):
    """Check if sets with ``num_shared`` common elements meet a Jaccard ``threshold``. Exact for arrays and columns."""
    return (
        num_shared * threshold.denominator
        >= (left_size + right_size - num_shared) * threshold.numerator
    )


def intersection_size(left: bytes, right: bytes) -> int:
    """Count the elements that two sorted sets have in common."""
    merged = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def pairwise_intersection_sizes(
    sets: pa.Array, left: slice, right: slice
) -> np.ndarray:
    """Compute `intersection_size` for ``sets[left]`` x ``sets[right]`` by matrix products. Not valid for self-pairs."""
    data, offsets = flatten_bytes(sets)
    order = np.argsort(data.view(np.uint64))
    set_indices = arrays.offsets_to_row_indices(offsets // 8)[order]
    run_offsets = arrays.run_offsets(data.view(np.uint64)[order])
    shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    counts = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    for chunk in arrays.chunk_by_weight(
        np.full(len(shared_runs), len(sets)), _MAX_PRODUCT_CELLS
    ):
        starts = run_offsets[shared_runs[chunk]]
        sizes = run_offsets[shared_runs[chunk] + 1] - run_offsets[shared_runs[chunk]]
        incidence = np.zeros((len(sets), len(sizes)), np.float32)
        incidence[
            set_indices[arrays.concat_ranges(starts, sizes)],
            arrays.offsets_to_row_indices(arrays.lengths_to_offsets(sizes)),
        ] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
