"""The executor-side step of `quotemill.plans.moments`: pairwise statistics of a time-by-company matrix."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from quotemill.plans.batches import coalesce_batches

# One price in a panel, with its capture index, its company id and that company's band within the tile.
_CELL_DTYPE = np.dtype(
    [
        ("capture", np.int64),
        ("cid", np.int64),
        ("band", np.int64),
        ("price", np.float64),
    ]
)

# A variance below this fraction of its mean square has lost too much precision to cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4

# A matrix is treated as sparse if its width exceeds this multiple of its largest capture, plus a fixed allowance.
_SPARSE_FACTOR = 4
_ALWAYS_DENSE_COLUMNS = 64


def summarise_panels(
    batches: Iterable[pa.RecordBatch],
    panel_keys: Sequence[str],
    output_keys: Sequence[str] = (),
    dated: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Reduce captures, sorted by panel, to partial moments per pair, preceded by the panel's ``output_keys``.

    Partial moments are mergeable, so a panel may span batches. If ``dated`` is set, captures must be sorted
    by ``date`` within each panel, and each pair's ``last_date`` is appended to its moments.
    """

    def iter_summaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for key, cells in _iter_panels(batch, panel_keys):
                for pairs in _iter_dense_blocks(
                    cells, across_bands=key["band_a"] != key["band_b"], dated=dated
                ):
                    pair_count = len(pairs["cid_a"])
                    if dated:
                        pairs["last_date"] = batch["date"].take(
                            pairs.pop("last_capture")
                        )
                    yield pa.record_batch(
                        {
                            **{
                                name: np.full(pair_count, key[name])
                                for name in output_keys
                            },
                            **pairs,
                        }
                    )

    return coalesce_batches(iter_summaries())


def pairwise_moments(
    prices: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Compute moments for the column pairs in ``pair_mask``, each over the rows where neither value is NaN.

    Returns the two column indices and the moments of every selected pair with at least one row in common.
    """
    present = ~np.isnan(prices)
    weight = present.astype(float)
    counts = weight.T @ weight
    low, high, median = _min_max_and_median(prices, present)
    centred = np.where(present, prices - median, 0.0)
    # Entry [a, b] describes column a over the rows that it shares with column b.
    divisor = np.maximum(counts, 1)
    offset = centred.T @ weight / divisor
    mean_square = (centred * centred).T @ weight / divisor
    non_constant = low < high
    mean = np.where(non_constant, offset + median[:, None], low)
    variance = np.where(non_constant, mean_square - offset * offset, 0.0)
    covariance = np.where(
        non_constant & non_constant.T,
        centred.T @ centred / divisor - offset * offset.T,
        0.0,
    )

    pair_mask = pair_mask & (counts > 0)
    imprecise = non_constant & (variance < _CANCELLATION_THRESHOLD * mean_square)
    for a, b in np.argwhere(pair_mask & (imprecise | imprecise.T)):
        overlap = prices[:, [a, b]][present[:, a] & present[:, b]]
        (variance[a, b], covariance[a, b]), (_, variance[b, a]) = np.cov(
            (overlap - overlap[0]).T, bias=True
        )

    a, b = np.nonzero(pair_mask)
    moments = {"points": counts[a, b].astype(np.int64), "covariance": covariance[a, b]}
    for name, matrix in (
        ("mean", mean),
        ("variance", variance),
        ("low", low),
        ("high", high),
    ):
        moments |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    return a, b, moments


def _iter_panels(
    batch: pa.RecordBatch, panel_keys: Sequence[str]
) -> Iterator[tuple[dict[str, int], np.ndarray]]:
    """Yield the key and cells of each panel in a batch of captures."""
    members = batch["members"].flatten()
    cells = np.empty(len(members), _CELL_DTYPE)
    cells["capture"] = np.repeat(
        np.arange(len(batch)), batch["members"].value_lengths()
    )
    for name in ("cid", "band", "price"):
        cells[name] = members.field(name)
    key_values = np.column_stack([batch[column].to_numpy() for column in panel_keys])
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    panels = np.split(cells, np.searchsorted(cells["capture"], boundaries))
    for first_row, panel_cells in zip([0, *boundaries], panels, strict=True):
        yield dict(zip(panel_keys, key_values[first_row], strict=True)), panel_cells


def _iter_dense_blocks(
    cells: np.ndarray, across_bands: bool, dated: bool
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the pairwise moments of one panel, splitting it recursively if unrelated captures make it sparse."""
    cids, first_cell, col_index = np.unique(
        cells["cid"], return_index=True, return_inverse=True
    )
    row_index = cells["capture"] - cells["capture"][0]
    row_count = row_index[-1] + 1
    if (
        len(cids)
        > _SPARSE_FACTOR * np.bincount(row_index).max() + _ALWAYS_DENSE_COLUMNS
    ):
        for half_mask in (row_index < row_count // 2, row_index >= row_count // 2):
            yield from _iter_dense_blocks(cells[half_mask], across_bands, dated)
        return
    flat_index = row_index * len(cids) + col_index
    size = row_count * len(cids)
    sums = np.bincount(flat_index, cells["price"], size)
    counts = np.bincount(flat_index, minlength=size)
    prices = np.divide(
        sums, counts, out=np.full(size, np.nan), where=counts > 0
    ).reshape(row_count, -1)
    band = cells["band"][first_cell]
    pair_mask = np.triu((band[:, None] != band) | (not across_bands), k=1)
    a, b, moments = pairwise_moments(prices, pair_mask)
    if dated:
        moments["last_capture"] = (
            cells["capture"][0]
            + _last_common_rows(counts.reshape(row_count, -1) > 0)[a, b]
        )
    yield {"cid_a": cids[a], "cid_b": cids[b], **moments}


def _last_common_rows(present: np.ndarray) -> np.ndarray:
    """Return the index of the last common row for each pair of columns that has one."""
    reversed_indices = (np.flatnonzero(column)[::-1] for column in present.T)
    return np.array(
        [indices[present[indices].argmax(axis=0)] for indices in reversed_indices]
    )


def _min_max_and_median(
    prices: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's min and max over the rows it shares with each other column, and its overall median."""
    col_count = prices.shape[1]
    low = np.empty((col_count, col_count))
    high = np.empty((col_count, col_count))
    median = np.empty(col_count)
    sort_indices = np.argsort(prices, axis=0)
    for column, value_count in enumerate(present.sum(axis=0)):
        row_indices = sort_indices[:value_count, column]
        values = prices[row_indices, column]
        overlap_mask = present[row_indices]
        low[column] = values[overlap_mask.argmax(axis=0)]
        high[column] = values[::-1][overlap_mask[::-1].argmax(axis=0)]
        median[column] = values[value_count // 2]
    return low, high, median
