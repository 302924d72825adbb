"""Control the size of the Arrow batches that Python tasks return to Spark."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

_BATCH_ROWS = 10_000


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a stream of small batches into larger ones to amortise the JVM's fixed per-batch overhead."""
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
