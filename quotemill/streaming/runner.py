"""Running a stream whose micro-batches each become one change to the warehouse."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.plans import scratch
from quotemill.sources.changes import STREAMS, Transaction
from quotemill.sources.folders import Folder
from quotemill.sources.warehouse import Warehouse

# Number of key buckets in the tables that streams rewrite. The layout of existing tables depends on this value.
KEY_BUCKETS = 4

# Reads the warehouse as it was before the micro-batch, and adds its writes to the transaction.
BatchHandler = Callable[[DataFrame, Warehouse, Transaction], None]


class LostProgressError(RuntimeError):
    """A stream's checkpoint is out of sync with its tables, so continuing would skip or duplicate rows."""


@dataclass(frozen=True)
class StreamJob:
    """A stream and what each of its micro-batches does to the warehouse.

    It writes under its own ``name``, unless it shares tables with another ``writer`` and takes turns with it.
    """

    name: str
    source: DataFrame
    fold: BatchHandler
    writer: str | None = None

    def start(self, location: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on the warehouse at ``location``, which also holds its progress.

        With an ``interval`` such as '1 minute' it keeps running; without, it ends once it has caught up.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            warehouse = Warehouse(
                batch.sparkSession, location, self.writer or self.name
            )
            metadata = json.loads(
                Folder(batch.sparkSession, location).read_text(
                    f"{STREAMS}/{self.name}/metadata"
                )
            )
            version, previous_version = (
                f"{metadata['id']}/{number}" for number in (batch_id, batch_id - 1)
            )
            applied_version = warehouse.applied_version(self.name)
            # Spark replays the last batch if the job stopped before committing it to the checkpoint.
            if applied_version == version:
                return
            if applied_version != (previous_version if batch_id else None):
                raise LostProgressError(
                    f"the tables of {self.name} are at batch {applied_version}, but its progress leads to batch {version}; "
                    f"restore {STREAMS}/{self.name} or run a full refresh"
                )
            # Cache the batch because handlers read it several times.
            batch.persist()
            try:
                with scratch.scope(batch.sparkSession), warehouse.change(
                    self.name
                ) as txn:
                    txn.version = version
                    self.fold(batch, warehouse, txn)
            finally:
                batch.unpersist()

        stream_writer = self.source.writeStream.foreachBatch(commit_batch)
        stream_writer = (
            stream_writer.trigger(processingTime=interval)
            if interval
            else stream_writer.trigger(availableNow=True)
        )
        return stream_writer.option(
            "checkpointLocation", f"{location}/{STREAMS}/{self.name}"
        ).start()

    def catch_up(self, location: str) -> None:
        """Process all available data and block until finished."""
        self.start(location).awaitTermination()
