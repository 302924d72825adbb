"""Decode input files on the executors, isolating errors so that one bad file never fails a load."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import settings
from quotemill.plans.batches import coalesce_batches
from quotemill.plans.scratch import stage_with_metrics
from quotemill.plans.skew import UNKNOWN_BYTES, estimated_bytes
from quotemill.schemas import FLAG, TEXT, TIME, schema

log = logging.getLogger(__name__)

# Takes a file's path and content and returns at least one column. Raises if the file cannot be decoded.
Decoder = Callable[[str, bytes], dict[str, Sequence]]

_ENVELOPE_SCHEMA = schema(
    path=TEXT, date=TIME, is_receipt=FLAG, reason=TEXT, detail=TEXT
)

# Target compressed bytes per task. Decoding this much takes a second or two, which justifies the task overhead.
_TASK_BYTES = 2**20


@dataclass(frozen=True)
class DecodedFeed:
    """A feed's decoded rows, plus one receipt (status record) per file indicating whether it was readable."""

    feed: str
    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The data rows of all readable files, with the source file's ``path`` and ``date``."""
        return self.records.where("NOT is_receipt").drop(
            "is_receipt", "reason", "detail"
        )

    @property
    def receipts(self) -> DataFrame:
        """One row per file: ``feed``, ``path`` and, for rejected files, ``reason`` and ``detail``."""
        return self.records.where("is_receipt").select(
            lit(self.feed).alias("feed"), "path", "reason", "detail"
        )

    @property
    def rejects(self) -> DataFrame:
        """The receipts of rejected files."""
        return self.receipts.where("reason IS NOT NULL")

    @property
    def readable_paths(self) -> DataFrame:
        """The ``path`` of every readable file, including files with no rows."""
        return self.receipts.where("reason IS NULL").select("path")

    def staged(self) -> "StagedFeed":
        """Materialize the records so that files are decoded only once, and log the number of rejected files."""
        records, metrics = stage_with_metrics(
            self.records,
            files="count_if(is_receipt)",
            rejected="count(reason)",
            example="min(concat(path, ' (', reason, ': ', detail, ')'))",
        )
        num_files = metrics["files"]
        num_rejected = metrics["rejected"]
        if num_rejected:
            log.warning(
                "%s: skipped %d of %d files, such as %s",
                self.feed,
                num_rejected,
                num_files,
                metrics["example"],
            )
        return StagedFeed(self.feed, records, num_files, num_rejected)


@dataclass(frozen=True)
class StagedFeed(DecodedFeed):
    """A decoded feed materialized in a scratch table."""

    files: int
    rejected_files: int


def decode_files(
    files: DataFrame,
    decoder: Decoder,
    data_schema: StructType,
    date: Column,
    supported: Column,
) -> DataFrame:
    """Decode files into `DecodedFeed` records. Files not ``supported`` or without a ``date`` are never decoded."""
    screened = files.select(
        "path", "content", date.alias("date"), supported.alias("supported")
    ).selectExpr(
        "path",
        "date",
        "supported",
        "CASE WHEN supported AND date IS NOT NULL THEN content END AS content",
    )
    output_schema = StructType([*_ENVELOPE_SCHEMA.fields, *data_schema.fields])
    arrow_schema = to_arrow_schema(output_schema)
    return _repartition_for_decoding(screened).mapInArrow(
        lambda batches: coalesce_batches(
            _decode_batches(batches, decoder, arrow_schema)
        ),
        output_schema,
    )


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition unless the scan has enough tasks, as decoding costs far more than shuffling compressed bytes."""
    spark = files.sparkSession
    size_bytes = estimated_bytes(files)
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = max(num_cores, settings.shuffle_partitions(spark))
    if size_bytes >= UNKNOWN_BYTES:
        return files.repartition(num_cores, "path")
    if size_bytes >= max_tasks * settings.scan_task_bytes(spark):
        return files
    return files.repartition(
        max(num_cores, min(max_tasks, size_bytes // _TASK_BYTES)), "path"
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """For each batch of files, yield the rows of the readable files, followed by one receipt per file."""
    for batch in batches:
        receipts = []
        for file in batch.to_pylist():
            reason = detail = None
            if not file["supported"]:
                reason = "unsupported"
                detail = "the file name is not one of this feed"
            elif file["date"] is None:
                reason = "undated"
                detail = "the file name holds no valid date"
            else:
                # Decompressors, unpicklers and XML parsers can raise any exception type on corrupt input.
                try:
                    decoded_batch = _decode_file(file, decoder, arrow_schema)
                except Exception as error:
                    reason, detail = (
                        "unreadable",
                        f"{type(error).__name__}: {error}".encode(
                            errors="replace"
                        ).decode(),
                    )
                else:
                    yield decoded_batch
            receipts.append(
                {
                    "path": file["path"],
                    "is_receipt": True,
                    "reason": reason,
                    "detail": detail,
                }
            )
        yield pa.RecordBatch.from_pylist(receipts, arrow_schema)


def _decode_file(
    file: dict, decoder: Decoder, arrow_schema: pa.Schema
) -> pa.RecordBatch:
    columns = decoder(file["path"], file["content"])
    num_rows = max(map(len, columns.values()))
    envelope = {"path": file["path"], "date": file["date"], "is_receipt": False}

    def build_array(field: pa.Field) -> pa.Array:
        if field.name in envelope:
            return pa.repeat(pa.scalar(envelope[field.name], field.type), num_rows)
        return (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in arrow_schema], schema=arrow_schema
    )
