"""Distributed listing and reading of directory trees.

Spark's built-in file sources hold the whole listing on the driver, ignore names starting with a dot or underscore, and
skip empty files. Here the executors list the tree into a complete *manifest* of ``path``, ``modified`` and ``size``.
They access it through PyArrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from quotemill.plans.batches import coalesce_batches

# Directories down to this depth are repartitioned across tasks. Deeper ones are listed by the task that found them.
_REPARTITION_LEVELS = 2

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.timestamp("us", "UTC"), "size": pa.int64()}
)


def resolve_file_system(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URL to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", url), safe=":/@"))


def list_tree(trigger_df: DataFrame, url: str) -> DataFrame:
    """List ``url`` recursively, once per row of a batch or streaming DataFrame. Paths start with the directory name."""
    parent, name = url.rsplit("/", 1)
    num_tasks = trigger_df.sparkSession.sparkContext.defaultParallelism
    entries = trigger_df.selectExpr(
        "timestamp(NULL) AS modified", "bigint(NULL) AS size"
    )
    entries = entries.select(lit(name).alias("path"), "*")
    for level in range(_REPARTITION_LEVELS + 1):
        expand = partial(
            _expand_folders,
            parent=f"{parent}/",
            to_the_bottom=level == _REPARTITION_LEVELS,
        )
        entries = entries.mapInArrow(
            expand, "path STRING, modified TIMESTAMP, size BIGINT"
        ).repartition(num_tasks, "path")
    return entries.withColumn("modified", col("modified").cast("timestamp_ntz"))


def with_content(manifest: DataFrame, url: str) -> DataFrame:
    """Add each file's ``content``. A file is opened only if its row passes all filters and the column is used."""
    parent = url[: url.rindex("/") + 1]

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = resolve_file_system(parent)
        for paths in batches:
            for start in range(0, len(paths), 64):
                contents = []
                for path in paths[start : start + 64].to_pylist():
                    with file_system.open_input_stream(
                        f"{root.rstrip('/')}/{path}", compression=None
                    ) as stream:
                        contents.append(stream.read())
                yield pa.array(contents, pa.binary())

    return manifest.withColumn("content", arrow_udf(read, "binary")("path"))


def _expand_folders(
    batches: Iterable[pa.RecordBatch], parent: str, to_the_bottom: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry (null ``size``) with its children, recursively if ``to_the_bottom`` is set."""
    file_system, root = resolve_file_system(parent)

    def list_dir(directory: str) -> Iterator[pa.RecordBatch]:
        file_infos = file_system.get_file_info(
            fs.FileSelector(f"{root.rstrip('/')}/{directory}", allow_not_found=True)
        )
        entries = [(f"{directory}/{info.base_name}", info) for info in file_infos]
        files = [
            {"path": path, "modified": info.mtime, "size": info.size}
            for path, info in entries
            if info.is_file
        ]
        yield pa.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
        for subdir in (
            path for path, info in entries if info.type == fs.FileType.Directory
        ):
            yield from (
                list_dir(subdir)
                if to_the_bottom
                else [pa.RecordBatch.from_pylist([{"path": subdir}], _ENTRY_SCHEMA)]
            )

    def iter_entries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_ENTRY_SCHEMA)
            for directory in batch["path"].filter(batch["size"].is_null()).to_pylist():
                yield from list_dir(directory)

    return coalesce_batches(iter_entries())
