"""Read a feed's delivered files as rows of ``path``, ``modified``, ``size`` and ``content``.

A delivery is either a directory tree or a *pack*: a Parquet table of paths, timestamps and contents, whose name
ends in ``.parquet``. Packs suit archives, where listing and opening millions of small files would cost
more than decoding them. Paths start with the feed directory's name, so they stay valid if it is moved.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.plans.scratch import stage
from quotemill.sources import trees
from quotemill.sources.folders import Folder


def read_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Read every file in a directory tree or pack, regardless of name or size.

    A directory tree is listed eagerly. Its files are opened lazily, and only if their content is needed.
    """
    url = feed_url(spark, location)
    if _is_pack(url):
        pack_df = spark.read.schema(schemas.DELIVERED_FILES).parquet(url)
        return pack_df.selectExpr(
            "path", "modified", "bigint(length(content)) AS size", "content"
        )
    return trees.with_content(
        stage(trees.list_tree(spark.range(1, numPartitions=1), url)), url
    )


def pack_delivery(spark: SparkSession, source_dir: str, pack_path: str) -> None:
    """Copy a directory tree into a new pack, with each output file sorted by path."""
    if not _is_pack(pack_path):
        raise ValueError(f"the name of a pack ends in .parquet, got {pack_path!r}")
    read_delivery(spark, source_dir).drop("size").hint(
        "rebalance"
    ).sortWithinPartitions("path").write.parquet(str(pack_path))


def feed_url(spark: SparkSession, location: str) -> str:
    """Return a delivery's fully qualified URL, or raise `FileNotFoundError` if it does not exist."""
    folder = Folder(spark, location)
    if not folder.exists(""):
        raise FileNotFoundError(f"there is no feed at {folder.url}")
    return folder.url


def _is_pack(location: str) -> bool:
    return str(location).rstrip("/").endswith(".parquet")
