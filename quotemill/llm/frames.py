"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
)

from quotemill.plans import scratch

# Names of the columns returned by `identity`.
DOC_KEY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def identity(id_column: str, text_column: str) -> list[Column]:
    """Return the non-null ``id`` and ``variant`` columns used to identify and sort documents.

    ``variant`` is a hash of the text, which distinguishes documents that share an id.
    """
    return [
        coalesce(col(id_column).cast("bigint"), lit(_MAX_ID)).alias("id"),
        F.hash(text_column).alias("variant"),
    ]


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only the document key (see `identity`) and ``text``."""
    return docs.select(
        *identity(id_column, text_column), col(text_column).alias("text")
    )


def nest_columns(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``extra_columns`` can be added without name collisions."""
    return rows.select(struct("*").alias("row"), *extra_columns)


def unnest_columns(rows: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and add ``new_columns``, replacing any with the same name."""
    original_columns = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    }
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*original_columns.items(), *new_columns.items()]
    }
    return rows.select(*columns.values())


def bigint_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal, passing all values to the JVM in a single call."""
    return from_json(lit(str([int(value) for value in values])), "array<bigint>")


def search_sorted(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` less than or equal to ``value`` using binary search. ``bounds`` must be ascending."""
    bounds_array = bigint_array_literal(bounds)
    steps = bigint_array_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")

    def advance(rank: Column, step: Column) -> Column:
        return when(get(bounds_array, rank + step - 1) <= value, rank + step).otherwise(
            rank
        )

    return aggregate(steps, lit(0), advance)


def top_n_per_key(
    rows: DataFrame, key: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies the limit before the shuffle, which mitigates skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def settled(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-job function to materialize its result in shared scratch storage and clean up intermediates.

    Each job's shuffle files are deleted once it has written its table, and intermediate tables are deleted at the end.
    The first argument of ``steps`` must be a DataFrame.
    """

    @wraps(steps)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        result_dir = scratch.new_scratch_folder(spark, "result")
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch.scope(spark):
                result = steps(rows, *args, **kwargs)
                result.write.parquet(result_dir)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(result.schema).parquet(result_dir)

    return wrapper
