"""Hot key detection and skew-aware joins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, explode, expr, when

from quotemill import settings
from quotemill.plans.scratch import checkpoint

# Spark assigns the maximum size to a source of unknown size. Estimates at or above this value come from that default.
UNKNOWN_BYTES = 2**60

# Expected number of sampled rows for a key with `settings.HOT_KEY_ROWS` rows.
_SAMPLE_ROWS = 500

# For a key holding this fraction of its table, the threshold drops to the same fraction of `settings.HOT_KEY_ROWS`.
_DOMINANT_SHARE = 0.2

# Data that could be broadcast even at this multiple of its stored size cannot overload a task.
_COMPRESSION_RATIO = 10

# Salt buckets are hashed to tasks. With one bucket per task, some tasks would get several and others none.
_SALT_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """The keys that hold more than one task's share of the rows, as a SQL ``condition`` that is never null.

    Keys are matched by hash. A collision only sends an ordinary key down the slower path.
    The sizes are estimated row counts for the hot keys and for all others; both are 0 for a table too small to sample.
    """

    condition: str | None = None
    hot_size: int = 0
    ordinary_size: int = 0

    def __bool__(self) -> bool:
        return self.condition is not None

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(self.condition or "false")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast ``rows``. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the key columns. There are fewer hot keys than tasks processing the rows.

    The sample only affects how rows are distributed across tasks. Every row is still processed.
    """
    if estimated_bytes(rows) * _COMPRESSION_RATIO <= settings.broadcast_limit(
        rows.sparkSession
    ):
        return HotKeys()
    hash_expr, id_expr = _key_expressions(rows, keys)
    hot_key_stats, total_rows = _sample_hot_keys(
        rows.selectExpr(f"{hash_expr} AS key", f"{id_expr} AS id")
    )
    return _build_hot_keys(hash_expr, id_expr, hot_key_stats, total_rows)


def filter_counts_and_find_hot_keys(
    counts: DataFrame, keys: Sequence[str], count_col: str, wanted: str
) -> tuple[DataFrame, HotKeys]:
    """Return ``counts`` filtered by the SQL predicate ``wanted``, and the hot keys in the unfiltered input.

    ``counts`` has one row per key of a source table, with its row count in ``count_col``. It is evaluated once,
    and avoids sampling the source table with `find_hot_keys`.
    """
    spark = counts.sparkSession
    observation = Observation()
    observed = counts.observe(
        observation, F.sum(count_col).alias("total"), F.max(count_col).alias("largest")
    )
    # The threshold grows with the total row count, which is not known yet, so keep every key above the minimum threshold.
    candidates = checkpoint(
        observed.filter(expr(wanted) | (col(count_col) > _hot_key_threshold(spark, 0)))
    )
    total_rows, max_key_rows = (
        observation.get[name] or 0 for name in ("total", "largest")
    )
    threshold = _hot_key_threshold(spark, total_rows)
    if max_key_rows <= threshold:
        return candidates.filter(wanted), HotKeys(ordinary_size=total_rows)
    hash_expr, id_expr = _key_expressions(counts, keys)
    hot_key_stats = (
        candidates.filter(col(count_col) > threshold)
        .selectExpr(hash_expr, id_expr, count_col)
        .collect()
    )
    return candidates.filter(wanted), _build_hot_keys(
        hash_expr, id_expr, hot_key_stats, total_rows
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Equi-join a large, possibly skewed ``facts`` table to a smaller ``lookup``.

    The lookup is broadcast if it is within the session's threshold, which avoids shuffling the
    facts. Otherwise this falls back to `salted_join`. ``how`` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    lookup, is_small = broadcast_if_small(lookup)
    return (
        facts.join(lookup, list(keys), how)
        if is_small
        else salted_join(facts, lookup, keys, how, hot_keys)
    )


def skew_aware_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full outer join of two staged tables, either of which may have hot keys.

    Spark can neither broadcast a full outer join nor split its skewed partitions. It can do both for
    the equivalent union of an inner join and two anti joins.
    """
    if not (find_hot_keys(left, keys) or find_hot_keys(right, keys)):
        return left.join(right, list(keys), "full_outer")
    joined = join_lookup(left, right, keys)
    for side, other_side in ((left, right), (right, left)):
        unmatched = join_lookup(
            side, other_side.select(*keys).distinct(), keys, "left_anti"
        )
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def broadcast_if_small(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``lookup``, with a broadcast hint if it is within the session's threshold, and whether the hint was added.

    Spark overestimates join and aggregation output, so a lookup that appears too large is materialized and measured.
    """
    threshold = settings.broadcast_limit(lookup.sparkSession)
    if threshold < 0:
        return lookup, False
    if estimated_bytes(lookup) <= threshold:
        return broadcast(lookup), True
    materialized, size_bytes = _materialize_with_size(lookup)
    return (
        (broadcast(materialized), True)
        if size_bytes <= threshold
        else (materialized, False)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``facts`` and replicates only their lookup rows to each salt bucket.

    If ``hot_keys`` is omitted, ``facts`` is evaluated an extra time to detect them.
    """
    skewed_keys = find_hot_keys(facts, keys) if hot_keys is None else hot_keys
    if not skewed_keys:
        return facts.join(lookup, list(keys), how)
    bucket_count = _SALT_BUCKETS_PER_TASK * settings.shuffle_partitions(
        facts.sparkSession
    )
    # The partition id spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    scalar_columns = ", ".join(
        f"`{name}`" for name, dtype in facts.dtypes if not _is_nested(dtype)
    )
    salt = expr(
        f"pmod(xxhash64(spark_partition_id(), {scalar_columns}), {bucket_count})"
    )
    all_salts = when(
        skewed_keys.matches(), expr(f"sequence(0L, {bucket_count - 1}L)")
    ).otherwise(expr("array(0L)"))
    salted = facts.withColumn("_lane", when(skewed_keys.matches(), salt).otherwise(0))
    return salted.join(
        lookup.withColumn("_lane", explode(all_salts)), [*keys, "_lane"], how
    ).drop("_lane")


def _key_expressions(rows: DataFrame, keys: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for the hash of the keys and for the leading key (NULL unless it is a bigint id)."""
    dtypes, leading_key = dict(rows.dtypes), keys[0]
    hash_expr = (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    return hash_expr, f"`{leading_key}`" if dtypes[leading_key] == "bigint" else "NULL"


def _build_hot_keys(
    hash_expr: str, id_expr: str, hot: Sequence[Row], total_rows: int
) -> HotKeys:
    """Build `HotKeys` from the hash, id and row count of each hot key in a table of ``total_rows`` rows."""
    if not hot:
        return HotKeys(ordinary_size=total_rows)
    hashes, ids, row_counts = zip(*hot, strict=True)
    condition = f"{hash_expr} IN ({_format_bigint_literals(hashes)})"
    hot_size = round(sum(row_counts))
    if None not in ids:
        # Unlike a hash filter, an id filter is pushed down to the scan, which can then skip other companies' pages.
        condition = f"{id_expr} IS NOT NULL AND {id_expr} IN ({_format_bigint_literals(ids)}) AND {condition}"
    return HotKeys(condition, hot_size, total_rows - hot_size)


def _hot_key_threshold(spark: SparkSession, total_rows: float) -> float:
    """Return the row count above which a key is hot in a table of ``total_rows`` rows."""
    rows_per_task = min(
        total_rows / settings.shuffle_partitions(spark), settings.TASK_ROWS.get(spark)
    )
    hot_key_rows = settings.HOT_KEY_ROWS.get(spark)
    return max(
        rows_per_task,
        min(hot_key_rows, _DOMINANT_SHARE * max(total_rows, hot_key_rows)),
    )


def _sample_hot_keys(rows: DataFrame) -> tuple[list[Row], int]:
    """Return each hot ``key`` with its ``id`` and estimated ``size``, along with the estimated total row count."""
    tasks = settings.shuffle_partitions(rows.sparkSession)
    hot_key_rows = settings.HOT_KEY_ROWS.get(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS / hot_key_rows)
    key_counts = (
        rows.sample(fraction, seed=0)
        .rollup("key")
        .agg(F.min("id"), (count("*") / fraction).alias("size"))
    )
    ranked = key_counts.orderBy(desc("size"), "key")
    top_keys = ranked.take(tasks + 1)
    # The rollup's grand total row sorts first.
    total_rows = top_keys[0].size if top_keys else 0
    threshold = _hot_key_threshold(rows.sparkSession, total_rows)
    if len(top_keys) > tasks and top_keys[-1].size > threshold:
        top_keys = ranked.take(int(total_rows / threshold) + 1)
    return [row for row in top_keys[1:] if row.size > threshold], round(total_rows)


def _format_bigint_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in sorted(set(values)))


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return them with their approximate size in bytes, measured in the same pass."""
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif _is_nested(dtype):
            size_exprs.append(f"4L * coalesce(octet_length(to_json(`{name}`)), 0)")
    observation = Observation()
    materialized = checkpoint(
        rows.observe(observation, expr(f"sum({' + '.join(size_exprs)}) AS size"))
    )
    return materialized, observation.get["size"] or 0


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array", "map", "struct"))
