"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), using only built-in SQL functions.

A text is a bag of words, each weighted by its count S. For every sample, r and c are drawn from Gamma(2, 1) and b
from U(0, 1), deterministically per word, giving the level ``t = floor(ln S / r + b)`` and the key
``ln c - r (t - b + 1)``. The sample is the minimum key, which identifies its word and level. Two texts have the same
sample with probability ``sum(min(S, S')) / sum(max(S, S'))``, their generalised Jaccard similarity.

Drawing new values for every word of every text would spend 90% of the runtime on logarithms. Instead, the draws are
precomputed in two fixed-size pools, and a word's hash selects one row from each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    try_divide,
    zip_with,
)

# Number of hex digits of each sample's hash included in the fingerprint.
_DIGITS = 6

# Each pool has 2 ** 14 rows, so two words collide in both with a probability of 1 in 268 million.
# With 64 samples, the two pools take 13 MB.
_POOL_BITS = 14
_MAX_SAMPLES = 1024


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    samples: int = 64,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Return the keys and a full-text ``fingerprint`` for each distinct combination of ``keys`` and text.

    Texts are lowercased and split on whitespace. Null texts and texts with no words share one fingerprint.
    Null keys are retained, rows are deduplicated on keys and text, and an empty input gives an empty result.

    Words are counted within each row and samples are aggregated map-side, so only one row per text is shuffled.
    Above roughly 90 ``samples``, increase ``spark.sql.codegen.maxFields`` to keep whole-stage codegen enabled.
    """
    if not 1 <= samples <= _MAX_SAMPLES:
        raise ValueError(f"samples must be between 1 and {_MAX_SAMPLES}, got {samples}")
    key_aliases = {f"key{index}": key for index, key in enumerate(keys)}
    text = coalesce(text_column, lit("")).alias("text")
    terms = _compute_term_weights(
        docs.select(
            text, *(col(key).alias(alias) for alias, key in key_aliases.items())
        )
    )
    for pool_index, pool in enumerate(
        _build_random_pools(docs.sparkSession, samples, seed)
    ):
        join_key = shiftright("term", pool_index * _POOL_BITS).bitwiseAND(
            2**_POOL_BITS - 1
        )
        terms = terms.withColumn("row", join_key).join(broadcast(pool), "row", "left")

    min_keys_sql = ", ".join(
        f"min(log_c[{n}] - r[{n}] * (floor(log_weight / r[{n}] + b[{n}]) + 1D - b[{n}]))"
        for n in range(samples)
    )
    signatures = terms.groupBy(*key_aliases, "variant").agg(
        expr(f"array({min_keys_sql}) AS samples")
    )
    hex_digits_sql = f"transform(samples, key -> lpad(hex(xxhash64(key) & {16**_DIGITS - 1}), {_DIGITS}, '0'))"
    return signatures.select(
        *(col(alias).alias(key) for alias, key in key_aliases.items()),
        expr(f"lower(array_join({hex_digits_sql}, '')) AS fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples that match between two fingerprints."""
    left_samples, right_samples = (
        regexp_extract_all(side, lit("." * _DIGITS), 0) for side in (left, right)
    )
    return try_divide(
        size(
            array_remove(
                zip_with(left_samples, right_samples, lambda a, b: a == b), False
            )
        ),
        size(left_samples),
    )


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Return one row per text and hashed ``term`` with its ``log_weight``, plus one null-term row per text."""
    words_sql = r"array_remove(split(lower(text), '\\s'), '')"
    terms_sql = f"sort_array(transform({words_sql}, word -> xxhash64(word))) AS terms"
    # Terms are sorted, so each term's frequency is the distance between consecutive run boundaries.
    boundaries_sql = "filter(sequence(0, size(terms)), i -> i = 0 OR NOT get(terms, i - 1) <=> get(terms, i)) AS edges"
    runs = texts.selectExpr(
        "* EXCEPT (text)", "xxhash64(text) AS variant", terms_sql
    ).selectExpr("*", boundaries_sql)
    return runs.selectExpr("*", "posexplode_outer(edges) AS (run, edge)").selectExpr(
        "* EXCEPT (terms, edges, run, edge)",
        "get(terms, edge - 1) AS term",
        "ln(edge - get(edges, run - 1)) AS log_weight",
    )


def _build_random_pools(
    spark: SparkSession, samples: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Build two pools whose rows hold one draw per sample: ``r`` in the first, ``log_c`` and ``b`` in the second."""
    u1, u2, u3, u4, u5 = (
        f"((shiftrightunsigned(xxhash64({seed}L, {stream}, row, sample), 12) + 0.5D) / {2**52})"
        for stream in range(5)
    )

    def build_pool(**draws: str) -> DataFrame:
        array_exprs = (
            f"transform(sequence(1, {samples}), sample -> float({sql})) AS {name}"
            for name, sql in draws.items()
        )
        return spark.range(2**_POOL_BITS).toDF("row").selectExpr("row", *array_exprs)

    return build_pool(r=f"-ln({u1} * {u2})"), build_pool(
        log_c=f"ln(-ln({u3} * {u4}))", b=u5
    )
