"""The common factors of daily returns, and each company's exposure to them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.vectors import dot_product, double_literal
from quotemill.models.profiles import ReturnProfiles, as_matrix

# Factors with a lower explained variance ratio than this are numerical noise.
_MIN_EXPLAINED_VARIANCE = 1e-9


def factor_loadings(profiles: ReturnProfiles, num_factors: int = 3) -> DataFrame:
    """Compute each company's ``loading`` on the top ``num_factors`` principal components.

    ``explained`` is each component's explained variance ratio. Tasks compute partial sums of a day-by-day
    Gram matrix, whose size does not depend on the number of companies.
    """
    gram = np.zeros(profiles.length**2)
    partial_sums = profiles.rows.select("profile").mapInArrow(
        _compute_partial_gram, "cell BIGINT, value DOUBLE"
    )
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        gram[cell] = value / profiles.size
    eigvals, eigvecs = np.linalg.eigh(gram.reshape(profiles.length, -1))

    factors = []
    for rank, (eigval, eigvec) in enumerate(
        zip(eigvals[::-1][:num_factors], eigvecs.T[::-1], strict=False), start=1
    ):
        # An eigenvector's sign is arbitrary, so make its largest-magnitude entry positive.
        component = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
        loading = dot_product("profile", component)
        factors.append(
            f"struct({rank} AS factor, {loading} AS loading, {double_literal(eigval)} AS explained)"
        )
    loadings = profiles.rows.selectExpr("cid", f"inline(array({', '.join(factors)}))")
    return loadings.filter(f"explained >= {_MIN_EXPLAINED_VARIANCE}")


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (as_matrix(batch["profile"]) for batch in batches if len(batch))
    gram = sum(matrix.T @ matrix for matrix in matrices)
    if isinstance(gram, np.ndarray):
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})
