"""Helpers for reading embeddings, shared by nearest-neighbour search and its evaluation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.llm.batches import flatten_lists


def select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-zero vector of finite, non-null values."""
    is_finite_sql = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    vectors = rows.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x != 0)"
    )


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dimensions``."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), max(dimensions, np.diff(offsets).max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix[:, :dimensions]
