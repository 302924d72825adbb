"""SQL for applying learned coefficients to array columns, so that scoring stays in the JVM."""

from collections.abc import Iterable


def double_literal(value: float) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def vector_literal(values: Iterable[float]) -> str:
    """Return a SQL literal for an array of doubles."""
    return f"array({', '.join(map(double_literal, values))})"


def dot_product(column: str, weights: Iterable[float]) -> str:
    """Build SQL for an array column's dot product with ``weights``, unrolled because Spark has no codegen for lambdas."""
    return " + ".join(
        f"{double_literal(weight)} * `{column}`[{index}]"
        for index, weight in enumerate(weights)
    )


def squared_distances(column: str, centroids: Iterable[Iterable[float]]) -> str:
    """Build SQL for the array of squared Euclidean distances from an array column to each of the ``centroids``."""
    squared_diffs = f"zip_with(`{column}`, centre, (x, y) -> (x - y) * (x - y))"
    squared_distance = (
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
    )
    return f"transform(array({', '.join(map(vector_literal, centroids))}), centre -> {squared_distance})"
