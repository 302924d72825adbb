"""Sector inference by clustering companies with correlated daily returns."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row

from quotemill.functions.aggregates import aggregate, extend
from quotemill.functions.vectors import squared_distances
from quotemill.models.profiles import ReturnProfiles

# Profiles within this squared distance are treated as identical.
_ZERO_DISTANCE_TOLERANCE = 1e-20

# Convergence threshold: the maximum fraction of companies that may be closer to another cluster's centroid.
_MAX_MISASSIGNED_SHARE = 0.02


def infer_sectors(profiles: ReturnProfiles, count: int = 8, seed: int = 0) -> DataFrame:
    """Assign each company a ``sector`` by k-means, with its squared ``distance`` from the sector's centroid.

    Sectors are numbered from 0 in order of their minimum ``cid``. No sector is empty, and there are fewer than
    ``count`` only if there are fewer distinct profiles.
    """
    if not profiles.size:
        return profiles.rows.selectExpr(
            "cid", "returns", "0 AS sector", "0D AS distance"
        )
    vectors = profiles.rows.select(array_to_vector("profile").alias("features"))
    # The block solver, which MLlib would pick for dense vectors, fails with fewer than `count` distinct vectors.
    centroids = (
        KMeans(k=count, seed=seed, tol=0.01, solver="row").fit(vectors).clusterCenters()
    )
    # MLlib may stop early or leave a cluster empty. Extra Lloyd iterations fix both, but are rarely needed.
    while True:
        assignments = _assign_clusters(profiles.rows, centroids)
        clusters = _summarize_clusters(assignments)
        means = [cluster.mean for cluster in clusters]
        mapping = ", ".join(
            f"{cluster.cluster}, {sector}" for sector, cluster in enumerate(clusters)
        )
        sectors = extend(
            assignments,
            sector=f"map({mapping})[cluster]",
            to_means=squared_distances("profile", means),
        )
        converged = np.allclose(
            means,
            [centroids[cluster.cluster] for cluster in clusters],
            rtol=0,
            atol=1e-12,
        )
        if (
            len(clusters) < count
            and max(cluster.widest for cluster in clusters) > _ZERO_DISTANCE_TOLERANCE
        ):
            means.append(assignments.selectExpr("max_by(profile, nearest)").first()[0])
        elif (
            converged
            or _count_misassigned(sectors) <= _MAX_MISASSIGNED_SHARE * profiles.size
        ):
            return sectors.selectExpr(
                "cid", "returns", "sector", "to_means[sector] AS distance"
            )
        centroids = means


def _assign_clusters(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of each profile's nearest centroid (``cluster``) and its squared distance (``nearest``)."""
    with_distances = extend(profiles, distances=squared_distances("profile", centroids))
    with_nearest = extend(with_distances, nearest="array_min(distances)")
    return extend(
        with_nearest, cluster="CAST(array_position(distances, nearest) - 1 AS INT)"
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect each cluster's ``mean`` profile and maximum squared distance (``widest``), sorted by minimum ``cid``."""
    exploded = assignments.selectExpr(
        "cluster", "cid", "nearest", "posexplode(profile) AS (day, entry)"
    )
    day_stats = aggregate(
        exploded,
        ["cluster", "day"],
        first_cid="min(cid)",
        widest="max(nearest)",
        mean="avg(entry)",
    )
    clusters = aggregate(
        day_stats,
        ["cluster", "first_cid", "widest"],
        mean="sort_array(collect_list(struct(day, mean))).mean",
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.first_cid)


def _count_misassigned(sectors: DataFrame) -> int:
    """Count the companies that are closer to another sector's centroid than to their own."""
    return sectors.filter("array_min(to_means) < to_means[sector]").count()
