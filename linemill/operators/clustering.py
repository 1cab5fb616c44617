"""k-means clustering from a given initial assignment.

MLlib's k-means initializes centroids randomly and may leave a cluster empty. Starting from a known
assignment makes the result reproducible and never worse than that assignment.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    struct,
    when,
)

from linemill.functions.numbers import divide_toward_zero
from linemill.operators.ordering import prefix_scan
from linemill.runtime.scratch import materialize

Point = tuple[float, ...]


def assign_ntiles(
    df: DataFrame, order_by: Sequence[str], k: int, alias: str
) -> DataFrame:
    """Split ordered rows into ``k`` nearly equal tiles, numbered from 0 with larger tiles first."""
    scanned = prefix_scan(df.withColumn("_rows", lit(1)), order_by, sums=["_rows"])
    row_index = col("_rows_before")
    total = col("_rows_total")
    base_size = divide_toward_zero(total, lit(k))
    remainder = total % k
    tile = when(
        row_index < remainder * (base_size + 1),
        divide_toward_zero(row_index, base_size + 1),
    ).otherwise(divide_toward_zero(row_index - remainder, base_size))
    return scanned.select(*df.columns, tile.cast("int").alias(alias))


def k_means(
    df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    k: int,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Refine the assignment in ``cluster_col`` until no centroid moves more than ``tolerance``.

    Each iteration is one aggregation that returns ``k`` rows. An empty cluster is reinitialized
    at the point farthest from all centroids, so all ``k`` clusters are used if there are at least
    ``k`` distinct points.
    """
    points = materialize(df)
    centroids = _compute_centroids(points, features, col(cluster_col))
    if not centroids:
        return points
    while True:
        centroids = _add_missing_centroids(points, features, centroids, k)
        distances = _squared_distances(features, centroids)
        nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
        updated = _compute_centroids(points, features, nearest)
        if (
            len(updated) == len(centroids)
            and max(map(math.dist, updated, centroids)) <= tolerance
        ):
            return points.withColumn(cluster_col, nearest)
        centroids = updated


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column
) -> list[Point]:
    means = points.groupBy(cluster).agg(*(avg(name) for name in features))
    return [tuple(row[1:]) for row in sorted(means.collect())]


def _add_missing_centroids(
    points: DataFrame, features: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    while len(centroids) < k:
        distance = array_min(_squared_distances(features, centroids))
        farthest = points.agg(F.max(struct(distance, *features))).first()[0]
        point = tuple(farthest[1:])
        if any(
            math.dist(point, centroid) <= 1e-12 * (1 + math.hypot(*point))
            for centroid in centroids
        ):
            break
        centroids = [*centroids, point]
    return centroids


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        deltas = [
            col(name) - value for name, value in zip(features, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance, centroids))
