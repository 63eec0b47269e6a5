"""K-means customer clustering, as an alternative to the fixed segment map.

Centroids are initialized from whichever of the three quintile groupings has the lowest within-cluster variance.
Iterating can only lower it, so the result is deterministic and never worse than scoring by one metric. MLlib's
KMeans does not accept initial centroids, so Lloyd's algorithm runs here as one small aggregation per iteration.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmark.functions.labels import SCORE_LEVELS
from tillmark.operators.rfm import SCORES, Metrics, score_customers
from tillmark.runtime import checkpoint

Point = list[float]

_FEATURE_EXPRESSIONS = {
    "_x": "double(recency)",
    "_y": "ln(frequency)",
    "_z": "ln(monetary)",
}
# Standard deviations and distances below this are treated as floating-point error.
_ROUNDOFF_TOLERANCE = 1e-10
_MAX_ITERATIONS = 300


def cluster_customers(metrics: Metrics, *, tolerance: float = 0.02) -> DataFrame:
    """Add ``cluster_no``: five clusters (or one per distinct point, if fewer), numbered by ascending mean spend.

    The features are recency, ln(frequency) and ln(monetary), each standardized. The algorithm converges
    once the fraction of customers closer to another cluster's centroid than their own is at most ``tolerance``.
    """
    points, customer_count = _standardize_features(score_customers(metrics))
    if not customer_count:
        return metrics.frame.withColumn("cluster_no", F.lit(None).cast("int"))
    previous = None
    centroids = _init_centroids_from_scores(points)
    for _ in range(_MAX_ITERATIONS):
        centroids = _add_missing_centroids(points, centroids)
        group_sums = _collect_group_sums(
            points,
            _nearest_centroid(previous or centroids).alias("was"),
            _nearest_centroid(centroids).alias("now"),
        )
        cluster_means = _compute_group_means(group_sums, "was")
        reassigned_count = sum(row.size for row in group_sums if row.was != row.now)
        if (
            previous
            and len(cluster_means) == len(centroids)
            and reassigned_count <= tolerance * customer_count
        ):
            clusters_by_spend = sorted(
                cluster_means, key=lambda cluster: cluster_means[cluster][-1]
            )
            cluster_no = F.array_position(
                F.lit(clusters_by_spend), _nearest_centroid(previous)
            ).cast("int")
            return points.select(*metrics.frame.columns, cluster_no.alias("cluster_no"))
        previous = centroids
        centroids = [
            mean[:-1] for mean in _compute_group_means(group_sums, "now").values()
        ]
    raise RuntimeError(f"the groups did not settle within {_MAX_ITERATIONS} steps")


def _standardize_features(scored: DataFrame) -> tuple[DataFrame, int]:
    moments = {
        f"{stat}{axis}": F.expr(f"{stat}({axis})")
        for axis in _FEATURE_EXPRESSIONS
        for stat in ("avg", "stddev_pop")
    }
    checkpointed = checkpoint(
        scored.withColumns(
            {axis: F.expr(sql) for axis, sql in _FEATURE_EXPRESSIONS.items()}
        ),
        **moments,
    )
    scaled = {}
    for axis in _FEATURE_EXPRESSIONS:
        mean = checkpointed.stats[f"avg{axis}"]
        stddev = checkpointed.stats[f"stddev_pop{axis}"] or 0.0
        scaled[axis] = (
            (F.col(axis) - mean) / stddev
            if stddev > _ROUNDOFF_TOLERANCE
            else F.lit(0.0)
        )
    return checkpointed.frame.withColumns(scaled), checkpointed.rows


def _collect_group_sums(points: DataFrame, *keys: Column | str) -> list[Row]:
    sums = F.expr(
        f"array({', '.join(f'sum({name})' for name in (*_FEATURE_EXPRESSIONS, 'monetary'))}) AS sums"
    )
    return points.groupBy(*keys).agg(F.expr("count(1) AS size"), sums).collect()


def _compute_group_means(group_sums: Iterable[Row], key: str) -> dict[int, list[float]]:
    """Return each group's centroid followed by its mean spend, in ascending order of group key."""
    totals = defaultdict(float)
    for row in group_sums:
        totals[row[key]] += np.array([row.size, *row.sums])
    return {
        group: (total[1:] / total[0]).tolist()
        for group, total in sorted(totals.items())
    }


def _init_centroids_from_scores(points: DataFrame) -> list[Point]:
    exploded = points.select(
        "*", F.posexplode(F.array(*SCORES)).alias("metric", "score")
    )
    group_sums = _collect_group_sums(exploded, "metric", "score")
    groupings = [
        [row for row in group_sums if row.metric == metric]
        for metric in range(len(SCORES))
    ]

    def compute_explained_ss(grouping: list[Row]) -> float:
        return sum(np.square(row.sums[:-1]).sum() / row.size for row in grouping)

    return [
        mean[:-1]
        for mean in _compute_group_means(
            max(groupings, key=compute_explained_ss), "score"
        ).values()
    ]


def _add_missing_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Add the farthest point as a centroid until there are five, or until every point is a centroid."""
    while len(centroids) < SCORE_LEVELS:
        farthest_sql = f"max(array(array_min({_squared_distances_sql(centroids)}), {', '.join(_FEATURE_EXPRESSIONS)}))"
        squared_distance, *point = points.selectExpr(farthest_sql).first()[0]
        if squared_distance < _ROUNDOFF_TOLERANCE**2:
            break
        centroids = [*centroids, point]
    return centroids


def _squared_distances_sql(centroids: list[Point]) -> str:
    squared_distances = (
        " + ".join(
            f"({axis} - {coord!r}D) * ({axis} - {coord!r}D)"
            for axis, coord in zip(_FEATURE_EXPRESSIONS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"array({', '.join(squared_distances)})"


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances_sql(centroids)
    return F.expr(f"array_position({distances}, array_min({distances}))")
