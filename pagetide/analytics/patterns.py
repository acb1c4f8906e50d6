"""Seasonality across pages: k-means clustering of weekday profiles and PCA of yearly profiles."""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import constant_array
from pagetide.operators.series import (
    daily_views,
    filter_non_negative,
    pack_weekly_views,
)
from pagetide.sources.scratch import materialize, materialized

WEEKDAYS, MONTHS = range(7), range(12)
# Round so that clusters are reproducible regardless of floating-point summation order.
CENTROID_DECIMALS = 12
# Variance in log views below this threshold is floating-point noise from constant series.
VARIANCE_EPSILON = 1e-24


def weekday_profiles(fact: DataFrame, min_observations: int = 8) -> DataFrame:
    """Return each page's ``profile``: mean views per weekday, Monday first, divided by the average of those means."""
    weekday_views = [F.col("views")[day] for day in WEEKDAYS]
    by_page = pack_weekly_views(filter_non_negative(fact)).groupBy("page_id")
    means = by_page.agg(
        F.array(*map(F.avg, weekday_views)).alias("means"),
        F.least(*map(F.count, weekday_views)).alias("values"),
    )
    average = sum(F.col("means")[day] for day in WEEKDAYS) / len(WEEKDAYS)
    eligible_pages = means.withColumn("average", average).filter(
        (F.col("values") >= min_observations) & (F.col("average") > 0)
    )
    return eligible_pages.select(
        "page_id",
        F.transform("means", lambda mean: mean / F.col("average")).alias("profile"),
    )


class _ClusterStats(NamedTuple):
    """Per-cluster sizes, weekday sums and counts of newly assigned profiles, sorted by cluster ID."""

    ids: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    moved: np.ndarray


def _collect_cluster_stats(assignments: DataFrame) -> _ClusterStats:
    sums = F.array(*[F.sum(F.col("profile")[day]) for day in WEEKDAYS])
    rows = (
        assignments.groupBy("group")
        .agg(F.count("*"), sums, F.count_if("moved"))
        .collect()
    )
    return _ClusterStats(*map(np.array, zip(*sorted(rows))))


def _compute_centroids(stats: _ClusterStats) -> np.ndarray:
    return (stats.sums / stats.sizes[:, None]).round(CENTROID_DECIMALS)


def _initial_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Return the mean profiles of equal-sized buckets of pages, ordered by weekend traffic share and then by ID.

    A page's global row number is its row number within its range partition plus the sizes of earlier partitions.
    """
    sort_keys = (F.col("profile")[5] + F.col("profile")[6], F.col("page_id"))
    partitioned = profiles.repartitionByRange(*sort_keys).withColumn(
        "range", F.spark_partition_id()
    )
    with materialized(partitioned) as partitioned:
        partition_sizes = dict(partitioned.groupBy("range").count().collect())
        offsets = list(
            accumulate(
                (
                    partition_sizes.get(partition_id, 0)
                    for partition_id in range(max(partition_sizes) + 1)
                ),
                initial=0,
            )
        )
        local_row_number = F.row_number().over(
            Window.partitionBy("range").orderBy(*sort_keys)
        )
        global_row_number = (
            constant_array(offsets, "bigint")[F.col("range")] + local_row_number
        )
        bucket_size, remainder = divmod(offsets[-1], num_clusters)
        bucket_id = sum(
            (F.col("position") > index * bucket_size + min(index, remainder)).cast(
                "int"
            )
            for index in range(num_clusters)
        )
        assignments = partitioned.withColumn("position", global_row_number).withColumns(
            {"group": bucket_id, "moved": F.lit(False)}
        )
        return _compute_centroids(_collect_cluster_stats(assignments))


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return the squared Euclidean distance from a row's profile to each centroid."""
    distance_exprs = [
        " + ".join(f"pow(profile[{day}] - {centroid[day]}D, 2)" for day in WEEKDAYS)
        for centroid in centroids.tolist()
    ]
    return F.array(*map(F.expr, distance_exprs))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    return (
        F.array_position(
            _squared_distances(centroids), F.array_min(_squared_distances(centroids))
        )
        - 1
    )


def _add_farthest_centroid(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Append the profile farthest from its nearest centroid as a new centroid, unless that distance is negligible."""
    distances = profiles.withColumn("gap", F.array_min(_squared_distances(centroids)))
    farthest = distances.orderBy(F.desc("gap"), "page_id").first()
    return (
        np.vstack([centroids, farthest.profile])
        if farthest.gap > 10.0**-CENTROID_DECIMALS
        else centroids
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Cluster weekday profiles with k-means and return each page's cluster and squared distance to its centroid.

    Centroids are initialised by bucketing on weekend traffic share, so no random seed is needed and iterations can
    only improve on that split. Stops when the fraction of pages closer to another centroid is at most ``tolerance``.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.select(
            "page_id",
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("squared_distance"),
        )
    centroids = _initial_centroids(profiles, num_clusters)
    cluster_id = F.lit(-1)
    while True:
        nearest_id = _nearest_centroid(centroids)
        stats = _collect_cluster_stats(
            profiles.withColumns(
                {"group": nearest_id, "moved": nearest_id != cluster_id}
            )
        )
        if stats.moved.sum() <= tolerance * stats.sizes.sum():
            break
        # If a cluster is empty, reinitialise its centroid and renumber the remaining clusters.
        cluster_id = (
            F.array_position(F.lit(stats.ids.tolist()), nearest_id).cast("int") - 1
        )
        centroids = (
            _compute_centroids(stats)
            if len(stats.ids) == num_clusters
            else _add_farthest_centroid(profiles, _compute_centroids(stats))
        )
    clustered = profiles.withColumn("cluster_id", cluster_id)
    return clustered.select(
        "page_id",
        "cluster_id",
        _squared_distances(centroids)[F.col("cluster_id")].alias("squared_distance"),
    )


def yearly_shapes(fact: DataFrame) -> DataFrame:
    """Return the mean-centred logs of monthly mean views (``shape``) per page and year with data in every month."""
    daily = daily_views(filter_non_negative(fact)).withColumn(
        "month", F.month("view_date") - 1
    )
    log_means = [
        F.log1p(F.avg(F.when(F.col("month") == month, F.col("views"))))
        for month in MONTHS
    ]
    page_years = daily.groupBy("page_id", F.year("view_date").alias("year")).agg(
        F.array(*log_means).alias("levels")
    )
    complete_years = page_years.withColumn(
        "average", sum(F.col("levels")[month] for month in MONTHS) / len(MONTHS)
    ).dropna()
    return complete_years.select(
        "page_id",
        "year",
        F.transform("levels", lambda level: level - F.col("average")).alias("shape"),
    )


def _covariance(yearly_profiles: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of yearly profiles and their covariance matrix, aggregating one group per matrix row."""
    covariances = F.array(
        *[F.covar_pop("value", F.col("shape")[month]) for month in MONTHS]
    )
    rows = sorted(
        yearly_profiles.select("shape", F.posexplode("shape").alias("month", "value"))
        .groupBy("month")
        .agg(F.count("*").alias("shapes"), covariances.alias("covariances"))
        .collect()
    )
    return rows[0].shapes if rows else 0, np.array([row.covariances for row in rows])


def seasonal_components(fact: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the top principal components of the yearly profiles, with a monthly ``loading`` and a ``variance_share``.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Returns no rows if there are
    too few profiles or they are all identical.
    """
    num_observations, covariance = _covariance(yearly_shapes(fact))
    components = []
    if num_observations > num_components and covariance.trace() > VARIANCE_EPSILON:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for eigenvalue, eigenvector in zip(
            eigenvalues[::-1][:num_components], eigenvectors.T[::-1]
        ):
            sign = np.sign(
                eigenvector[np.abs(eigenvector).round(CENTROID_DECIMALS).argmax()]
            )
            components.append(
                {
                    "loadings": (sign * eigenvector).tolist(),
                    "share": max(eigenvalue, 0.0) / covariance.trace(),
                }
            )
    components_array = constant_array(
        components, "struct<loadings: array<double>, share: double>"
    )
    return (
        fact.sparkSession.range(1)
        .select(F.posexplode(components_array).alias("index", "component"))
        .select(
            "index",
            "component.share",
            F.posexplode("component.loadings").alias("month", "loading"),
        )
        .selectExpr(
            "index + 1 AS component",
            "month + 1 AS month_of_year",
            "loading",
            "share AS variance_share",
        )
    )
