"""Cluster operators into peer groups by size and complaint rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.indicators.panel import get_latest_operator_months
from afluente.stages import materialize, save_table

FEATURE_COLUMNS = ("log_size", "log_complaints")

_MAX_KMEANS_ATTEMPTS = 10


def find_peer_groups(
    operator_months: DataFrame, path: str, n_groups: int = 4
) -> DataFrame:
    """Assign each operator a ``peer_group`` using k-means on standardized features.

    ``log_size`` is the log of mean beneficiaries, and ``log_complaints`` is ``log1p`` of complaints
    per 10,000 beneficiaries. Each group's centroid is saved to the table at ``path``, along with the
    means and standard deviations needed to scale a new operator's features.
    """
    valid_months = get_latest_operator_months(operator_months).filter(
        "beneficiaries > 0 AND complaints >= 0"
    )
    features = materialize(
        valid_months.groupBy("operator_id").agg(
            F.expr("ln(sum(beneficiaries) / count(*)) AS log_size"),
            F.expr(
                "log1p(10000D * sum(complaints) / sum(beneficiaries)) AS log_complaints"
            ),
        )
    )
    means, stddevs = features.select(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(
            *(
                F.expr(f"IF(min({name}) < max({name}), stddev_pop({name}), 0D)")
                for name in FEATURE_COLUMNS
            )
        ),
    ).first()
    scaled_features = F.array(
        *(
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs, strict=True)
        )
    )
    points = features.withColumn("point", scaled_features)
    centroids = F.lit(_fit_centroids(points, n_groups)).cast("array<array<double>>")
    scaling_columns = {
        "means": F.lit(means).cast("array<double>"),
        "deviations": F.lit(stddevs),
    }
    groups = points.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(centroids).alias("peer_group", "centre")
    )
    save_table(groups.withColumns(scaling_columns), path)
    return points.select(
        "operator_id",
        *FEATURE_COLUMNS,
        _nearest_centroid_index(centroids).alias("peer_group"),
    )


def _fit_centroids(points: DataFrame, n_groups: int) -> list[list[float]]:
    """Return the centroids of non-empty clusters, sorted by ascending operator size."""
    point_counts = materialize(points.groupBy("point").count())
    sample_rows = point_counts.head(n_groups + 1)
    if len(sample_rows) <= n_groups:
        return sorted(row.point for row in sample_rows)
    vectors = point_counts.withColumn("point", array_to_vector("point"))
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            featuresCol="point", weightCol="count", k=n_groups, seed=seed, maxIter=200
        ).fit(vectors)
        if sum(map(bool, model.summary.clusterSizes)) == n_groups:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means left a group empty in each of {_MAX_KMEANS_ATTEMPTS} attempts"
    )


def _nearest_centroid_index(centroids: Column) -> Column:
    def distance(centroid: Column) -> Column:
        return F.hypot(centroid[0] - F.col("point")[0], centroid[1] - F.col("point")[1])

    candidates = F.transform(
        centroids,
        lambda centroid, index: F.struct(distance(centroid), index.alias("index")),
    )
    return F.array_min(candidates)["index"]
