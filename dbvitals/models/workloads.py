"""Cluster instances by workload so that each cluster can share a tuning profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.session import run_concurrently
from dbvitals.sources.scratch import materialize

FEATURE_COLUMNS = ("write_share", "log_ms", "miss_share")

_WRITE_STATEMENT_PATTERN = r"(?i)^\s*(?:INSERT|UPDATE|DELETE)"
# Round features so that floating-point summation noise does not affect distances.
_DECIMAL_PLACES = 11


def compute_workload_features(query_log: DataFrame) -> DataFrame:
    """Compute each instance's write ratio, mean of ln(1 + ms) and cache miss ratio."""
    executions_df = query_log.filter(
        "query_text IS NOT NULL AND exec_ms IS NOT NULL"
    ).select(
        "exec_id",
        "instance_id",
        F.col("query_text")
        .rlike(_WRITE_STATEMENT_PATTERN)
        .cast("int")
        .alias("is_write"),
        "exec_ms",
        F.coalesce("shared_blks_hit", F.lit(0.0)).alias("hit"),
        F.coalesce("shared_blks_read", F.lit(0.0)).alias("read"),
    )
    miss_share = F.try_divide(F.sum("read"), F.sum("hit") + F.sum("read"))
    by_instance = executions_df.distinct().groupBy("instance_id")
    return by_instance.agg(
        F.avg("is_write").alias("write_share"),
        F.avg(F.log1p("exec_ms")).alias("log_ms"),
        F.coalesce(miss_share, F.lit(0.0)).alias("miss_share"),
    )


def _standardise_features(features_df: DataFrame) -> Column:
    """Scale features to zero mean and unit variance across instances. Constant ones become 0."""
    values = [F.round(name, _DECIMAL_PLACES) for name in FEATURE_COLUMNS]
    stats = (F.struct(F.avg(v), F.stddev_pop(v), F.min(v) < F.max(v)) for v in values)
    scaled = (
        (value - mean) / stddev if has_variance else F.lit(0.0)
        for value, (mean, stddev, has_variance) in zip(
            values, features_df.agg(*stats).first()
        )
    )
    return F.array(*scaled)


def _fit_best_k_means(
    points_df: DataFrame, num_clusters: int, restarts: int
) -> KMeansModel:
    """Fit k-means with several seeds and select by fewest empty clusters, then lowest cost."""

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        # One init step per cluster finds enough distinct centroids even with many duplicate points.
        k_means = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-3
        )
        model = k_means.fit(points_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_non_empty, model.summary.trainingCost, model

    results = run_concurrently(points_df.sparkSession, fit, range(restarts))
    return min(results, key=lambda result: result[:2])[2]


def cluster_instance_workloads(
    query_log: DataFrame, num_clusters: int = 4, restarts: int = 5
) -> DataFrame:
    """Return each instance's features and `cluster_id`, using k-means on standardised features.

    If there are at most `num_clusters` distinct points, each gets its own cluster.
    """
    features_df = materialize(compute_workload_features(query_log))
    points_df = features_df.withColumn("point", _standardise_features(features_df))
    distinct_points = points_df.select("point").distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        centroids = F.lit(sorted(row.point for row in distinct_points)).cast(
            "array<array<double>>"
        )
        cluster_id = F.array_position(centroids, F.col("point")) - 1
    else:
        points_df = points_df.withColumn("features", array_to_vector(F.col("point")))
        points_df = _fit_best_k_means(points_df, num_clusters, restarts).transform(
            points_df
        )
        cluster_id = F.col("prediction")
    return points_df.select(
        *features_df.columns, cluster_id.cast("int").alias("cluster_id")
    )
