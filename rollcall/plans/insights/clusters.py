"""Cluster operators by their claim patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key
from rollcall.plans.audit.months import monthly_excess_over_register
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize

_FEATURES = ["mean_use", "breach_share"]
_POINTS_PER_TASK = 100_000
_MAX_ITERATIONS = 300
_SEEDS = range(20)


def _build_claim_features(landing: Landing) -> DataFrame:
    return (
        monthly_excess_over_register(landing)
        .filter(as_date_key("claim_month").isNotNull())
        .filter("licensed_capacity > 0 AND children_claimed IS NOT NULL")
        .groupBy("operator_id")
        .agg(
            F.expr("sum(children_claimed) / sum(licensed_capacity) AS mean_use"),
            F.expr("count_if(excess > 0) / count(*) AS breach_share"),
        )
    )


def _fit_centroids(features_df: DataFrame, clusters: int) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order.

    MLlib's centroid initialization depends on row position. Fitting on weighted distinct points, partitioned
    and sorted by value, makes the result independent of row order and Spark cluster size.
    """
    points_df = features_df.groupBy(*_FEATURES).count()
    distinct_count = points_df.count()
    if distinct_count <= clusters:
        return sorted(list(point) for point in points_df.select(*_FEATURES).collect())

    partitioned_df = points_df.repartition(
        distinct_count // _POINTS_PER_TASK + 1, *_FEATURES
    ).sortWithinPartitions(*_FEATURES)
    vectors_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        partitioned_df
    )
    for seed in _SEEDS:
        model = KMeans(
            k=clusters, weightCol="count", seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS
        ).fit(vectors_df)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means did not converge, or left a cluster empty, from each of {len(_SEEDS)} starts"
    )


def _nearest_centroid_index(centroids: list[list[float]]) -> Column:
    distances = [
        F.hypot(F.col("mean_use") - mean_use, F.col("breach_share") - breach_share)
        for mean_use, breach_share in centroids
    ]
    distance_array = F.array(*distances).cast("array<double>")
    return (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast(
        "int"
    )


@job
def operator_pattern_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3
) -> DataFrame:
    """Cluster operators by claimed capacity utilization and capacity breach rate.

    The k-means clusters are numbered by ascending utilization. They provide a threshold-free check
    on the manually chosen cutoff between noise and persistent breaches.
    """
    features_df = materialize(_build_claim_features(Landing(spark, data_dir)))
    return features_df.withColumn(
        "cluster", _nearest_centroid_index(_fit_centroids(features_df, clusters))
    )
