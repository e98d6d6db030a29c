"""Cluster assignment groups into peer sets, so that rankings compare similar groups."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit

from deskmart.functions.expressions import ROWS
from deskmart.marts import measures
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate
from deskmart.session import materialize, run_concurrently

NUM_CLUSTERS = 5

_STARTS_AT_ONCE, _MAX_STARTS = 4, 40
_PROFILES_PER_TASK = 100_000


def assign_peer_clusters(
    profiles: DataFrame, key: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a 1-based `peer_set` cluster ID, using the best of several k-means runs on all columns except `key`."""
    feature_array = array(*(name for name in profiles.columns if name != key))
    profiles = materialize(profiles)
    distinct_points = sorted(
        row[0]
        for row in profiles.select(feature_array).distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = lit(distinct_points).cast("array<array<double>>")
        return profiles.withColumn(
            "peer_set", array_position(centroids, feature_array).cast("int")
        )

    # Seeded runs are reproducible only with the same partitioning and row order, so derive both from the data.
    partitioned = profiles.repartition(
        profiles.count() // _PROFILES_PER_TASK + 1, key
    ).sortWithinPartitions(key)
    points = materialize(
        partitioned.withColumn("features", array_to_vector(feature_array))
    )
    predictions = _fit_best_model(points, num_clusters).transform(points)
    return predictions.select(
        *profiles.columns, (col("prediction") + 1).alias("peer_set")
    )


def group_peer_clusters(
    spark: SparkSession, data_dir: str, sets: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the group mart's assignment groups by category mix and share of urgent tickets."""
    counts = {**measures.CATEGORY_COUNTS, "urgent_incidents": measures.URGENT_COUNT}
    shares = {
        name.replace("_incidents", "_share"): f"{count} / {ROWS}"
        for name, count in counts.items()
    }
    tickets = read_staged(spark, data_dir).filter(measures.HAS_GROUP)
    groups = aggregate(tickets, ["assignment_group"], tickets=ROWS, **shares)
    return assign_peer_clusters(
        groups.filter(measures.meets_min_group_size("tickets")).drop("tickets"),
        "assignment_group",
        sets,
    )


def _fit_best_model(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model that has no empty clusters."""
    for first_seed in range(0, _MAX_STARTS, _STARTS_AT_ONCE):
        seeds = range(first_seed, first_seed + _STARTS_AT_ONCE)
        estimators = (
            KMeans(
                k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300, tol=1e-6
            )
            for seed in seeds
        )
        models = run_concurrently(
            points.sparkSession,
            (partial(estimator.fit, points) for estimator in estimators),
        )
        valid_models = [model for model in models if all(model.summary.clusterSizes)]
        if valid_models:
            return min(
                valid_models, key=lambda model: round(model.summary.trainingCost, 6)
            )
    raise ArithmeticError(
        f"none of {_MAX_STARTS} starts gave {num_clusters} non-empty peer sets"
    )
