"""K-means clustering of rows by a numeric feature array."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from landfall.concurrency import run_concurrently
from landfall.functions.sqltext import exprs
from landfall.operators.snapshots import lookup_side, create_snapshot


def cluster_rows(
    df: DataFrame, num_clusters: int, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Add `cluster` and `distance` columns to rows with a `features` array of finite values.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` runs is
    used. Non-empty clusters are numbered from 0 in ascending order of mean feature value.
    `distance` is the Euclidean distance to the centroid of the cluster's members.
    """
    snapshot = create_snapshot(df, width="max(size(features))")
    if not snapshot.rows:
        return snapshot.frame.selectExpr("*", "0 AS cluster", "0D AS distance")
    vectors_df = snapshot.frame.withColumn("vector", array_to_vector("features"))
    kmeans = KMeans(
        k=num_clusters, featuresCol="vector", predictionCol="found", solver="row"
    )
    fit_tasks = (
        partial(kmeans.fit, vectors_df, {kmeans.seed: seed + run})
        for run in range(num_runs)
    )
    models = run_concurrently(df.sparkSession, fit_tasks)
    predictions_df = min(
        models, key=lambda model: model.summary.trainingCost
    ).transform(vectors_df)

    dimensions = range(snapshot.measures["width"])
    centroid_expr = f"array({', '.join(f'avg(features[{i}])' for i in dimensions)})"
    sort_expr = " + ".join(f"centre[{i}]" for i in dimensions)
    # The unpartitioned window is safe because its input has only one row per cluster.
    centroids_df = (
        predictions_df.groupBy("found")
        .agg(*exprs(f"{centroid_expr} AS centre"))
        .selectExpr(
            "*", f"row_number() OVER (ORDER BY {sort_expr}, found) - 1 AS cluster"
        )
    )
    squared_distance_expr = " + ".join(
        f"pow(features[{i}] - centre[{i}], 2)" for i in dimensions
    )
    return (
        predictions_df.join(lookup_side(centroids_df), "found")
        .selectExpr("*", f"sqrt({squared_distance_expr}) AS distance")
        .drop("found", "vector", "centre")
    )
