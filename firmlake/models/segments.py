"""Cluster companies by capital and partner count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.scratch import save


def segment_companies(
    indicators: DataFrame, n_segments: int = 6, n_init: int = 3
) -> DataFrame:
    """Assign each company row with non-negative capital to one of ``n_segments`` k-means clusters.

    The features are the standardised logarithms of capital and partner count. Segments are numbered in order of
    centroid capital. K-means runs on the distinct points weighted by row count, which gives the same centroids
    at lower cost. The best of ``n_init`` runs is used.
    """
    features = {"x": F.log1p("capital_social"), "y": F.log1p("qtde_socios")}
    moments = {
        name: F.array(F.avg(feature), F.stddev_pop(feature))
        for name, feature in features.items()
    }
    eligible = indicators.where(F.col("capital_social") >= 0).select(
        "cnpj", "capital_social", "qtde_socios"
    )
    companies = save(eligible, **moments)
    if not companies.n_rows:
        return companies.frame.withColumn("segment", F.lit(0))
    points = companies.frame.withColumns(
        {
            name: _standardize(feature, *companies.metrics[name])
            for name, feature in features.items()
        }
    )

    weighted_points = points.groupBy(*features).agg(F.count("*").alias("weight"))
    train_df = save(
        weighted_points.select(
            array_to_vector(F.array(*features)).alias("features"), "weight"
        )
    ).frame
    estimators = [
        KMeans(k=n_segments, weightCol="weight", maxIter=100, tol=1e-3, seed=seed)
        for seed in range(n_init)
    ]
    best_model = min(
        (estimator.fit(train_df) for estimator in estimators),
        key=lambda model: model.summary.trainingCost,
    )

    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids)
    )
    segment = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return points.withColumn("segment", segment).drop(*features)


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / (stddev or 1.0)
