"""K-means clustering of base covers by age, payment term and log sum assured."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.codes import is_life_cover
from pointmill.functions.columns import alias_columns, row_count, total
from pointmill.workspace import materialise

MAX_CLUSTERS = 50
MAX_ITERATIONS = 20
FEATURES = {"att_age": "att_age", "term2": "term2", "log_cur_sa": "ln(cur_sa)"}

# Covers are binned into a grid first, so k-means iteration cost does not grow with the portfolio.
CELLS_PER_STANDARD_DEVIATION = 20


def filter_clusterable_covers(inforce: DataFrame) -> DataFrame:
    """Return life covers with valid values for all three features."""
    return (
        inforce.filter(is_life_cover(F.col("plan")))
        .filter("cur_sa > 0 AND att_age IS NOT NULL AND term2 IS NOT NULL")
        .selectExpr("polno", "plan", "att_age", "term2", "cur_sa")
    )


def assign_clusters(
    covers: DataFrame, max_clusters: int = MAX_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Fit k-means on the standardised features and add the nearest centroid as `cluster_id`."""
    features = _standardise_features(covers)
    if not features:
        return covers.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        k=max_clusters,
        maxIter=MAX_ITERATIONS,
        seed=seed,
        weightCol="weight",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(materialise(_aggregate_grid_cells(covers, features)))
    vectors = covers.withColumn("features", array_to_vector(F.array(*features)))
    return model.transform(vectors).drop("features")


def _standardise_features(covers: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    stats = covers.selectExpr(
        *(
            f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
            for x in FEATURES.values()
        )
    ).first()
    return [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(FEATURES.values(), stats)
        if has_variance
    ]


def _aggregate_grid_cells(covers: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return the centroid of each non-empty grid cell, with its row count as the weight."""
    cell_keys = {
        f"cell_{axis}": F.floor(feature * CELLS_PER_STANDARD_DEVIATION)
        for axis, feature in enumerate(features)
    }
    centroid = array_to_vector(F.array(*map(F.avg, features)))
    return (
        covers.groupBy(*alias_columns(**cell_keys))
        .agg(*alias_columns(features=centroid, weight=row_count()))
        .sortWithinPartitions(*cell_keys)
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the feature means, row count and total sum assured of each cluster."""
    means = [
        F.expr(f"avg({feature}) AS mean_{name}") for name, feature in FEATURES.items()
    ]
    return clustered.groupBy("cluster_id").agg(
        *means, *alias_columns(row_count=row_count(), total_cur_sa=total("cur_sa"))
    )
