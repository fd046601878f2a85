"""Cluster locations by their daily PM2.5 profile."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    hour,
    lit,
    median,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
)

from hazelake.lake.gold import drop_null_locations
from hazelake.sources.scratch import materialize

log = logging.getLogger(__name__)

BLOCKS_PER_DAY = 6
MIN_WINDOWS_PER_BLOCK = 5
NUM_CLUSTERS = 4

# k-means can converge to a poor local optimum. Try up to MAX_STARTS seeds, stopping early once the
# fraction of unexplained variance is at or below the threshold.
MAX_STARTS = 5
UNEXPLAINED_VARIANCE_THRESHOLD = 0.25


def build_daily_profiles(windows: DataFrame) -> DataFrame:
    """Build a `profile` of mean-normalized four-hour medians for each location with enough data.

    Each median aggregates at most 16 windows per day, regardless of the number of raw readings.
    """
    block = floor(hour("window_start") * BLOCKS_PER_DAY / 24).alias("block")
    block_medians = (
        drop_null_locations(windows)
        .groupBy("location_id", block)
        .agg(median("pm25_avg").alias("level"), count("*").alias("windows"))
        .filter(col("windows") >= MIN_WINDOWS_PER_BLOCK)
    )
    location_levels = block_medians.groupBy("location_id").agg(
        sort_array(collect_list(struct("block", "level")))["level"].alias("levels"),
        avg("level").alias("mean"),
    )
    profile = transform("levels", lambda level: level / col("mean"))
    is_valid = (size("levels") == BLOCKS_PER_DAY) & (col("mean") > 0)
    return location_levels.filter(is_valid).select(
        "location_id", profile.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, model_path: str, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each profile a k-means `cluster` and save the model with its centroids."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    variance = sum(var_pop(col("profile")[block]) for block in range(BLOCKS_PER_DAY))
    total_cost = features_df.agg(variance * count("*")).first()[0]
    if total_cost is None:
        return features_df.select("location_id", "profile", lit(0).alias("cluster"))

    models: list[KMeansModel] = []
    for seed in range(MAX_STARTS):
        models.append(
            KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
                features_df
            )
        )
        if _training_cost(models[-1]) <= UNEXPLAINED_VARIANCE_THRESHOLD * total_cost:
            break
    best_model = min(models, key=_training_cost)
    best_model.write().overwrite().save(model_path)
    log.info(
        "clusters reduce the squared distances from %s to %s",
        total_cost,
        _training_cost(best_model),
    )
    return best_model.transform(features_df).drop("features")


def _training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost
