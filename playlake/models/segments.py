"""Cluster listeners by the time of day at which they listen."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import utc_hour
from playlake.plans.events import filter_plays, user_rows
from playlake.scratch import materialize

# Six-hour buckets, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def day_part_shares(log: DataFrame) -> DataFrame:
    """Return the fraction of each user's distinct play timestamps in each day part."""
    play_times = user_rows(filter_plays(log)).select("user_id", "ts").distinct()
    day_part = F.floor(utc_hour("ts") / (24 / len(DAY_PARTS)))
    shares = (
        F.avg((day_part == i).cast("int")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    )
    return play_times.groupBy("user_id").agg(*shares)


def segment_listeners(
    log: DataFrame, num_segments: int = 4, seed: int = 1, max_iterations: int = 300
) -> DataFrame:
    """Return each user's day-part shares with a zero-based k-means `segment`.

    Raises RuntimeError if k-means does not converge before `max_iterations`.
    """
    shares = materialize(day_part_shares(log))
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    features = shares.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=max_iterations, predictionCol="segment"
    )
    model = k_means.fit(features)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"The segments did not converge in {max_iterations} iterations"
        )
    return model.transform(features).drop("features")
