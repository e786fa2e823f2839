"""Segment listeners by the time of day they listen."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.clock import DAY_MS
from playlake.functions.columns import floor_div
from playlake.storage.workspace import materialize

# Equal-length parts of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def day_part_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each user's plays in each part of the day."""
    day_part = floor_div(F.pmod("ts", F.lit(DAY_MS)), DAY_MS // len(DAY_PARTS))
    shares = (
        F.avg((day_part == i).cast("int")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    )
    return filter_plays(events, "user_id", "ts").groupBy("user_id").agg(*shares)


def segment_listeners(
    events: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each user's day-part shares and zero-based k-means cluster ID (`segment`)."""
    users = materialize(day_part_shares(events), "day-parts")
    # KMeans fails with fewer than two distinct points, so assign all users to one segment.
    if len(users.select(*DAY_PARTS).distinct().take(2)) < 2:
        return users.withColumn("segment", F.lit(0))
    user_features = users.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))
    k_means = KMeans(
        k=n_segments, seed=seed, initSteps=5, tol=1e-3, predictionCol="segment"
    )
    return k_means.fit(user_features).transform(user_features).drop("features")
