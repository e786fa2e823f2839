"""Audience reports: listener segments and activity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.activity import filter_plays, sum_song_seconds
from playlake.functions.clock import format_month, utc_day, utc_hour, truncate_to_second
from playlake.functions.columns import most_frequent
from playlake.operators.cube import distinct_cube
from playlake.operators.stack import union_all
from playlake.storage.table import ParquetTable

SKETCHES_DDL = "artist string, month string, sketch binary"
# 2**14 registers give a standard error below 1% and use at most 16 KB.
HLL_LG_CONFIG_K = 14


def aggregate_by_weekday_and_hour(events: DataFrame) -> DataFrame:
    """Count plays and distinct listeners by level, weekday (1 is Sunday) and hour."""
    truncated_ts = truncate_to_second("ts")
    weekday = F.dayofweek(utc_day(truncated_ts)).alias("weekday")
    hour = utc_hour(truncated_ts).alias("hour")
    hourly_counts = (
        filter_plays(events, "ts")
        .groupBy("level", weekday, hour)
        .agg(
            F.count("*").alias("n_plays"), F.count_distinct("user_id").alias("n_users")
        )
    )
    level_plays = F.sum("n_plays").over(Window.partitionBy("level"))
    return hourly_counts.withColumn("share", F.col("n_plays") / level_plays)


def build_audience_cube(events: DataFrame) -> DataFrame:
    """Build a cube of exact play, title and listener counts by month, level, gender and platform.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 respectively.
    """
    dimensions = ("month", "level", "gender", "platform")
    platform = F.nullif(
        F.regexp_extract("useragent", r"\A[^(]*\(([A-Za-z]+)", 1), F.lit("")
    )
    plays = filter_plays(events).withColumns(
        {"month": format_month("ts"), "platform": platform}
    )
    metric_cubes = (
        distinct_cube(plays, dimensions, column).toDF(
            "rolled_up", *dimensions, "n_plays", name
        )
        for column, name in (("song", "n_titles"), ("user_id", "n_users"))
    )
    cells = union_all(metric_cubes).groupBy("rolled_up", *dimensions)
    return cells.agg(
        *(F.max(name).alias(name) for name in ("n_plays", "n_titles", "n_users"))
    )


def summarize_yearly_listening(events: DataFrame) -> DataFrame:
    """Summarize play volume, distinct and new titles, and top song and artist per user and year."""
    plays = filter_plays(events, "user_id", "ts").withColumn(
        "year", F.year(utc_day("ts"))
    )
    title_stats = plays.groupBy("user_id", "year", "song").agg(
        F.count("*").alias("count"), sum_song_seconds().alias("seconds")
    )
    first_year = F.min("year").over(Window.partitionBy("user_id", "song"))
    yearly_stats = (
        title_stats.withColumn(
            "is_new", F.isnotnull("song") & (F.col("year") == first_year)
        )
        .groupBy("user_id", "year")
        .agg(
            F.sum("count").alias("n_plays"),
            F.sum("seconds").alias("seconds"),
            F.count("song").alias("n_titles"),
            F.count_if("is_new").alias("n_new_titles"),
            most_frequent("song", "count").alias("top_song"),
        )
    )
    artist_counts = (
        plays.groupBy("user_id", "year", "artist").count().groupBy("user_id", "year")
    )
    top_artists = artist_counts.agg(
        most_frequent("artist", "count").alias("top_artist")
    )
    return yearly_stats.join(top_artists, ["user_id", "year"])


def write_listener_sketches(events: DataFrame, table: ParquetTable) -> None:
    """Write a mergeable HyperLogLog sketch of listeners for each artist and month."""
    plays = filter_plays(events, "user_id", "ts", "artist")
    # Deduplicate listeners first, so each sketch is built once instead of once per task.
    listeners = plays.select(
        "artist", format_month("ts").alias("month"), "user_id"
    ).distinct()
    sketch = F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")
    table.replace(listeners.groupBy("artist", "month").agg(sketch))


def estimate_distinct_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and month, with an all-time rollup as month `all`."""
    merged = sketches.groupBy("artist").agg(F.hll_union_agg("sketch").alias("sketch"))
    all_sketches = sketches.unionByName(merged.withColumn("month", F.lit("all")))
    return all_sketches.select(
        "artist", "month", F.hll_sketch_estimate("sketch").alias("listeners")
    )
