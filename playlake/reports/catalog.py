"""Catalog usage reports: plays by release decade, popularity distribution and unplayed songs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.columns import floor_div, all_not_null
from playlake.operators.joins import lookup_join


def count_plays_by_decade(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays by level and the decade in which the title was first released."""
    first_year = F.min(F.when(F.col("year") > 0, F.col("year")))
    decade = (first_year - first_year % 10).try_cast("int").alias("decade")
    title_decades = catalog.groupBy(F.col("title").alias("song")).agg(decade)
    play_counts = filter_plays(events, "song").groupBy("level", "song").count()
    decade_counts = (
        lookup_join(play_counts, title_decades, ["song"])
        .groupBy("level", "decade")
        .agg(F.sum("count").alias("n_plays"), F.count("*").alias("n_titles"))
    )
    level_plays = F.sum("n_plays").over(Window.partitionBy("level"))
    return decade_counts.withColumn("share", F.col("n_plays") / level_plays)


def find_unplayed_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return catalog songs whose title has never been played."""
    played_titles = (
        filter_plays(events, "song").select(F.col("song").alias("title")).distinct()
    )
    songs = catalog.select("song_id", "title", "artist_id")
    return lookup_join(songs, played_titles, ["title"], "left_anti").distinct()


def compute_long_tail(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays per popularity percentile of catalog titles, where 1 is the most played.

    Titles with equal play counts are interchangeable, so they are not ranked individually. Only
    the distinct play counts are sorted, and N plays yield fewer than sqrt(2N) + 1 of those.
    """
    titles = (
        catalog.filter(all_not_null("title"))
        .select(F.col("title").alias("song"))
        .distinct()
    )
    play_counts = (
        filter_plays(events, "song").groupBy("song").agg(F.count("*").alias("plays"))
    )
    titles_with_counts = titles.join(play_counts, "song", "left").fillna({"plays": 0})
    histogram = titles_with_counts.groupBy("plays").agg(F.count("*").alias("size"))

    # Each group of tied titles covers the half-open rank range [start, end).
    end_rank = F.sum("size").over(Window.orderBy(F.desc("plays")))
    rank_ranges = histogram.withColumns(
        {
            "start": end_rank - F.col("size"),
            "end": end_rank,
            "n": F.sum("size").over(Window.partitionBy()),
        }
    )
    percentile = F.col("percentile")
    overlapping_percentiles = F.sequence(
        _percentile_of(F.col("start")), _percentile_of(F.col("end") - 1)
    )
    lower_bound = _first_rank_in_percentile(percentile)
    upper_bound = _first_rank_in_percentile(percentile + 1)
    overlap = F.least("end", upper_bound) - F.greatest("start", lower_bound)
    percentile_counts = (
        rank_ranges.withColumn("percentile", F.explode(overlapping_percentiles))
        .filter(overlap > 0)
        .groupBy("percentile")
        .agg(
            F.sum(overlap).alias("n_titles"),
            F.sum(overlap * F.col("plays")).alias("n_plays"),
        )
    )
    cumulative_plays = F.sum("n_plays").over(Window.orderBy("percentile"))
    total_plays = F.sum("n_plays").over(Window.partitionBy())
    return percentile_counts.withColumn(
        "cumulative_share", F.try_divide(cumulative_plays, total_plays)
    )


def _percentile_of(rank: Column) -> Column:
    return (floor_div(100 * rank, F.col("n")) + 1).cast("int")


def _first_rank_in_percentile(percentile: Column) -> Column:
    return floor_div((percentile - 1) * F.col("n") + 99, 100)
