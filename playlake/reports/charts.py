"""Song and artist rankings.

Plays are always pre-aggregated by title before the catalog join to avoid skew: a popular title
joins as a few rows rather than as a tenth of the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.clock import utc_day, year_and_month
from playlake.functions.columns import all_not_null
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import top_k
from playlake.plans.lake import Lake


def _get_distinct_title_pairs(catalog: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null pairs of title (aliased as `song`) and `column`."""
    valid_songs = catalog.filter(all_not_null("title", column))
    return valid_songs.select(F.col("title").alias("song"), column).distinct()


def _get_title_artist_pairs(catalog: DataFrame) -> DataFrame:
    return _get_distinct_title_pairs(
        catalog.filter(F.col("artist_id") != ""), "artist_id"
    )


def build_weekly_chart(
    events: DataFrame, catalog: DataFrame, top_n: int = 20
) -> DataFrame:
    """Rank each week's most played songs, with their previous week's rank and weeks on chart."""
    day = utc_day("ts")
    week_start = F.date_sub(day, F.weekday(day)).alias("week_start")
    title_plays = filter_plays(events, "ts", "song").groupBy(week_start, "song").count()
    by_week_and_song = lookup_join(
        title_plays, _get_distinct_title_pairs(catalog, "song_id"), ["song"]
    ).groupBy("week_start", "song_id")
    song_plays = by_week_and_song.agg(F.sum("count").alias("n_plays"))
    chart = top_k(song_plays, ["week_start"], [F.desc("n_plays"), "song_id"], top_n)

    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(song_window) == F.date_sub(
        "week_start", 7
    )
    return chart.select(
        "week_start",
        "place",
        "song_id",
        "n_plays",
        F.when(charted_last_week, F.lag("place").over(song_window)).alias(
            "previous_place"
        ),
        F.count("*").over(song_window).alias("weeks_on_chart"),
    )


def get_top_artists_by_location(
    events: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most played artists in each listener location."""
    play_counts = (
        filter_plays(events, "location", "song")
        .groupBy("location", "song", "user_id")
        .count()
    )
    artist_stats = (
        lookup_join(play_counts, _get_title_artist_pairs(catalog), ["song"])
        .groupBy("location", "artist_id")
        .agg(
            F.sum("count").alias("n_plays"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    top_artists = top_k(
        artist_stats, ["location"], [F.desc("n_plays"), "artist_id"], top_n
    )
    return top_artists.select("location", "place", "artist_id", "n_plays", "n_users")


def compute_listening_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each artist's monthly listening time in seconds and share of the monthly total.

    Listening time is split evenly among artists who share a title.
    """
    plays = filter_plays(events, "ts", "song").filter(F.col("length") > 0)
    title_totals = (
        plays.withColumns(year_and_month("ts"))
        .groupBy("year", "month", "song")
        .agg(F.sum("length").alias("seconds"))
    )
    title_artists = _get_title_artist_pairs(catalog)
    artist_counts = title_artists.groupBy("song").agg(F.count("*").alias("n_artists"))
    matched_titles = title_totals.join(artist_counts, "song")
    monthly_totals = matched_titles.groupBy("year", "month").agg(
        F.sum("seconds").alias("month_seconds")
    )
    artist_totals = (
        lookup_join(title_artists, matched_titles, ["song"])
        .groupBy("year", "month", "artist_id")
        .agg(F.sum(F.col("seconds") / F.col("n_artists")).alias("seconds"))
    )
    share = (F.col("seconds") / F.col("month_seconds")).alias("share")
    return lookup_join(artist_totals, monthly_totals, ["year", "month"]).select(
        *artist_totals.columns, share
    )


def summarize_month_by_artist(lake: Lake, year: int, month: int) -> DataFrame:
    """Aggregate one month of stored facts by artist and level, reading only that partition.

    artists_dim contains duplicate artists, so it is reduced to one name per artist before the join.
    """
    grouped_facts = lake.songplays.read_partitions([(year, month)]).groupBy(
        "artist_id", "level"
    )
    counts = grouped_facts.agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
    artist_names = (
        lake.artists_dim.read().groupBy("artist_id").agg(F.min("name").alias("name"))
    )
    enriched = lookup_join(counts, artist_names, ["artist_id"], "left")
    return enriched.select("artist_id", "level", "name", "n_rows", "n_users")
