"""Transformations that build the dimension tables from song records and plays.

The four star schema dimensions preserve the raw source values, so none has a unique key.
For joins, use the cleaned artist records from `agreed_artists`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.clock import (
    format_timestamp,
    utc_day,
    utc_hour,
    truncate_to_second,
    year_and_month,
)
from playlake.functions.columns import most_frequent
from playlake.functions.geo import is_valid_position
from playlake.operators.repeat import repeat_rows
from playlake.plans.lake import MONTH_PARTITION_COLUMNS
from playlake.sources.schemas import SONG_COLUMNS


def deduplicate_song_records(records: DataFrame) -> DataFrame:
    """Deduplicate song records. Malformed ones parse to all nulls, so compare their raw text."""
    if "malformed" not in records.columns:
        return records.select(*SONG_COLUMNS).distinct()
    malformed_text = F.when(F.col("malformed"), F.col("text"))
    return (
        records.select(*SONG_COLUMNS, malformed_text).distinct().select(*SONG_COLUMNS)
    )


def get_song_versions(records: DataFrame) -> DataFrame:
    """Return one row per distinct version of a song, with source values unchanged."""
    return records.select(
        "song_id", "title", "artist_id", "year", "duration"
    ).distinct()


def build_songs_dim(records: DataFrame) -> DataFrame:
    """Build songs_dim from the distinct song versions.

    Empty artist IDs are converted to null because `artist_id` is a partition column, and
    partition paths cannot distinguish an empty string from null.
    """
    return get_song_versions(records).withColumns(
        {
            "artist_id": F.nullif("artist_id", F.lit("")),
            "year": F.col("year").try_cast("int"),
        }
    )


def build_artists_dim(unique_records: DataFrame) -> DataFrame:
    """Build artists_dim with one row per distinct song record, so artists can repeat."""
    attributes = ("name", "location", "latitude", "longitude")
    return unique_records.select(
        "artist_id", *(F.col(f"artist_{c}").alias(c) for c in attributes)
    )


def build_users_dim(plays: DataFrame) -> DataFrame:
    """Build users_dim with one row per distinct user ID, name, gender and level in `plays`."""
    users = plays.select(
        "user_id", "firstname", "lastname", "gender", "level"
    ).distinct()
    return users.withColumnsRenamed(
        {"firstname": "first_name", "lastname": "last_name"}
    )


def count_plays_by_second(plays: DataFrame) -> DataFrame:
    """Return `n_plays` per start `second`. Plays without a timestamp are counted under null."""
    return plays.groupBy(truncate_to_second("ts").alias("second")).agg(
        F.count("*").alias("n_plays")
    )


def build_date_dim(plays: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Build date_dim with one row per play, clustered by month and sorted by time for writing.

    Only per-second counts are shuffled, and skewed seconds are expanded across multiple tasks.
    The timestamp string and date parts are derived after the shuffle, before rows are repeated.
    Pass `counts` to reuse a precomputed result of `count_plays_by_second`.
    """
    per_second = count_plays_by_second(plays) if counts is None else counts
    with_month = per_second.withColumns(year_and_month("second"))
    day = utc_day("second")
    date_parts = {
        "start_time": format_timestamp("second"),
        "hour": utc_hour("second"),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "weekday": F.dayofweek(day),
    }
    expanded = repeat_rows(
        with_month, "n_plays", MONTH_PARTITION_COLUMNS, ["second"], date_parts
    )
    return expanded.select(
        "start_time", "hour", "day", "week", "month", "year", "weekday"
    )


def agreed_artists(records: DataFrame) -> DataFrame:
    """Return one row per artist ID with its most frequent name, location and coordinates."""
    position = F.struct(
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    cleaned = deduplicate_song_records(records.filter(F.col("artist_id") != "")).select(
        "artist_id",
        "song_id",
        F.nullif("artist_name", F.lit("")).alias("name"),
        F.nullif("artist_location", F.lit("")).alias("location"),
        F.when(
            is_valid_position("artist_latitude", "artist_longitude"), position
        ).alias("position"),
    )
    grouping_sets = [["artist_id", c] for c in cleaned.columns[1:]]
    value_counts = cleaned.groupingSets(grouping_sets, *cleaned.columns).agg(
        F.count("*").alias("votes")
    )
    artists = value_counts.groupBy("artist_id").agg(
        *(most_frequent(c, "votes").alias(c) for c in ("name", "location", "position")),
        F.count("song_id").alias("n_songs"),
    )
    return artists.select("artist_id", "name", "location", "position.*", "n_songs")
