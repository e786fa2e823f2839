"""A denormalized monthly song audience mart, built only from the five stored tables.

Dimension keys are not unique and the facts contain duplicates, so each dimension is deduplicated to
one row per key, and the facts to one row per listen, before joining. The time dimension is reduced
to one row per day, which keeps it small enough to look up weekdays without shuffling the listens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import all_not_null
from playlake.operators.joins import lookup_join
from playlake.plans.lake import MONTH_PARTITION_COLUMNS, Lake
from playlake.storage.workspace import materialize

_WEEKEND_DAYS = (1, 7)


def song_audience(lake: Lake) -> DataFrame:
    """Count listens, weekend listens and distinct users by month, song and gender."""
    facts = lake.songplays.read().filter(all_not_null("song_id"))
    listens = facts.select(
        *MONTH_PARTITION_COLUMNS, "song_id", "user_id", "session_id", "start_time"
    ).distinct()
    day = F.substring_index("start_time", " ", 1).alias("day")
    weekdays = _aggregate_min_by_key(
        lake.date_dim.read().select(day, "weekday"), "day", "weekday"
    )
    user_stats = (
        lookup_join(
            listens.select("*", day), materialize(weekdays, "weekdays"), ["day"], "left"
        )
        .groupBy(*MONTH_PARTITION_COLUMNS, "song_id", "user_id")
        .agg(
            F.count("*").alias("n_listens"),
            F.count_if(F.col("weekday").isin(*_WEEKEND_DAYS)).alias("n_weekend"),
        )
    )
    totals = (
        lookup_join(
            user_stats,
            _aggregate_min_by_key(lake.users_dim.read(), "user_id", "gender"),
            ["user_id"],
            "left",
        )
        .groupBy(*MONTH_PARTITION_COLUMNS, "song_id", "gender")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_listens", "n_weekend")),
            F.count("user_id").alias("n_users"),
        )
    )
    songs = _aggregate_min_by_key(
        lake.songs_dim.read(), "song_id", "title", "artist_id"
    )
    artist_names = _aggregate_min_by_key(lake.artists_dim.read(), "artist_id", "name")
    return lookup_join(
        totals, lookup_join(songs, artist_names, ["artist_id"], "left"), ["song_id"]
    )


def _aggregate_min_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return df.groupBy(key).agg(*(F.min(column).alias(column) for column in columns))
