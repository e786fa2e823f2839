"""Activity log helpers for filtering plays, parsing user IDs and ordering events in a session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.clock import HOUR_MS, SECOND_MS, floor_to_interval
from playlake.functions.columns import all_not_null
from playlake.functions.text import parse_int
from playlake.operators.joins import find_hot_keys, is_hot
from playlake.operators.windows import NextValue, apply_blocked_window

PLAY_PAGE = "NextSong"
ACCOUNT_CLOSED_PAGE = "ConfirmCancel"

# Session IDs are not unique across users, so a session needs a composite key.
SESSION_KEYS = ("user_id", "sessionid")


def with_user_id(events: DataFrame, *required_cols: str) -> DataFrame:
    """Add an integer `user_id` and drop rows with a null in any of `required_cols`."""
    return events.withColumn("user_id", parse_int("userid")).filter(
        all_not_null(*required_cols)
    )


def filter_plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return play events with `user_id` added and non-null `required_cols`. Duplicates are kept."""
    return with_user_id(events.filter(F.col("page") == PLAY_PAGE), *required_cols)


def time_bucket(events: DataFrame) -> Column:
    """Bucket `ts` by hour, or by second for hours that are hot keys.

    The column is non-nullable; otherwise joining on it would add a null filter that prevents
    shuffle reuse.
    """
    hour = floor_to_interval("ts", HOUR_MS)
    second = floor_to_interval("ts", SECOND_MS)
    bucket = F.when(is_hot([hour], find_hot_keys(events, [hour])), second).otherwise(
        hour
    )
    return F.coalesce(bucket, F.lit(-(2**63)))


def sum_song_seconds() -> Column:
    """Sum the full duration of the songs started, ignoring non-positive lengths."""
    return F.sum(F.when(F.col("length") > 0, F.col("length")).otherwise(0.0))


def get_session_transitions(events: DataFrame, item_col: str) -> DataFrame:
    """Return distinct plays with `next_ts` and `next_<item_col>` from the session's next play."""
    play_cols = [*SESSION_KEYS, "ts", item_col]
    plays = filter_plays(events, *play_cols).select(*play_cols).distinct()
    next_play = NextValue(
        F.struct(
            F.col("ts").alias("next_ts"), F.col(item_col).alias(f"next_{item_col}")
        )
    )
    transitions = apply_blocked_window(
        plays, SESSION_KEYS, ["ts", item_col], time_bucket(events), next=next_play
    )
    return transitions.select(*play_cols, "next.*")
