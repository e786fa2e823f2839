"""A type 2 slowly changing dimension of each user's subscription level (free or paid)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.activity import time_bucket, with_user_id
from playlake.operators.windows import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    apply_blocked_window,
)
from playlake.plans.lake import Lake
from playlake.storage.workspace import staged


def _detect_level_changes(events: DataFrame, block: Column) -> DataFrame:
    """Return each user's first observed level and every later change, with their timestamps."""
    user_events = with_user_id(events, "user_id", "ts", "level")
    levels = user_events.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    with_previous = apply_blocked_window(
        levels, ["user_id"], ["ts"], block, before=PreviousValue("level")
    )
    return with_previous.filter(~F.col("level").eqNullSafe(F.col("before"))).drop(
        "before"
    )


def write_level_history(lake: Lake, events: DataFrame) -> None:
    """Write one versioned row per user and period. `valid_to` is the next row's `valid_from`."""
    block = time_bucket(events)
    with staged(_detect_level_changes(events, block), "level-changes") as changes:
        periods = apply_blocked_window(
            changes,
            ["user_id"],
            ["ts"],
            block,
            n_earlier=PrecedingSum(F.lit(1)),
            valid_to=NextValue("ts"),
        )
        lake.level_history.replace(
            periods.withColumns(
                {"version": F.col("n_earlier") + 1, "valid_from": F.col("ts")}
            )
        )
