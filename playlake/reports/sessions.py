"""Session metrics: duration, activity, skips and reactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import (
    PLAY_PAGE,
    SESSION_KEYS,
    filter_plays,
    get_session_transitions,
    time_bucket,
    with_user_id,
)
from playlake.functions.clock import SECOND_MS, year_and_month
from playlake.operators.windows import PreviousValue, apply_blocked_window

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, activity counts, and entry and exit pages."""
    is_play = F.col("page") == PLAY_PAGE
    sort_key = F.struct("ts", "iteminsession", "page")
    per_title = (
        with_user_id(events, *SESSION_KEYS, "ts")
        .groupBy(*SESSION_KEYS, F.when(is_play, F.col("song")).alias("title"))
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("n_events"),
            F.count_if(is_play).alias("n_plays"),
        )
    )
    first_event = F.min("first")
    last_event = F.max("last")
    return per_title.groupBy("user_id", F.col("sessionid").alias("session_id")).agg(
        first_event["ts"].alias("start_ts"),
        last_event["ts"].alias("end_ts"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_plays").alias("n_plays"),
        F.count("title").alias("n_titles"),
        first_event["page"].alias("entry_page"),
        last_event["page"].alias("exit_page"),
    )


def estimate_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session length (first to last play) by session start month."""
    sessions = (
        filter_plays(events, *SESSION_KEYS, "ts")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("ts").alias("start"),
            F.try_subtract(F.max("ts"), F.min("ts")).alias("span"),
        )
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "span", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    by_month = sessions.withColumns(year_and_month("start")).groupBy("year", "month")
    return by_month.agg(
        F.count("*").alias("n_sessions"),
        *(
            quantiles[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )


def compute_skip_rates(
    events: DataFrame, skip_threshold_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Compute how often each title is followed by another play within `skip_threshold_ms`.

    The last play of a session has no next play to compare with, so it is excluded from the rate.
    """
    transitions = get_session_transitions(events, "song")
    title_counts = transitions.groupBy("song").agg(
        F.count("*").alias("n_plays"),
        F.count("next_ts").alias("n_decided"),
        F.count_if(F.try_subtract("next_ts", "ts") < skip_threshold_ms).alias(
            "n_skipped"
        ),
    )
    return title_counts.withColumn("skip_rate", F.try_divide("n_skipped", "n_decided"))


def count_reactions_by_title(events: DataFrame) -> DataFrame:
    """Count likes and dislikes by the title last started in their session, or null if none."""
    plays_and_reactions = events.filter(
        F.col("page").isin(PLAY_PAGE, "Like", "Dislike")
    )
    deduplicated = (
        with_user_id(plays_and_reactions, *SESSION_KEYS, "ts")
        .groupBy(
            *SESSION_KEYS, "ts", F.nullif("page", F.lit(PLAY_PAGE)).alias("reaction")
        )
        .agg(F.max("song").alias("song"))
    )
    # A play has a null `reaction`, so it sorts ahead of a reaction in the same millisecond. The
    # struct is non-null even when the title is null, so an untitled play still counts as the latest.
    last_play = PreviousValue(F.when(F.isnull("reaction"), F.struct("song")))
    timeline = apply_blocked_window(
        deduplicated,
        SESSION_KEYS,
        ["ts", "reaction"],
        time_bucket(events),
        on=last_play,
    )
    return (
        timeline.filter(F.isnotnull("reaction"))
        .groupBy(F.col("on.song").alias("song"))
        .agg(
            F.count_if(F.col("reaction") == "Like").alias("n_likes"),
            F.count_if(F.col("reaction") == "Dislike").alias("n_dislikes"),
        )
    )
