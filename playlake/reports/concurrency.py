"""Concurrency reports. Both use a sweep line over interval endpoints to avoid a self-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.activity import SESSION_KEYS, filter_plays, time_bucket
from playlake.functions.clock import SECOND_MS, utc_day
from playlake.functions.columns import floor_div, all_not_null
from playlake.operators.windows import PrecedingSum, apply_blocked_window


def _sweep_intervals(intervals: DataFrame, block: Column, *keys: str) -> DataFrame:
    """Count interval starts (`opens`) and ends (`closes`) per key and timestamp `ts`.

    `before` is the number of intervals already open. An interval with a null `end` never closes.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias("ts"), F.lit(True).alias("is_start")),
        F.struct(F.col("end").alias("ts"), F.lit(False).alias("is_start")),
    )
    endpoint_counts = (
        intervals.select(*keys, F.inline(endpoints))
        .filter(all_not_null("ts"))
        .groupBy(*keys, "ts")
        .agg(
            F.count_if("is_start").alias("opens"),
            F.count_if(~F.col("is_start")).alias("closes"),
        )
    )
    delta = F.col("opens") - F.col("closes")
    return apply_blocked_window(
        endpoint_counts, keys, ["ts"], block, before=PrecedingSum(delta)
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and when it was first reached."""
    length = F.col("length")
    whole_seconds = length.try_cast("bigint")
    ceil_seconds = F.try_add(whole_seconds, (length > whole_seconds).cast("bigint"))
    end_ts = F.try_add("ts", F.try_multiply(ceil_seconds, F.lit(SECOND_MS)))
    plays = filter_plays(events, "ts").filter(length > 0)
    intervals = plays.select(F.col("ts").alias("start"), end_ts.alias("end"))
    starts = _sweep_intervals(intervals, time_bucket(events)).filter(F.col("opens") > 0)
    concurrency = F.col("before") + F.col("opens") - F.col("closes")
    return starts.groupBy(utc_day("ts").alias("day")).agg(
        F.max(concurrency).alias("peak_plays"),
        F.min_by("ts", F.struct(-concurrency, "ts")).alias("peak_ts"),
    )


def find_overlapping_sessions(events: DataFrame) -> DataFrame:
    """Return the users with sessions that overlap in time at different locations.

    Cross-location overlaps are a user's overlapping pairs minus those within a single location, so
    each session is swept twice: across all locations (`everywhere`) and within its own (`place`).
    """
    sessions = (
        filter_plays(events, *SESSION_KEYS, "ts", "location")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.min("location").alias("place"),
        )
    )
    is_global_scope = F.col("everywhere")
    scoped_sessions = sessions.withColumn(
        "everywhere", F.explode(F.lit([True, False]))
    ).withColumn(
        "place", F.coalesce(F.when(~is_global_scope, F.col("place")), F.lit(""))
    )
    open_before = F.col("before")
    open_during = open_before + F.col("opens")
    open_after = open_during - F.col("closes")
    # Overlap duration is end time minus start time. Use decimal, as the terms can overflow 64 bits.
    signed_time = F.col("ts").cast("decimal(19)") * (
        _count_pairs(open_before) - _count_pairs(open_after)
    )
    sign = F.when(is_global_scope, 1).otherwise(-1)
    user_overlaps = (
        _sweep_intervals(
            scoped_sessions, time_bucket(events), "user_id", "everywhere", "place"
        )
        .groupBy("user_id")
        .agg(
            F.sum(F.when(is_global_scope, F.col("opens"))).alias("n_sessions"),
            F.sum(sign * (_count_pairs(open_during) - _count_pairs(open_before))).alias(
                "n_clashes"
            ),
            F.sum(sign * signed_time).try_cast("bigint").alias("overlap_ms"),
        )
    )
    return user_overlaps.filter(F.col("n_clashes") > 0)


def _count_pairs(count: Column) -> Column:
    return floor_div(count * (count - 1), 2)
