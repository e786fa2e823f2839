"""Build the fact tables from plays and songs.

Logically, `songplays` joins plays to `songs_dim` on title and to `date_dim` on second. Because
`date_dim` has one row per play, n plays in the same second each match n rows. Instead of running
that join, plays are counted per second and each row is replicated by its count after the last
shuffle. The size of the counts table is bounded by the time range, so each play is shuffled twice:
once by title and once by month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    format_timestamp,
    truncate_to_second,
    year_and_month,
)
from playlake.functions.columns import floor_div, all_not_null
from playlake.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from playlake.operators.keys import BATCH_KEY_LAYOUT, KeyBitLayout
from playlake.operators.repeat import repeat_rows
from playlake.operators.stack import union_all
from playlake.operators.windows import NextValue, PreviousValue, apply_blocked_window
from playlake.plans.lake import MONTH_PARTITION_COLUMNS
from playlake.session import run_concurrently
from playlake.sources.schemas import LOG_COLUMNS
from playlake.storage.workspace import materialize

# Broadcast size limit for per-second counts. Fits 16 months with multiple plays in every second.
MAX_CROWD_BYTES = 256 << 20

_RECORDING_KEYS = ["song", "artist"]


def _select_fact_columns(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns from plays. `second` is the start time in epoch milliseconds."""
    return plays.select(
        truncate_to_second("ts").alias("second"),
        "user_id",
        "level",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        *extra_columns,
    )


def with_start_time(df: DataFrame) -> DataFrame:
    """Add `start_time`, `year` and `month` columns derived from `second`."""
    return df.withColumns(
        {"start_time": format_timestamp("second"), **year_and_month("second")}
    )


def count_timed_plays_by_second(plays: DataFrame) -> DataFrame:
    """Count plays per `second` as `n_plays`, ignoring null timestamps."""
    seconds = plays.select(truncate_to_second("ts").alias("second")).filter(
        all_not_null("second")
    )
    return seconds.groupBy("second").agg(F.count("*").alias("n_plays"))


def match_titles(
    plays: DataFrame, songs: DataFrame, copy_counts: DataFrame | None = None
) -> DataFrame:
    """Join timestamped plays to songs on exact title. The artist is not part of the join key.

    `copy_counts` holds `copies` for each `second` with more than one play. It is joined first,
    before songs with the same title fan out the rows.
    """
    plays = plays.filter(all_not_null("song", "ts"))
    facts = _select_fact_columns(plays, "song").filter(all_not_null("second"))
    hot_titles, facts_with_counts = run_concurrently(
        plays.sparkSession,
        lambda: find_hot_keys(plays, ["song"]),
        lambda: (
            facts
            if copy_counts is None
            else _with_copy_counts(facts, copy_counts).fillna({"copies": 1})
        ),
    )
    titles = songs.select(F.col("title").alias("song"), "song_id", "artist_id")
    return salted_lookup_join(facts_with_counts, titles, ["song"], hot_titles).drop(
        "song"
    )


def _with_copy_counts(facts: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Add `copies` by broadcasting one map per minute, or with a shuffle join if too large."""
    minute = floor_div("second", MINUTE_MS).alias("minute")
    estimated_bytes = 5 * F.count("*") + 64 * F.approx_count_distinct(minute)
    can_broadcast = (estimated_bytes <= MAX_CROWD_BYTES) & (
        F.count_if(F.col("copies") >= 2**31) == 0
    )
    if not copy_counts.agg(can_broadcast).first()[0]:
        return salted_lookup_join(
            facts, copy_counts, ["second"], find_hot_keys(facts, ["second"]), "left"
        )
    second_of_minute = (F.pmod("second", F.lit(MINUTE_MS)) / SECOND_MS).cast("tinyint")
    entries = F.collect_list(F.struct(second_of_minute, F.col("copies").cast("int")))
    # Repartition first: a minute spans tasks, so partial aggregation would build lists of 1-2 items.
    by_minute = copy_counts.select("*", minute).repartition("minute").groupBy("minute")
    minute_maps = by_minute.agg(F.map_from_entries(entries).alias("counts"))
    joined = facts.select("*", minute).join(F.broadcast(minute_maps), "minute", "left")
    copies = F.try_element_at("counts", second_of_minute).cast("bigint")
    return joined.select(*facts.columns, copies.alias("copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, clustered by month and time for data skipping in loads.

    The shuffle and sort use the numeric `second`; `start_time` is only formatted afterwards.
    """
    return repeat_rows(
        df,
        "copies",
        MONTH_PARTITION_COLUMNS,
        ["second"],
        {"start_time": format_timestamp("second")},
    )


def assign_surrogate_keys(
    df: DataFrame, key_layout: KeyBitLayout, write_no: int
) -> DataFrame:
    """Rebalance fact rows by month and assign each a `songplay_id`, without replicating them."""
    return key_layout.assign(
        df.hint("rebalance", *MONTH_PARTITION_COLUMNS), "songplay_id", write_no
    )


def build_songplays(
    plays: DataFrame,
    songs: DataFrame,
    write_no: int = 0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build the `songplays` rows. `plays` must include every play in each second it covers.

    `counts` optionally supplies precomputed `n_plays` per `second`.
    """
    facts = expand_copies(
        with_start_time(_build_weighted_matches(plays, songs, counts))
    )
    return BATCH_KEY_LAYOUT.assign(facts, "songplay_id", write_no)


def build_weighted_songplays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build `songplays` with replicated rows collapsed into one row weighted by `copies`.

    Summing `copies` reproduces any `songplays` count, while the table grows linearly rather than
    quadratically with the number of plays.
    """
    return assign_surrogate_keys(
        with_start_time(_build_weighted_matches(plays, songs)),
        BATCH_KEY_LAYOUT,
        write_no=0,
    )


def find_multi_play_seconds(
    plays: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return each `second` that has multiple plays, with its play count as `copies`."""
    play_counts = (
        count_timed_plays_by_second(plays)
        if counts is None
        else counts.filter(all_not_null("second"))
    )
    return play_counts.filter(F.col("n_plays") > 1).toDF("second", "copies")


def _build_weighted_matches(
    plays: DataFrame, songs: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    return match_titles(plays, songs, find_multi_play_seconds(plays, counts))


def build_deduplicated_songplays(
    plays: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Build one fact row per distinct play, matched to at most one song, to avoid overcounting.

    Plays are matched to song records on title and artist name. If several records match, the one
    whose duration is closest to the play's length is used.
    """
    join_keys = [*_RECORDING_KEYS, "length"]
    distinct_keys = (
        plays.filter(all_not_null(*_RECORDING_KEYS)).select(*join_keys).distinct()
    )
    songs = materialize(
        _match_songs_by_duration(distinct_keys, song_records), "closest-songs"
    )
    facts = _select_fact_columns(
        plays.select(*LOG_COLUMNS, "user_id").distinct(), *join_keys
    )
    joined = salted_lookup_join(
        facts,
        songs,
        join_keys,
        find_hot_keys(plays, join_keys),
        "left",
        nulls_match=True,
    )
    return assign_surrogate_keys(with_start_time(joined), BATCH_KEY_LAYOUT, write_no=0)


def _match_songs_by_duration(
    distinct_keys: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Add `song_id` and `artist_id` to each distinct `song`, `artist` and `length`.

    Play lengths and song durations are sorted together, so only the previous and next song can be
    the nearest match. This avoids a cross product for titles with many versions and logged lengths.
    """
    song_identity = F.struct(
        "song_id", F.isnull("artist_id").alias("no_artist"), "artist_id"
    )
    versions = (
        song_records.withColumnsRenamed(
            {"title": "song", "artist_name": "artist", "duration": "length"}
        )
        .filter(all_not_null("song_id", *_RECORDING_KEYS))
        .groupBy(*_RECORDING_KEYS, "length")
        .agg(F.min(song_identity).alias("identity"))
    )
    version = F.when(all_not_null("identity", "length"), F.struct("length", "identity"))
    neighbours = apply_blocked_window(
        union_all([versions, distinct_keys]),
        _RECORDING_KEYS,
        ["length", "identity"],
        F.coalesce(F.rint("length"), F.lit(float("-inf"))),
        shorter=PreviousValue(version),
        longer=NextValue(version),
    ).filter(F.isnull("identity"))
    fallback_versions = versions.groupBy(*_RECORDING_KEYS).agg(
        F.min("identity").alias("fallback")
    )
    return (
        lookup_join(neighbours, fallback_versions, _RECORDING_KEYS)
        .withColumn(
            "chosen", F.coalesce(_pick_nearest_match(["shorter", "longer"]), "fallback")
        )
        .select(*distinct_keys.columns, "chosen.song_id", "chosen.artist_id")
    )


def _pick_nearest_match(candidate_columns: Sequence[str]) -> Column:
    distances = {
        column: F.abs(F.col(f"{column}.length") - F.col("length"))
        for column in candidate_columns
    }
    candidates = (
        F.when(
            distance.isNotNull(), F.struct(distance.alias("gap"), f"{column}.identity")
        )
        for column, distance in distances.items()
    )
    return F.least(*candidates)["identity"]
