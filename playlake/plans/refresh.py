"""Incrementally refresh all five star schema tables from a batch of songs and logs.

The star schema omits unmatched plays and some song record fields. The archive retains them, so it
is used to determine which incoming songs are new and which earlier plays they now match.
"""

from pyspark.sql import DataFrame

from playlake.activity import filter_plays
from playlake.operators.joins import prefer_shuffled_hash_join, lookup_join
from playlake.plans.build import spread_over_folders
from playlake.plans.dimensions import (
    build_artists_dim,
    build_songs_dim,
    get_song_versions,
)
from playlake.plans.facts import (
    find_multi_play_seconds,
    match_titles,
    count_timed_plays_by_second,
    with_start_time,
)
from playlake.plans.incremental import append_facts, begin_batch, load_batch
from playlake.plans.lake import Lake
from playlake.session import run_concurrently
from playlake.sources.inputs import Inputs
from playlake.storage.table import is_from_load
from playlake.storage.workspace import staged

_FACT_INPUT_COLUMNS = (
    "ts",
    "song",
    "user_id",
    "level",
    "sessionid",
    "location",
    "useragent",
)


def refresh_star(lake: Lake, archive: Inputs, batch: str) -> None:
    """Load the archive's latest `batch` into a star schema that contains the rest of the archive.

    The result matches a full rebuild, but writes are append-only and touch only partitions with new
    rows. Rerunning a batch completes an interrupted refresh and is otherwise a no-op.
    """
    if not begin_batch(lake, batch):
        return
    is_new = is_from_load(batch)
    existing_records = archive.song_records(~is_new)
    incoming_records = archive.song_records(is_new)
    new_artists = build_artists_dim(incoming_records.subtract(existing_records)).hint(
        "rebalance"
    )
    new_versions = get_song_versions(incoming_records).subtract(
        get_song_versions(existing_records)
    )
    prior_plays = filter_plays(archive.log_events(~is_new))
    with staged(build_songs_dim(new_versions), "new-songs") as new_songs:
        run_concurrently(
            lake.spark,
            lambda: lake.songs_dim.append_once(new_songs, batch, spread_over_folders),
            lambda: lake.artists_dim.append_once(new_artists, batch),
            lambda: _backfill_new_song_matches(
                lake, f"{batch}.earlier-plays", prior_plays, new_songs
            ),
        )
    load_batch(lake, batch, archive.log_events(is_new), lake.songs_dim.read())


def _backfill_new_song_matches(
    lake: Lake, load_id: str, plays: DataFrame, songs: DataFrame
) -> None:
    """Append facts for archived plays that match new songs, excluding erased users.

    Scans the archive twice: once to find plays of these titles and once to count plays per second.
    """
    matching_plays = lookup_join(
        plays, songs.select("title").toDF("song"), ["song"], "left_semi"
    )
    users = lake.users_dim.read_or_empty().select("user_id")
    with (
        prefer_shuffled_hash_join(lake.spark),
        staged(
            matching_plays.select(*_FACT_INPUT_COLUMNS), "earlier-plays"
        ) as backfill_plays,
        staged(
            _find_affected_multi_play_seconds(backfill_plays, plays), "earlier-seconds"
        ) as copy_counts,
    ):
        matches = with_start_time(match_titles(backfill_plays, songs, copy_counts))
        append_facts(
            lake,
            load_id,
            lookup_join(matches, users, ["user_id"], "left_semi", nulls_match=True),
        )


def _find_affected_multi_play_seconds(
    backfill_plays: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return the multi-play seconds in `plays` that also occur in `backfill_plays`."""
    seconds = count_timed_plays_by_second(backfill_plays).select("second")
    return find_multi_play_seconds(plays).join(seconds.hint("merge"), "second")
