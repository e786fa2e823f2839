"""Incrementally load a log batch into the star schema, with the same result as a full rebuild.

If a second already has `a` plays and the batch adds `b`, each new play needs `a + b` fact rows per
song and each existing play needs `b` more. No rows are removed, so loads are append-only: a
late-arriving play adds a few rows without rewriting its month, and existing keys never change.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.columns import floor_div
from playlake.operators.joins import prefer_shuffled_hash_join, lookup_join
from playlake.operators.keys import BATCH_KEY_LAYOUT
from playlake.operators.periods import Periods
from playlake.operators.stack import union_all
from playlake.plans.dimensions import build_date_dim, build_users_dim
from playlake.plans.facts import (
    expand_copies,
    match_titles,
    count_timed_plays_by_second,
    with_start_time,
)
from playlake.plans.lake import Lake
from playlake.session import run_concurrently
from playlake.storage.folder import Folder
from playlake.storage.table import ParquetTable, is_from_load, validate_file_name
from playlake.storage.workspace import staged


class UnfinishedLoadError(RuntimeError):
    """A write to the star schema was interrupted and must be retried before any other write."""


def require_finished_loads(lake: Lake, apart_from: str | None = None) -> None:
    started, finished = get_batch_markers(lake)
    started_batches = set(started.names())
    if unfinished := started_batches - {*finished.names(), apart_from}:
        raise UnfinishedLoadError(f"load the batch {min(unfinished)} again first")
    if (started_batches ^ set(lake.date_dim.loads())) - (
        started_batches & {apart_from}
    ):
        raise UnfinishedLoadError(
            "songplays and date_dim hold different loads; build both again"
        )
    if lake.users_dim.is_half_rewritten() or lake.songplays.is_half_rewritten():
        raise UnfinishedLoadError("an erasure has stopped halfway; erase again first")


def get_batch_markers(lake: Lake) -> tuple[Folder, Folder]:
    """Return the started and finished marker folders, kept in songplays so a rebuild clears them."""
    return lake.songplays.folder.child("_started"), lake.songplays.folder.child(
        "_finished"
    )


def begin_batch(lake: Lake, batch: str) -> bool:
    """Block other writes until `load_batch` completes `batch`. Return False if already complete."""
    require_finished_loads(lake, apart_from=validate_file_name(batch))
    started, finished = get_batch_markers(lake)
    started.mark(batch)
    return not finished.has(batch)


def load_batch(lake: Lake, batch: str, events: DataFrame, songs: DataFrame) -> None:
    """Append the plays in `events` to songplays, date_dim and users_dim.

    The load is idempotent per `batch`: a rerun completes an interrupted load and is otherwise a
    no-op. Existing plays keep the song matches from when they were loaded.
    """
    if not begin_batch(lake, batch):
        return
    plays = filter_plays(events)
    users = build_users_dim(plays)
    if lake.users_dim.folder.exists():
        users = users.subtract(lake.users_dim.read().filter(~is_from_load(batch)))
    with staged(
        _count_new_and_stored_plays(lake, batch, plays), "seconds"
    ) as play_counts:
        run_concurrently(
            lake.spark,
            lambda: append_facts(
                lake,
                batch,
                build_incremental_facts(lake, batch, plays, songs, play_counts),
            ),
            lambda: lake.date_dim.append_once(build_date_dim(plays), batch),
            lambda: lake.users_dim.append_once(users, batch),
        )
    _, finished = get_batch_markers(lake)
    finished.mark(batch)


def append_facts(lake: Lake, load_id: str, matches: DataFrame) -> None:
    """Append each row of `matches` to songplays `copies` times. Each attempt reserves new keys."""

    def assign_keys(df: DataFrame) -> DataFrame:
        return BATCH_KEY_LAYOUT.assign(df, "songplay_id", lake.next_write_no())

    with prefer_shuffled_hash_join(lake.spark):
        lake.songplays.append_once(expand_copies(matches), load_id, assign_keys)


def split_into_monthly_batches(
    events: DataFrame, since: date
) -> Iterator[tuple[str, DataFrame]]:
    """Split events into named batches by `log_date`: one before `since`, then one per month."""
    log_date = F.col("log_date")
    yield f"before-{since}", events.filter(log_date < since)
    recent_events = events.filter(log_date >= since)
    months = (
        recent_events.select(F.trunc(log_date, "month").alias("first_day"))
        .distinct()
        .collect()
    )
    for first_day in sorted(row.first_day for row in months):
        in_month = log_date.between(first_day, F.last_day(F.lit(first_day)))
        yield f"{first_day:%Y-%m}", recent_events.filter(in_month)


def _count_new_and_stored_plays(lake: Lake, batch: str, plays: DataFrame) -> DataFrame:
    """Count new (`n_new`) and stored (`n_old`) plays per batch second, keeping totals above one."""
    new_counts = with_start_time(count_timed_plays_by_second(plays)).withColumnRenamed(
        "n_plays", "n_new"
    )
    stored_dates = _read_pruned_prior_rows(lake.date_dim, batch, new_counts)
    stored_counts = stored_dates.groupBy("start_time").agg(F.count("*").alias("n_old"))
    play_counts = new_counts.join(stored_counts, "start_time", "left").fillna(
        {"n_old": 0}
    )
    return play_counts.filter(F.col("n_new") + F.col("n_old") > 1)


def build_incremental_facts(
    lake: Lake, batch: str, plays: DataFrame, songs: DataFrame, play_counts: DataFrame
) -> DataFrame:
    """Return matches for new plays and stored plays in the same seconds, with `copies` to append."""
    copy_counts = play_counts.select(
        "second", (F.col("n_new") + F.col("n_old")).alias("copies")
    )
    new_matches = with_start_time(match_titles(plays, songs, copy_counts))
    return union_all(
        [new_matches, _get_extra_copies_of_stored_facts(lake, batch, play_counts)]
    )


def _get_extra_copies_of_stored_facts(
    lake: Lake, batch: str, play_counts: DataFrame
) -> DataFrame:
    """Compute extra `copies`: each stored play-song match has `n_old` and needs `n_new` more."""
    overlapping_seconds = play_counts.filter(F.col("n_old") > 0)
    stored_facts = _read_pruned_prior_rows(
        lake.songplays, batch, overlapping_seconds
    ).drop("songplay_id")
    affected_facts = lookup_join(
        stored_facts,
        overlapping_seconds.drop(*lake.songplays.partition_by),
        ["start_time"],
    )
    fact_counts = affected_facts.groupBy(*affected_facts.columns).count()
    return fact_counts.withColumn(
        "copies", floor_div("count", F.col("n_old")) * F.col("n_new")
    )


def _read_pruned_prior_rows(
    table: ParquetTable, batch: str, seconds: DataFrame
) -> DataFrame:
    """Read rows stored before the batch, pruned to the months and hours around `seconds`."""
    partitions = table.partitions_of(seconds)
    prior_rows = table.read_partitions(partitions, ~is_from_load(batch))
    return prior_rows.filter(
        Periods.around(seconds, "second", "second").may_hold("start_time")
    )
