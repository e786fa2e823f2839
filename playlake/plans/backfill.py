"""Backfill one month of the fact table, for example after songs are added to the catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.clock import SECOND_MS, midnight_ms, truncate_to_second
from playlake.operators.joins import prefer_shuffled_hash_join
from playlake.plans.facts import build_songplays
from playlake.plans.incremental import require_finished_loads
from playlake.plans.lake import Lake


def filter_plays_by_month(events: DataFrame, year: int, month: int) -> DataFrame:
    """Return the plays that start in the given month, regardless of delivery date."""
    start_ms = midnight_ms(date(year, month, 1))
    end_ms = midnight_ms(date(year + month // 12, month % 12 + 1, 1))
    # The coarse filter is pushed down to the scan. The exact filter matters before 1970, where
    # truncating toward zero moves a timestamp forward.
    candidates = filter_plays(events).filter(
        F.col("ts").between(start_ms - SECOND_MS, end_ms)
    )
    return candidates.filter(truncate_to_second("ts").between(start_ms, end_ms - 1))


def backfill_month(
    lake: Lake, year: int, month: int, events: DataFrame, songs: DataFrame
) -> None:
    """Rebuild and overwrite only this month's songplays partition from `events` and `songs`.

    The new rows get surrogate keys from an unused range, so keys stay unique across the table.
    """
    require_finished_loads(lake)
    songplays = build_songplays(
        filter_plays_by_month(events, year, month), songs, lake.next_write_no()
    )
    with prefer_shuffled_hash_join(lake.spark):
        lake.songplays.replace_partitions(songplays, [(year, month)])
