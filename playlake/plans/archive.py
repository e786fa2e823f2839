"""Ingest raw JSON deliveries into the typed archive used by reports, models and rebuilds.

Each line is parsed only once, and downstream jobs read only the columns they need.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.clock import utc_day
from playlake.functions.text import is_blank
from playlake.operators.stack import union_all
from playlake.quality.quarantine import apply_rules
from playlake.session import run_concurrently
from playlake.sources.inputs import Inputs
from playlake.sources.records import parse_records
from playlake.sources.schemas import LOG_FIELDS, SONG_FIELDS
from playlake.storage.workspace import cached

_FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})[^/]*\z"


def archive_batch(
    archive: Inputs,
    batch_id: str,
    song_lines: DataFrame,
    log_lines: DataFrame,
    delivery_date: date | None = None,
) -> None:
    """Append a delivery to the archive. Idempotent per `batch_id`.

    Blank and malformed lines go to the archive's rejects table; no other cleaning is applied. An
    event's `log_date` is the first available of: the date in its file name, `delivery_date`, the
    event's own date, and 1970-01-01.
    """
    file_date = F.regexp_extract("path", _FILE_DATE_PATTERN, 1).try_cast("date")
    log_date = F.coalesce(
        file_date, F.lit(delivery_date), utc_day("ts"), utc_day(F.lit(0))
    )
    is_valid = F.isnull("reason")
    # Song files are small and need rebalancing. Log files are large enough to write as read.
    with (
        cached(_parse_and_validate(song_lines.hint("rebalance"), SONG_FIELDS)) as songs,
        cached(
            _parse_and_validate(log_lines, LOG_FIELDS).withColumn("log_date", log_date)
        ) as events,
    ):
        rejected = union_all([songs, events]).filter(~is_valid)
        run_concurrently(
            archive.spark,
            lambda: archive.added_songs.append_once(songs.filter(is_valid), batch_id),
            lambda: archive.added_events.append_once(events.filter(is_valid), batch_id),
            lambda: archive.added_rejects.append_once(rejected, batch_id),
        )


def _parse_and_validate(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    rules = {"blank": is_blank("text"), "malformed": F.col("malformed")}
    return apply_rules(
        parse_records(lines, fields), rules, [name.lower() for name in fields]
    )
