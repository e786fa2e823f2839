"""Validate raw lines and quarantine invalid ones with a rejection reason.

Accepted and rejected lines are two partitions of a single write. The input is read once, and every
line is written to exactly one partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.activity import PLAY_PAGE
from playlake.functions.geo import is_valid_position
from playlake.functions.text import is_blank, is_missing, matches_glob, parse_int
from playlake.sources.delivery import Delivery
from playlake.sources.records import parse_records
from playlake.sources.schemas import (
    FLAT_LOG_PATTERN,
    LOG_COLUMNS,
    LOG_FIELDS,
    NESTED_LOG_PATTERN,
    SONG_COLUMNS,
    SONG_FIELDS,
    SONG_PATTERN,
)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class SortedLines:
    """Stored validation results: typed accepted rows, and rejects with raw `text` and `reason`."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, df: DataFrame, typed_columns: Sequence[str]) -> "SortedLines":
        return cls(
            df.filter(F.col("verdict") == ACCEPTED).drop("verdict", "text", "reason"),
            df.filter(F.col("verdict") == QUARANTINED).drop("verdict", *typed_columns),
        )


def apply_rules(
    records: DataFrame, rules: Mapping[str, Column], typed_columns: Sequence[str]
) -> DataFrame:
    """Validate parsed records, adding `verdict` and `reason` (the first rule violated).

    Accepted records keep only their `typed_columns` and rejected ones only their raw text.
    """
    reason = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    is_valid = F.isnull("reason")
    return (
        records.withColumn("reason", reason)
        .withColumns({name: F.when(is_valid, F.col(name)) for name in typed_columns})
        .withColumn("text", F.when(~is_valid, F.col("text")))
        .withColumn("verdict", F.when(is_valid, ACCEPTED).otherwise(QUARANTINED))
        .drop("malformed")
    )


def quarantine_logs(delivery: Delivery, output: str) -> SortedLines:
    """Validate all delivered log lines and write them to `output`, partitioned by `verdict`."""
    is_play = F.col("page") == PLAY_PAGE
    rules = {
        "wrong_path": ~matches_glob("path", NESTED_LOG_PATTERN, FLAT_LOG_PATTERN),
        "blank": is_blank("text"),
        "malformed": F.col("malformed"),
        "bad_ts": _is_null_or_non_positive("ts"),
        "no_page": is_missing("page"),
        "bad_user": is_play & parse_int("userid").isNull(),
        "no_song": is_play & is_missing("song"),
    }
    records = parse_records(delivery.all_lines("log_data"), LOG_FIELDS)
    return _write_validated_records(
        apply_rules(records, rules, LOG_COLUMNS), output, LOG_COLUMNS
    )


def quarantine_songs(delivery: Delivery, output: str) -> SortedLines:
    """Validate all delivered song files and write them to `output`, partitioned by `verdict`."""
    # Parse coordinates as strings to distinguish non-numeric values from missing ones.
    raw_coordinates = F.from_json(
        "text", "artist_latitude string, artist_longitude string"
    )
    has_coordinates = raw_coordinates != F.struct(*[F.lit(None).cast("string")] * 2)
    rules = {
        "wrong_path": ~matches_glob("path", SONG_PATTERN),
        "malformed": F.col("malformed"),
        "no_song_id": is_missing("song_id"),
        "no_title": is_missing("title"),
        "no_artist_id": is_missing("artist_id"),
        "bad_duration": _is_null_or_non_positive("duration"),
        "bad_position": ~is_valid_position("artist_latitude", "artist_longitude")
        & has_coordinates,
    }
    records = parse_records(delivery.all_files("song_data"), SONG_FIELDS)
    return _write_validated_records(
        apply_rules(records, rules, SONG_COLUMNS), output, SONG_COLUMNS
    )


def _is_null_or_non_positive(name: str) -> Column:
    return F.isnull(name) | (F.col(name) <= 0)


def _write_validated_records(
    df: DataFrame, output: str, typed_columns: Sequence[str]
) -> SortedLines:
    df.write.option("partitionOverwriteMode", "static").parquet(
        output, mode="overwrite", partitionBy="verdict"
    )
    return SortedLines.of(
        df.sparkSession.read.schema(df.schema).parquet(output), typed_columns
    )
