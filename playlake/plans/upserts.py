"""Upsert incoming data into the tables keyed by user and by song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.columns import all_not_null
from playlake.storage.keyed import KeyedTable
from playlake.storage.table import cast_to_schema


def get_latest_user_states(events: DataFrame) -> DataFrame:
    """Return each user's name, gender and level at their latest play. `events` may be a stream."""
    state = F.struct(
        F.col("ts").alias("last_ts"),
        "level",
        F.col("lastname").alias("last_name"),
        F.col("firstname").alias("first_name"),
        "gender",
    )
    latest = (
        filter_plays(events, "user_id", "ts")
        .groupBy("user_id")
        .agg(F.max(state).alias("state"))
    )
    return latest.select("user_id", "state.*")


def get_latest_song_versions(song_records: DataFrame) -> DataFrame:
    """Deduplicate by song id, keeping the latest release year, then the longest duration."""
    version = F.max(F.struct("year", "duration", "title", "artist_id")).alias("version")
    latest = (
        song_records.filter(all_not_null("song_id")).groupBy("song_id").agg(version)
    )
    return latest.select("song_id", "version.*")


def merge(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert `updates`, which must have unique, non-null keys, into `table`.

    Only new or changed rows are written. Returns the merged table with a `change` column marking
    each row as inserted, updated or unchanged.
    """
    version = table.next_version()
    existing_rows = table.read(before=version)
    table.upsert(
        updates.select(*cast_to_schema(table.schema)).subtract(existing_rows), version
    )

    row_struct = F.struct(*table.schema.names)
    change_type = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == row_struct, "unchanged")
        .otherwise("updated")
    )
    previous_values = existing_rows.select(*table.keys, row_struct.alias("earlier"))
    joined = table.read().join(previous_values, list(table.keys), "left")
    return joined.select(*table.schema.names, change_type.alias("change"))
