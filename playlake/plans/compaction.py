"""Compact songs_dim, which has one small file per year and artist, into a few files per year."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.stack import union_with_label
from playlake.plans.lake import Lake
from playlake.storage.table import ParquetTable
from playlake.storage.workspace import RollingWorkTables, cached, materialize


class CompactionError(RuntimeError):
    """Raised when the compacted table's rows do not match the source table."""


def write_songs_by_year(lake: Lake, songs: DataFrame) -> None:
    """Write songs_by_year, sorted by artist so data skipping replaces artist partition pruning."""
    sorted_songs = songs.hint("rebalance", "year").sortWithinPartitions(
        "year", "artist_id"
    )
    lake.songs_by_year.replace(sorted_songs)


def compact_songs(lake: Lake) -> DataFrame:
    """Compact songs_dim into songs_by_year, validate it, and return row and file counts per year."""
    with cached(read_with_first_row_flag(lake.songs_dim)) as songs:
        write_songs_by_year(lake, songs)
        report = validate_compaction(songs, lake.songs_by_year)
    marker = _compaction_marker_name(lake) + uuid.uuid4().hex
    for table in (lake.songs_dim, lake.songs_by_year):
        table.folder.mark(marker)
    return report


def read_current_songs(
    lake: Lake, snapshots: RollingWorkTables | None = None
) -> DataFrame:
    """Read songs_dim, using its compacted copy if neither table has changed since compaction.

    Otherwise materialize songs_dim as the next table in `snapshots`, which isolates it from later
    changes and gives the planner size statistics.
    """
    markers = lake.songs_by_year.folder.matching(f"{_compaction_marker_name(lake)}*")
    if any(map(lake.songs_dim.folder.has, markers)):
        return lake.songs_by_year.read()
    return (snapshots or RollingWorkTables("songs")).materialize(lake.songs_dim.read())


def _compaction_marker_name(lake: Lake) -> str:
    """Return the compaction marker prefix.

    Loading songs changes the prefix, invalidating old markers. Overwriting a table deletes its marker.
    """
    return f"_COPY_{len(lake.songs_dim.loads())}_"


def read_with_first_row_flag(table: ParquetTable) -> DataFrame:
    """Read the table with an `opens_file` column that is true for the first row of each file."""
    return table.read_with_origin().drop("file_name")


def validate_compaction(source: DataFrame, compacted: ParquetTable) -> DataFrame:
    """Return row and file counts per year; raise if the rows or their duplicate counts differ."""
    combined = union_with_label(
        "layout", {"before": source, "after": read_with_first_row_flag(compacted)}
    )
    is_compacted = F.col("layout") == "after"
    per_song = combined.groupBy(*compacted.schema.names).agg(
        F.count_if(~is_compacted).alias("n_before"),
        F.count_if(is_compacted).alias("n_after"),
        F.count_if(~is_compacted & F.col("opens_file")).alias("files_before"),
        F.count_if(is_compacted & F.col("opens_file")).alias("files_after"),
    )
    per_year = per_song.groupBy("year").agg(
        F.sum("n_after").alias("n_rows"),
        F.count_distinct("artist_id").alias("n_artists"),
        F.sum("files_before").alias("files_before"),
        F.sum("files_after").alias("files_after"),
        F.bool_or(F.col("n_before") != F.col("n_after")).alias("differs"),
    )
    report = materialize(per_year, "compaction-report")
    if not report.filter("differs").isEmpty():
        raise CompactionError(
            f"{compacted.path} does not hold the rows it was written from"
        )
    return report.drop("differs")
