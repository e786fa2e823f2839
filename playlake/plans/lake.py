"""Table definitions for the data lake: names, schemas and partitioning."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.stack import union_with_label
from playlake.sources.schemas import ACCOUNTS_DDL
from playlake.storage.fine import FinelyPartitionedTable
from playlake.storage.keyed import KeyedTable
from playlake.storage.table import ParquetTable
from playlake.storage.workspace import new_work_path

MONTH_PARTITION_COLUMNS = ("year", "month")
ARTIST_PARTITION_COLUMNS = ("year", "artist_id")

SONGS_DDL = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS_DDL = (
    "artist_id string, name string, location string, latitude double, longitude double"
)
USERS_DDL = (
    "user_id int, first_name string, last_name string, gender string, level string"
)
DATES_DDL = (
    "start_time string, hour int, day int, week int, month int, year int, weekday int"
)
SONGPLAYS_DDL = (
    "songplay_id bigint, start_time string, user_id int, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string, year int, month int"
)
WEIGHTED_PLAYS_DDL = f"{SONGPLAYS_DDL}, copies bigint"
CATALOG_DDL = (
    "song_id string, title string, artist_id string, year bigint, duration double"
)
AUDIENCE_DDL = (
    "year int, month int, song_id string, gender string, title string, artist_id string, "
    "name string, n_listens bigint, n_weekend bigint, n_users bigint"
)
LEVEL_HISTORY_DDL = (
    "user_id int, version int, level string, valid_from bigint, valid_to bigint"
)


class Lake:
    """The tables under one root path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

        self.songs_dim = FinelyPartitionedTable(
            spark, self.path("songs_dim"), SONGS_DDL, ARTIST_PARTITION_COLUMNS
        )
        self.artists_dim = self._table("artists_dim", ARTISTS_DDL)
        self.users_dim = self._table("users_dim", USERS_DDL)
        self.date_dim = self._table("date_dim", DATES_DDL, *MONTH_PARTITION_COLUMNS)
        self.songplays = self._table(
            "songplays", SONGPLAYS_DDL, *MONTH_PARTITION_COLUMNS
        )

        self.songs_by_year = self._table("songs_by_year", SONGS_DDL, "year")
        self.agreed_artists = self._table(
            "agreed_artists", f"{ARTISTS_DDL}, n_songs bigint"
        )
        self.single_plays = self._table(
            "single_plays", SONGPLAYS_DDL, *MONTH_PARTITION_COLUMNS
        )
        self.weighted_plays = self._table(
            "weighted_plays", WEIGHTED_PLAYS_DDL, *MONTH_PARTITION_COLUMNS
        )
        self.level_history = self._table("level_history", LEVEL_HISTORY_DDL)
        self.song_audience = self._table(
            "song_audience", AUDIENCE_DDL, *MONTH_PARTITION_COLUMNS
        )
        self.accounts = KeyedTable(
            spark, self.path("accounts"), ACCOUNTS_DDL, ["user_id"]
        )
        self.catalog = KeyedTable(spark, self.path("catalog"), CATALOG_DDL, ["song_id"])

    @classmethod
    def in_work_folder(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared work folder."""
        return cls(spark, new_work_path(spark, "lake"))

    @property
    def star(self) -> list[ParquetTable]:
        """The five star schema tables, in build order."""
        return [
            self.songs_dim,
            self.artists_dim,
            self.users_dim,
            self.date_dim,
            self.songplays,
        ]

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def row_counts(self) -> DataFrame:
        """Return `table_name` and `n_rows` for each star schema table."""
        return union_with_label(
            "table_name", {table.name: table.row_count() for table in self.star}
        )

    def next_write_no(self) -> int:
        """Reserve a `songplay_id` range for a partial write. A full build uses range 0."""
        return self.songplays.reserve_write_no(len(self.songplays.loads()) + 1)

    def _table(self, name: str, ddl: str, *partition_columns: str) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), ddl, partition_columns)
