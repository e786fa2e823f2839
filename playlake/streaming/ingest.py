"""Streaming jobs that append incoming records to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.activity import filter_plays
from playlake.functions.clock import year_and_month
from playlake.functions.text import is_blank
from playlake.operators.joins import lookup_join
from playlake.operators.keys import STREAM_KEY_LAYOUT
from playlake.operators.periods import Periods
from playlake.plans.compaction import read_current_songs
from playlake.plans.facts import match_titles, assign_surrogate_keys, with_start_time
from playlake.plans.lake import MONTH_PARTITION_COLUMNS, SONGPLAYS_DDL, Lake
from playlake.quality.quarantine import SortedLines, apply_rules
from playlake.sources.records import parse_records
from playlake.sources.schemas import LOG_COLUMNS, LOG_DDL, LOG_FIELDS
from playlake.storage.table import ParquetTable
from playlake.storage.workspace import RollingWorkTables, cached
from playlake.streaming.job import StreamJob


class LogIngest(StreamJob):
    """Parse JSON lines into typed events partitioned by year and month; quarantine malformed lines.

    Both outputs are partitions of one file sink, whose log commits them atomically and exactly once.
    """

    DDL = f"path string, {LOG_DDL}, text string, reason string, verdict string, year int, month int"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = ParquetTable(
            spark, self.path("lines"), self.DDL, ("verdict", *MONTH_PARTITION_COLUMNS)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = parse_records(stream.filter(~is_blank("text")), LOG_FIELDS)
        validated_df = apply_rules(
            records, {"malformed": F.col("malformed")}, LOG_COLUMNS
        )
        output_df = validated_df.withColumns(year_and_month("ts")).select(
            *self.table.schema.names
        )
        sink = output_df.writeStream.format("parquet").option("path", self.table.path)
        return sink.partitionBy(*self.table.partition_by)

    def read(self) -> DataFrame:
        return SortedLines.of(self.table.read_or_empty(), LOG_COLUMNS).accepted

    def read_quarantine(self) -> DataFrame:
        return SortedLines.of(
            self.table.read_or_empty(), [*LOG_COLUMNS, *MONTH_PARTITION_COLUMNS]
        ).rejected


class LiveSongplays(StreamJob):
    """Maintain a live fact table with one row per incoming play and song with a matching title.

    The lake's songs_dim is reloaded for each micro-batch, so later plays can match newly added
    songs. Plays in the same second do not cause join fan-out here.
    """

    def __init__(self, spark: SparkSession, root: str, lake: Lake) -> None:
        super().__init__(spark, root)
        self.lake = lake
        self.table = ParquetTable(
            spark, self.path("songplays"), SONGPLAYS_DDL, MONTH_PARTITION_COLUMNS
        )
        self._catalogs = RollingWorkTables("songs")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        columns = (
            "ts",
            "user_id",
            "level",
            "song",
            "sessionid",
            "location",
            "useragent",
        )
        return (
            filter_plays(stream, "song", "ts")
            .select(*columns)
            .writeStream.foreachBatch(self.store)
        )

    def store(self, plays: DataFrame, batch_id: int) -> None:
        def with_surrogate_keys(df: DataFrame) -> DataFrame:
            return assign_surrogate_keys(
                df, STREAM_KEY_LAYOUT, self.table.reserve_write_no(batch_id)
            )

        matches = with_start_time(
            match_titles(plays, read_current_songs(self.lake, self._catalogs))
        )
        self.table.append_once(matches, f"batch-{batch_id}", with_surrogate_keys)

    def read(self) -> DataFrame:
        return self.table.read_or_empty()


class UniqueEvents(StreamJob):
    """Deduplicate events, regardless of how often or how late they are redelivered.

    Events are checked against the target table, since a state store would hold the whole log.
    Duplicates share a timestamp, so a micro-batch is checked only against the hours it covers.
    """

    KEY = ("ts", "userid", "sessionid", "iteminsession", "page")
    DDL = (
        "ts bigint, userid string, sessionid bigint, iteminsession bigint, page string, "
        "song string, level string, year int, month int"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = ParquetTable(
            spark, self.path("events"), self.DDL, MONTH_PARTITION_COLUMNS
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.KEY, "song", "level").writeStream.foreachBatch(
            self.store
        )

    def store(self, events: DataFrame, batch_id: int) -> None:
        aggregated_df = events.groupBy(*self.KEY).agg(
            F.max(F.struct("song", "level")).alias("kept")
        )
        deduped_df = aggregated_df.select(*self.KEY, "kept.*").withColumns(
            year_and_month("ts")
        )
        with cached(deduped_df) as batch_df:
            stored_keys = self.stored_near(batch_df)
            # This join order lets Spark broadcast a small batch and avoid shuffling stored events.
            duplicate_keys = lookup_join(
                stored_keys,
                batch_df.select(*self.KEY),
                self.KEY,
                "left_semi",
                nulls_match=True,
            )
            new_df = lookup_join(
                batch_df, duplicate_keys, self.KEY, "left_anti", nulls_match=True
            )
            output_df = new_df.hint(
                "rebalance", *MONTH_PARTITION_COLUMNS
            ).sortWithinPartitions(*MONTH_PARTITION_COLUMNS, "ts")
            self.table.append_once(output_df, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self.table.read_or_empty().drop(*MONTH_PARTITION_COLUMNS)

    def stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the keys of stored events whose timestamps make them potential duplicates."""
        stored_df = self.table.read_partitions(self.table.partitions_of(batch_df))
        in_batch_range = Periods.around(batch_df, "ts", "ts").overlap("ts", "ts")
        return stored_df.filter(in_batch_range | F.isnull("ts")).select(*self.KEY)
