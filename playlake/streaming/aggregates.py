"""Streaming jobs that maintain running aggregates.

Each is a streaming aggregation in update mode: a micro-batch emits the new absolute value of every
updated key, so writes are idempotent and late-arriving plays correct existing rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.activity import filter_plays, sum_song_seconds
from playlake.functions.clock import DAY_MS, HOUR_MS, floor_to_interval
from playlake.operators.ranking import top_k
from playlake.plans.lake import USERS_DDL
from playlake.plans.upserts import get_latest_user_states
from playlake.storage.keyed import KeyedTable
from playlake.storage.workspace import cached
from playlake.streaming.job import StreamJob


class HourlyPlays(StreamJob):
    """Aggregate play count and duration of started songs by hour and subscription level."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        ddl = "window_start bigint, level string, n_plays bigint, seconds double"
        self.table = KeyedTable(
            spark, self.path("totals"), ddl, ["window_start", "level"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        hour = floor_to_interval("ts", HOUR_MS).alias("window_start")
        grouped = filter_plays(stream, "ts").groupBy(hour, "level")
        totals = grouped.agg(
            F.count("*").alias("n_plays"), sum_song_seconds().alias("seconds")
        )
        return totals.writeStream.outputMode("update").foreachBatch(self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentUsers(StreamJob):
    """Track each user's name and level as of their latest play, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        ddl = f"{USERS_DDL}, last_ts bigint"
        self.table = KeyedTable(spark, self.path("users"), ddl, ["user_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        states = get_latest_user_states(stream)
        return states.writeStream.outputMode("update").foreachBatch(self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()


class TrendingTitles(StreamJob):
    """Rank the most played titles over 24-hour windows that slide every six hours.

    Counts only increase, so a window's new top K is a subset of its previous top K and the titles
    updated by the micro-batch. No window needs a full re-ranking.
    """

    PLACES = 10
    START_OFFSETS = range(0, DAY_MS, 6 * HOUR_MS)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        ddl = "window_start bigint, place int, song string, n_plays bigint"
        self.table = KeyedTable(
            spark, self.path("chart"), ddl, ["window_start", "place"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # One state key holds a title's counts for all windows that start on the same day.
        window_start_days = F.array(
            floor_to_interval("ts", DAY_MS), floor_to_interval("ts", DAY_MS, 1)
        )
        elapsed = F.col("ts") - F.col("day")
        windows = (
            F.struct(
                F.try_add("day", F.lit(offset)).alias("window_start"),
                F.count_if((elapsed >= offset) & (elapsed < offset + DAY_MS)).alias(
                    "n_plays"
                ),
            )
            for offset in self.START_OFFSETS
        )
        counts = (
            filter_plays(stream, "ts", "song")
            .withColumn("day", F.explode(window_start_days))
            .filter(elapsed < max(self.START_OFFSETS) + DAY_MS)
            .groupBy("day", "song")
            .agg(F.array(*windows).alias("windows"))
            .select("song", F.inline("windows"))
            .filter(F.col("n_plays") > 0)
        )
        return counts.writeStream.outputMode("update").foreachBatch(self.store)

    def store(self, updated_counts: DataFrame, batch_id: int) -> None:
        with cached(self._chart(updated_counts)) as batch_top_k:
            stored_top_k = self.table.read(before=batch_id)
            affected_top_k = stored_top_k.join(batch_top_k, "window_start", "left_semi")
            candidates = batch_top_k.unionByName(affected_top_k).groupBy(
                "window_start", "song"
            )
            self.table.upsert(
                self._chart(candidates.agg(F.max("n_plays").alias("n_plays"))), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _chart(self, counts: DataFrame) -> DataFrame:
        return top_k(counts, ["window_start"], [F.desc("n_plays"), "song"], self.PLACES)
