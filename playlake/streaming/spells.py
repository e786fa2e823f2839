"""Gap-based sessionization of each user's plays into listening sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.activity import filter_plays
from playlake.functions.clock import DAY_MS, MINUTE_MS
from playlake.functions.columns import floor_div
from playlake.operators.periods import Periods, days_around
from playlake.operators.stack import union_all
from playlake.storage.keyed import KeyedTable
from playlake.storage.workspace import cached
from playlake.streaming.job import StreamJob

SESSION_GAP_MS = 30 * MINUTE_MS


class ListeningSpells(StreamJob):
    """Maintain one row per session. A late play can extend a stored session or merge two.

    Spark's session windows need a watermark, or else emit every session in every micro-batch.
    This job merges each batch with only the stored sessions close in time, and writes only changes.
    Sessions are partitioned by start day; the few longer than a day go in the null partition.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        ddl = "user_id int, start_ts bigint, end_ts bigint, n_plays bigint, day bigint"
        keys = ["user_id", "start_ts", "day"]
        self.table = KeyedTable(
            spark, self.path("spells"), ddl, keys, partition_key="day"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        plays = filter_plays(stream, "user_id", "ts").select("user_id", "ts")
        return plays.writeStream.foreachBatch(self.store)

    def store(self, plays: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(plays)) as partial_df:
            time_ranges = Periods.around(
                partial_df, "start_ts", "end_ts", SESSION_GAP_MS
            )
            days = days_around(partial_df, "start_ts", n_before=2, n_after=1)
            stored_df = (
                self.table.read(before=batch_id, partitions=[None, *days])
                .filter(time_ranges.overlap("start_ts", "end_ts"))
                .join(partial_df, "user_id", "left_semi")
            )
            self.table.upsert(
                _merge_sessions(stored_df, partial_df), batch_id, deleted="absorbed"
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


def _partition_day(start: Column, end: Column) -> Column:
    return F.when(F.try_subtract(end, start) <= DAY_MS, floor_div(start, DAY_MS))


def _build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Pre-aggregate plays by user and 30-minute bucket, giving at most 48 rows per user per day.

    A bucket is no longer than the session gap, so all of its plays belong to the same session.
    """
    buckets = plays.groupBy("user_id", floor_div("ts", SESSION_GAP_MS).alias("slot"))
    return buckets.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_plays"),
    ).drop("slot")


def _merge_sessions(stored_df: DataFrame, partial_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones flagged `absorbed` for superseded keys."""
    intervals = union_all([partial_df.withColumn("is_new", F.lit(True)), stored_df])
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "is_new")
    prev_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(
        F.try_subtract("start_ts", prev_max_end) > SESSION_GAP_MS, F.lit(True)
    )
    session_number = F.count_if("opens").over(user_window)
    sessionized_df = intervals.withColumn("opens", is_start).withColumn(
        "spell", session_number
    )

    session_window = Window.partitionBy("user_id", "spell")
    start = F.min("start_ts").over(session_window)
    end = F.max("end_ts").over(session_window)
    merged_df = sessionized_df.withColumns(
        {
            "changed": F.bool_or("is_new").over(session_window),
            "own_key": F.struct("start_ts", "day"),
            "key": F.struct(
                start.alias("start_ts"), _partition_day(start, end).alias("day")
            ),
            "end_ts": end,
            "n_plays": F.sum("n_plays").over(session_window),
        }
    )
    is_superseded = F.isnull("is_new") & (F.col("own_key") != F.col("key"))
    changes = F.array(
        F.when(F.col("opens"), F.col("key").withField("absorbed", F.lit(False))),
        F.when(is_superseded, F.col("own_key").withField("absorbed", F.lit(True))),
    )
    exploded_changes = F.inline(F.array_compact(changes))
    return merged_df.filter("changed").select(
        "user_id", "end_ts", "n_plays", exploded_changes
    )
