"""Streaming attribution of subscription upgrades to preceding adverts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.activity import with_user_id
from playlake.functions.clock import DAY_MS, HOUR_MS
from playlake.functions.columns import floor_div
from playlake.operators.joins import lookup_join
from playlake.operators.periods import Periods, days_around
from playlake.operators.stack import union_all
from playlake.storage.keyed import KeyedTable
from playlake.storage.workspace import cached
from playlake.streaming.job import StreamJob

ADVERT_PAGE = "Advert"
UPGRADE_PAGE = "ConfirmUpgrade"
ATTRIBUTION_WINDOW_MS = HOUR_MS


class AdvertConversions(StreamJob):
    """Left join each advert to the same user's upgrades within the following hour.

    Spark's stream-stream outer join needs a watermark to emit unmatched adverts. This job instead
    writes them immediately with a null `upgrade_ts`, and retracts that row if a matching upgrade
    arrives later. Both tables are partitioned by day.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.upgrades = self._table("upgrades", "upgrade_ts")
        self.table = self._table("conversions", "advert_ts", "upgrade_ts")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        filtered_df = stream.filter(F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE))
        events = with_user_id(filtered_df, "user_id", "ts").select(
            "user_id", "ts", "page"
        )
        return events.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as events:
            time_ranges = Periods.around(events, "ts", "ts", ATTRIBUTION_WINDOW_MS)
            days = days_around(events, "ts", n_before=1, n_after=1)

            def read_candidates(table: KeyedTable, ts_col: str) -> DataFrame:
                candidates = table.read(batch_id, days).filter(
                    time_ranges.overlap(ts_col, ts_col)
                )
                return candidates.select("user_id", ts_col).distinct()

            adverts = _select_page_timestamps(events, ADVERT_PAGE, "advert_ts")
            upgrades = _select_page_timestamps(events, UPGRADE_PAGE, "upgrade_ts")
            all_upgrades = upgrades.union(read_candidates(self.upgrades, "upgrade_ts"))
            new_rows = adverts.join(
                _join_adverts_to_upgrades(adverts, all_upgrades),
                adverts.columns,
                "left",
            )
            late_matches = _join_adverts_to_upgrades(
                read_candidates(self.table, "advert_ts"), upgrades
            )
            retractions = late_matches.select(
                *adverts.columns, F.lit(True).alias("withdrawn")
            )
            changes = union_all([new_rows, late_matches, retractions]).fillna(
                {"withdrawn": False}
            )
            self.table.upsert(
                _with_day(changes.distinct(), "advert_ts"), batch_id, "withdrawn"
            )
            self.upgrades.upsert(_with_day(upgrades, "upgrade_ts"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _table(self, name: str, *ts_cols: str) -> KeyedTable:
        ddl = ", ".join(
            ["user_id int", *(f"{column} bigint" for column in (*ts_cols, "day"))]
        )
        return KeyedTable(
            self.spark, self.path(name), ddl, ["user_id", *ts_cols, "day"], "day"
        )


def _with_day(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("day", floor_div(ts_col, DAY_MS))


def _select_page_timestamps(events: DataFrame, page: str, ts_alias: str) -> DataFrame:
    return events.filter(F.col("page") == page).select(
        "user_id", F.col("ts").alias(ts_alias)
    )


def _join_adverts_to_upgrades(adverts: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Range join on user and hour bucket to limit the candidate pairs for highly active users."""
    hour = floor_div("upgrade_ts", ATTRIBUTION_WINDOW_MS)
    binned_upgrades = upgrades.withColumn("hour", F.explode(F.array(hour - 1, hour)))
    binned_adverts = adverts.withColumn(
        "hour", floor_div("advert_ts", ATTRIBUTION_WINDOW_MS)
    )
    in_window = (F.col("upgrade_ts") - F.col("advert_ts")).between(
        0, ATTRIBUTION_WINDOW_MS
    )
    return (
        lookup_join(binned_adverts, binned_upgrades, ["user_id", "hour"])
        .filter(in_window)
        .drop("hour")
    )
