"""Fault injection for testing build recovery on the actual target storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.plans.lake import Lake
from playlake.storage.table import ParquetTable


class Interruption(RuntimeError):
    """Raised deliberately to interrupt a build during a recovery drill."""


class _FailingTable(ParquetTable):
    def replace(self, df: DataFrame) -> None:
        super().replace(df.filter(F.col("songplay_id") % 2 == 0))
        raise Interruption(f"{self.path} is half written")


def inject_write_failure(lake: Lake) -> Lake:
    """Return a `Lake` at the same root where a build writes half of songplays and then fails.

    This simulates the worst-case crash: a partial commit with only some files published.
    """
    failing_lake = Lake(lake.spark, lake.root)
    fact_table = lake.songplays
    failing_lake.songplays = _FailingTable(
        lake.spark, fact_table.path, fact_table.ddl, fact_table.partition_by
    )
    return failing_lake
