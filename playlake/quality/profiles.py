"""Raw log profiling: column statistics, deliveries, sequence gaps and heavy-hitter titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.activity import SESSION_KEYS, filter_plays, with_user_id
from playlake.functions.clock import utc_day
from playlake.functions.columns import total
from playlake.operators.joins import find_hot_keys, is_hot
from playlake.operators.stack import union_all
from playlake.session import estimate_num_partitions
from playlake.sources.schemas import LOG_COLUMNS

RECORDS_PER_TASK = 250_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute missing-value counts, exact cardinality and skew for every column in one pass."""
    string_df = df.select(
        *(_to_canonical_string(name, dtype).alias(name) for name, dtype in df.dtypes)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    all_columns = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    value, count = F.col("value"), F.col("count")
    return (
        union_all([value_counts, all_columns])
        .groupBy("column_name")
        .agg(
            total(F.when(value.isNull(), count)).alias("n_null"),
            total(F.when(is_string & (value == ""), count)).alias("n_empty"),
            F.count(value).alias("n_distinct"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
        )
    )


def _to_canonical_string(name: str, dtype: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so they count as the same value.
    return (F.col(name) + 0.0 if dtype in ("float", "double") else F.col(name)).cast(
        "string"
    )


def build_delivery_report(events: DataFrame) -> DataFrame:
    """Count late-arriving and duplicate (re-sent) records per delivery day."""
    delay_days = F.datediff("log_date", utc_day("ts"))
    daily_stats = events.groupBy("log_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("ts")).alias("n_no_ts"),
        F.count_if(delay_days > 0).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    new_counts = (
        _deduplicate_by_first_delivery(events)
        .groupBy("log_date")
        .agg(F.count("*").alias("n_new"))
    )
    report = daily_stats.join(new_counts, "log_date", "left").fillna({"n_new": 0})
    return report.withColumn("n_resent", F.col("n_rows") - F.col("n_new"))


def _deduplicate_by_first_delivery(events: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest `log_date` for each.

    Most records are unique, so map-side aggregation would hold a whole input split in memory with
    no benefit. Only hot keys are pre-aggregated; the rest are first shuffled into small partitions.
    """
    num_partitions = estimate_num_partitions(
        events.sparkSession, events.count(), RECORDS_PER_TASK
    )
    is_hot_key = is_hot(LOG_COLUMNS, find_hot_keys(events, LOG_COLUMNS))
    hashed = events.withColumn("_hash", F.xxhash64(*LOG_COLUMNS))
    subsets = hashed.filter(is_hot_key), hashed.filter(~is_hot_key).repartition(
        num_partitions, "_hash"
    )
    first_log_date = F.min("log_date").alias("log_date")
    return union_all(
        df.groupBy("_hash", *LOG_COLUMNS).agg(first_log_date) for df in subsets
    ).drop("_hash")


def count_missing_events(events: DataFrame) -> DataFrame:
    """Count events missing from the log per session start day, using sequence number gaps.

    The app numbers a session's events from 0, so a gap below the highest number is a lost event.
    Events with an unparseable user, session or sequence number count as lost. Events missing from
    the end of a session cannot be detected.
    """
    sequenced_events = with_user_id(events, *SESSION_KEYS).filter(
        F.col("iteminsession") >= 0
    )
    n_received = F.count_distinct("iteminsession")
    sessions = sequenced_events.groupBy(*SESSION_KEYS).agg(
        utc_day(F.min("ts")).alias("day"),
        n_received.alias("n_received"),
        (F.max("iteminsession") - n_received + 1).alias("n_lost"),
    )
    return sessions.groupBy("day").agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("n_lost") > 0).alias("n_incomplete"),
        F.sum("n_received").alias("n_received"),
        F.try_sum("n_lost").alias("n_lost"),
    )


def find_heavy_hitter_titles(
    events: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the titles that account for at least `1 / share_denominator` of all plays.

    Only one column is read, and each task pre-aggregates its titles before the shuffle. That costs
    no more than building a sketch, so exact counts are used.
    """
    counts = (
        filter_plays(events, "song").groupBy("song").agg(F.count("*").alias("plays"))
    )
    return counts.filter(
        F.col("plays") * share_denominator >= counts.agg(F.sum("plays")).scalar()
    )
