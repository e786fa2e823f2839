"""Named queries that run a streaming job over all available data and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.plans.build import StarSchemaBuild
from playlake.plans.lake import MONTH_PARTITION_COLUMNS, Lake
from playlake.sources.inputs import Inputs
from playlake.sources.schemas import NESTED_LOG_PATTERN
from playlake.storage.workspace import new_work_path
from playlake.streaming.aggregates import CurrentUsers, HourlyPlays, TrendingTitles
from playlake.streaming.conversions import AdvertConversions
from playlake.streaming.ingest import LiveSongplays, LogIngest, UniqueEvents
from playlake.streaming.job import StreamJob
from playlake.streaming.spells import ListeningSpells


def _run_log_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    events = Inputs(spark, data_dir).log_event_stream()
    return job_cls(spark, new_work_path(spark, "stream")).catch_up(events)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw JSON lines into typed Parquet and count the events by month and page.

    Makes the log queryable minutes after it arrives.
    """
    lines = Inputs(spark, data_dir).log_delivery().stream(NESTED_LOG_PATTERN)
    events = LogIngest(spark, new_work_path(spark, "stream")).catch_up(lines)
    return events.groupBy(*MONTH_PARTITION_COLUMNS, "page").agg(
        F.count("*").alias("n_events")
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live fact table by joining incoming plays to the stored songs dimension.

    Shows today's listening activity without waiting for the next batch build.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.in_work_folder(spark)
    StarSchemaBuild(lake, tables=["songs_dim"]).song_stage(inputs.song_records())
    return LiveSongplays(spark, lake.path("live"), lake).catch_up(
        inputs.log_event_stream()
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log events, regardless of how late the duplicates arrive.

    Downstream jobs do not need to handle records that the app re-sends.
    """
    return _run_log_stream_job(UniqueEvents, spark, data_dir)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live play counts and listening time by hour and subscription level.

    Feeds an operations dashboard where late-arriving plays update past hours.
    """
    return _run_log_stream_job(HourlyPlays, spark, data_dir)


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top ten titles over 24-hour windows that slide every six hours.

    Feeds the list of currently trending titles.
    """
    return _run_log_stream_job(TrendingTitles, spark, data_dir)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a live users table with each user's latest name and subscription level.

    Lets downstream systems see an upgrade as of the user's next play.
    """
    return _run_log_stream_job(CurrentUsers, spark, data_dir)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays with a 30-minute inactivity gap.

    Measures listening by user activity rather than by the app's session IDs.
    """
    return _run_log_stream_job(ListeningSpells, spark, data_dir)


def stream_advert_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert with any upgrades that its user confirmed within the following hour.

    Measures the advert-to-subscription conversion rate.
    """
    return _run_log_stream_job(AdvertConversions, spark, data_dir)
