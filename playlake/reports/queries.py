"""Named report queries."""

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.lake import MONTH_PARTITION_COLUMNS, Lake
from playlake.plans.queries import build_lake_from_archive, build_lake_with_songplays
from playlake.reports import audience, catalog, charts, concurrency, loyalty, sessions
from playlake.reports.mart import song_audience
from playlake.reports.subscriptions import compute_subscriber_movements
from playlake.sources.inputs import Inputs
from playlake.storage.table import ParquetTable
from playlake.storage.workspace import new_work_path


def star_month_report(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 11
) -> DataFrame:
    """Aggregate one month of the stored fact table by artist and subscription level.

    A typical analytical query that reads only a single month's partition.
    """
    lake = build_lake_with_songplays(Inputs(spark, data_dir), "artists_dim")
    return charts.summarize_month_by_artist(lake, year, month)


def song_audience_mart(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly mart of each song's listens and listeners by gender.

    Dashboards can query it without joining the star schema or handling its duplicates. It is built
    from the star schema in `lake_dir` if given, otherwise from one built from the archive.
    """
    lake = (
        Lake(spark, lake_dir)
        if lake_dir
        else build_lake_from_archive(Inputs(spark, data_dir))
    )
    lake.song_audience.replace(
        song_audience(lake).hint("rebalance", *MONTH_PARTITION_COLUMNS)
    )
    return lake.song_audience.read()


def paid_subscriber_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly paid subscribers: opening, new, returned, downgraded, cancelled and closing.

    Shows whether subscriber changes are driven by acquisition or retention.
    """
    return compute_subscriber_movements(Inputs(spark, data_dir).log_events())


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 20 songs with their previous week's rank and weeks on the chart.

    Helps editors and labels track rising songs and lasting hits.
    """
    inputs = Inputs(spark, data_dir)
    return charts.build_weekly_chart(inputs.log_events(), inputs.song_records())


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists in each listener location.

    Supports tour planning and regional promotion.
    """
    inputs = Inputs(spark, data_dir)
    return charts.get_top_artists_by_location(
        inputs.log_events(), inputs.song_records()
    )


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's share of the total duration of plays started in each month.

    Shares sum to one within a month, so they can be used to allocate royalties.
    """
    inputs = Inputs(spark, data_dir)
    return charts.compute_listening_shares(inputs.log_events(), inputs.song_records())


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by release decade for free and paid listeners.

    Shows whether subscribers pay for the back catalog or for new releases.
    """
    inputs = Inputs(spark, data_dir)
    return catalog.count_plays_by_decade(inputs.log_events(), inputs.song_records())


def never_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog songs that have never been played.

    These are candidates for promotion or removal from the licence.
    """
    inputs = Inputs(spark, data_dir)
    return catalog.find_unplayed_songs(inputs.log_events(), inputs.song_records())


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of plays for each percentile of the catalog.

    Shows how much the service depends on its hits.
    """
    inputs = Inputs(spark, data_dir)
    return catalog.compute_long_tail(inputs.log_events(), inputs.song_records())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, activity counts, and entry and exit pages.

    The base table for analyzing how sessions start and end.
    """
    return sessions.summarize_sessions(Inputs(spark, data_dir).log_events())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of listening session length per month.

    Tracks engagement without letting a few very long sessions distort the metric.
    """
    return sessions.estimate_session_length_quantiles(
        Inputs(spark, data_dir).log_events()
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each title is skipped within 30 seconds.

    Identifies titles that playlists should feature less often.
    """
    return sessions.compute_skip_rates(Inputs(spark, data_dir).log_events())


def song_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes and dislikes given while each title was playing.

    Reactions are logged without a title, so each is attributed to its session's preceding play.
    """
    return sessions.count_reactions_by_title(Inputs(spark, data_dir).log_events())


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by weekday and hour for free and paid users.

    Helps schedule adverts, releases and maintenance.
    """
    return audience.aggregate_by_weekday_and_hour(Inputs(spark, data_dir).log_events())


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, titles and listeners by month, level, gender and platform, with all subtotals.

    Distinct counts are not additive, so dashboards need every subtotal precomputed.
    """
    return audience.build_audience_cube(Inputs(spark, data_dir).log_events())


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening volume, variety, discoveries and favourites per year.

    Provides the metrics for a personal year in review.
    """
    return audience.summarize_yearly_listening(Inputs(spark, data_dir).log_events())


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time listeners from stored, mergeable sketches.

    Any range of months can be queried later without rescanning the log.
    """
    table = ParquetTable(
        spark, new_work_path(spark, "listener-sketches"), audience.SKETCHES_DDL
    )
    audience.write_listener_sketches(Inputs(spark, data_dir).log_events(), table)
    return audience.estimate_distinct_listeners(table.read())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily listener counts over rolling 1-, 7- and 30-day windows.

    These are the service's primary audience metrics.
    """
    return loyalty.count_rolling_active_users(Inputs(spark, data_dir).log_events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new listeners who play in later months.

    Distinguishes sustained growth from new users who churn.
    """
    return loyalty.compute_cohort_retention(Inputs(spark, data_dir).log_events())


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive listening days.

    Identifies habitual listeners.
    """
    return loyalty.compute_listening_streaks(Inputs(spark, data_dir).log_events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversion funnel from free listening to paid listening.

    Shows the step at which potential subscribers drop off.
    """
    return loyalty.build_upgrade_funnel(Inputs(spark, data_dir).log_events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day for capacity planning.

    Servers are sized for the peak, not for the daily total.
    """
    return concurrency.compute_daily_peak_concurrency(
        Inputs(spark, data_dir).log_events()
    )


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with overlapping listening sessions.

    Overlaps can indicate password sharing or commercial use.
    """
    return concurrency.find_overlapping_sessions(Inputs(spark, data_dir).log_events())
