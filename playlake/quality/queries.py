"""Named data-quality queries."""

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.queries import build_lake_from_archive
from playlake.quality.audits import (
    audit_dimension_keys,
    compute_backfill_impact,
    reconcile_facts,
)
from playlake.quality.integrity import check_star_integrity
from playlake.quality.profiles import (
    build_delivery_report,
    find_heavy_hitter_titles,
    count_missing_events,
    profile_columns,
)
from playlake.quality.quarantine import quarantine_logs, quarantine_songs
from playlake.quality.titles import find_unmatched_titles, suggest_title_matches
from playlake.sources.inputs import Inputs
from playlake.sources.records import read_songs
from playlake.storage.workspace import new_work_path


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined log lines and their rejection reasons.

    Invalid lines can be fixed and re-sent instead of being parsed as nulls.
    """
    result = quarantine_logs(
        Inputs(spark, data_dir).log_delivery(), new_work_path(spark, "logs")
    )
    return result.rejected.select("path", "line_no", "reason")


def song_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined song files and their rejection reasons.

    Gives the supplier a list of files to fix.
    """
    result = quarantine_songs(
        Inputs(spark, data_dir).song_delivery(), new_work_path(spark, "songs")
    )
    return result.rejected.select("path", "reason")


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's fact row count with its play count.

    Distinguishes dropped plays from join fan-out, and sizes the fact table before it is built.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile_facts(inputs.log_events(), inputs.song_records())


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that would gain fact rows from the delivered songs, and how many.

    Backfills are expensive, so run them only for the months that benefit.
    """
    inputs = Inputs(spark, data_dir)
    delivered_songs = read_songs(inputs.song_delivery())
    return compute_backfill_impact(
        inputs.log_events(), inputs.song_records(), delivered_songs
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then count fact rows with duplicate keys or orphaned foreign keys.

    Use as a quality gate before releasing an updated lake to analysts.
    """
    return check_star_integrity(build_lake_from_archive(Inputs(spark, data_dir)))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key duplication in each dimension.

    Shows analysts how much fan-out a join on that key would cause.
    """
    inputs = Inputs(spark, data_dir)
    return audit_dimension_keys(inputs.log_events(), inputs.song_records())


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and skew for every log column.

    Identifies unusable columns and hot keys before they affect a job.
    """
    return profile_columns(Inputs(spark, data_dir).log_events())


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and re-sent records in each day's log delivery.

    Shows how long to wait before a day's metrics are reliable.
    """
    return build_delivery_report(Inputs(spark, data_dir).log_events())


def log_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events missing from the log, based on gaps in each session's sequence numbers.

    Events lost in transit leave no invalid line, so the quarantine cannot detect them.
    """
    return count_missing_events(Inputs(spark, data_dir).log_events())


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with at least 0.1% of all plays, which skew the catalog join.

    These are the hot keys to check when a join runs slowly.
    """
    return find_heavy_hitter_titles(Inputs(spark, data_dir).log_events())


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played titles that are missing from the catalog.

    Their plays are silently dropped from the fact table.
    """
    inputs = Inputs(spark, data_dir)
    return find_unmatched_titles(inputs.log_events(), inputs.song_records())


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely catalog match for each misspelled title.

    Applying these corrections would recover dropped plays.
    """
    inputs = Inputs(spark, data_dir)
    return suggest_title_matches(inputs.log_events(), inputs.song_records())
