"""Named queries that run a lake job and return its stored output.

Each query uses a new lake in the work folder unless it is given an `output_dir`.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.operators.joins import prefer_shuffled_hash_join
from playlake.operators.stack import union_with_label
from playlake.plans.archive import archive_batch
from playlake.plans.backfill import backfill_month
from playlake.plans.build import STAR_LOG_COLUMNS, StarSchemaBuild
from playlake.plans.compaction import compact_songs
from playlake.plans.dimensions import agreed_artists, build_songs_dim
from playlake.plans.drill import Interruption, inject_write_failure
from playlake.plans.erasure import get_closed_accounts, erase_users
from playlake.plans.facts import (
    build_deduplicated_songplays,
    build_songplays,
    build_weighted_songplays,
)
from playlake.plans.history import write_level_history
from playlake.plans.incremental import load_batch, split_into_monthly_batches
from playlake.plans.lake import MONTH_PARTITION_COLUMNS, Lake
from playlake.plans.refresh import refresh_star
from playlake.plans.upserts import (
    get_latest_song_versions,
    get_latest_user_states,
    merge,
)
from playlake.session import run_concurrently
from playlake.sources.inputs import Inputs
from playlake.sources.records import read_logs, read_songs
from playlake.sources.schemas import (
    FLAT_LOG_PATTERN,
    NESTED_LOG_PATTERN,
    SONG_COLUMNS,
    SONG_PATTERN,
)
from playlake.storage.folder import mount
from playlake.storage.table import is_from_load
from playlake.storage.workspace import materialize, new_work_path


def build_lake_from_archive(inputs: Inputs, *tables: str) -> Lake:
    """Build the star schema from the archive in a new lake, limited to `tables` if given."""
    lake = Lake.in_work_folder(inputs.spark)
    StarSchemaBuild(lake, tables=tables or None).from_archive(
        inputs.song_records(), inputs.log_events()
    )
    return lake


def build_lake_with_songplays(inputs: Inputs, *dimensions: str) -> Lake:
    """Build songplays and `dimensions` in a new lake, avoiding the partitioned songs_dim write."""
    lake = Lake.in_work_folder(inputs.spark)
    song_records = inputs.song_records()
    events = inputs.log_events()
    with prefer_shuffled_hash_join(inputs.spark):
        run_concurrently(
            inputs.spark,
            lambda: StarSchemaBuild(lake, tables=dimensions).from_archive(
                song_records, events
            ),
            lambda: lake.songplays.replace(
                build_songplays(filter_plays(events), build_songs_dim(song_records))
            ),
        )
    return lake


def _resolve_lake(spark: SparkSession, output_dir: str | None) -> Lake:
    return Lake(spark, output_dir) if output_dir else Lake.in_work_folder(spark)


def run_log_stage(spark: SparkSession, input_dir: str, lake_dir: str) -> None:
    """Run only the log stage on a packed delivery. Fails if the lake has no songs_dim."""
    events = read_logs(
        Inputs(spark, input_dir).log_delivery(), columns=STAR_LOG_COLUMNS
    )
    StarSchemaBuild(Lake(spark, lake_dir)).log_stage(events)


def _build_lake_with_song_table(inputs: Inputs, table: str) -> Lake:
    lake = Lake.in_work_folder(inputs.spark)
    StarSchemaBuild(lake, tables=[table]).song_stage(inputs.song_records())
    return lake


def _build_lake_with_log_table(inputs: Inputs, table: str) -> Lake:
    lake = Lake.in_work_folder(inputs.spark)
    StarSchemaBuild(lake, tables=[table]).log_stage(
        inputs.log_events(), read_once=False
    )
    return lake


def songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension, partitioned by year and artist, and read it back.

    Supplies the song and artist ids for fact rows.
    """
    return _build_lake_with_song_table(
        Inputs(spark, data_dir), "songs_dim"
    ).songs_dim.read()


def artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artists dimension, with one row per distinct song record.

    Provides names and locations for the fact table's artist ids.
    """
    return _build_lake_with_song_table(
        Inputs(spark, data_dir), "artists_dim"
    ).artists_dim.read()


def users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the users dimension: one row per id, name, gender and level in the plays.

    Provides user attributes for the fact table's user ids.
    """
    return _build_lake_with_log_table(
        Inputs(spark, data_dir), "users_dim"
    ).users_dim.read()


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension: each play's start time split into calendar fields.

    Lets analysts slice plays by hour, week or weekday without date arithmetic.
    """
    return _build_lake_with_log_table(
        Inputs(spark, data_dir), "date_dim"
    ).date_dim.read()


def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: plays joined to songs_dim on title and date_dim on second.

    Records who listened to which song, when and where.
    """
    return build_lake_from_archive(
        Inputs(spark, data_dir), "songs_dim", "songplays"
    ).songplays.read()


def song_data_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build songs_dim and artists_dim from the incoming song files and return their union.

    Refreshes the catalog without modifying the log-derived tables.
    """
    lake = _resolve_lake(spark, output_dir)
    StarSchemaBuild(lake).song_stage(
        read_songs(Inputs(spark, data_dir).song_delivery())
    )
    return union_with_label(
        "table_name", {t.name: t.read() for t in (lake.songs_dim, lake.artists_dim)}
    )


def log_data_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build users_dim, date_dim and songplays from the incoming logs and return songplays.

    Refreshes the log-derived tables against the existing catalog. If the lake has no catalog, one
    is first built from the archive.
    """
    inputs = Inputs(spark, data_dir)
    lake = _resolve_lake(spark, output_dir)

    def ensure_songs_dim() -> None:
        if not lake.songs_dim.folder.exists():
            StarSchemaBuild(lake).song_stage(inputs.song_records())

    events = read_logs(inputs.log_delivery(), columns=STAR_LOG_COLUMNS)
    StarSchemaBuild(lake).log_stage(events, while_reading=ensure_songs_dim)
    return lake.songplays.read()


def staged_lake_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the song stage, then the log stage, using `viewfs` URIs; count stored rows per artist.

    The lake is the only state the stages share, and neither needs the local file system.
    """
    root = mount(spark, raw=data_dir, lake=_resolve_lake(spark, output_dir).root)
    song_data_job(spark, f"{root}/raw", f"{root}/lake")
    run_log_stage(spark, f"{root}/raw", f"{root}/lake")
    lake = Lake(spark, f"{root}/lake")
    stored_rows = union_with_label(
        "kind", {"song": lake.songs_dim.read(), "fact": lake.songplays.read()}
    )
    counts = (
        F.count_if(F.col("kind") == k).alias(f"n_{k}_rows") for k in ("song", "fact")
    )
    return stored_rows.groupBy("artist_id").agg(*counts)


def star_schema_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_pattern: str = NESTED_LOG_PATTERN,
) -> DataFrame:
    """Build all five tables from the incoming JSON and return their row counts.

    This is the scheduled job that loads a raw delivery into the lake.
    """
    inputs = Inputs(spark, data_dir)
    lake = _resolve_lake(spark, output_dir)
    songs = inputs.song_delivery()
    logs = inputs.log_delivery()
    StarSchemaBuild(lake).from_deliveries(songs, logs, log_pattern=log_pattern)
    return lake.row_counts()


def star_schema_flat_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five tables from a flat folder of log files and return their row counts.

    Supports extracts that are not partitioned by year and month.
    """
    return star_schema_job(spark, data_dir, log_pattern=FLAT_LOG_PATTERN)


def star_schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the archive, overwrite from the incoming logs, and count rows per month.

    A rebuild must not leave stale month partitions from the previous run.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.in_work_folder(spark)
    StarSchemaBuild(lake).from_archive(inputs.song_records(), inputs.log_events())

    rebuild = StarSchemaBuild(lake)
    events = read_logs(inputs.log_delivery(), columns=STAR_LOG_COLUMNS)
    rebuild.log_stage(
        events, while_reading=lambda: rebuild.song_stage(inputs.song_records())
    )

    table_dfs = {
        t.name: t.read().select(*MONTH_PARTITION_COLUMNS)
        for t in (lake.date_dim, lake.songplays)
    }
    per_month = union_with_label("table_name", table_dfs).groupBy(
        "table_name", *MONTH_PARTITION_COLUMNS
    )
    return per_month.agg(F.count("*").alias("n_rows"))


def star_schema_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure during the songplays write, restart the build, and return row counts.

    A restarted build should only redo the tables it had not finished.
    """
    inputs = Inputs(spark, data_dir)
    song_records = inputs.song_records()
    events = inputs.log_events()
    lake = Lake.in_work_folder(spark)
    failing_build = StarSchemaBuild(inject_write_failure(lake))
    with suppress(Interruption):
        failing_build.from_archive(song_records, events)
    StarSchemaBuild(lake, failing_build.build_id).from_archive(song_records, events)
    return lake.row_counts()


def star_schema_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str = "delivery",
) -> DataFrame:
    """Load incoming songs and logs into the star schema; return row counts before and after.

    Updates all five tables without a rebuild and backfills earlier plays of the new songs.
    If the lake has no star schema, one is first built from the archive.
    """
    lake = _resolve_lake(spark, output_dir)
    archive = Inputs(spark, data_dir, lake.path("archive"))
    if not lake.songplays.folder.exists():
        StarSchemaBuild(lake).from_archive(archive.song_records(), archive.log_events())
    counts_before = materialize(lake.row_counts(), "row-counts").toDF(
        "table_name", "n_before"
    )
    archive_batch(archive, batch, *_delivered_lines(archive))
    refresh_star(lake, archive, batch)
    return counts_before.join(
        lake.row_counts().toDF("table_name", "n_after"), "table_name"
    )


def songplays_incremental(
    spark: SparkSession, data_dir: str, monthly_since: date = date(2020, 10, 1)
) -> DataFrame:
    """Run an initial load, then one incremental load per later month, and return the fact table.

    Keeps the facts current without rescanning the whole log.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.in_work_folder(spark)
    songs = build_songs_dim(inputs.song_records())
    for batch, events in split_into_monthly_batches(inputs.log_events(), monthly_since):
        load_batch(lake, batch, events, songs)
    return lake.songplays.read()


def songplays_month_backfill(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 11
) -> DataFrame:
    """Backfill one month of facts with the incoming songs added; count rows and songs per month.

    Recovers plays that were unmatched because their songs arrived late.
    """
    inputs = Inputs(spark, data_dir)
    lake = build_lake_with_songplays(inputs)
    incoming_records = read_songs(inputs.song_delivery()).select(*SONG_COLUMNS)
    all_songs = build_songs_dim(
        inputs.song_records().select(*SONG_COLUMNS).unionByName(incoming_records)
    )
    backfill_month(lake, year, month, inputs.log_events(), all_songs)
    per_month = lake.songplays.read().groupBy(*MONTH_PARTITION_COLUMNS)
    return per_month.agg(
        F.count("*").alias("n_rows"), F.count_distinct("song_id").alias("n_songs")
    )


def songplays_one_per_play(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated fact table: one row per play, with at most one song.

    Unlike songplays, it is not inflated by duplicate records, shared titles or same-second plays.
    """
    inputs = Inputs(spark, data_dir)
    table = _resolve_lake(spark, output_dir).single_plays
    table.replace(
        build_deduplicated_songplays(
            filter_plays(inputs.log_events()), inputs.song_records()
        )
    )
    return table.read()


def songplays_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the compact fact table: one row per play and song, weighted by `copies`.

    Its size stays proportional to the log even when thousands of plays share a second.
    """
    inputs = Inputs(spark, data_dir)
    plays = filter_plays(inputs.log_events())
    songs = build_songs_dim(inputs.song_records())
    table = _resolve_lake(spark, output_dir).weighted_plays
    table.replace(build_weighted_songplays(plays, songs))
    return table.read()


def artists_one_per_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated artists table: one canonical row per artist id.

    Avoids the fan-out of joining to artists_dim, which has a row for each of an artist's records.
    """
    table = _resolve_lake(spark, output_dir).agreed_artists
    table.replace(agreed_artists(Inputs(spark, data_dir).song_records()))
    return table.read()


def user_level_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history of each user's free and paid periods.

    Supports point-in-time lookups of a user's subscription level.
    """
    lake = _resolve_lake(spark, output_dir)
    write_level_history(lake, Inputs(spark, data_dir).log_events())
    return lake.level_history.read()


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each listener's latest state into the warehouse users and return the result.

    Keeps the legacy warehouse table current, writing only the users who changed.
    """
    inputs = Inputs(spark, data_dir)
    accounts = Lake.in_work_folder(spark).accounts
    accounts.upsert(inputs.warehouse_users(), version=0)
    return merge(accounts, get_latest_user_states(inputs.log_events()))


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming songs into the archive's catalog and return one row per song.

    Ingests a supplier's new songs and corrections, writing only the rows that changed.
    """
    inputs = Inputs(spark, data_dir)
    catalog = Lake.in_work_folder(spark).catalog
    catalog.upsert(get_latest_song_versions(inputs.song_records()), version=0)
    return merge(catalog, get_latest_song_versions(read_songs(inputs.song_delivery())))


def songs_dim_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the songs dimension, and report rows and files per year.

    Readers then open a few files per year instead of one per artist.
    """
    return compact_songs(
        _build_lake_with_song_table(Inputs(spark, data_dir), "songs_dim")
    )


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users who closed their account, and report row counts before and after.

    Honours deletion requests in the files themselves, not just in query results.
    """
    inputs = Inputs(spark, data_dir)
    lake = build_lake_with_songplays(inputs, "users_dim")
    return erase_users(lake, get_closed_accounts(inputs.log_events()))


def _delivered_lines(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    log_lines = inputs.log_delivery().read(NESTED_LOG_PATTERN, FLAT_LOG_PATTERN)
    return inputs.song_delivery().read(SONG_PATTERN), log_lines


def archive_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str = "delivery",
) -> DataFrame:
    """Append the incoming JSON to the archive; return total and new row counts per day.

    Reports and models read the archive, so each line is parsed only once. New rows are written to
    the work folder or to `output_dir`; if that is the data folder, all other queries see them.
    """
    archive = Inputs(spark, data_dir, output_dir or new_work_path(spark, "archive"))
    archive_batch(archive, batch, *_delivered_lines(archive))
    readers = (archive.song_records, archive.log_events, archive.rejected_lines)
    existing_rows, new_rows = (
        union_with_label(
            "table_name", {read.__name__: read(file_filter) for read in readers}
        )
        for file_filter in (~is_from_load(batch), is_from_load(batch))
    )
    per_day = union_with_label("age", {"old": existing_rows, "new": new_rows}).groupBy(
        "table_name", "log_date"
    )
    n_added = F.count_if(F.col("age") == "new").alias("n_added")
    return per_day.agg(F.count("*").alias("n_rows"), n_added)
