"""Tests that lake maintenance jobs are idempotent and modify only the affected data."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from playlake.plans.archive import archive_batch
from playlake.plans.backfill import backfill_month
from playlake.plans.build import StarSchemaBuild
from playlake.plans.compaction import (
    CompactionError,
    compact_songs,
    validate_compaction,
    read_current_songs,
    read_with_first_row_flag,
    write_songs_by_year,
)
from playlake.plans.dimensions import build_songs_dim
from playlake.plans.erasure import get_closed_accounts, erase_users
from playlake.plans.facts import match_titles
from playlake.plans.history import write_level_history
from playlake.plans.incremental import UnfinishedLoadError, load_batch
from playlake.plans.lake import Lake
from playlake.plans.refresh import refresh_star
from playlake.plans.upserts import (
    get_latest_song_versions,
    get_latest_user_states,
    merge,
)
from playlake.quality.integrity import check_star_integrity
from playlake.sources.inputs import Inputs
from playlake.storage.folder import mount
from tests.compare import assert_rows_equal, assert_same_star, assert_unique_keys
from tests.datasets import (
    get_parquet_mtimes,
    make_event,
    make_events_df,
    log_line,
    ms,
    song,
    make_songs_df,
    write_inputs,
)
from tests.faults import dying_in_append, dying_in_overwrite

SEPTEMBER = ms("2020-09-30 23:59:59.999")
OCTOBER = ms("2020-10-01")
NOVEMBER = ms("2020-11-01")
SONGS = [song(), song(song_id="S2", artist_id="A2")]
STORED_EVENTS = [
    make_event(ts=SEPTEMBER, userid="3"),
    make_event(ts=OCTOBER),
    make_event(ts=OCTOBER),
    make_event(ts=OCTOBER + 1, userid="2"),
    make_event(ts=OCTOBER + 2, song="Unknown"),
    make_event(ts=NOVEMBER, userid="2"),
    make_event(ts=NOVEMBER + 5_000, song="Unknown"),
]
# Covers late-arriving plays for an already loaded second, a new user, a new month and a null ts.
BATCH_EVENTS = [
    make_event(ts=OCTOBER + 3, userid="4"),
    make_event(ts=OCTOBER + 4, song=None),
    make_event(ts=ms("2020-12-01")),
    make_event(ts=None),
]


def build(spark, root, events):
    lake = Lake(spark, str(root))
    StarSchemaBuild(lake).from_archive(
        make_songs_df(spark, *SONGS), make_events_df(spark, *events)
    )
    return lake


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    return build(spark, tmp_path_factory.mktemp("original"), STORED_EVENTS)


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    return build(
        spark, tmp_path_factory.mktemp("rebuilt"), STORED_EVENTS + BATCH_EVENTS
    )


@pytest.fixture
def star(original, lake):
    shutil.copytree(original.root, lake.root)
    return lake


def load(lake, batch_name="late", events=BATCH_EVENTS):
    load_batch(
        lake, batch_name, make_events_df(lake.spark, *events), lake.songs_dim.read()
    )


def erase(lake, *user_ids):
    cancellations = (
        make_event(page="ConfirmCancel", userid=user_id) for user_id in user_ids
    )
    return erase_users(
        lake, get_closed_accounts(make_events_df(lake.spark, *cancellations))
    )


def get_month_files(lake, month):
    return get_parquet_mtimes(f"{lake.songplays.path}/year=2020/month={month}")


def get_violations(lake):
    return {
        row.rule: row.n_violations
        for row in check_star_integrity(lake).collect()
        if row.n_violations
    }


def test_incremental_load_matches_full_rebuild_and_is_append_only(
    star, original, rebuilt
):
    mtimes_before = get_parquet_mtimes(star.root)
    load(star)
    assert_same_star(star, rebuilt)
    mtimes_after = get_parquet_mtimes(star.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert all(
        get_month_files(star, month) == get_month_files(original, month)
        for month in (9, 11)
    )

    load(star)
    assert get_parquet_mtimes(star.root) == mtimes_after


@pytest.mark.parametrize("name", ["songplays", "date_dim", "users_dim"])
def test_failed_load_blocks_other_writes_until_retried(
    star, rebuilt, monkeypatch, name
):
    with dying_in_append(monkeypatch, name):
        load(star)
    with pytest.raises(UnfinishedLoadError, match="late"):
        load(star, "next")
    with pytest.raises(UnfinishedLoadError, match="late"):
        erase(star, "2")

    load(star)
    assert_same_star(star, rebuilt)


def test_log_derived_tables_must_be_rebuilt_together_after_load(spark, star, rebuilt):
    load(star)
    with pytest.raises(ValueError, match="together"):
        StarSchemaBuild(star, tables=["songplays"])
    build(spark, star.root, STORED_EVENTS)
    load(star)
    assert_same_star(star, rebuilt)


def test_detects_rebuild_interrupted_after_songplays(star, original):
    load(star)
    star.songplays.replace(original.songplays.read())
    assert get_violations(star) == {"right_repeats": 24}
    with pytest.raises(UnfinishedLoadError, match="build both"):
        load(star)


def test_build_load_and_erasure_support_other_uri_schemes(spark, tmp_path, rebuilt):
    remote_lake = build(
        spark, f"{mount(spark, store=str(tmp_path))}/store/lake", STORED_EVENTS
    )
    load(remote_lake)
    assert_same_star(remote_lake, rebuilt)
    erase(remote_lake, "2")
    assert remote_lake.songplays.read().filter("user_id = 2").isEmpty()
    assert all(
        file.startswith("viewfs://")
        for file in remote_lake.songplays.read().inputFiles()
    )


def archive_new_batch(spark, tmp_path, songs, events):
    """Return the star schema's source archive with the songs and events added as batch `more`."""
    archive = Inputs(
        spark,
        write_inputs(tmp_path / "data", song_records=SONGS, log_events=STORED_EVENTS),
    )
    texts_by_source = map(json.dumps, songs), map(log_line, events)
    rows_by_source = (
        [("file.json", text) for text in texts] for texts in texts_by_source
    )
    raw_dfs = (
        spark.createDataFrame(rows, "path string, text string")
        for rows in rows_by_source
    )
    archive_batch(archive, "more", *raw_dfs)
    return archive


@pytest.mark.parametrize("name", ["songs_dim", "songplays"])
def test_refresh_retried_after_failure_matches_full_rebuild(
    spark, star, tmp_path, monkeypatch, name
):
    songs = [
        song(),
        song(num_songs=2),
        *(song(song_id=s, title="Unknown") for s in ("S3", "S4")),
    ]
    archive = archive_new_batch(spark, tmp_path, songs, BATCH_EVENTS)
    mtimes_before = get_parquet_mtimes(star.root)
    september_files = get_month_files(star, 9)
    with dying_in_append(monkeypatch, name):
        refresh_star(star, archive, "more")
    refresh_star(star, archive, "more")

    expected_lake = Lake(spark, str(tmp_path / "whole"))
    songs_df = make_songs_df(spark, *SONGS, *songs)
    events_df = make_events_df(spark, *STORED_EVENTS, *BATCH_EVENTS)
    StarSchemaBuild(expected_lake).from_archive(songs_df, events_df)
    assert_same_star(star, expected_lake)
    mtimes_after = get_parquet_mtimes(star.root)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and get_month_files(star, 9) == september_files
    )
    refresh_star(star, archive, "more")
    assert get_parquet_mtimes(star.root) == mtimes_after


def test_refresh_does_not_restore_erased_users(spark, star, tmp_path):
    erase(star, "2")
    refresh_star(
        star, archive_new_batch(spark, tmp_path, [song(song_id="S3")], []), "more"
    )
    listeners_df = (
        star.songplays.read().filter("song_id = 'S3'").select("user_id").distinct()
    )
    assert_rows_equal(listeners_df, [(1,), (3,)])


def test_refresh_passes_play_counts_only_for_seconds_with_new_titles(
    spark, star, tmp_path, monkeypatch
):
    captured_counts = []

    def match_titles_spy(plays_df, songs_df, plays_per_second_df):
        captured_counts.append(plays_per_second_df.collect())
        return match_titles(plays_df, songs_df, plays_per_second_df)

    monkeypatch.setattr("playlake.plans.refresh.match_titles", match_titles_spy)
    refresh_star(
        star,
        archive_new_batch(spark, tmp_path, [song(song_id="S3", title="Unheard")], []),
        "more",
    )
    assert captured_counts == [[]]


def test_backfill_overwrites_only_target_partition(spark, star, original):
    updated_songs_df = build_songs_dim(
        make_songs_df(spark, *SONGS, song(song_id="S3", title="Unknown"))
    )
    backfill_month(
        star, 2020, 10, make_events_df(spark, *STORED_EVENTS), updated_songs_df
    )
    songplays_df = star.songplays.read()
    assert_rows_equal(
        songplays_df.filter("song_id = 'S3'").select("month"), [(10,)] * 4
    )
    assert_rows_equal(
        songplays_df.groupBy("month").count(), [(9, 2), (10, 3 * 2 * 4 + 4), (11, 2)]
    )
    assert_unique_keys(songplays_df)
    assert all(
        get_month_files(star, month) == get_month_files(original, month)
        for month in (9, 11)
    )


def test_backfill_without_matches_clears_partition(spark, star):
    backfill_month(
        star,
        2020,
        10,
        make_events_df(spark, *STORED_EVENTS),
        build_songs_dim(make_songs_df(spark)),
    )
    assert {row.month for row in star.songplays.read().collect()} == {9, 11}


def test_erasure_purges_user_from_all_files_and_preserves_other_rows(
    spark, star, original
):
    report_df = erase(star, " 2", "", "77")
    assert_rows_equal(report_df, [("users_dim", 3, 1, 2), ("songplays", 28, 10, 18)])
    for name in ("users_dim", "songplays"):
        table, original_table = getattr(star, name), getattr(original, name)
        assert_rows_equal(
            table.read(), original_table.read().filter("user_id != 2").collect()
        )
        all_files_df = spark.read.parquet(
            *(f"{table.path}/{file}" for file in get_parquet_mtimes(table.path))
        )
        assert all_files_df.filter("user_id = 2").isEmpty()
    assert get_month_files(star, 9) == get_month_files(original, 9)

    mtimes_after = get_parquet_mtimes(star.root)
    assert_rows_equal(erase(star, "2").select("n_deleted"), [(0,), (0,)])
    assert get_parquet_mtimes(star.root) == mtimes_after


@pytest.mark.parametrize("name", ["users_dim", "songplays"])
def test_erasure_retried_after_write_failure_preserves_other_users(
    star, original, monkeypatch, name
):
    with dying_in_overwrite(monkeypatch, name):
        erase(star, "2")
    with pytest.raises(UnfinishedLoadError, match="erase again"):
        load(star)
    erase(star, "2")
    for table, original_table in zip(star.star[2::2], original.star[2::2]):
        assert_rows_equal(
            table.read(), original_table.read().filter("user_id != 2").collect()
        )


def test_erasure_cascades_to_derived_tables(spark, star):
    write_level_history(star, make_events_df(spark, *STORED_EVENTS))
    assert ("level_history", 3, 1, 2) in erase(star, "3").collect()
    assert_rows_equal(star.level_history.read().select("user_id"), [(1,), (2,)])


def test_loads_after_erasure_succeed_without_restoring_user(star):
    load(star)
    erase(star, "4")
    load(star)
    load(star, "next", [make_event(ts=OCTOBER)])
    assert star.users_dim.read().filter("user_id = 4").isEmpty()
    counts_by_user_df = (
        star.songplays.read().filter("month = 10").groupBy("user_id").count()
    )
    assert_rows_equal(counts_by_user_df, [(1, 3 * 2 * 7), (2, 1 * 2 * 7)])
    assert get_violations(star) == {}


def test_integrity_check_detects_each_violation_type(star, original):
    star.users_dim.replace(original.users_dim.read().filter("user_id != 3"))
    star.artists_dim.replace(original.artists_dim.read().filter("artist_id = 'A1'"))
    songplay_df = original.songplays.read().filter("month = 11 AND artist_id = 'A1'")
    star.songplays.append_once(
        songplay_df.withColumns({"month": F.lit(1), "song_id": F.lit("?")}), "bad"
    )
    expected = {"unique_key": 1, "known_song": 1, "known_time": 1, "known_user": 2}
    assert get_violations(star) == {**expected, "known_artist": 14}


def test_account_upsert_is_idempotent(spark, lake):
    existing_rows = [
        (1, "Kim", "Old", "F", "free"),
        (2, "Kim", None, None, "free"),
        (9, None, *"xyz"),
    ]
    lake.accounts.upsert(
        spark.createDataFrame(existing_rows, lake.accounts.schema), version=0
    )
    plays = [
        make_event(ts=2, level="paid"),
        make_event(ts=1),
        make_event(userid="2"),
        make_event(userid="3"),
    ]
    states_df = get_latest_user_states(
        make_events_df(spark, *plays, make_event(ts=None, userid="4"))
    )
    expected = [
        (1, "Kim", None, None, "paid", "updated"),
        (*existing_rows[1], "unchanged"),
        (3, "Kim", None, None, "free", "inserted"),
        (*existing_rows[2], "unchanged"),
    ]
    assert_rows_equal(merge(lake.accounts, states_df), expected)
    assert_rows_equal(
        merge(lake.accounts, states_df), [(*row[:-1], "unchanged") for row in expected]
    )


def test_song_upsert_overwrites_existing_row_even_with_older_version(spark, lake):
    merge(
        lake.catalog,
        get_latest_song_versions(make_songs_df(spark, song(), song(song_id=None))),
    )
    updates_df = get_latest_song_versions(
        make_songs_df(spark, song(year=1980), song(year=None))
    )
    for change in ("updated", "unchanged"):
        assert_rows_equal(
            merge(lake.catalog, updates_df),
            [("S1", "Hello", "A1", 1980, 200.0, change)],
        )


def test_compaction_merges_files_and_detects_modified_rows(star):
    assert_rows_equal(compact_songs(star), [(1999, 2, 2, 2, 1)])
    assert len(get_parquet_mtimes(star.songs_by_year.path)) == 1

    write_songs_by_year(star, star.songs_dim.read().withColumn("duration", F.lit(1.0)))
    with pytest.raises(CompactionError):
        validate_compaction(
            read_with_first_row_flag(star.songs_dim), star.songs_by_year
        )


def test_compacted_table_is_read_only_when_up_to_date(star):
    def reads_compacted_table():
        return all(
            "songs_by_year" in file for file in read_current_songs(star).inputFiles()
        )

    assert not reads_compacted_table()
    compact_songs(star)
    assert reads_compacted_table()
    star.songs_dim.append_once(star.songs_by_year.read(), "more")
    assert not reads_compacted_table()
