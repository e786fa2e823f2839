"""Tests for the full star schema build, using synthetic data small enough to verify by hand."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.plans.build import StarSchemaBuild
from playlake.plans.dimensions import build_songs_dim
from playlake.plans.drill import Interruption, inject_write_failure
from playlake.plans.facts import build_songplays, build_weighted_songplays
from playlake.plans.lake import Lake
from playlake.plans.queries import (
    log_data_job,
    run_log_stage,
    song_data_job,
    songplays_fact,
)
from playlake.quality.integrity import check_star_integrity
from playlake.sources.delivery import FolderDelivery
from playlake.sources.inputs import Inputs
from tests.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    assert_same_star,
    assert_unique_keys,
)
from tests.datasets import (
    get_parquet_mtimes,
    make_event,
    make_events_df,
    log_line,
    ms,
    song,
    make_songs_df,
    write_files,
)
from tests.faults import (
    inject_failure,
    inject_transient_failure,
    expect_injected_failure,
)

THURSDAY = "2020-11-12 02:36:57"
SONGS = [
    song(artist_id="007"),
    song(artist_id="007"),
    song(artist_id="007", num_songs=2),
    song(song_id="S2", artist_id="a/b=c", year=0),
    song(song_id="S3", title="Other", artist_id=""),
]
EVENTS = [
    make_event(ts=ms(THURSDAY) + 1),
    make_event(ts=ms(THURSDAY) + 999, song="hello", userid=" 001 ", level="paid"),
    make_event(ts=ms("2019-12-30"), song="Other", userid=""),
    make_event(ts=None),
    make_event(page="Home", userid="9"),
    make_event(page="nextsong", userid="9"),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    contents = [*map(json.dumps, SONGS), "not json", "not json", '{"song_id": "cut', ""]
    files = {
        f"song_data/A/B/C/{index}.json": content
        for index, content in enumerate(contents)
    }
    lines = [*map(log_line, EVENTS), '{"page": "NextSong"']
    files["log_data/2020/11/events.json"] = "\n".join(lines)
    delivery = FolderDelivery(spark, write_files(tmp_path_factory.mktemp("raw"), files))
    lake = Lake(spark, str(tmp_path_factory.mktemp("star")))
    StarSchemaBuild(lake).from_deliveries(delivery, delivery)
    return lake


def test_songs_dim_preserves_ids_through_partitioned_write(star):
    expected = [
        ("S1", "Hello", "007", 1999, 200.0),
        ("S2", "Hello", "a/b=c", 0, 200.0),
        ("S3", "Other", None, 1999, 200.0),
        (None,) * 5,
    ]
    assert_rows_equal(star.songs_dim.read(), expected)


def test_artists_dim_has_one_row_per_distinct_record(star):
    named_artists = [
        (artist_id, "The Band", None, None, None)
        for artist_id in ("007", "007", "a/b=c", "")
    ]
    assert_rows_equal(star.artists_dim.read(), named_artists + [(None,) * 5] * 2)


def test_users_dim_has_one_row_per_user_and_level(star):
    user_levels = [(1, "free"), (1, "paid"), (None, "free")]
    assert_rows_equal(
        star.users_dim.read(),
        [(user_id, "Kim", None, None, level) for user_id, level in user_levels],
    )


def test_date_dim_has_one_row_per_play(star):
    next_iso_year_row = ("2019-12-30 00:00:00", 0, 30, 1, 12, 2019, 2)
    thursday_row = (THURSDAY, 2, 12, 46, 11, 2020, 5)
    assert_rows_equal(
        star.date_dim.read(),
        [thursday_row, thursday_row, next_iso_year_row, (None,) * 7],
    )


def test_facts_fan_out_on_shared_titles_and_same_second_plays(star):
    hello_rows = [
        (THURSDAY, 1, "free", song_id, artist_id, 1, "Here", None, 2020, 11)
        for song_id, artist_id in [("S1", "007"), ("S2", "a/b=c")]
    ]
    other_row = (
        "2019-12-30 00:00:00",
        None,
        "free",
        "S3",
        None,
        1,
        "Here",
        None,
        2019,
        12,
    )
    assert_rows_equal(
        star.songplays.read().drop("songplay_id"), [*hello_rows, *hello_rows, other_row]
    )
    assert_unique_keys(star.songplays.read())


def test_tables_have_one_file_per_small_partition(star):
    def list_partition_dirs(table):
        return sorted(str(Path(name).parent) for name in get_parquet_mtimes(table.path))

    null_partition = "__HIVE_DEFAULT_PARTITION__"
    months = ["year=2019/month=12", "year=2020/month=11"]
    assert list_partition_dirs(star.songplays) == months
    assert list_partition_dirs(star.date_dim) == [
        *months,
        f"year={null_partition}/month={null_partition}",
    ]
    assert (
        list_partition_dirs(star.artists_dim)
        == list_partition_dirs(star.users_dim)
        == ["."]
    )
    assert list_partition_dirs(star.songs_dim) == [
        "year=0/artist_id=a%2Fb%3Dc",
        "year=1999/artist_id=007",
        f"year=1999/artist_id={null_partition}",
        f"year={null_partition}/artist_id={null_partition}",
    ]


def test_facts_match_naive_join_with_songs_and_date_dims(
    spark, lake, awkward_data, configure
):
    inputs = Inputs(spark, awkward_data)
    StarSchemaBuild(lake).from_archive(inputs.song_records(), inputs.log_events())

    configure({"spark.sql.session.timeZone": "UTC"})
    plays = filter_plays(inputs.log_events())
    joined_df = (
        plays.withColumn("start_time", F.from_unixtime(F.col("ts") / 1000))
        .join(lake.songs_dim.read().drop("year"), F.col("song") == F.col("title"))
        .join(lake.date_dim.read(), "start_time")
    )
    columns = [
        "start_time",
        "user_id",
        "song_id",
        "artist_id",
        "location",
        "year",
        "month",
    ]
    expected = joined_df.groupBy(columns).count().collect()
    assert_rows_equal(lake.songplays.read().groupBy(columns).count(), expected)
    weighted_df = build_weighted_songplays(
        plays, build_songs_dim(inputs.song_records())
    )
    assert_rows_equal(weighted_df.groupBy(columns).sum("copies"), expected)


def test_rebuild_removes_all_previous_files(spark, lake):
    StarSchemaBuild(lake).from_archive(
        make_songs_df(spark, *SONGS), make_events_df(spark, *EVENTS)
    )
    previous_mtimes = get_parquet_mtimes(lake.root)
    new_events = make_events_df(spark, make_event(ts=ms("2021-01-01")))
    StarSchemaBuild(lake).from_archive(
        make_songs_df(spark, song(year=2001)), new_events
    )
    assert not previous_mtimes.keys() & get_parquet_mtimes(lake.root).keys()
    assert {row.n_rows for row in lake.row_counts().collect()} == {1}


def test_failed_build_resumes_without_rewriting_completed_tables(spark, lake, tmp_path):
    records = make_songs_df(spark, *SONGS)
    make_events_df(spark, *EVENTS).write.parquet(str(tmp_path / "events"))
    events = spark.read.parquet(str(tmp_path / "events"))
    with expect_injected_failure():
        StarSchemaBuild(lake, "nightly").from_archive(
            records, inject_failure(events, "location")
        )
    completed_mtimes = get_parquet_mtimes(lake.root)
    # Simulate partial output committed by a task just before the crash.
    spark.range(3).toDF("songplay_id").write.parquet(
        f"{lake.songplays.path}/year=1/month=1"
    )

    StarSchemaBuild(lake, "nightly").from_archive(records, events)
    assert {Path(name).parts[0] for name in completed_mtimes} == {
        t.name for t in lake.star[:-1]
    }
    assert completed_mtimes.items() <= get_parquet_mtimes(lake.root).items()
    reference_lake = Lake(spark, str(tmp_path / "unbroken"))
    StarSchemaBuild(reference_lake).from_archive(records, events)
    assert_same_star(lake, reference_lake)


def test_restart_overwrites_partial_songplays_from_interrupted_build(spark, lake):
    inputs = make_songs_df(spark, song()), make_events_df(
        spark, make_event(), make_event()
    )
    with pytest.raises(Interruption):
        StarSchemaBuild(inject_write_failure(lake), "drill").from_archive(*inputs)
    assert lake.songplays.read().count() == 2
    StarSchemaBuild(lake, "drill").from_archive(*inputs)
    assert lake.songplays.read().count() == 4


def test_log_job_reads_stored_catalog_without_modifying_it(spark, lake, awkward_data):
    with pytest.raises(FileNotFoundError, match="song stage"):
        run_log_stage(spark, awkward_data, lake.root)
    assert not get_parquet_mtimes(lake.root)

    song_data_job(spark, awkward_data, lake.root)
    catalog_mtimes = get_parquet_mtimes(lake.root)
    assert not log_data_job(spark, awkward_data, lake.root).isEmpty()
    assert catalog_mtimes.items() <= get_parquet_mtimes(lake.root).items()
    assert check_star_integrity(lake).filter("n_violations > 0").isEmpty()


def test_task_retries_do_not_drop_or_duplicate_facts(
    spark, lake, awkward_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, awkward_data)
    plays = filter_plays(inject_transient_failure(inputs.log_events(), "location"))
    lake.songplays.replace(
        inject_transient_failure(
            build_songplays(plays, build_songs_dim(inputs.song_records())), "level"
        )
    )
    assert_matches_reference_sql(lake.songplays.read(), songplays_fact, awkward_data)
    assert_unique_keys(lake.songplays.read())


def test_build_rejects_unknown_tables(lake):
    with pytest.raises(ValueError, match="albums_dim"):
        StarSchemaBuild(lake, tables=["songs_dim", "albums_dim"])
