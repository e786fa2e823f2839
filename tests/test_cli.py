"""Test the CLI end to end on a small data lake of synthetic songs and plays."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from playlake.cli import main
from playlake.sources.inputs import Inputs
from playlake.storage.workspace import staged
from playlake.streaming.aggregates import HourlyPlays
from tests.compare import assert_rows_equal
from tests.datasets import make_event, log_line, ms, song, write_files, write_inputs


@pytest.fixture
def raw(tmp_path):
    november_events = [make_event(), make_event(song="New", userid="2")]
    files = {
        "song_data/A/B/C/one.json": json.dumps(song()),
        "log_data/2020/11/2020-11-13-events.json": "\n".join(
            map(log_line, november_events)
        ),
        "log_data/flat.json": log_line(make_event(ts=ms("2021-01-01"))),
    }
    write_files(tmp_path / "raw", files)
    return tmp_path / "raw"


@pytest.fixture
def run(raw, lake):
    return lambda *args: main([*args, "--input", str(raw), "--lake", lake.root])


def facts(lake):
    return lake.songplays.read().groupBy("month", "user_id", "song_id").count()


def test_build_load_backfill_erase_and_check(run, raw, lake):
    run("build")
    assert_rows_equal(facts(lake), [(11, 1, "S1", 2)])

    run("load", "--batch", "january", "--log-pattern", "log_data/*.json")
    assert_rows_equal(facts(lake), [(11, 1, "S1", 2), (1, 1, "S1", 1)])

    write_files(
        raw, {"song_data/A/B/D/two.json": json.dumps(song(song_id="S2", title="New"))}
    )
    run("build", "--only", "songs_dim", "artists_dim")
    run("backfill", "--month", "2020-11")
    assert_rows_equal(
        facts(lake), [(11, 1, "S1", 2), (11, 2, "S2", 2), (1, 1, "S1", 1)]
    )

    write_files(
        raw, {"log_data/2021/02/b.json": log_line(make_event(page="ConfirmCancel"))}
    )
    run("erase")
    assert_rows_equal(facts(lake), [(11, 2, "S2", 2)])
    main(["check", "--lake", lake.root])

    lake.users_dim.replace(lake.spark.createDataFrame([], lake.users_dim.schema))
    with pytest.raises(SystemExit, match="breaks its rules"):
        main(["check", "--lake", lake.root])


def test_validate_and_upsert(spark, run, lake):
    run("validate")
    assert spark.read.parquet(lake.path("checked_logs/verdict=accepted")).count() == 3
    run("upsert")
    assert_rows_equal(lake.catalog.read().select("song_id"), [("S1",)])
    assert_rows_equal(lake.accounts.read().select("user_id"), [(1,), (2,)])


def test_streams_resume_from_checkpoint(spark, run, raw, lake):
    run("stream", "hourly_plays")
    write_files(raw, {"log_data/2020/12/late.json": log_line(make_event())})
    run("stream", "hourly_plays")
    totals_df = HourlyPlays(spark, lake.path("hourly_plays")).read()
    assert_rows_equal(totals_df, [(ms("2020-11-12 02:00"), "free", 3, 600.0)])

    run("build", "--only", "songs_dim")
    main(["compact", "--lake", lake.root])
    run("stream", "live_songplays")
    assert spark.read.parquet(lake.path("live_songplays/songplays")).count() == 2


def test_archive_is_idempotent_and_queryable(spark, raw, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "result")
    for _ in range(2):
        main(
            ["archive", "--input", str(raw), "--data", data_dir, "--batch", "november"]
        )
    query_args = [
        "query",
        "log_delivery_report",
        "--data",
        data_dir,
        "--output",
        output_dir,
    ]
    main(query_args)
    report_df = spark.read.parquet(output_dir).select("log_date", "n_rows", "n_late")
    assert_rows_equal(report_df, [(date(2020, 11, 13), 2, 2), (date(2021, 1, 1), 1, 0)])
    with pytest.raises(Exception, match="already exists"):
        main(query_args)


def test_archive_appends_to_single_file_tables_and_accounts_for_every_line(
    spark, raw, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "data", song_records=[song()], log_events=[make_event()]
    )
    # Deliberately invalid input: a blank line and truncated JSON.
    write_files(raw, {"log_data/broken.json": '\n{"page": "Ho'})
    path_args = ["--input", str(raw), "--data", data_dir]
    main(["archive", *path_args, "--batch", "one", "--delivered-on", "2021-02-03"])

    archive = Inputs(spark, data_dir)
    expected_daily_counts = [
        (date(2020, 11, 12), 1),
        (date(2020, 11, 13), 2),
        (date(2021, 2, 3), 1),
    ]
    assert_rows_equal(
        archive.log_events().groupBy("log_date").count(), expected_daily_counts
    )
    assert archive.song_records().count() == 2
    assert_rows_equal(
        archive.rejected_lines().select("reason"), [("blank",), ("malformed",)]
    )
    hourly_plays_df = HourlyPlays(spark, str(tmp_path / "job")).catch_up(
        archive.log_event_stream()
    )
    assert hourly_plays_df.agg(F.sum("n_plays")).first()[0] == 4


def test_refresh_writes_report_to_output_path(spark, run, tmp_path):
    data_dir = str(tmp_path / "data")
    report_dir = str(tmp_path / "report")
    run("refresh", "--data", data_dir, "--batch", "first", "--output", report_dir)
    expected_counts = {
        "songs_dim": 1,
        "artists_dim": 1,
        "users_dim": 2,
        "date_dim": 3,
        "songplays": 3,
    }
    assert_rows_equal(spark.read.parquet(report_dir), expected_counts.items())


def test_backfill_stages_only_plays_in_target_month(run, raw, monkeypatch):
    def staged_spy(df, label):
        row_counts.append(df.count())
        return staged(df, label)

    row_counts = []
    excluded_events = [make_event(ts=ms("2020-10-31")), make_event(page="Home")]
    write_files(
        raw, {"log_data/2020/10/others.json": "\n".join(map(log_line, excluded_events))}
    )
    run("build")
    monkeypatch.setattr("playlake.cli.staged", staged_spy)
    run("backfill", "--month", "2020-11")
    assert row_counts == [2]


def test_query_accepts_typed_parameters_and_rejects_unknown_ones(
    awkward_data, lake, capsys
):
    def run_query(name, *params):
        main(["query", name, "--data", awkward_data, "--set", *params])

    run_query("artists_one_per_id", f"output_dir={lake.root}")
    assert not lake.agreed_artists.read().isEmpty()
    run_query("daily_plays_forecast", "first_day=2020-04-01")
    assert "2020-04-28" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes year, month"):
        run_query("star_month_report", "day=1")
