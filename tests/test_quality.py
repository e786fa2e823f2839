"""What the data-quality jobs store and find. The faulty records are made up for the tests."""

import json

import pytest

from playlake.quality.audits import compute_backfill_impact
from playlake.quality.profiles import count_missing_events
from playlake.quality.quarantine import quarantine_logs, quarantine_songs
from playlake.quality.titles import suggest_title_matches
from playlake.sources.delivery import FolderDelivery
from playlake.sources.inputs import Inputs
from tests.compare import assert_rows_equal
from tests.datasets import (
    make_event,
    make_events_df,
    log_line,
    ms,
    song,
    make_songs_df,
    write_files,
)


@pytest.mark.parametrize(
    ("job", "delivery_of", "key"),
    [
        (quarantine_logs, Inputs.log_delivery, ["path", "line_no"]),
        (quarantine_songs, Inputs.song_delivery, ["path"]),
    ],
)
def test_each_record_is_either_accepted_or_rejected(
    spark, awkward_data, tmp_path, job, delivery_of, key
):
    delivery = delivery_of(Inputs(spark, awkward_data))
    result = job(delivery, str(tmp_path))
    output_keys_df = result.accepted.select(key).union(result.rejected.select(key))
    assert_rows_equal(output_keys_df, delivery.read().select(key).collect())
    raw_cols = [*key, "text"]
    assert (
        result.rejected.select(raw_cols)
        .exceptAll(delivery.read().select(raw_cols))
        .isEmpty()
    )


def test_song_rejection_reason_is_first_failed_rule(spark, tmp_path):
    invalid_songs = {
        "no_song_id": song(song_id="", title=None),
        "no_title": song(title=None, duration=0),
        "no_artist_id": song(artist_id=""),
        "bad_duration": song(duration="200"),
        "bad_position": song(artist_latitude="north"),
    }
    invalid_files = {
        f"song_data/A/B/C/{reason}.json": json.dumps(record)
        for reason, record in invalid_songs.items()
    }
    invalid_files |= {
        "song_data/A/B/C/malformed.json": "[]",
        "song_data/wrong_path.json": "[]",
    }
    valid_files = {"song_data/A/B/C/good.json": json.dumps(song(year=0, title=" "))}
    delivery = FolderDelivery(
        spark, write_files(tmp_path / "raw", invalid_files | valid_files)
    )
    result = quarantine_songs(delivery, str(tmp_path / "out"))
    assert_rows_equal(
        result.accepted.select("title", "year", "duration"), [(" ", 0, 200.0)]
    )
    expected_reasons = {
        path: path.rpartition("/")[2].removesuffix(".json") for path in invalid_files
    }
    assert_rows_equal(
        result.rejected.select("path", "reason"), expected_reasons.items()
    )


def test_song_quarantine_matches_for_folder_and_packed_deliveries(
    spark, awkward_data, tmp_path
):
    packed = Inputs(spark, awkward_data).song_delivery()
    files = {path: text and f"{text}\n\n" for path, text in packed.read().collect()}
    assert "" in files.values()
    unpacked = FolderDelivery(spark, write_files(tmp_path / "raw data", files))
    actual, expected = (
        quarantine_songs(d, str(tmp_path / type(d).__name__))
        for d in (unpacked, packed)
    )
    assert_rows_equal(actual.accepted, expected.accepted.collect())
    assert_rows_equal(
        actual.rejected.drop("text"), expected.rejected.drop("text").collect()
    )


def test_log_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    lines = [
        log_line(make_event(iteminsession=n)) if n % 7 else "" for n in range(1, 101)
    ]
    files = {f"log_data/{name}.json": "\n".join(lines) + "\n" for name in "ab"}
    delivery = FolderDelivery(spark, write_files(tmp_path / "raw", files))
    result = quarantine_logs(delivery, str(tmp_path / "out"))
    blank_lines = [
        (path, line_no, "blank") for path in files for line_no in range(7, 101, 7)
    ]
    assert_rows_equal(result.rejected.select("path", "line_no", "reason"), blank_lines)
    assert result.accepted.filter("line_no = iteminsession").count() == 200 - len(
        blank_lines
    )


def test_session_sequence_gaps_count_as_missing_events(spark):
    incomplete = (make_event(iteminsession=n) for n in (1, 1, 4, None, -1))
    complete = (make_event(userid="2", iteminsession=n) for n in (0, 1))
    assert_rows_equal(
        count_missing_events(make_events_df(spark, *incomplete, *complete)).drop("day"),
        [(2, 1, 4, 3)],
    )


def test_backfill_impact_includes_only_months_with_plays_of_new_songs(spark):
    events_df = make_events_df(
        spark, make_event(song="New"), make_event(), make_event(ts=ms("2020-01-01"))
    )
    incoming_songs_df = make_songs_df(spark, song(), song(song_id="S2", title="New"))
    impact_df = compute_backfill_impact(
        events_df, make_songs_df(spark, song()), incoming_songs_df
    )
    assert_rows_equal(impact_df, [(2020, 11, 1, 1, 2)])


def test_fuzzy_title_match_requires_same_artist(spark):
    plays = [
        make_event(song=" HELO ", artist="the  band"),
        make_event(song="Helo", artist="Other"),
        make_event(),
    ]
    suggestions_df = suggest_title_matches(
        make_events_df(spark, *plays), make_songs_df(spark, song())
    )
    assert_rows_equal(suggestions_df, [(" HELO ", "the  band", "S1", "Hello", 1, 1)])
