"""Tests for named queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from playlake.registry import discover_queries
from tests.compare import assert_rows_equal
from tests.datasets import make_event, log_line, ms, song, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events=(), songs=(), **tables):
        data_dir = write_inputs(
            tmp_path, log_events=events, song_records=songs, **tables
        )
        return discover_queries()[name](spark, data_dir)

    return run_query


def at(timestamp, userid="1", **fields):
    return make_event(ts=ms(timestamp), userid=userid, **fields)


def test_cohort_retention_counts_calendar_months_across_year_boundary(run):
    events = [at("2019-12-31 23:59:59.999"), at("2020-01-01", " 01"), at("2020-01-02")]
    events += [at("2019-12-01", "2"), at("2020-03-31", "2"), at("2020-01-05", "3")]
    events += [
        at("2019-01-01", "3", page="Home"),
        at("2019-01-01", ""),
        make_event(ts=None),
    ]
    december = date(2019, 12, 1)
    january = date(2020, 1, 1)
    expected = [(december, 0, 2, 1.0), (december, 1, 1, 0.5), (december, 3, 1, 0.5)]
    assert_rows_equal(
        run("cohort_retention", events), [*expected, (january, 0, 1, 1.0)]
    )


def test_top_artists_by_location_breaks_ties_by_artist_id(run):
    songs = [
        song(artist_id=artist_id)
        for artist_id in ("", None, "a", "B", "B", "C", "D", "E")
    ]
    songs += [song(title="Other", artist_id="z")]
    events = [
        make_event(userid=""),
        make_event(location=None),
        *[make_event(song="Other")] * 2,
    ]
    tied_rows = [
        ("Here", rank, artist_id, 1, 0)
        for rank, artist_id in enumerate("BCDE", start=2)
    ]
    assert_rows_equal(
        run("top_artists_by_location", events, songs),
        [("Here", 1, "z", 2, 1), *tied_rows],
    )


def test_release_decade_uses_earliest_known_year_per_title(run):
    songs = [song(year=year) for year in (0, 1989, 1990)] + [
        song(title="Undated", year=0)
    ]
    events = [
        *[make_event()] * 3,
        make_event(song="Undated"),
        make_event(song="Unknown"),
        make_event(level=None),
    ]
    expected = [
        ("free", 1980, 3, 1, 0.75),
        ("free", None, 1, 1, 0.25),
        (None, 1980, 1, 1, 1.0),
    ]
    assert_rows_equal(run("release_decade_mix", events, songs), expected)


def test_never_played_songs_matches_plays_on_exact_title(run):
    songs = [
        song(),
        song(title="hello"),
        song(title="hello", year=2000),
        song(title=None),
    ]
    events = [
        make_event(),
        make_event(song=None),
        make_event(song="hello", page="nextsong"),
    ]
    expected = [("S1", "hello", "A1"), ("S1", None, "A1")]
    assert_rows_equal(run("never_played_songs", events, songs), expected)


def test_session_summary_breaks_first_and_last_event_ties_by_position_then_page(run):
    events = [
        make_event(ts=1, iteminsession=0),
        make_event(ts=1, iteminsession=None, page="Search"),
    ]
    events += [
        make_event(ts=9, iteminsession=2),
        make_event(ts=9, iteminsession=2, page="Upgrade", song="B"),
    ]
    events += [
        make_event(ts=5, userid="2", page=None),
        make_event(ts=None),
        make_event(sessionid=None),
    ]
    expected = [
        (1, 1, 1, 9, 4, 2, 1, "Search", "Upgrade"),
        (2, 1, 5, 5, 1, 0, 0, None, None),
    ]
    assert_rows_equal(run("session_summary", events), expected)


def test_weekday_and_hour_use_epoch_seconds_truncated_toward_zero(run):
    events = [
        make_event(ts=-999),
        make_event(ts=0),
        make_event(ts=1, userid=""),
        make_event(ts=-1000),
        make_event(ts=None),
    ]
    events += [at("2020-11-01", level=None)]
    expected = [
        ("free", 5, 0, 3, 1, 0.75),
        ("free", 4, 23, 1, 1, 0.25),
        (None, 1, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(run("plays_by_weekday_hour", events), expected)


def test_listening_profile_counts_title_as_new_only_in_first_year_played(run):
    events = [
        at("2018-05-01", song="b"),
        at("2019-12-31", song=None, artist=None, length=-1.0),
    ]
    events += [
        at("2020-01-01", song="b", artist="y"),
        at("2020-06-01", song="C", length=0.5),
    ]
    expected = [
        (1, 2018, 1, 200.0, 1, 1, "b", "The Band"),
        (1, 2019, 1, 0.0, 0, 0, None, None),
        (1, 2020, 2, 200.5, 2, 1, "C", "The Band"),
    ]
    assert_rows_equal(run("user_listening_profile", events), expected)


def test_monthly_report_counts_duplicate_facts_but_deduplicates_artists(run):
    songs = [song(), song(artist_name="A Band"), song(song_id="S2", artist_id="")]
    events = [at("2020-11-01"), at("2020-11-01", song="Unknown"), at("2020-11-30", "")]
    events += [at("2020-10-31 23:59:59.999", "2")]
    expected = [("A1", "free", "A Band", 3, 1), (None, "free", None, 3, 1)]
    assert_rows_equal(run("star_month_report", events, songs), expected)


def test_song_audience_is_not_inflated_by_star_schema_duplicates(run):
    songs = [
        song(),
        song(year=2000, artist_id=""),
        song(title="Aloha", artist_name="A Band"),
    ]
    saturday = "2020-11-07 23:59:59"
    monday = "2020-11-09"
    events = [
        at(saturday, gender="M"),
        at(f"{saturday}.5"),
        at(monday, gender="F"),
        at(monday, ""),
    ]
    song_attributes = ("Aloha", "A1", "A Band")
    expected = [(2020, 11, "S1", "F", *song_attributes, 2, 1, 1)]
    expected += [(2020, 11, "S1", None, *song_attributes, 1, 0, 0)]
    assert_rows_equal(
        run("song_audience_mart", events, [*songs, song(song_id=None)]), expected
    )


def test_ledger_carries_forward_inactive_subscribers_and_never_reopens_closed_accounts(
    run,
):
    events = [at("2020-01-05", userid, level="paid") for userid in "123"] + [
        at("2020-01-05")
    ]
    events += [at("2020-02-01"), at("2020-02-01", "2", level=None)]
    events += [at("2020-02-09", "3", level="paid", page="ConfirmCancel")]
    events += [at("2020-04-01", userid, level="paid") for userid in "134"] + [
        at("2020-04-02", "4")
    ]
    expected = [(2020, 1, 0, 3, 0, 0, 0, 3), (2020, 2, 3, 0, 0, 1, 1, 1)]
    expected += [(2020, 4, 1, 0, 1, 0, 0, 2)]
    assert_rows_equal(run("paid_subscriber_ledger", events), expected)


def test_reconciliation_distinguishes_dropped_plays_from_join_fan_out(run):
    songs = [song(), song(), song(song_id="S2"), song(title=None)]
    events = [
        make_event(),
        make_event(),
        make_event(song=None),
        at("2020-11-01"),
        make_event(ts=None),
    ]
    expected = [
        (2020, 11, 4, 1, 3, 3, 6, 2 * 2 * 3 + 2),
        (None, None, 1, 0, 1, 0, 2, 0),
    ]
    assert_rows_equal(run("fact_reconciliation", events, songs), expected)


def test_key_audit_distinguishes_duplicates_from_conflicts(run):
    songs = [song(), song(), song(year=2000), song(song_id=None, artist_id="")]
    events = [
        make_event(),
        make_event(level="paid"),
        make_event(userid="", ts=None),
        at("2020-01-01", "2"),
    ]
    expected = [
        ("songs_dim", 3, 1, 1, 1, 1),
        ("artists_dim", 3, 0, 2, 1, 0),
        ("users_dim", 4, 1, 2, 1, 1),
        ("date_dim", 4, 1, 2, 1, 0),
    ]
    assert_rows_equal(run("dimension_key_audit", events, songs), expected)


def test_column_profile_counts_code_points_and_distinguishes_empty_from_null(run):
    profile = run(
        "log_column_profile",
        [make_event(song=title) for title in ("", "", None, "🎵é", "a")],
    )
    assert profile.count() == 19
    expected = [
        ("song", 1, 2, 3, 2, 2),
        ("gender", 5, 0, 0, 0, None),
        ("ts", 0, 0, 1, 5, None),
    ]
    assert_rows_equal(
        profile.filter("column_name IN ('song', 'gender', 'ts')"), expected
    )


def test_unmatched_titles_are_compared_exactly(run):
    events = [
        make_event(),
        make_event(song=None),
        make_event(song="", ts=None, userid=""),
    ]
    events += [
        make_event(song="hello", ts=-5),
        make_event(song="hello", ts=7, userid="01"),
    ]
    expected = [("", 1, 0, None, None), ("hello", 2, 1, -5, 7)]
    assert_rows_equal(
        run("unmatched_titles", events, [song(), song(title=None)]), expected
    )


def test_heavy_hitter_threshold_is_inclusive(run):
    counts = {"Hit": 2996, "Edge": 3, "Rare": 1, None: 500}
    events = [
        make_event(song=title) for title, count in counts.items() for _ in range(count)
    ]
    assert_rows_equal(run("approx_heavy_titles", events), [("Hit", 2996), ("Edge", 3)])


def test_next_song_transitions_keeps_top_three_per_title(run):
    events = [
        make_event(ts=ts, song=title) for ts, title in enumerate("aazazadacab")
    ] * 2
    events += [make_event(ts=0, song=title, userid="2") for title in "yx"]
    expected = [("a", 1, "z", 2, 0.4), ("a", 2, "b", 1, 0.2), ("a", 3, "c", 1, 0.2)]
    expected += [("z", 1, "a", 2, 1.0), ("d", 1, "a", 1, 1.0), ("c", 1, "a", 1, 1.0)]
    assert_rows_equal(
        run("next_song_transitions", events), [*expected, ("x", 1, "y", 1, 1.0)]
    )


def test_log_quarantine_reports_first_failed_validation_rule(run):
    invalid_lines = {
        "blank": " \t",
        "malformed": "[]",
        "bad_ts": log_line(make_event(ts=0, page="")),
        "no_page": log_line(make_event(page="")),
        "bad_user": log_line(make_event(userid="2147483648", song="")),
        "no_song": log_line(make_event(userid=7, song="")),
    }
    valid_lines = [
        log_line(make_event(userid=" 007")),
        log_line(make_event(page="Home", userid="", song=None)),
    ]
    numbered_lines = enumerate([*invalid_lines.values(), *valid_lines], start=1)
    lines = [
        {"path": "log_data/a.json", "line_no": n, "line": line}
        for n, line in numbered_lines
    ]
    lines += [{"path": "log_data/2020/a.json", "line_no": 9, "line": ""}]
    rejected_df = run("log_quarantine", log_lines=lines).drop("path")
    assert_rows_equal(
        rejected_df, [*enumerate(invalid_lines, start=1), (9, "wrong_path")]
    )
