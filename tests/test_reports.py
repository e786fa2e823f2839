"""Tests for the reports' boundary conditions, using small sets of synthetic events."""

from datetime import date

import pytest

from playlake.activity import filter_plays
from playlake.functions.clock import DAY_MS, HOUR_MS
from playlake.plans.facts import build_deduplicated_songplays
from playlake.plans.history import write_level_history
from playlake.reports import catalog, charts, concurrency, loyalty, sessions
from tests.compare import assert_rows_equal
from tests.datasets import make_event, make_events_df, ms, song, make_songs_df


@pytest.fixture
def log(spark):
    return lambda *events: make_events_df(spark, *events)


def test_chart_reentry_has_no_previous_rank(spark, log):
    titles_by_day = {
        "2020-11-01": "Hello",
        "2020-11-02": "Hello",
        "2020-11-09": "B",
        "2020-11-22": "Hello",
    }
    events_df = log(
        *(make_event(ts=ms(day), song=title) for day, title in titles_by_day.items())
    )
    chart_df = charts.build_weekly_chart(
        events_df, make_songs_df(spark, song(), song(song_id="S2", title="B"))
    )
    expected = [
        (date(2020, 10, 26), 1, "S1", 1, None, 1),
        (date(2020, 11, 2), 1, "S1", 1, 1, 2),
        (date(2020, 11, 9), 1, "S2", 1, None, 1),
        (date(2020, 11, 16), 1, "S1", 1, None, 3),
    ]
    assert_rows_equal(chart_df, expected)


def test_listening_time_is_split_between_artists_with_same_title(spark, log):
    songs_df = make_songs_df(
        spark, song(), song(year=0), song(artist_id="A2"), song(title="B")
    )
    shares_df = charts.compute_listening_shares(
        log(make_event(), make_event(song="B"), make_event(length=-1.0)), songs_df
    )
    assert_rows_equal(
        shares_df, [(2020, 11, "A1", 300.0, 0.75), (2020, 11, "A2", 100.0, 0.25)]
    )


def test_long_tail_omits_empty_percentiles_for_small_catalog(spark, log):
    songs_df = make_songs_df(spark, *(song(title=title) for title in "ABCD"))
    long_tail_df = catalog.compute_long_tail(
        log(*(make_event(song=title) for title in "AABCX")), songs_df
    )
    assert_rows_equal(
        long_tail_df,
        [(1, 1, 2, 0.5), (26, 1, 1, 0.75), (51, 1, 1, 1.0), (76, 1, 0, 1.0)],
    )


def test_skip_is_detected_across_hour_boundary(log):
    start_times = {"A": HOUR_MS - 1, "B": HOUR_MS + 29_998, "C": HOUR_MS + 59_998}
    plays = [make_event(song=title, ts=ts) for title, ts in start_times.items()]
    skip_rates_df = sessions.compute_skip_rates(log(*plays, *plays))
    assert_rows_equal(
        skip_rates_df, [("A", 1, 1, 1, 1.0), ("B", 1, 1, 0, 0.0), ("C", 1, 0, 0, None)]
    )


def test_reaction_is_attributed_to_latest_play_in_same_session(log):
    events_df = log(
        make_event(page="Like", ts=0),
        make_event(ts=1),
        make_event(page="Like", ts=1),
        make_event(page="Dislike", ts=5 * HOUR_MS),
        make_event(page="Dislike", ts=2, sessionid=2),
    )
    assert_rows_equal(
        sessions.count_reactions_by_title(events_df), [("Hello", 1, 1), (None, 1, 1)]
    )


def test_active_user_windows_span_exactly_7_and_30_days(log):
    days = [0, 6, 7, 29, 30]
    active_users_df = loyalty.count_rolling_active_users(
        log(*(make_event(userid=str(day), ts=day * DAY_MS) for day in days))
    )
    counts = [tuple(row)[1:] for row in sorted(active_users_df.collect())]
    assert counts == [(1, 1, 1), (1, 2, 2), (1, 2, 3), (1, 1, 4), (1, 2, 4)]


def test_longest_streak_tie_resolves_to_earliest(log):
    events_df = log(*(make_event(ts=day * DAY_MS) for day in (0, 2, 3, 3, 5, 6)))
    assert_rows_equal(
        loyalty.compute_listening_streaks(events_df), [(1, 5, 3, 2, date(1970, 1, 3))]
    )


def test_funnel_counts_simultaneous_but_not_out_of_order_steps(log):
    steps = [{}, {"page": "Upgrade"}, {"page": "ConfirmUpgrade"}, {"level": "paid"}]
    simultaneous = (make_event(ts=5, **step) for step in steps)
    out_of_order = (
        make_event(userid="2", ts=ts, **step) for ts, step in zip([1, 3, 2, 4], steps)
    )
    assert_rows_equal(
        loyalty.build_upgrade_funnel(log(*simultaneous, *out_of_order)),
        [(1970, 1, 2, 2, 1, 1)],
    )


def test_peak_concurrency_counts_plays_across_midnight_with_exclusive_end(log):
    start_times = [DAY_MS - 1_000, DAY_MS + 999, DAY_MS + 1_000]
    peaks_df = concurrency.compute_daily_peak_concurrency(
        log(*(make_event(ts=ts, length=1.1) for ts in start_times))
    )
    assert_rows_equal(
        peaks_df,
        [(date(1970, 1, 1), 1, start_times[0]), (date(1970, 1, 2), 2, start_times[1])],
    )


def test_session_overlap_includes_endpoints_and_requires_different_locations(log):
    intervals = [("Here", 0, 10), ("Here", 5, 20), ("There", 8, 30), ("Yonder", 30, 40)]
    events = (
        make_event(sessionid=session_id, location=location, ts=ts)
        for session_id, (location, *endpoints) in enumerate(intervals)
        for ts in endpoints
    )
    assert_rows_equal(
        concurrency.find_overlapping_sessions(log(*events)), [(1, 4, 3, 2 + 12 + 0)]
    )


def test_level_history_periods_are_contiguous(lake, log):
    levels = [(ts, "free") for ts in (0, HOUR_MS, DAY_MS, DAY_MS + 1)] + [
        (DAY_MS, "paid")
    ]
    write_level_history(
        lake, log(*(make_event(ts=ts, level=level) for ts, level in levels))
    )
    periods = [
        ("free", 0, DAY_MS),
        ("paid", DAY_MS, DAY_MS + 1),
        ("free", DAY_MS + 1, None),
    ]
    assert_rows_equal(
        lake.level_history.read(), [(1, n, *p) for n, p in enumerate(periods, start=1)]
    )


def test_deduplicated_play_matches_song_version_with_closest_duration(spark, log):
    durations = {"S1": None, "S2": 300.0, "S3": 100.0}
    songs_df = make_songs_df(
        spark, *(song(song_id=s, duration=d) for s, d in durations.items())
    )
    lengths = [199.0, 200.0, None]
    plays = [
        make_event(sessionid=session_id, length=length)
        for session_id, length in enumerate(lengths)
    ]
    songplays_df = build_deduplicated_songplays(
        filter_plays(log(*plays * 2, make_event(sessionid=9, artist="?"))), songs_df
    )
    assert_rows_equal(
        songplays_df.select("session_id", "song_id"),
        [(0, "S3"), (1, "S2"), (2, "S1"), (9, None)],
    )
