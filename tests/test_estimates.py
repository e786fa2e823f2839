"""Test that sketch estimates stay within their error bounds of the exact results."""

import pytest

from playlake.activity import SESSION_KEYS
from playlake.functions.clock import DAY_MS
from playlake.reports.queries import approx_artist_listeners, approx_session_quantiles
from tests.compare import load_timestamped_plays
from tests.datasets import make_event, write_inputs


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def data_dir(request, awkward_data, tmp_path_factory):
    """Provide edge-case data, or enough users and sessions to make the sketches approximate."""
    if request.param == "awkward":
        return awkward_data
    events = [
        make_event(
            userid=str(user_id), sessionid=month, ts=31 * month * DAY_MS + offset
        )
        for month in (0, 1)
        for user_id in range(20_000 * month, 60_000)
        for offset in (0, user_id**2 % 100_003)
    ]
    return write_inputs(tmp_path_factory.mktemp("crowded"), log_events=events)


def test_approx_listener_counts_are_within_tolerance(spark, data_dir):
    plays = load_timestamped_plays(spark, data_dir, "user_id", "artist")
    exact_counts = {}
    for month in (plays.moment.dt.strftime("%Y-%m"), "all"):
        exact_counts |= (
            plays.assign(month=month)
            .groupby(["artist", "month"])
            .user_id.nunique()
            .to_dict()
        )
    rows = approx_artist_listeners(spark, data_dir).collect()
    assert {(artist, month): n for artist, month, n in rows} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_session_quantiles_are_observed_durations_within_rank_tolerance(
    spark, data_dir
):
    sessions = load_timestamped_plays(spark, data_dir, *SESSION_KEYS).groupby(
        list(SESSION_KEYS)
    )
    durations = sessions.ts.max() - sessions.ts.min()
    start_times = sessions.moment.min().dt
    durations_by_month = durations.groupby([start_times.year, start_times.month])
    estimates = sorted(approx_session_quantiles(spark, data_dir).collect())
    for row, (month, month_durations) in zip(
        estimates, durations_by_month, strict=True
    ):
        assert row[:3] == (*month, len(month_durations))
        rank_tolerance = len(month_durations) / 1000 + 1
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_ms"]
            min_rank = (month_durations < estimate).sum() + 1
            max_rank = (month_durations <= estimate).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(month_durations)
                <= max_rank + rank_tolerance
            )
