"""Tests for the ML models: holdout accuracy, recovery of synthetic patterns and edge cases."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.activity import get_session_transitions
from playlake.discovery.artists import get_artist_communities
from playlake.discovery.queries import artist_communities
from playlake.functions.clock import DAY_MS, MINUTE_MS
from playlake.models import queries
from playlake.models.churn import predict_churn_risk
from playlake.models.embeddings import embed_titles
from playlake.models.forecast import forecast_plays
from playlake.models.segments import DAY_PARTS, segment_listeners
from playlake.operators.communities import bipartite_communities
from playlake.sources.inputs import Inputs
from tests.compare import assert_rows_equal, load_timestamped_plays
from tests.datasets import make_event, make_events_df, ms

HOLDOUT_START = "2020-09-01"


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def three_tastes(spark):
    """Return events where each user plays one of three synthetic genres plus a hit shared by all."""
    rng, events = random.Random(0), []
    for user, step in itertools.product(range(45), range(30)):
        name = "hit" if step % 5 == 0 else f"{'xyz'[user % 3]}{rng.randrange(6)}"
        events.append(
            make_event(userid=str(user), ts=step * MINUTE_MS, song=name, artist=name)
        )
    return make_events_df(
        spark,
        *events,
        make_event(song=None, artist=None),
        make_event(userid="", ts=None),
    )


def split_titles_by_user(spark, data_dir):
    """Return each user's played titles for the training period and for the holdout period."""
    plays = load_timestamped_plays(spark, data_dir, "user_id", "song")
    splits = plays[plays.moment < HOLDOUT_START], plays[plays.moment >= HOLDOUT_START]
    return [
        defaultdict(set, split.groupby("user_id").song.agg(set).to_dict())
        for split in splits
    ]


def get_validated_recommendations(spark, data_dir, train_titles):
    """Return each user's recommended titles after checking that the lists are well formed."""
    recommendations = defaultdict(list)
    for row in sorted(queries.song_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= train_titles.keys()
    known_titles = set().union(*train_titles.values())
    for user, user_titles in train_titles.items():
        rows, expected_count = recommendations[user], min(
            10, len(known_titles) - len(user_titles)
        )
        assert [row.place for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.song for row in rows if row.song in known_titles} - user_titles)
            == expected_count
        )
        assert all(1 >= a.score >= b.score >= 0 for a, b in itertools.pairwise(rows))
    return {user: {row.song for row in rows} for user, rows in recommendations.items()}


def test_recommendations_are_unseen_and_complete_on_edge_cases(spark, awkward_data):
    train_titles, _ = split_titles_by_user(spark, awkward_data)
    assert any(
        get_validated_recommendations(spark, awkward_data, train_titles).values()
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample):
    train_titles, holdout_titles = split_titles_by_user(spark, sample)
    listener_counts = Counter(itertools.chain(*train_titles.values()))
    ranked_titles = sorted(
        listener_counts, key=lambda title: (-listener_counts[title], title)
    )
    baseline = {
        user: set(
            itertools.islice(
                (title for title in ranked_titles if title not in user_titles), 10
            )
        )
        for user, user_titles in train_titles.items()
    }

    def count_hits(recommendations):
        return sum(
            len(titles & holdout_titles[user])
            for user, titles in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, sample, train_titles)
    ) > count_hits(baseline)


def test_churn_model_meets_minimum_auc_on_holdout(spark, sample):
    users = queries.churn_prediction(spark, sample).where("held_out").toPandas()
    churned_risks = users.risk[users.cancelled]
    retained_risks = users.risk[~users.cancelled]
    risk_diffs = np.subtract.outer(churned_risks.values, retained_risks.values)
    assert min(risk_diffs.shape) >= 30
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.62


def test_churn_risks_are_valid_probabilities_on_edge_cases(spark, awkward_data):
    risks = [
        row.risk for row in queries.churn_prediction(spark, awkward_data).collect()
    ]
    assert 0 <= min(risks) <= max(risks) <= 1


def test_churn_model_has_no_leakage_from_future_events_or_holdout_labels(
    spark, sample_data
):
    events_df = Inputs(spark, str(sample_data / "sf0.01")).log_events()
    is_train_label = F.expr(
        "page = 'ConfirmCancel' AND try_cast(userid AS int) % 4 != 0"
    )
    restricted_df = events_df.where((F.col("ts") < ms("2020-06-01")) | is_train_label)
    full_risks, restricted_risks = (
        dict(
            predict_churn_risk(df, date(2020, 6, 1)).select("user_id", "risk").collect()
        )
        for df in (events_df, restricted_df)
    )
    assert len(set(full_risks.values())) > 1
    assert full_risks == pytest.approx(restricted_risks, abs=1e-6)


def get_validated_segments(spark, data_dir):
    users = queries.listener_segments(spark, data_dir).toPandas()
    assert users.segment.between(0, 5).all()
    assert users.groupby(list(DAY_PARTS)).segment.nunique().max() == 1
    return users


def test_segmentation_handles_few_listeners_and_edge_cases(spark, awkward_data):
    get_validated_segments(spark, awkward_data)


def test_identical_listeners_share_one_segment(spark):
    segments_df = segment_listeners(
        make_events_df(spark, make_event(), make_event(userid="2"))
    )
    assert_rows_equal(
        segments_df.select("user_id", "night", "segment"), [(1, 1.0, 0), (2, 1.0, 0)]
    )


def test_segments_have_lower_inertia_than_top_day_part_baseline(spark, sample):
    users = get_validated_segments(spark, sample)
    features = users[list(DAY_PARTS)]

    def compute_inertia(labels):
        return (
            (features - features.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert compute_inertia(users.segment) <= 0.9 * compute_inertia(
        features.idxmax(axis=1)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    plays = load_timestamped_plays(spark, sample, "location")
    play_counts = Counter(zip(plays.location, plays.moment.dt.date))
    last_week = {
        day.weekday(): day
        for day in (date(2020, 11, 2) - timedelta(n) for n in range(7))
    }
    rows = queries.daily_plays_forecast(spark, sample).collect()
    assert all(
        row.actual == play_counts[row.location, row.day] and row.forecast >= 0
        for row in rows
    )

    def sum_squared_errors(predict):
        return sum((predict(row) - row.actual) ** 2 for row in rows)

    naive_error = sum_squared_errors(
        lambda row: play_counts[row.location, last_week[row.day.weekday()]]
    )
    assert sum_squared_errors(lambda row: row.forecast) < min(
        naive_error, sum_squared_errors(lambda row: 0)
    )


def test_forecast_follows_weekly_seasonality_and_ignores_future_events(spark):
    monday = ms("2020-11-02")
    weekday_counts = [1, 1, 1, 1, 2, 6, 4]
    history = [
        make_event(ts=monday + n * DAY_MS)
        for n in range(-28, 0)
        for _ in range(weekday_counts[n % 7])
    ]
    edge_cases = [
        make_event(ts=None),
        make_event(ts=-1),
        make_event(ts=monday - 1, location=None),
    ]
    future = [make_event(ts=monday)] * 50 + [make_event(ts=monday, location="New")]
    forecast_df = forecast_plays(
        make_events_df(spark, *history, *edge_cases, *future),
        date(2020, 11, 2),
        n_days=7,
    )
    expected = [
        ("Here", date(2020, 11, 2 + n), 0 if n else 50, float(weekday_counts[n]))
        for n in range(7)
    ]
    assert_rows_equal(forecast_df, expected)


def test_embeddings_are_more_similar_within_genres_than_across(three_tastes):
    vectors = {row.song: row.embedding for row in embed_titles(three_tastes).collect()}
    similarities = defaultdict(list)
    for a, b in itertools.combinations(vectors.keys() - {"hit"}, 2):
        similarities[a[0] == b[0]].append(np.dot(vectors[a], vectors[b]))
    assert min(similarities[True]) > max(similarities[False])


def test_embeddings_have_unit_norm_on_edge_cases(spark, awkward_data):
    rows = queries.song_embeddings(spark, awkward_data).collect()
    assert all(math.hypot(*row.embedding) == pytest.approx(1) for row in rows)


def test_title_without_context_falls_back_to_mean_artist_embedding(spark):
    session_plays = [
        make_event(song="a", ts=1),
        make_event(song="b", ts=2, artist="Other"),
    ]
    isolated_plays = [
        make_event(song="c", userid="", ts=None),
        make_event(song="d", sessionid=None, artist=None),
    ]
    events_df = make_events_df(spark, *session_plays, *isolated_plays)
    rows_by_title = {row.song: row for row in embed_titles(events_df).collect()}
    assert {song: row.n_contexts for song, row in rows_by_title.items()} == dict(
        a=1, b=1, c=0, d=0
    )
    assert rows_by_title["c"].embedding == pytest.approx(rows_by_title["a"].embedding)


def test_community_detection_converges_to_local_modularity_optimum(spark):
    rng = random.Random(0)
    endpoints = (
        (user, (user // 5 + int(rng.expovariate(0.3))) % 60)
        for user in [*range(300)] * 4
    )
    edges = Counter(endpoints)
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in edges.items()], ["l", "r", "weight"]
    )
    community_dfs = bipartite_communities(edges_df, "l", "r")
    nodes_by_side = [
        {row[0]: row for row in nodes_df.collect()} for nodes_df in community_dfs
    ]

    for moving_side, fixed_side in ((0, 1), (1, 0)):
        shares, link_weights = Counter(), defaultdict(Counter)
        for edge, weight in edges.items():
            community = nodes_by_side[fixed_side][edge[fixed_side]].community
            shares[community] += weight / edges.total()
            link_weights[edge[moving_side]][community] += weight
        for node, row in nodes_by_side[moving_side].items():
            gains = {
                c: link_weights[node][c] - row.strength * shares[c]
                for c in [*shares, row.community]
            }
            assert gains[row.community] == pytest.approx(max(gains.values()))


def test_embeddings_predict_unseen_title_transitions(spark, sample):
    events_df = Inputs(spark, sample).log_events()
    is_train = F.col("ts") < ms(HOLDOUT_START)
    embeddings = embed_titles(events_df.where(is_train)).collect()
    vectors = {row.song: np.array(row.embedding) for row in embeddings}
    holdout_pairs_df = (
        get_session_transitions(events_df, "song")
        .where("song != next_song")
        .groupBy(F.sort_array(F.array("song", "next_song")).alias("pair"))
        .agg(F.min("ts").alias("ts"))
        .where(~is_train)
    )
    pairs = sorted(
        pair for pair, _ in holdout_pairs_df.collect() if vectors.keys() >= set(pair)
    )
    negative_samples = random.Random(0).sample([b for _, b in pairs], len(pairs))
    ranked_correctly = [
        vectors[a] @ (vectors[b] - vectors[c]) > 0
        for (a, b), c in zip(pairs, negative_samples)
    ]
    assert np.mean(ranked_correctly) > 0.6


def test_communities_recover_synthetic_genres_despite_shared_hit(three_tastes):
    by_community = (
        get_artist_communities(three_tastes)
        .where("artist != 'hit'")
        .groupBy("community")
    )
    genres_df = by_community.agg(
        F.collect_set(F.substring("artist", 1, 1)), F.count("*")
    ).drop("community")
    assert_rows_equal(genres_df, [([genre], 6) for genre in "xyz"])


def test_each_artist_belongs_to_one_community_named_after_a_member(spark, awkward_data):
    members = artist_communities(spark, awkward_data).collect()
    sizes = Counter(row.community for row in members)
    assert sizes.keys() == {
        row.artist for row in members if row.artist == row.community
    }
    assert all(row.community_size == sizes[row.community] for row in members)
    assert all(0 < row.loyalty <= 1 for row in members)
