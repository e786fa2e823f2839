"""Tests that compare each operator with a plain Spark or brute-force reference implementation."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlake.functions.geo import EARTH_RADIUS_M
from playlake.operators import set_similarity
from playlake.operators.cube import distinct_cube
from playlake.operators.edit_distance import edit_distance_join
from playlake.operators.graph import connected_components, page_rank
from playlake.operators.itemsets import Itemsets
from playlake.operators.joins import lookup_join, salted_lookup_join
from playlake.operators.keys import BATCH_KEY_LAYOUT, KeyBitLayout
from playlake.operators.nearest import nearest_neighbours
from playlake.operators.ranking import rank_within_groups
from playlake.operators.repeat import COPIES_PER_CHUNK, repeat_rows
from playlake.operators.windows import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    apply_blocked_window,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_plain_join(spark, how, nulls_match):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).when(row_id % 7 > 0, row_id % 11).alias("key")
    df = spark.range(900).select(key, (row_id % 5).alias("payload"))
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, x string"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    lookup_cols = ["x"] if how in ("inner", "left") else []
    expected = (
        df.join(lookup_df, join_condition, how)
        .select(df.key, "payload", *lookup_cols)
        .collect()
    )

    assert_rows_equal(lookup_join(df, lookup_df, ["key"], how, nulls_match), expected)
    all_key_hashes = [
        key_hash for (key_hash,) in df.select(F.xxhash64("key")).distinct().collect()
    ]
    for hot_key_hashes in ([], all_key_hashes):
        assert_rows_equal(
            salted_lookup_join(
                df, lookup_df, ["key"], hot_key_hashes, how, nulls_match
            ),
            expected,
        )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_blocked_window_matches_native_window(spark, rng, keys):
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, None, 1, 5]))
        for position in range(-90, 90)
    ]
    df = spark.createDataFrame(rows, "group string, at int, value int")
    window = Window.partitionBy(*keys).orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.last("value", ignorenulls=True).over(preceding),
        F.first("value", ignorenulls=True).over(following),
        F.coalesce(F.sum("value").over(preceding), F.lit(0)),
    )
    measures = {
        "a": PreviousValue("value"),
        "b": NextValue("value"),
        "c": PrecedingSum("value"),
    }
    actual_df = apply_blocked_window(
        df, keys, ["at"], F.floor(F.col("at") / 4), **measures
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_ranks_are_consecutive_and_break_ties_consistently_across_groups(spark):
    rows = [(group, item, item % 3) for group in "ab" for item in range(200)]
    df = spark.createDataFrame(rows, "group string, item int, cost int")
    ranked_df = rank_within_groups(
        df, ["group"], F.col("cost"), "item", F.col("group") == "a"
    )
    a, b = (
        ranked_df.filter(F.col("group") == g).drop("group").orderBy("rank").collect()
        for g in "ab"
    )
    assert a == b
    assert [row.rank for row in a] == list(range(200))
    assert [row.cost for row in a] == sorted(row.cost for row in a)


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = [0, 1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 3 * COPIES_PER_CHUNK - 1]
    df = spark.createDataFrame([(n,) for n in [None, *counts]], "n bigint")
    expected = [(n, copy + 1) for n in counts for copy in range(n)]
    assert_rows_equal(repeat_rows(df, "n", []), expected)


def test_surrogate_keys_are_unique_across_writes(spark):
    keyed_dfs = (
        BATCH_KEY_LAYOUT.assign(spark.range(50), "key", write_no)
        for write_no in (0, 1, 8191)
    )
    keys = [row.key for df in keyed_dfs for row in df.collect()]
    assert len(set(keys)) == 150
    assert min(keys) >= 0


def test_surrogate_key_overflow_raises(spark):
    with pytest.raises(OverflowError):
        BATCH_KEY_LAYOUT.assign(spark.range(1), "key", 8192)
    four_keys_per_task = KeyBitLayout(task_bits=4, row_bits=2)
    with pytest.raises(Exception, match="unique key values"):
        four_keys_per_task.assign(spark.range(5, numPartitions=1), "key", 0).collect()


def test_distinct_cube_matches_native_cube(spark, rng):
    rows = [[rng.choice([None, *range(n)]) for n in (2, 3, 20)] for _ in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, item int")
    expected_df = df.cube("a", "b").agg(
        F.grouping_id(), F.count("*"), F.count_distinct("item")
    )
    actual_df = distinct_cube(df, ["a", "b"], "item")
    assert_rows_equal(
        actual_df.select("a", "b", "rolled_up", "n_rows", "n_items"),
        expected_df.collect(),
    )


def test_connected_components_on_long_chain_hub_and_random_edges(spark, rng):
    chain = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((130, spoke) for spoke in range(100, 160)),
        (999, 999),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_rows_equal(actual_df, expected)


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("b", "d", 2), ("e", "a", 1)]
    scores = dict.fromkeys("abcde", 0.2)
    for _ in range(7):
        contributions = dict.fromkeys(scores, (scores["c"] + scores["d"]) / 5)
        for source, target, weight in edges:
            out_weight = sum(w for s, _, w in edges if s == source)
            contributions[target] += scores[source] * weight / out_weight
        scores = {
            node: 0.15 / 5 + 0.85 * share for node, share in contributions.items()
        }
    node_only_rows = [(node, None, 9) for node in "acd"]
    graph_df = spark.createDataFrame(
        edges + node_only_rows, "source string, target string, weight int"
    )
    assert_rows_equal(page_rank(graph_df, steps=7, damping=0.85), scores.items())


@pytest.mark.parametrize("min_support", [1, 4])
def test_itemsets_are_exact_for_tiled_and_oversized_groups(spark, rng, min_support):
    groups = [
        rng.sample(range(18), size) for size in [18, 15, 12, 9, 9, 7, 5, 4, 3, 2, 1]
    ]
    subsets = (
        s for g in groups for n in (2, 3) for s in itertools.combinations(sorted(g), n)
    )
    expected = [item for item in Counter(subsets).items() if item[1] >= min_support]

    rows = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group * 2
    ]
    df = spark.createDataFrame(rows, "group int, item int")
    itemsets_df = Itemsets(
        df, ["group"], "item", min_support, tile_size=4
    ).pairs_and_triples()
    items = F.array_sort(F.array_compact(F.array("a.value", "b.value", "c.value")))
    assert_rows_equal(
        [(tuple(s), n) for s, n in itemsets_df.select(items, "support").collect()],
        expected,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, rng, max_edits):
    def generate_strings():
        return {
            "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(9))) for _ in range(150)
        }

    queries = generate_strings()
    targets = generate_strings()
    pairs = ((1, q, t, edit_distance(q, t)) for q in queries for t in targets)
    matches_df = edit_distance_join(
        spark.createDataFrame([(1, text) for text in queries], "key int, query string"),
        spark.createDataFrame(
            list(itertools.product([1, 2], targets)), "key int, target string"
        ),
        ["key"],
        max_edits,
    )
    assert_rows_equal(matches_df, [pair for pair in pairs if pair[-1] <= max_edits])


def great_circle_metres(a, b):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(*a), to_unit_vector(*b))
    return round(2 * EARTH_RADIUS_M * math.asin(min(chord / 2, 1)))


def test_nearest_neighbours_in_dense_clusters_near_pole_and_across_antimeridian(
    spark, rng
):
    positions = [(48.0, 11.0)] * 20 + [(-60.0, 0.0)]
    for stddev in (1e-5, 0.01, 2.0):
        positions += [(rng.gauss(48, stddev), rng.gauss(11, stddev)) for _ in range(40)]
    positions += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(25)]
    positions += [
        (rng.random(), rng.choice([-1, 1]) * rng.uniform(179, 180)) for _ in range(25)
    ]
    rng.shuffle(positions)
    expected = []
    for i, origin in enumerate(positions):
        neighbours = sorted(
            (great_circle_metres(origin, p), j)
            for j, p in enumerate(positions)
            if j != i
        )
        expected += [
            (i, n, j, d)
            for n, (d, j) in enumerate(neighbours[:5], start=1)
            if d <= 100_000
        ]

    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    points_df = spark.createDataFrame(rows, "id int, latitude double, longitude double")
    assert_rows_equal(nearest_neighbours(points_df, k=5, radius_m=100_000), expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(3, 4)])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, rng, monkeypatch, threshold
):
    monkeypatch.setattr(set_similarity, "BLOCK_SIZE", 10)
    sets = [
        {int(rng.expovariate(0.1)) for _ in range(rng.randrange(1, 40))}
        for _ in range(80)
    ]
    sets += [sets[0], set(range(300))]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b) and min(len(a), len(b)) >= 2
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    df = spark.createDataFrame(rows, "owner int, item int")
    assert expected
    assert_rows_equal(
        set_similarity.find_similar_sets(df, threshold, min_size=2), expected
    )
