import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playlake.llm.jaccard import TILE_SIZE, JaccardJoin, drop_near_duplicates
from playlake.llm.shingles import build_shingle_sets
from tests.faults import inject_transient_failure
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    reference_tokenize,
    generate_text,
    make_documents_df,
)


def reference_shingles(text, width):
    words = reference_tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(texts, width, threshold):
    sets = [reference_shingles(text, width) for text in texts]
    links = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }
    components = list(range(len(sets)))
    for a, b in links:
        min_id, max_id = sorted((components[a], components[b]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return sets, links, components


def generate_near_duplicate_texts():
    """Generate exact duplicates, edit chains, near-threshold pairs and texts sharing a passage."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a B", "a b c", "a " * 50]
    for seed in range(12):
        variants = [generate_text(seed, rng.randint(20, 150))]
        for step in range(12):
            base_text = rng.choice(variants)
            positions = rng.sample(range(len(base_text.split())), rng.randint(0, 3))
            variants.append(
                replace_words(base_text, positions, rng.choice("xy"))
                + f" z{step}" * (step % 2)
            )
        texts += variants
    texts += [
        f"{generate_text(99, 60)} {generate_text(100 + seed, seed % 14)}"
        for seed in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, task_shingles", [(4, 0.85, 1024), (5, 0.8, 1 << 21)]
)
def test_join_matches_brute_force(spark, width, threshold, task_shingles):
    texts = generate_near_duplicate_texts()
    sets, links, components = brute_force_jaccard(texts, width, threshold)
    join = JaccardJoin(documents(spark, texts), width, threshold, task_shingles)

    expected = list(zip(range(len(texts)), map(len, sets), components))
    assert sorted(join.components().collect()) == expected
    canonical_ids = {sets.index(shingles) for shingles in sets}
    actual_links = {
        (row.left_id, row.right_id): row.overlap for row in join.links().collect()
    }
    assert actual_links == {
        pair: overlap
        for pair, overlap in links.items()
        if canonical_ids.issuperset(pair)
    }
    link_counts = {row.doc_id: row.n_links for row in join.link_counts().collect()}
    assert link_counts == {
        i: sum(i in pair for pair in links)
        for i, shingles in enumerate(sets)
        if shingles
    }


def test_links_pair_at_exact_threshold_despite_task_retries(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [words[:20], words[:17], words[20:], words[20:36]]
    docs = inject_transient_failure(documents(spark, map(" ".join, texts)), "text")
    join = JaccardJoin(docs, width=1, threshold=0.85)
    assert collect_by_doc_id(join.components(), "component_id") == [0, 0, 2, 3]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    texts = [
        replace_words(generate_text(0, 200), [i % 200], f"m{i}") for i in range(600)
    ]
    assert set(
        collect_by_doc_id(
            JaccardJoin(documents(spark, texts)).components(), "component_id"
        )
    ) == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_links_are_complete_across_tiles(spark):
    n_docs = 2 * TILE_SIZE + 5
    docs = documents(spark, (f"{generate_text(0, 30)} end{i}" for i in range(n_docs)))
    assert JaccardJoin(docs).links().count() == n_docs * (n_docs - 1) // 2


def test_shingle_sets_are_split_into_sorted_segments(spark):
    docs = documents(spark, [generate_text(0, 300)] * 2 + [generate_text(0, 100)] * 6)
    (row,) = build_shingle_sets(docs, 5, 0.8).filter("doc_id = 0").collect()
    tokens = [token for segment in row.segments for token in segment]
    assert len(row.segments) == 8
    assert tokens == sorted(set(tokens)) and len(tokens) == row.n_shingles == 296


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(spark):
    long_text = generate_text(0, 150_000)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, [7, 149_000])),
        (8, "a b"),
        (8, "a b"),
        (9, "A B"),
    ]
    rows += [(1, None), (2, None), (4, ""), (None, "a b"), (None, "a b"), (None, "c")]
    docs = make_documents_df(spark, rows).withColumns(
        {name: F.lit(1) for name in ("row", "goes", "size")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        0,
        1,
        2,
        3,
        4,
        8,
    ]


def test_rows_with_same_id_are_treated_as_one_document(spark):
    docs = make_documents_df(
        spark, [(7, "a"), (7, "b"), (7, "b"), (9, "b a"), (None, "a b")]
    )
    components = JaccardJoin(docs, width=1).components().orderBy("doc_id").collect()
    assert components == [(None, None, None), *[(7, 2, 7)] * 3, (9, 2, 7)]
