import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playlake.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_overlaps,
)
from playlake.llm.seeds import MIN_MATCHING_WORDS, WINDOW_SIZE
from tests.faults import inject_transient_failure
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    make_documents_df,
)


@pytest.fixture(params=[BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"])
def limit(request):
    return request.param


def benchmark(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def overlaps(text, item):
    """Return whether any alignment of `item` with `text` has enough matching words in a window."""
    doc_words = dict(enumerate(text.split()))
    item_words = item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            doc_words.get(i) == word for i, word in enumerate(item_words, offset)
        ]
        if any(
            sum(matches[i : i + WINDOW_SIZE]) >= MIN_MATCHING_WORDS
            for i in range(len(matches))
        ):
            return True
    return False


def test_seed_masks_match_all_windows_with_two_substitutions(spark, limit):
    item = generate_text(0, WINDOW_SIZE)
    substitutions = [
        *combinations(range(WINDOW_SIZE), 2),
        *combinations(range(WINDOW_SIZE), 3),
    ]
    docs = documents(
        spark,
        (
            f"before {replace_words(item, positions)} after"
            for positions in substitutions
        ),
    )
    matched_ids = collect_by_doc_id(
        find_overlaps(docs, benchmark(spark, [item]), limit), "doc_id"
    )
    assert matched_ids == [
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 2
    ]


def test_search_matches_brute_force_on_small_vocabulary(spark, limit):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(150)]
    items = [" ".join(rng.choices("abc", k=rng.randint(11, 30))) for _ in range(6)]
    expected = {
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if overlaps(text, item)
    }
    docs = documents(spark, texts).withColumns({"row": F.lit(1), "digest": F.lit(2)})
    args = docs, benchmark(spark, items), limit

    assert {row[:2] for row in find_overlaps(*args).collect()} == expected
    clean_ids = sorted(set(range(len(texts))) - {doc_id for doc_id, _ in expected})
    assert expected and clean_ids
    assert sorted(drop_contaminated(*args).collect()) == [
        (i, texts[i], 1, 2) for i in clean_ids
    ]


def test_locates_passage_despite_case_punctuation_and_substitutions(spark, limit):
    item = generate_text(0, 40)
    passage = replace_words(item, [9, 20, 31]).upper().replace(" ", ",\n“")
    text = f"😀 {generate_text(1, 200_000)} {passage} {generate_text(2, 30)}"
    (match,) = find_overlaps(
        documents(spark, [text]), benchmark(spark, [item]), limit
    ).collect()
    assert (text[match.start : match.end], match.n_words, match.n_changed) == (
        passage,
        40,
        3,
    )


def test_short_items_require_exact_match_and_items_below_min_length_are_ignored(
    spark, limit
):
    short_item = generate_text(0, 9)
    too_short_item = generate_text(1, 7)
    docs = documents(
        spark,
        [
            f"so {short_item}",
            replace_words(short_item, [3]),
            too_short_item,
            *EDGE_CASE_TEXTS,
        ],
    )
    result = find_overlaps(
        docs, benchmark(spark, [short_item, too_short_item, *EDGE_CASE_TEXTS]), limit
    )
    assert [row[:2] for row in result.collect()] == [(0, 0)]


def test_matches_do_not_span_adjacent_rows(spark, limit):
    words = generate_text(0, 18).split()
    docs = documents(spark, [" ".join(words[:9]), " ".join(words[9:])]).coalesce(1)
    assert find_overlaps(docs, benchmark(spark, [" ".join(words)]), limit).isEmpty()


def test_preserves_duplicate_documents_and_deduplicates_benchmark_items(spark, limit):
    docs = make_documents_df(spark, [(None, generate_text(0, 20))] * 2).withColumn(
        "start", F.lit(0)
    )
    result = find_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id"), limit)
    assert [row[:2] for row in result.collect()] == [(None, None)] * 2
    assert drop_contaminated(docs, benchmark(spark, []), limit).count() == 2


def test_shuffle_join_matches_broadcast_join_with_saturated_filter_and_retries(
    spark, monkeypatch
):
    rng = random.Random(1)
    items = [generate_text(seed, 120) for seed in range(4)]
    texts = [
        replace_words(item, rng.sample(range(120), n))
        for item in items
        for n in range(0, 40, 2)
    ]
    docs = documents(spark, [*texts, "b a " * 20])
    benchmark_df = benchmark(spark, [*items, *items, "a b " * 12])
    expected = sorted(find_overlaps(docs, benchmark_df).collect())
    assert len(expected) > 2 * len(texts)

    monkeypatch.setattr("playlake.llm.seed_join.filter_bits", lambda n_seeds: 0)
    assert (
        sorted(
            find_overlaps(
                inject_transient_failure(docs, "text"), benchmark_df, 0
            ).collect()
        )
        == expected
    )
