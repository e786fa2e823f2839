from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from playlake.llm.mixing import SourceMix, assign_cyclic_weights

DDL = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus that includes dominant, tiny, zero-word and null sources."""
    sources = ["B"] * 3000 + ["a"] * 10 + ["b"] * 500 + ["é"] * 700 + [None] * 600
    rows = [
        (doc_id, "word\t" * (doc_id % 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (None, None, "c"), (-1, " ", "c")], DDL
    ).coalesce(3)


@pytest.fixture(scope="module")
def mix(docs):
    return SourceMix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budgets=(0.1, 1.0, 9.0)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "c": 5, "é": 2, None: 1}


def test_weight_cycle_continues_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = sorted(f"{prefix}{i}" for prefix in "aZ\uffff😀" for i in range(250))
    docs = spark.createDataFrame(
        [(source,) for source in [None, *reversed(sources)]], "source string"
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == dict(zip([*sources, None], cycle((5, 2, 1))))


def test_shortfall_from_capped_sources_is_redistributed_by_weight(mix):
    def get_targets(budget):
        return {
            row.source: row.target for row in mix.plan.collect() if row.budget == budget
        }

    rate = (4810 * 4.5 - 3 * 45) / 9
    expected = {"B": 5 * rate, "a": 135, "b": rate, "c": 0, "é": 2 * rate, None: rate}
    assert get_targets(1.0) == pytest.approx(expected)
    assert get_targets(9.0) == {
        row.source: 3 * row.source_size for row in mix.plan.collect()
    }


def test_threshold_sampling_matches_word_counts_from_sorting_by_hash(mix):
    sizes = defaultdict(list)
    sampled_words = Counter()
    for row in mix._sizes.orderBy("draw").collect():
        sizes[row.source].append(row.size)
    for row in mix.quotas().collect():
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_words[row.source, row.budget, row.target] += row.taken
    for (source, _, target), n_words in sampled_words.items():
        cumulative_sizes = accumulate(sizes[source] * 3, initial=0)
        assert n_words == min(
            cumulative_sizes, key=lambda total: abs(total - int(target + 0.5))
        )


def test_smaller_mix_is_subset_of_larger_mix(mix):
    small, large = (
        Counter(row.doc_id for row in mix.documents(b).collect()) for b in (0.1, 1.0)
    )
    assert small and small < large
    quotas = mix.quotas().filter("budget = 1 AND copies > 0")
    assert large == dict(quotas.select("doc_id", "copies").collect())


def test_mix_is_deterministic_regardless_of_partitioning_and_extra_columns(docs, mix):
    repartitioned = docs.repartition(7).withColumns(
        {name: F.lit("old") for name in ("epoch", "size", "row")}
    )
    result = SourceMix(
        repartitioned, assign_cyclic_weights(repartitioned, (5, 2, 1))
    ).documents()
    assert result.columns == repartitioned.columns
    assert Counter(result.drop("size", "row").collect()) == Counter(
        mix.documents().collect()
    )


def test_duplicate_rows_get_equal_quotas_and_unweighted_source_is_excluded(spark):
    docs = spark.createDataFrame([(1, "a b", "x")] * 3 + [(2, "c d e f", "y")], DDL)
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", None), ("z", 4.0)], ["source", "weight"]
    )
    quotas = SourceMix(docs, weights).quotas().select("doc_id", "target", "copies")
    assert sorted(quotas.collect()) == [(1, 10.0, 2)] * 3 + [(2, 0.0, 0)]
