import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import quality
from playlake.llm.quality import fit_quality, filter_by_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def made_up_text(number):
    """Generate a synthetic text, deliberately corrupting every fourth one."""
    text = generate_text(number, 30 + number % 90)
    return text if number % 4 else text.upper().replace(" ", "!! ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(spark, map(made_up_text, range(200)))
    return docs_df, labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_classifies_unseen_texts(spark, model):
    seeds = range(1000, 1100)
    filtered_df = filter_by_quality(
        documents(spark, map(made_up_text, seeds)), model, 0.3
    )
    assert collect_by_doc_id(filtered_df, "text") == [
        made_up_text(seed) for seed in seeds if seed % 4
    ]


def test_score_uses_full_text(spark, model):
    text_with_clean_prefix = generate_text(1, 300) + generate_text(
        2, 100_000
    ).upper().replace(" ", "!! ")
    assert filter_by_quality(
        documents(spark, [text_with_clean_prefix]), model, 0.3
    ).isEmpty()


def test_short_texts_are_not_misclassified_as_repetitive(spark):
    def make_text(number):
        """Generate a synthetic text; every fourth one is deliberately a single repeated word."""
        return (
            generate_text(number, 60)
            if number % 4
            else f"{generate_text(number, 1)} " * 300
        )

    labels_df = labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)])
    model = fit_quality(documents(spark, map(make_text, range(400))), labels_df)
    short_texts = [generate_text(seed, 1 + seed % 3) for seed in range(1000, 1020)]
    unseen_df = documents(spark, [*short_texts, *map(make_text, range(1000, 1080, 4))])
    assert (
        collect_by_doc_id(filter_by_quality(unseen_df, model, 0.3), "text")
        == short_texts
    )


def test_calibration_holds_at_wide_block_boundaries():
    margins = np.concatenate([np.linspace(-0.5, 0.0, 100), np.linspace(0.05, 0.1, 100)])
    scores = np.interp(margins, *quality._fit_calibration(margins, margins > 0))
    assert scores[:100].max() < 0.01 and scores[100:].min() > 0.99
    assert (np.diff(scores) > 0).all()


def test_scoring_overwrites_existing_scores_for_edge_case_and_duplicate_texts(
    spark, model
):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "quality_score", F.lit("old")
    )
    scores = collect_by_doc_id(score_quality(docs_df, model), "quality_score")
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )


def test_training_ignores_duplicate_and_invalid_rows(spark, training, model):
    docs_df, labels_df = training
    invalid_labels_df = labels(spark, [(None, 1), (1, None), (2, 7), (5000, 0)])
    assert (
        fit_quality(
            docs_df.union(docs_df).repartition(5),
            labels_df.union(labels_df).union(invalid_labels_df),
        )
        == model
    )


@pytest.mark.parametrize(
    "rows, score",
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (1, 1), (2, 0)], 1 / 3)],
)
def test_score_is_constant_when_a_class_is_missing(spark, training, rows, score):
    scored_df = score_quality(
        training[0], fit_quality(training[0], labels(spark, rows))
    )
    assert set(collect_by_doc_id(scored_df, "quality_score")) == {score}


def test_fits_on_two_minimal_examples(spark):
    docs_df = documents(spark, ["a", "b", None])
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, labels(spark, [(0, 0), (1, 1), (2, 1)]))
    )
    assert collect_by_doc_id(scored_df, "quality_score") == [0.5] * 3


def test_training_sample_respects_example_and_byte_limits(training):
    assert (
        len(
            quality._sample_training_examples(
                *training, max_examples=20, max_bytes=1 << 20
            )[0]
        )
        == 20
    )
    texts, _ = quality._sample_training_examples(
        *training, max_examples=200, max_bytes=3000
    )
    assert 2500 < sum(map(len, texts)) <= 3000
