import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm.languages import (
    _fit_mixture_weights,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# Synthetic languages. The first two share most of their letters.
ALPHABETS = {"aa": "etaoinsh", "bb": "etaoirdl", "cc": "абвгдеко", "dd": "xyzqwuüç"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(3)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(seed, 300, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    return fit_languages(
        make_labelled_df(spark, [*rows, (None, "abc"), ("ee", None), ("ff", "123")])
    )


def test_identifies_language_of_unseen_monolingual_texts(spark, profiles):
    langs = list(ALPHABETS) * 10
    texts = [
        generate_text(100 + i, 8 + 20 * i, ALPHABETS[lang]).title()
        for i, lang in enumerate(langs)
    ]
    predictions = identify_languages(documents(spark, texts), profiles)
    assert collect_by_doc_id(predictions, "languages") == [
        [(lang, 1.0)] for lang in langs
    ]
    assert collect_by_doc_id(predictions, "lang_pred") == langs


def test_recovers_language_proportions_of_long_multilingual_text(spark, profiles):
    proportions = {"cc": 0.1, "aa": 0.3, "bb": 0.6}
    text = " ".join(
        generate_text(99, int(100_000 * p), ALPHABETS[lang])
        for lang, p in proportions.items()
    )
    (row,) = identify_languages(documents(spark, [text]), profiles).collect()
    assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
    assert (row.lang_pred, row.lang_score) == ("bb", pytest.approx(0.6, abs=0.02))


def test_single_foreign_word_does_not_add_second_language(spark, profiles):
    docs = documents(spark, [f"{generate_text(99, 200, ALPHABETS['aa'])} водка"])
    assert collect_by_doc_id(identify_languages(docs, profiles), "languages") == [
        [("aa", 1.0)]
    ]


def test_texts_without_letters_are_undetermined(spark, profiles):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "́", "語", "語"]).withColumn(
        "lang_pred", F.lit(0)
    )
    rows = sorted(identify_languages(docs, profiles).collect())
    assert [row.doc_id for row in rows if row.lang_pred in ALPHABETS] == [3, 4, 7, 8]
    assert [row.doc_id for row in rows if row[2:] == ("und", 0.0, [])] == [
        0,
        1,
        2,
        5,
        6,
    ]
    assert all(0 <= row.lang_score <= 1 for row in rows) and rows[7][1:] == rows[8][1:]


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("b", "abc"), ("a", "abc")], "a")]
)
def test_handles_empty_or_identical_profiles(spark, rows, expected):
    predictions = identify_languages(
        documents(spark, ["abc"]), fit_languages(make_labelled_df(spark, rows))
    )
    assert collect_by_doc_id(predictions, "lang_pred") == [expected]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )


def test_mixture_weights_converge_to_maximum_likelihood_for_similar_languages():
    word_likelihoods = np.repeat(np.float32([[1, 0.5], [0.5, 1]]), [630, 370], axis=1)
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(
        np.column_stack([grid, 1 - grid]) @ word_likelihoods
    ).sum(axis=1)
    weights, log_likelihood = _fit_mixture_weights(
        word_likelihoods, np.array([1000]), np.ones((2, 1))
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.2)
    assert weights[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.025
    )

    batched_weights, _ = _fit_mixture_weights(
        np.hstack([word_likelihoods[:, :5], word_likelihoods]),
        np.array([5, 1000]),
        np.ones((2, 2)),
    )
    assert batched_weights[:, 1] == pytest.approx(weights[:, 0], abs=1e-9)
