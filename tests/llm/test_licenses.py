import random
import textwrap
from itertools import pairwise

from pyspark.sql import functions as F

from playlake.llm.license_templates import standard_templates
from playlake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
)


def scan(spark, texts, **options):
    return collect_by_doc_id(
        scan_licenses(documents(spark, texts), **options), "licenses"
    )


def names(matches_by_doc):
    return [[match.license for match in matches] for matches in matches_by_doc]


def test_detects_every_template_in_wrapped_comment(spark):
    templates = list(standard_templates())
    comments = (
        textwrap.indent(textwrap.fill(text.upper(), 60), " * ") for _, text in templates
    )
    matches_by_doc = scan(
        spark,
        (f"{generate_text(0, 50)}\n/*\n{comment}\n */\nint x;" for comment in comments),
    )
    assert names(matches_by_doc) == [[name] for name, _ in templates]
    assert {matches[0].dice for matches in matches_by_doc} == {1.0}


def test_locates_notices_in_long_text(spark):
    notices = ["Released under the MIT licence", "All rights reserved"]
    text = f"😀 {generate_text(0, 200_000)} this software is {notices[0]} as published. {notices[1]}. x"
    (matches,) = scan(spark, [text])
    assert [text[match.start : match.end] for match in matches] == notices


def test_returns_no_licenses_when_no_template_matches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The pub is licensed under the act.",
        "All rights",
        "reserved seats",
    ]
    docs = documents(spark, texts).withColumn("licenses", F.lit("old"))
    assert collect_by_doc_id(scan_licenses(docs), "licenses") == [[]] * len(texts)
    assert scan(spark, ["All rights reserved"], templates=[]) == [[]]


def brute_force_best_match(text, templates):
    """Find the best match over the full text and each prefix ending in a template's last bigram."""
    bigrams = list(pairwise(text.split()))
    end_bigrams = {tuple(template.split()[-2:]) for _, template in templates} | {
        bigrams[-1]
    }
    prefix_sets = [
        set(bigrams[: i + 1])
        for i, bigram in enumerate(bigrams)
        if bigram in end_bigrams
    ]
    matches = []
    for name, template in templates:
        template_set = set(pairwise(template.split()))
        best_prefix = max(
            prefix_sets,
            key=lambda prefix: len(prefix & template_set)
            / (len(prefix) + len(template_set)),
        )
        if (
            dice := 2
            * len(best_prefix & template_set)
            / (len(best_prefix) + len(template_set))
        ) >= 0.8:
            matches.append(
                (
                    len(best_prefix ^ template_set) - len(best_prefix & template_set),
                    name,
                    dice,
                )
            )
    return [min(matches)[1:]] if matches else []


def test_size_filter_preserves_all_brute_force_matches(spark):
    rng = random.Random(0)
    templates = [(f"first {size}", generate_text(0, size)) for size in (8, 20, 45, 100)]
    sizes = [rng.randint(5, 100) for _ in range(200)]
    texts = [
        replace_words(generate_text(0, n), rng.sample(range(2, n - 2), n // 25))
        for n in sizes
    ]
    expected = [brute_force_best_match(text, templates) for text in texts]
    matches_by_doc = scan(spark, texts, templates=templates)
    assert [[match[:2] for match in matches] for matches in matches_by_doc] == expected
    assert any(expected) and not all(expected)


def test_breaks_ties_by_license_name_for_each_duplicate_row(spark):
    templates = [("b", "free for all"), ("a", "Free, for all!")]
    assert names(scan(spark, ["free for all"] * 2, templates=templates)) == [
        ["a"],
        ["a"],
    ]
