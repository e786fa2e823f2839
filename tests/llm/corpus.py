"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "É é x \x00 😀 y\x1cz",
    "12 34 -- ?!",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]
