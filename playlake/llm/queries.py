"""Queries that run the corpus operators with production settings on a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each stored as
`<name>.parquet`.
"""

import posixpath
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.decontamination import find_overlaps
from playlake.llm.jaccard import JaccardJoin
from playlake.llm.languages import fit_languages, identify_languages
from playlake.llm.licenses import scan_licenses
from playlake.llm.mixing import SourceMix, assign_cyclic_weights
from playlake.llm.neighbours import VectorIndex
from playlake.llm.perplexity import score_likelihood
from playlake.llm.quality import QualityModel, fit_quality, score_quality
from playlake.llm.secrets import PATTERN_KINDS, find_secrets
from playlake.llm.tokens import count_tokens

MIN_QUALITY = 0.3
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sql_definition(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the reference DuckDB SQL for a query's fixed columns. It may need a `crc32` UDF."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the fold held out from training. Null if `doc_id` is null."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return (fold == 0).alias("held_out")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels of an 80% split of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=4, threshold=0.85).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of a good label and whether it meets `MIN_QUALITY`."""
    docs = read_table(spark, data_dir, "documents")
    score = F.col("quality_score")
    predicted = (score >= MIN_QUALITY).cast("int").alias("predicted")
    scored_docs = score_quality(docs, quality_model(spark, data_dir))
    return scored_docs.select("doc_id", is_held_out(5), score.alias("score"), predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and the spans of all matches."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("licenses").cast("long").alias("n_matches"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that overlap a benchmark item. Uncontaminated documents produce no rows."""
    docs = read_table(spark, data_dir, "documents")
    return find_overlaps(docs, read_table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and BPE tokens per document, and flag those that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), "byte_bpe_50k.json")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each `vec_id` divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    index = VectorIndex(embeddings)
    return index.search(queries, k=5, n_probes=index.probes_for(queries, k=5))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of fixed-pattern matches, plus all secret spans, per document."""
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(secrets, "kind").alias("spans"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on a 90% split."""
    scored_docs = score_likelihood(
        read_table(spark, data_dir, "documents"), ~is_held_out(10)
    )
    return scored_docs.select(
        *("doc_id", is_held_out(10), "n_tokens", "n_known", "train_tokens"),
        *(F.col("unigram_score").alias("base_score"), "score", "perplexity"),
    )


def mixture_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word quota in a source-weighted mixture the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return (
        SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        .quotas()
        .drop("budget")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's primary language and all languages used, training on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out(5)))).select(
        *("doc_id", is_held_out(5), "lang_pred"),
        F.col("lang_score").alias("score"),
        F.array_join("languages.lang", ",").alias("languages"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format an array of spans as comma-separated `label:start:end` entries."""
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")
