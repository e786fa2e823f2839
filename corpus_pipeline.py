"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels
and the benchmark. All stages but the last preserve the input schema, so their output can be stored
and read back as a documents table. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py --data DIR --output DIR
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.decontamination import drop_contaminated
from playlake.llm.jaccard import drop_near_duplicates
from playlake.llm.jobs import run_stages
from playlake.llm.mixing import SourceMix, assign_cyclic_weights
from playlake.llm.quality import filter_by_quality
from playlake.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, quality_model, read_table
from playlake.llm.secrets import redact_secrets
from playlake.session import get_session
from playlake.storage.workspace import drop_work_tables, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return filter_by_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document in each near-duplicate cluster.

    Rows with blank text or a null ID are not clustered.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and recompute `n_chars`. Both are null if the input text is null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; `epoch` numbers the repetitions.

    Rows with a null source are treated as one separate source.
    """
    return SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and print its row count. Rerun the command to resume."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a table per stage"
    )
    args = parser.parse_args(argv)

    spark = get_session("playlake corpus")
    docs = read_table(spark, args.data, "documents")
    results = run_stages(STAGES, docs, args.data, args.output)
    drop_work_tables(spark)
    for name, df in {"documents": docs, **results}.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
