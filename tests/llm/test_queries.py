"""Test the queries and the pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlake.llm import queries
from playlake.llm.decontamination import find_overlaps
from playlake.llm.queries import read_table
from playlake.llm.secrets import find_secrets
from playlake.storage.workspace import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOCUMENT_DDL, EDGE_CASE_TEXTS, generate_text

TABLE_SCHEMAS = {
    "documents": DOCUMENT_DDL,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
EXPECTED_LEADING_COLUMNS = {
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_licenses: "doc_id bigint, license string, dice double",
    queries.benchmark_overlaps: "doc_id bigint, item_id bigint, start bigint, end bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    queries.likelihood_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.mixture_quotas: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
# Fake token, used only for testing.
TEXT_WITH_SECRET = f'token = "{"5e" * 16}"'
EDGE_CASE_DOCUMENTS = [
    *((doc_id, text, "aa", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(10, generate_text(0, 40), None, None, 0)] * 2,
    (11, TEXT_WITH_SECRET, "aa", "web", 0),
    (None, generate_text(1, 30), "bb", "web", 0),
]


def write_tables(spark, output_dir: Path, **rows_by_table) -> str:
    conflicting_columns = {
        name: F.lit("old") for name in ("score", "held_out", "size", "spans", "rank")
    }
    for name, ddl in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), ddl).withColumns(
            conflicting_columns
        )
        df.coalesce(1).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[(10, 1), (10, 1), (5, 0), (4, None), (None, 0)],
        benchmark=[(None, generate_text(1, 20)), (1, None)],
        embeddings=[(0, [1.0]), (0, [1.0]), (1, [2.0]), (50, None), (None, [1.0])],
    )


@pytest.fixture(scope="module")
def samples(sample_data):
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize("query", EXPECTED_LEADING_COLUMNS)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_LEADING_COLUMNS[query]
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("query", EXPECTED_LEADING_COLUMNS)
def test_query_handles_edge_case_rows(spark, odd_tables, query):
    rows = query(spark, odd_tables).collect()
    if query is corpus_pipeline.run:
        assert rows and all(
            row.doc_id is not None and row.text != TEXT_WITH_SECRET for row in rows
        )
    else:
        is_per_document = query not in (
            queries.benchmark_overlaps,
            queries.nearest_embeddings,
        )
        assert len(rows) == (len(EDGE_CASE_DOCUMENTS) if is_per_document else 1)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.secret_findings,
        queries.likelihood_scores,
        queries.mixture_quotas,
    ],
)
def test_query_matches_reference_sql(spark, samples, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{samples}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.sql_definition(query))
        assert_rows_equal(
            query(spark, samples).select(expected.columns), expected.fetchall()
        )


def test_secret_spans_are_sorted_by_start_and_kind(spark, odd_tables):
    row = queries.secret_findings(spark, odd_tables).filter("doc_id = 11").first()
    pattern_spans = "assign:0:41,hex:9:41"
    assert row[1:] == (
        1,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        f"{pattern_spans},literal:9:41",
    )


@pytest.mark.parametrize(
    "query, table, is_right, accuracy",
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy(spark, samples, query, table, is_right, accuracy):
    joined_df = query(spark, samples).join(read_table(spark, samples, table), "doc_id")
    rows = joined_df.select(
        "doc_id", "held_out", F.expr(is_right).alias("right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct_flags = [row.right for row in rows if row.held_out]
    assert sum(correct_flags) >= accuracy * len(correct_flags) > 0


def test_every_pipeline_stage_takes_effect(spark, samples):
    stage_dfs = [read_table(spark, samples, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], samples), name))
    raw_df, filtered_df, deduped_df, decontaminated_df, redacted_df, mixed_df = (
        stage_dfs
    )

    def count_docs_with_secrets(docs_df):
        return find_secrets(docs_df).filter(F.size("secrets") > 0).count()

    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])
    assert (
        raw_df.count()
        > filtered_df.count()
        > deduped_df.count()
        > decontaminated_df.count()
        == redacted_df.count()
    )
    assert (
        decontaminated_df.count() > 0.7 * raw_df.count()
        and decontaminated_df.exceptAll(raw_df).isEmpty()
    )
    assert deduped_df.select("text").distinct().count() == deduped_df.count()
    assert find_overlaps(mixed_df, read_table(spark, samples, "benchmark")).isEmpty()
    assert (
        redacted_df.exceptAll(decontaminated_df).count()
        == count_docs_with_secrets(decontaminated_df)
        > count_docs_with_secrets(mixed_df)
        == 0
    )
    assert mixed_df.drop("epoch").subtract(redacted_df).isEmpty()
    assert mixed_df.agg(F.max("epoch")).first()[0] == 3
