import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlake.llm.jobs import run_stages
from playlake.storage.folder import Folder
from tests.llm.corpus import collect_by_doc_id, documents


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def double(spark, docs, data_dir):
    return docs.union(docs).withColumn("epoch", F.lit(1))


def crash(spark, docs, data_dir):
    return double(spark, docs, data_dir).withColumn(
        "text", F.raise_error("stop").cast("string")
    )


def test_rerun_skips_completed_stages_and_runs_remaining_stages(spark, tmp_path):
    docs = documents(spark, ["a", None])
    with pytest.raises(PySparkException, match="stop"):
        run_stages([("first", shout), ("second", crash)], docs, "", str(tmp_path))

    results = run_stages(
        [("first", crash), ("second", double)], docs, "", str(tmp_path)
    )
    assert collect_by_doc_id(results["first"], "text") == ["A", None]
    assert sorted(results["second"].collect()) == [(0, "A", 1)] * 2 + [(1, None, 1)] * 2


def test_rerun_is_idempotent_when_completion_marker_is_missing(
    spark, tmp_path, monkeypatch
):
    args = [("only", double)], documents(spark, ["a"]), "", str(tmp_path)
    original_mark = Folder.mark
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "mark",
            lambda folder, name: "done" in name or original_mark(folder, name),
        )
        run_stages(*args)
    assert run_stages(*args)["only"].collect() == [(0, "a", 1)] * 2


def test_empty_stage_output_preserves_columns(spark, tmp_path):
    results = run_stages([("only", double)], documents(spark, []), "", str(tmp_path))
    assert (
        results["only"].columns == ["doc_id", "text", "epoch"]
        and results["only"].isEmpty()
    )
