"""Run corpus stages as a resumable job that persists each stage's output."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playlake.storage.table import ParquetTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run the stages in order, write each to `output_dir/<name>`, and return the outputs by name.

    A rerun skips completed stages and finishes the interrupted one without losing or duplicating
    rows. Input changes are not detected, so use a new output directory for new input.
    """
    spark, results = docs.sparkSession, {}
    for name, stage in stages:
        path = posixpath.join(output_dir, name)
        if not _table_for(docs, path).has_load(name):
            stage_output = stage(spark, docs, data_dir)
            _table_for(stage_output, path).append_once(stage_output, name)
        docs = results[name] = spark.read.parquet(path)
    return results


def _table_for(df: DataFrame, path: str) -> ParquetTable:
    return ParquetTable(df.sparkSession, path, df.schema.toDDL())
