"""Replicate rows without shuffling the copies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 64


def repeat_rows(
    df: DataFrame,
    count_col: str,
    cluster_by: Sequence[str],
    sort_by: Sequence[str] = (),
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Repeat each row `count_col` times, numbering its copies from 1 in `copy_no`.

    Each row is shuffled once per chunk of `COPIES_PER_CHUNK` copies and exploded afterwards.
    Chunks of a heavily repeated row are spread across partitions; otherwise rows with the same
    `cluster_by` values are co-located, in partitions that AQE splits or coalesces by size.
    Each partition is sorted by `sort_by` (default: `cluster_by`) before the explode. Sorting on
    one numeric column is several times faster than sorting on multiple columns.
    `derived_cols` are computed after the shuffle, once per chunk.
    """
    one = F.lit(1).cast("bigint")
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_first", F.explode(F.sequence(one, count_col, one * COPIES_PER_CHUNK))
    )
    chunk_end = F.least(F.col("_first") + COPIES_PER_CHUNK - 1, F.col(count_col))
    return (
        chunks.hint("rebalance", *cluster_by, "_first")
        .sortWithinPartitions(*(sort_by or [*cluster_by, "_first"]))
        .withColumns(dict(derived_cols or {}))
        .withColumn("copy_no", F.explode(F.sequence("_first", chunk_end)))
        .drop("_first")
    )
