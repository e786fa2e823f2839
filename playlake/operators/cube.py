"""Exact distinct counts over a cube, without shuffling the rows once per grouping set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import estimate_num_partitions

# Target number of (item, cell) pairs per task, sized to avoid spilling.
PAIRS_PER_TASK = 3_000_000


def distinct_cube(df: DataFrame, dimensions: Sequence[str], item_col: str) -> DataFrame:
    """Count rows (`n_rows`) and distinct non-null items (`n_items`) per subset of `dimensions`.

    `rolled_up` is the cell's `grouping_id`. Spark's built-in `cube` with a distinct count shuffles
    each row once per grouping set. Here the finest-grained counts are first partitioned by item, so
    each item is rolled up within one task and only per-cell sums are shuffled again. The partition
    count scales with the row count because adaptive execution cannot anticipate the row explosion.
    """
    n_grouping_sets = 2 ** len(dimensions)
    n_partitions = estimate_num_partitions(
        df.sparkSession, df.count() * n_grouping_sets, PAIRS_PER_TASK
    )
    base_counts = (
        df.groupBy(*dimensions, item_col).count().repartition(n_partitions, item_col)
    )
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(n_grouping_sets - 1)))
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    cell_keys = ["rolled_up", *dimensions]
    return (
        base_counts.withColumn("rolled_up", grouping_ids)
        .withColumns(masked_dimensions)
        .groupBy(*cell_keys, item_col)
        .agg(F.sum("count").alias("count"))
        .groupBy(*cell_keys)
        .agg(F.sum("count").alias("n_rows"), F.count(item_col).alias("n_items"))
    )
