"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName
from playlake.operators.windows import PrecedingSum, apply_blocked_window

_N_BUCKETS = 1024


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with a 1-based row number in `place`.

    Spark applies the limit before and after the shuffle, so each task shuffles at most `k` rows
    per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    item_col: str,
    is_large: Column | bool = True,
) -> DataFrame:
    """Add a 0-based `rank` for each group's distinct `item_col` values, ascending by `order_by`.

    Ties are broken by the item's hash bucket, an order that is arbitrary but consistent across
    groups. This splits even a very large set of ties into blocks. Groups for which `is_large` is
    false are ranked in a single block.
    """
    bucketed = df.withColumns(
        {"_by": order_by, "_lot": F.pmod(F.hash(item_col), F.lit(_N_BUCKETS))}
    )
    block = F.struct(
        *(F.when(F.lit(is_large), F.col(c)).alias(c) for c in ("_by", "_lot"))
    )
    ranked = apply_blocked_window(
        bucketed, keys, ["_by", "_lot", item_col], block, rank=PrecedingSum(F.lit(1))
    )
    return ranked.drop("_by", "_lot")
