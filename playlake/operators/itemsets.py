"""Frequent itemset mining: exact counts of item pairs and triples that co-occur in groups.

Three optimizations limit the quadratic cost of very large groups without capping their size:

* Items below the minimum support are pruned first.
* An itemset with support s still occurs after excluding any s - 1 groups. So up to s - 1 of the
  largest groups are never enumerated; a per-item bitmask adds their contribution to the support.
* Other large groups are split into tiles of bounded size and distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.joins import lookup_join
from playlake.storage.workspace import materialize

TILE_SIZE = 128
_MASK_BITS = 63


class Itemsets:
    """Find the sets of `item_col` values that occur in at least `min_support` groups of `members`.

    Results contain the itemset's `support` and one struct per item (`a`, `b`, `c`) with that item's
    `value` and `support`. Items within an itemset are unordered.
    """

    def __init__(
        self,
        members: DataFrame,
        group_cols: Sequence[str],
        item_col: str,
        min_support: int,
        tile_size: int = TILE_SIZE,
    ) -> None:
        self._group = list(group_cols)
        self._is_frequent = F.col("support") >= min_support

        members = materialize(
            members.select(*group_cols, F.col(item_col).alias("value")).distinct(),
            "sets",
        )
        large_groups = (
            members.groupBy(*group_cols).count().filter(F.col("count") > tile_size)
        )
        group_plan = _plan_large_groups(
            large_groups, self._group, min(min_support - 1, _MASK_BITS), tile_size
        )
        members = lookup_join(
            members, materialize(group_plan, "large-sets"), group_cols, "left"
        )

        items = members.groupBy("value").agg(
            F.count("*").alias("support"),
            F.coalesce(F.bit_or("bit"), F.lit(0)).alias("mask"),
        )
        encoded = items.filter(self._is_frequent).withColumn(
            "code", F.monotonically_increasing_id()
        )
        self._items = materialize(encoded, "items")
        enumerated = lookup_join(
            members.filter(F.isnull("bit")), self._items, ["value"]
        )
        self._members = enumerated.select(*group_cols, "tiles", "code").fillna(
            {"tiles": 1}
        )

    def pairs(self) -> DataFrame:
        return self._frequent(self._pair_occurrences(), "a", "b")

    def pairs_and_triples(self) -> DataFrame:
        """Return frequent pairs (null `c`) and triples, pruning triples with an infrequent pair."""
        pairs = materialize(self.pairs(), "pairs")
        pair_codes = pairs.select(
            F.col("a.code").alias("a"), F.col("b.code").alias("b")
        )
        occurrences = lookup_join(
            self._pair_occurrences(), pair_codes, ["a", "b"], "left_semi"
        )
        candidates = _generate_pairs(
            occurrences.withColumnRenamed("b", "code"), [*self._group, "a"], "b", "c"
        )
        triples = lookup_join(
            candidates, pair_codes.toDF("b", "c"), ["b", "c"], "left_semi"
        )
        return pairs.unionByName(
            self._frequent(triples, "a", "b", "c"), allowMissingColumns=True
        )

    def _pair_occurrences(self) -> DataFrame:
        return _generate_pairs(self._members, self._group, "a", "b")

    def _frequent(self, occurrences: DataFrame, *item_cols: str) -> DataFrame:
        """Return frequent itemsets with decoded items, including support from excluded groups."""
        itemsets = occurrences.groupBy(*item_cols).count()
        shared_mask = F.lit(-1)
        for col in item_cols:
            details = self._items.select(
                F.col("code").alias(col), F.struct("*").alias("details")
            )
            itemsets = (
                lookup_join(itemsets, details, [col])
                .drop(col)
                .withColumnRenamed("details", col)
            )
            shared_mask = shared_mask.bitwiseAND(F.col(f"{col}.mask"))
        support = (F.col("count") + F.bit_count(shared_mask)).alias("support")
        return itemsets.select(*item_cols, support).filter(self._is_frequent)


def _plan_large_groups(
    large_groups: DataFrame, group_cols: list[str], n_excluded: int, tile_size: int
) -> DataFrame:
    """Assign each large group a `tiles` count and, if excluded from enumeration, a mask `bit`."""
    by_size = [F.desc("count"), *group_cols]
    position = F.row_number().over(Window.orderBy(*by_size)) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
    excluded = (
        large_groups.orderBy(*by_size)
        .limit(n_excluded)
        .select(*group_cols, bit.alias("bit"))
    )
    tile_counts = large_groups.select(
        *group_cols, F.ceil(F.col("count") / tile_size).cast("int").alias("tiles")
    )
    return tile_counts.join(excluded, group_cols, "left")


def _generate_pairs(
    members: DataFrame, group_cols: Sequence[str], low_col: str, high_col: str
) -> DataFrame:
    """Generate each group's item code pairs with `low_col` < `high_col`, two tiles at a time."""
    tile = F.pmod(F.hash("code"), "tiles")
    other_tile = F.col("partner")
    tile_pairs = (
        members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .groupBy(
            *group_cols,
            "tiles",
            F.least(tile, other_tile),
            F.abs(tile - other_tile).alias("apart"),
        )
        .agg(
            F.collect_list(F.when(tile <= other_tile, F.col("code"))).alias("these"),
            F.collect_list(F.when(tile >= other_tile, F.col("code"))).alias("those"),
        )
    )
    return (
        tile_pairs.withColumn("this", F.explode("these"))
        .withColumn("that", F.explode("those"))
        .filter((F.col("apart") > 0) | (F.col("this") < F.col("that")))
        .withColumns(
            {low_col: F.least("this", "that"), high_col: F.greatest("this", "that")}
        )
        .select(*group_cols, "tiles", low_col, high_col)
    )
