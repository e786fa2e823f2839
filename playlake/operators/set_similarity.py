"""Exact Jaccard similarity self-join using prefix filtering.

When each set's items are sorted by ascending frequency, two similar sets must share several prefix
items. Only prefixes are joined, so very common items generate no candidate pairs. Based on
Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import floor_div
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import rank_within_groups
from playlake.storage.workspace import materialize

# Prefix items a pair must share to become a candidate. Each increment extends the prefixes by one
# item, but prunes far more false positives than the longer prefixes add.
MIN_PREFIX_MATCHES = 3
# Sets larger than this are ranked in multiple blocks.
BLOCK_SIZE = 2_000


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all `owner` pairs whose `item` sets have a Jaccard similarity of at least `threshold`.

    Returns `owner_a` < `owner_b`, `n_shared` and `similarity`. Sets smaller than `min_size` are
    excluded.
    """
    ranked = materialize(_rank_items_by_frequency(members, min_size), "ranked-sets")
    small, large = (
        ranked.select(
            "item", *(F.col(c).alias(f"{side}_{c}") for c in ("owner", "size", "rank"))
        )
        for side in ("small", "large")
    )
    candidates = materialize(_candidates(small, large, threshold), "candidates")

    # Shared items up to the last prefix match are already counted; only the suffix needs checking.
    pair_keys = ["small_owner", "large_owner"]
    small_items = lookup_join(candidates, small.drop("small_size"), ["small_owner"])
    suffix_items = small_items.filter(F.col("small_rank") > F.col("last_match")).select(
        *pair_keys, "item"
    )
    suffix_matches = lookup_join(
        suffix_items, large, ["large_owner", "item"], "left_semi"
    )
    match_counts = candidates.join(
        suffix_matches.groupBy(*pair_keys).count(), pair_keys, "left"
    )

    overlap = F.col("n_early") + F.coalesce("count", F.lit(0))
    union_size = F.col("small_size") + F.col("large_size") - overlap
    return match_counts.filter(overlap >= _ceil_fraction(threshold, union_size)).select(
        F.least(*pair_keys).alias("owner_a"),
        F.greatest(*pair_keys).alias("owner_b"),
        overlap.alias("n_shared"),
        (overlap / union_size).alias("similarity"),
    )


def _ceil_fraction(share: Fraction, total: Column) -> Column:
    """Compute `ceil(share * total)` using exact integer arithmetic."""
    return floor_div(total * share.numerator + share.denominator - 1, share.denominator)


def _rank_items_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Return `owner`, `item`, the set's `size` and the item's `rank` in the set (0 is rarest)."""
    members = members.select("owner", "item").distinct()
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    sizes = sizes.filter(F.col("size") >= min_size)
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    enriched = lookup_join(
        lookup_join(members, frequencies, ["item"]), sizes, ["owner"]
    )
    ranked = rank_within_groups(
        enriched, ["owner"], F.col("frequency"), "item", F.col("size") > BLOCK_SIZE
    )
    return ranked.filter(F.col("frequency") > 1).select("owner", "item", "size", "rank")


def _candidates(small: DataFrame, large: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that pass the prefix filter.

    `n_early` counts the prefix matches; `last_match` is their highest rank in the smaller set.
    """
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = _ceil_fraction(overlap_ratio, small_size + large_size)

    def is_in_prefix(side: str, overlap: Column) -> Column:
        return (
            F.col(f"{side}_rank") < F.col(f"{side}_size") - overlap + MIN_PREFIX_MATCHES
        )

    prefix_matches = lookup_join(
        large.filter(is_in_prefix("large", _ceil_fraction(threshold, large_size))),
        small.filter(
            is_in_prefix("small", _ceil_fraction(overlap_ratio, 2 * small_size))
        ),
        ["item"],
    ).filter(
        (F.struct(small_size, "small_owner") < F.struct(large_size, "large_owner"))
        & (small_size >= min_overlap)
        & is_in_prefix("small", min_overlap)
        & is_in_prefix("large", min_overlap)
    )
    pairs = prefix_matches.groupBy(
        "small_owner", "large_owner", small_size, large_size
    ).agg(F.count("*").alias("n_early"), F.max("small_rank").alias("last_match"))
    return pairs.filter(
        F.col("n_early") >= F.least(min_overlap, F.lit(MIN_PREFIX_MATCHES))
    )
