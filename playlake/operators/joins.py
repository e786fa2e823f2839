"""Skew-resistant equi-joins that distribute hot keys across tasks.

Neither join forces a broadcast. Spark broadcasts a side only if its measured size is small enough.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, all_of
from playlake.session import preferring, get_shuffle_parallelism

_SAMPLE_FRACTION = 0.01
# Counts below this may be sampling noise and represent too few rows to cause skew.
_MIN_SAMPLE_COUNT = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `df` so that adaptive execution can always split a hot key in `df`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. That fails when either side or the result is grouped by
    the join keys. Adding the key hash to the condition gives the join a dedicated shuffle and a
    cheap leading sort key. `how` must be inner, left, left_semi or left_anti.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"cannot join {key} as {left_types[key]} to {right_types[key]}"
            )
    aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    condition = all_of(
        [F.xxhash64(*aliases) == F.xxhash64(*aliases.values()), *key_conditions]
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager:
    """Return a context that prefers shuffled hash joins if all partitions of one side are small."""
    return preferring(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[int]:
    """Sample `df` and return the hashes of keys that would fill at least half a shuffle partition.

    The number of hot keys is at most twice the shuffle parallelism.
    """
    max_hot_keys = 2 * get_shuffle_parallelism(df.sparkSession)
    hashes = df.sample(_SAMPLE_FRACTION, seed=0).select(F.xxhash64(*keys).alias("key"))
    top_keys = (
        hashes.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(max_hot_keys + 1)
    )
    counts = dict(top_keys.collect())
    threshold = max(counts.pop(None, 0) / max_hot_keys, _MIN_SAMPLE_COUNT)
    return [key for key, count in counts.items() if count >= threshold]


def is_hot(keys: Sequence[ColumnOrName], hot: Sequence[int]) -> Column:
    """Return a predicate for rows whose key hash is in `hot`, as returned by `find_hot_keys`."""
    return F.xxhash64(*keys).isin(list(hot))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a `lookup_join`, salting the `hot` keys up front to spread their rows across all tasks.

    Only the lookup rows for those keys are replicated. The choice of hot keys does not affect the
    result.
    """
    n_salts = get_shuffle_parallelism(df.sparkSession)
    is_hot_key = is_hot(keys, hot)
    # Include the partition ID so that duplicate rows can get different salts.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), "*"), F.lit(n_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    salted = df.withColumn("_salt", F.when(is_hot_key, row_salt).otherwise(0))
    replicated = lookup_df.withColumn("_salt", F.explode(all_salts))
    return lookup_join(salted, replicated, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )
