"""Size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key_col: str, limit: int, seed: int = 0) -> DataFrame:
    """Return up to `limit` rows with the lowest hashes of `key_col`, which must be unique.

    The sample is independent of partitioning and row order. A hash threshold prefilters to about
    twice `limit` rows, which bounds the input to the final top-k task for any partition count.
    """
    key_hash = F.xxhash64(F.lit(seed), key_col)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )
