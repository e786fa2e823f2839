"""Find users with similar listening histories."""

from fractions import Fraction

from pyspark.sql import DataFrame

from playlake.activity import filter_plays
from playlake.operators.set_similarity import find_similar_sets


def find_similar_listeners(
    events: DataFrame, threshold: Fraction = Fraction(3, 10), min_titles: int = 20
) -> DataFrame:
    """Return user pairs whose played titles have a Jaccard similarity of at least `threshold`."""
    history = (
        filter_plays(events, "user_id", "song")
        .select("user_id", "song")
        .toDF("owner", "item")
    )
    pairs = find_similar_sets(history, threshold, min_titles)
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})
