"""Song recommendations based on play transitions and session co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import SESSION_KEYS, filter_plays, get_session_transitions
from playlake.operators.itemsets import Itemsets
from playlake.operators.ranking import top_k
from playlake.storage.workspace import materialize


def predict_next_songs(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each title's top `k` next songs with probabilities, excluding self-transitions."""
    transitions = get_session_transitions(events, "song").filter(
        F.col("song") != F.col("next_song")
    )
    counts = transitions.groupBy("song", "next_song").agg(
        F.count("*").alias("n_transitions")
    )
    counts = materialize(counts, "transitions")
    totals = counts.groupBy("song").agg(F.sum("n_transitions").alias("n_onward"))
    top_transitions = top_k(counts, ["song"], [F.desc("n_transitions"), "next_song"], k)
    probability = (F.col("n_transitions") / F.col("n_onward")).alias("probability")
    ranked = top_transitions.join(totals, "song")
    return ranked.select("song", "place", "next_song", "n_transitions", probability)


def find_similar_songs(
    events: DataFrame, k: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return each title's `k` most similar songs by cosine similarity of their session sets."""
    pairs = Itemsets(
        filter_plays(events, *SESSION_KEYS, "song"), SESSION_KEYS, "song", min_sessions
    ).pairs()
    a, b = F.col("a.value"), F.col("b.value")
    symmetric_pairs = F.array(
        F.struct(a.alias("song"), b.alias("other_song")),
        F.struct(b.alias("song"), a.alias("other_song")),
    )
    cosine = F.col("support") / F.sqrt(
        F.col("a.support").cast("double") * F.col("b.support")
    )
    scored = pairs.select(
        F.inline(symmetric_pairs),
        F.col("support").alias("n_sessions"),
        cosine.alias("similarity"),
    )
    # Round so that floating-point error does not break ties between equal ratios.
    top_matches = top_k(
        scored, ["song"], [F.desc(F.round("similarity", 9)), "other_song"], k
    )
    return top_matches.select("song", "place", "other_song", "n_sessions", "similarity")
