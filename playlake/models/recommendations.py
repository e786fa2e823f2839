"""Recommend titles played by listeners with similar taste.

Listeners are clustered into communities by play counts, and each community's titles are ranked by
popularity. For a listener who has played h titles, the top h + k contain at least k unplayed ones.
The cost therefore scales with the size of the listening histories rather than users times titles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.discovery.artists import detect_communities
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import rank_within_groups, top_k
from playlake.operators.repeat import repeat_rows
from playlake.storage.workspace import materialize


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Return up to `k` titles per listener that they have not played in `events`, best first.

    `score` is the fraction of the listener's community that has played the title. If the community
    has too few candidates, the list is padded with the most popular titles overall, scored 0.
    """
    plays = filter_plays(events, "user_id", "song", "ts")
    members, _ = detect_communities(
        plays.withColumn("artist", F.coalesce("artist", "song"))
    )
    history = plays.select("user_id", "song").distinct()
    history = materialize(
        lookup_join(history, members.select("user_id", "community"), ["user_id"]),
        "heard",
    )

    listeners = history.groupBy("user_id", "community").agg(
        (F.count("*") + k).alias("depth")
    )
    community_titles = history.groupBy("community", "song").agg(
        F.count("*").alias("n_listeners")
    )
    member_counts = members.groupBy("community").agg(F.count("*").alias("n_members"))
    title_counts = community_titles.groupBy("community").agg(
        F.count("*").alias("n_titles")
    )
    listeners = lookup_join(
        listeners, member_counts.join(title_counts, "community"), ["community"]
    )
    listeners = materialize(listeners, "listeners")

    global_titles = history.groupBy("song").agg(F.count("*").alias("n_listeners"))
    community_candidates = _get_top_chart_titles(
        listeners, community_titles, "community"
    )
    fallbacks = _get_top_chart_titles(
        listeners.filter(F.col("depth") > F.col("n_titles")), global_titles
    )
    candidates = community_candidates.unionByName(
        fallbacks.withColumn("n_listeners", F.lit(0))
    )
    score = F.col("n_listeners") / F.col("n_members")
    unplayed = (
        lookup_join(candidates, history.hint("merge"), ["user_id", "song"], "left_anti")
        .groupBy("user_id", "song")
        .agg(F.max(score).alias("score"), F.min("rank").alias("rank"))
    )
    recommendations = top_k(unplayed, ["user_id"], [F.desc("score"), "rank", "song"], k)
    return recommendations.select("user_id", "place", "song", "score")


def _get_top_chart_titles(
    listeners: DataFrame, titles: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the top `depth` titles in each listener's group, ranked by listener count.

    The expanded DataFrame is as large as the listening history, but Spark estimates one row per
    listener and would broadcast it without the join hint.
    """
    ranked = rank_within_groups(titles, group_cols, -F.col("n_listeners"), "song")
    expanded = repeat_rows(listeners, "depth", ["user_id"]).withColumn(
        "rank", F.col("copy_no") - 1
    )
    return lookup_join(expanded, ranked.hint("merge"), [*group_cols, "rank"])
