"""Find related artists by listening behaviour, name or location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import SESSION_KEYS, filter_plays, get_session_transitions
from playlake.functions.columns import most_frequent
from playlake.functions.geo import is_valid_position
from playlake.functions.text import normalize_text
from playlake.operators.communities import bipartite_communities
from playlake.operators.graph import connected_components, page_rank
from playlake.operators.itemsets import Itemsets
from playlake.operators.joins import lookup_join
from playlake.operators.nearest import nearest_neighbours


def find_frequent_artist_sets(events: DataFrame, min_sessions: int = 20) -> DataFrame:
    """Return artist pairs and triples that co-occur in at least `min_sessions` sessions.

    `lift` is the ratio of observed co-occurrence to that expected under independence.
    """
    plays = filter_plays(events, *SESSION_KEYS, "artist")
    n_sessions = plays.select(*SESSION_KEYS).distinct().count()
    itemsets = Itemsets(plays, SESSION_KEYS, "artist", min_sessions).pairs_and_triples()
    marginals = [
        F.coalesce(F.col(f"{item}.support") / n_sessions, F.lit(1.0)) for item in "abc"
    ]
    artists = F.array_sort(F.array("a.value", "b.value", "c.value"))
    return itemsets.select(
        *(artists[i].alias(f"artist_{i + 1}") for i in range(3)),
        F.col("support").alias("n_sessions"),
        (
            F.col("support") / n_sessions / (marginals[0] * marginals[1] * marginals[2])
        ).alias("lift"),
    )


def compute_artist_page_rank(
    events: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the artist-to-artist transition graph, weighted by transition count."""
    target_artist = F.nullif("next_artist", "artist")
    transitions = get_session_transitions(events, "artist").groupBy(
        F.col("artist").alias("source"), target_artist.alias("target")
    )
    scores = page_rank(
        transitions.agg(F.count("*").alias("weight")), n_iterations, damping
    )
    return scores.withColumnRenamed("node", "artist")


def detect_communities(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detect communities in the bipartite listener-artist graph.

    Returns the `community` of each `user_id` and of each `artist`. Play counts are log-scaled so
    that many listeners outweigh a single heavy listener.
    """
    weight = F.ceil(F.log2(F.count("*") + 1)).alias("weight")
    edges = plays.groupBy("user_id", "artist").agg(weight)
    return bipartite_communities(edges, "user_id", "artist")


def get_artist_communities(events: DataFrame) -> DataFrame:
    """Return each artist's community, named after the artist with the highest weighted degree.

    `loyalty` is the fraction of an artist's edge weight from listeners in the same community.
    """
    _, members = detect_communities(filter_plays(events, "user_id", "artist"))
    community_stats = members.groupBy("community").agg(
        most_frequent("artist", "strength").alias("leader"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(members, community_stats, ["community"]).select(
        "artist",
        F.col("leader").alias("community"),
        "community_size",
        (F.col("inside") / F.col("strength")).alias("loyalty"),
    )


def cluster_artist_ids(records: DataFrame) -> DataFrame:
    """Cluster artist IDs that are linked, directly or transitively, by a normalized name.

    Each ID is linked to the minimum ID with the same name, which yields the same connected
    components as linking all pairs.
    """
    valid_records = records.filter(F.col("artist_id") != "")
    name_variants = valid_records.select("artist_id", "artist_name").distinct()
    names = name_variants.select(
        F.col("artist_id").alias("source"), normalize_text("artist_name").alias("name")
    )
    min_ids = (
        names.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("source").alias("target"))
    )
    components = connected_components(lookup_join(names, min_ids, ["name"]))

    components = components.toDF("artist_id", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    ids = (
        valid_records.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
    )
    clustered = ids.withColumn("cluster_id", F.coalesce("cluster_id", "artist_id"))
    return lookup_join(clustered, sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )


def find_nearby_artists(
    records: DataFrame, k: int = 5, radius_m: int = 100_000
) -> DataFrame:
    """Return each artist's `k` nearest neighbours within `radius_m`.

    If an artist has multiple locations, the southernmost is used.
    """
    geolocated = records.filter(
        (F.col("artist_id") != "")
        & is_valid_position("artist_latitude", "artist_longitude")
    )
    location = F.min(F.struct("artist_latitude", "artist_longitude")).alias("home")
    locations = (
        geolocated.groupBy("artist_id").agg(location).select("artist_id", "home.*")
    )
    neighbours = nearest_neighbours(
        locations.toDF("id", "latitude", "longitude"), k, radius_m
    )
    return neighbours.withColumnRenamed("id", "artist_id")
