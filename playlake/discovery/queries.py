"""Named queries for related songs, artists and listeners."""

from pyspark.sql import DataFrame, SparkSession

from playlake.discovery import artists, listeners, songs
from playlake.sources.inputs import Inputs


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely next songs for each title.

    Lets autoplay follow observed listening behaviour when the queue is empty.
    """
    return songs.predict_next_songs(Inputs(spark, data_dir).log_events())


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar songs for each title, based on session co-occurrence.

    Populates the related titles list on a song's page.
    """
    return songs.find_similar_songs(Inputs(spark, data_dir).log_events())


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs and triples that co-occur in at least 20 sessions.

    Used to build playlists. High lift indicates an association beyond popularity alone.
    """
    return artists.find_frequent_artist_sets(Inputs(spark, data_dir).log_events())


def artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions.

    Identifies the artists that listeners tend to reach regardless of where they start.
    """
    return artists.compute_artist_page_rank(Inputs(spark, data_dir).log_events())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into communities based on shared listeners.

    Serves as a proxy for genre, which the catalog lacks.
    """
    return artists.get_artist_communities(Inputs(spark, data_dir).log_events())


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist IDs that are linked, directly or transitively, by a shared name.

    Each cluster is a candidate for merging into one artist.
    """
    return artists.cluster_artist_ids(Inputs(spark, data_dir).song_records())


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest artists within 100 km of each artist.

    Used to recommend artists from the same area.
    """
    return artists.find_nearby_artists(Inputs(spark, data_dir).song_records())


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose played titles have a Jaccard similarity of at least 0.3.

    Used to recommend users to follow and to detect duplicate accounts.
    """
    return listeners.find_similar_listeners(Inputs(spark, data_dir).log_events())
