"""Find played titles that are missing from the catalog and suggest fuzzy matches for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.columns import all_not_null
from playlake.functions.text import normalize_text
from playlake.operators.edit_distance import edit_distance_join
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import top_k


def _get_catalog_titles(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("title").alias("song")).distinct()


def find_unmatched_titles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played titles that have no catalog match and so are excluded from the fact table."""
    by_title_and_user = filter_plays(events, "song").groupBy("song", "user_id")
    user_stats = by_title_and_user.agg(
        F.count("*").alias("n_plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    title_stats = user_stats.groupBy("song").agg(
        F.sum("n_plays").alias("n_plays"),
        F.count("user_id").alias("n_users"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return title_stats.join(_get_catalog_titles(catalog), "song", "left_anti")


def suggest_title_matches(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched title's closest match by the same artist, ignoring case and spacing."""
    by_title_and_artist = filter_plays(events, "song", "artist").groupBy(
        "song", "artist"
    )
    play_counts = by_title_and_artist.agg(F.count("*").alias("n_plays"))
    unmatched = lookup_join(
        play_counts, _get_catalog_titles(catalog), ["song"], "left_anti"
    )
    queries = unmatched.withColumns(
        {"performer": normalize_text("artist"), "query": normalize_text("song")}
    )
    targets = (
        catalog.filter(all_not_null("song_id", "title", "artist_name"))
        .groupBy(
            normalize_text("artist_name").alias("performer"),
            normalize_text("title").alias("target"),
        )
        .agg(F.min(F.struct("song_id", "title")).alias("proposal"))
    )
    candidates = edit_distance_join(queries, targets, ["performer"], max_edits)
    best_matches = top_k(candidates, ["song", "artist"], ["edits", "proposal"], 1)
    return best_matches.select("song", "artist", "proposal.*", "edits", "n_plays")
