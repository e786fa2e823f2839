"""Integrity checks for the stored star schema, to run after a build, load, backfill or erasure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import total
from playlake.operators.joins import lookup_join
from playlake.operators.stack import union_with_label, union_all
from playlake.plans.lake import MONTH_PARTITION_COLUMNS, Lake


def check_star_integrity(lake: Lake) -> DataFrame:
    """Return the songplays row count (`n_rows`) and violation count (`n_violations`) per `rule`.

    Every fact row must have a unique key and reference a song, artist, user and time that exist in
    the dimensions. The time check includes the row's month partition. Each fact must also appear
    once per play in the same second.
    """
    facts = lake.songplays.read()
    artist_id = F.nullif("artist_id", F.lit("")).alias("artist_id")
    dimensions = {
        "known_song": lake.songs_dim.read().select("song_id", "artist_id"),
        "known_artist": lake.artists_dim.read().select(artist_id),
        "known_user": lake.users_dim.read().select("user_id", "level"),
        "known_time": lake.date_dim.read().select(
            "start_time", *MONTH_PARTITION_COLUMNS
        ),
    }
    fk_checks = {
        rule: _check_foreign_key(facts, dim_keys)
        for rule, dim_keys in dimensions.items()
    }
    multiplicity_check = _check_fact_multiplicity(
        facts.drop("songplay_id"), lake.date_dim.read()
    )
    return union_with_label(
        "rule",
        {
            "unique_key": _check_key_uniqueness(facts),
            **fk_checks,
            "right_repeats": multiplicity_check,
        },
    )


def _check_key_uniqueness(facts: DataFrame) -> DataFrame:
    """Count duplicate keys using bitmaps, so up to 64 consecutive keys are shuffled as one row."""
    bit_position = F.col("songplay_id").bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    buckets = facts.groupBy(F.shiftright("songplay_id", 6))
    bitmaps = buckets.agg(F.count("*").alias("count"), F.bit_or(bit_mask).alias("bits"))
    n_duplicates = total("count") - total(F.bit_count("bits"))
    return bitmaps.agg(
        total("count").alias("n_rows"), n_duplicates.alias("n_violations")
    )


def _check_fact_multiplicity(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Check that each fact's row count is a multiple of the number of plays in the same second.

    Any multiple is valid because identical plays produce identical facts.
    """
    play_counts = date_dim.groupBy("start_time").agg(F.count("*").alias("n_plays"))
    counts = lookup_join(
        facts.groupBy(*facts.columns).count(), play_counts, ["start_time"], "left"
    )
    n_invalid = F.when(F.col("count") % F.col("n_plays") != 0, F.col("count"))
    return counts.agg(
        total("count").alias("n_rows"), total(n_invalid).alias("n_violations")
    )


def _check_foreign_key(facts: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Count fact rows whose foreign key is missing from `dim_keys`.

    Grouping the union of both sides is null-safe and pre-aggregates hot keys before the shuffle.
    """
    fact_keys = facts.select(*dim_keys.columns, F.lit(True).alias("is_fact"))
    by_key = union_all([fact_keys, dim_keys]).groupBy(*dim_keys.columns)
    counts = by_key.agg(
        F.count("is_fact").alias("n_facts"), F.count("*").alias("n_all")
    )
    n_orphans = F.when(F.col("n_facts") == F.col("n_all"), F.col("n_facts"))
    return counts.agg(
        total("n_facts").alias("n_rows"), total(n_orphans).alias("n_violations")
    )
