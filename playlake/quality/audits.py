"""Star schema audits: row count reconciliation and key integrity checks."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.clock import truncate_to_second, year_and_month
from playlake.functions.columns import total
from playlake.operators.joins import find_hot_keys, salted_lookup_join
from playlake.operators.stack import union_with_label
from playlake.plans.dimensions import (
    build_artists_dim,
    deduplicate_song_records,
    get_song_versions,
    build_users_dim,
)


def reconcile_facts(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Reconcile play counts with fact row counts per month, without building the fact table.

    A play is dropped if no song matches its title. Otherwise it fans out by the number of songs
    with that title times the number of plays in the same second.
    """
    title_counts = (
        get_song_versions(song_records).groupBy(F.col("title").alias("song")).count()
    )
    counts_by_second = _group_plays_by_second(events, title_counts).agg(
        F.count("*").alias("n_plays"),
        F.count_if(F.isnull("count")).alias("n_unmatched"),
        F.count_if(F.col("count") > 1).alias("n_ambiguous"),
        total("count").alias("n_title_rows"),
    )
    plays_per_second = F.when(F.isnotnull("second"), F.col("n_plays"))
    return (
        counts_by_second.withColumns(year_and_month("second"))
        .groupBy("year", "month")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_plays", "n_unmatched", "n_ambiguous")
            ),
            total(F.when(plays_per_second > 1, plays_per_second)).alias(
                "n_same_second"
            ),
            total("n_title_rows").alias("n_title_rows"),
            total(F.col("n_title_rows") * plays_per_second).alias("n_fact_rows"),
        )
    )


def compute_backfill_impact(
    events: DataFrame, song_records: DataFrame, incoming_records: DataFrame
) -> DataFrame:
    """Return the months a backfill would change after adding `incoming_records` to the catalog.

    `n_plays` plays would gain `n_fact_rows` rows; `n_recovered` of them are currently unmatched.
    """
    sources = {
        "old": get_song_versions(song_records),
        "new": get_song_versions(incoming_records),
    }
    versions = union_with_label("side", sources).groupBy(*sources["old"].columns)
    affected_titles = (
        versions.agg(F.bool_and(F.col("side") == "new").alias("is_new"))
        .groupBy(F.col("title").alias("song"))
        .agg(
            F.count_if("is_new").alias("n_added"),
            F.bool_and("is_new").alias("was_unknown"),
        )
        .filter(F.col("n_added") > 0)
    )
    counts_by_second = _group_plays_by_second(events, affected_titles).agg(
        F.count("n_added").alias("n_plays"),
        F.count_if("was_unknown").alias("n_recovered"),
        (F.sum("n_added") * F.count("*")).alias("n_fact_rows"),
    )
    return (
        counts_by_second.filter(F.isnotnull("second") & (F.col("n_plays") > 0))
        .withColumns(year_and_month("second"))
        .groupBy("year", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_plays", "n_recovered", "n_fact_rows")
            )
        )
    )


def _group_plays_by_second(events: DataFrame, titles: DataFrame) -> GroupedData:
    """Left join all plays to `titles` on `song` and group by `second`."""
    plays = filter_plays(events).select(
        "song", truncate_to_second("ts").alias("second")
    )
    joined = salted_lookup_join(
        plays, titles, ["song"], find_hot_keys(plays, ["song"]), "left"
    )
    return joined.groupBy("second")


def audit_key(df: DataFrame, key: str) -> DataFrame:
    """Count rows, null keys, distinct keys, duplicate keys and keys with conflicting rows."""
    row_counts = df.groupBy(*df.columns).count()
    key_counts = row_counts.groupBy(key).agg(
        F.sum("count").alias("rows"), F.count("*").alias("variants")
    )
    has_key = F.isnotnull(key)
    return key_counts.agg(
        total("rows").alias("n_rows"),
        total(F.when(~has_key, F.col("rows"))).alias("n_null_keys"),
        F.count(key).alias("n_keys"),
        F.count_if(has_key & (F.col("rows") > 1)).alias("n_repeated_keys"),
        F.count_if(has_key & (F.col("variants") > 1)).alias("n_conflicting_keys"),
    )


def audit_dimension_keys(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Run `audit_key` on each of the four dimensions derived from the inputs."""
    plays = filter_plays(events)
    audits = {
        "songs_dim": audit_key(get_song_versions(song_records), "song_id"),
        "artists_dim": audit_key(
            build_artists_dim(deduplicate_song_records(song_records)), "artist_id"
        ),
        "users_dim": audit_key(build_users_dim(plays), "user_id"),
        "date_dim": audit_key(
            plays.select(truncate_to_second("ts").alias("second")), "second"
        ),
    }
    return union_with_label("table_name", audits)
