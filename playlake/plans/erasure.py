"""Hard-delete users from the star schema so that no data file contains their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import ACCOUNT_CLOSED_PAGE, with_user_id
from playlake.operators.joins import lookup_join
from playlake.operators.stack import union_with_label
from playlake.plans.incremental import require_finished_loads
from playlake.plans.lake import Lake
from playlake.storage.table import ParquetTable
from playlake.storage.workspace import staged


def get_closed_accounts(events: DataFrame) -> DataFrame:
    """Return the `user_id` of each account closure event."""
    closure_events = events.filter(F.col("page") == ACCOUNT_CLOSED_PAGE)
    return with_user_id(closure_events, "user_id").select("user_id")


def erase_users(lake: Lake, users: DataFrame) -> DataFrame:
    """Delete all rows for `users` from users_dim and songplays, and return row counts per table.

    Also deletes from any log-derived tables that exist. Remaining rows keep their keys. Only
    affected tables or partitions are rewritten, so repeating an erasure rewrites nothing.
    An interrupted erasure loses no other rows and is completed by the next run.
    """
    derived_tables = (lake.single_plays, lake.weighted_plays, lake.level_history)
    for table in (lake.users_dim, lake.songplays, *derived_tables):
        table.finish_rewrite()
    require_finished_loads(lake)
    tables = [
        lake.users_dim,
        lake.songplays,
        *(t for t in derived_tables if t.folder.exists()),
    ]
    reports = {}
    with staged(users.select("user_id").distinct(), "erased-users") as ids_to_delete:
        for table in tables:
            n_before = F.lit(table.read().count()).cast("bigint")
            _delete_user_rows(table, ids_to_delete)
            reports[table.name] = table.read().agg(
                n_before.alias("n_before"),
                (n_before - F.count("*")).alias("n_deleted"),
                F.count("*").alias("n_after"),
            )
    return union_with_label("table_name", reports)


def _delete_user_rows(table: ParquetTable, ids_to_delete: DataFrame) -> None:
    """Delete the given users by rewriting the affected partitions, or all of an unpartitioned table.

    Usually only a few of these users still have rows. Spark then broadcasts their IDs based on the
    staging table's size, so the rewrite avoids a shuffle.
    """
    stored_ids = table.read().select(*table.partition_by, "user_id").distinct()
    with staged(
        lookup_join(stored_ids, ids_to_delete, ["user_id"], "left_semi"), "still-stored"
    ) as matched:
        affected_partitions = table.partitions_of(matched)
        if not affected_partitions:
            return
        existing_rows = (
            table.read_partitions(affected_partitions)
            if table.partition_by
            else table.read()
        )
        retained_rows = lookup_join(
            existing_rows, matched.select("user_id"), ["user_id"], "left_anti"
        )
        table.rewrite(retained_rows, affected_partitions)
