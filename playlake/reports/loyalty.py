"""User retention and free-to-paid conversion reports.

Plays are first reduced to one row per user and day or month. Each user's window partition is then
bounded by the date range, regardless of their play count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.activity import filter_plays, with_user_id
from playlake.functions.clock import utc_day, year_and_month
from playlake.functions.columns import all_not_null
from playlake.operators.joins import lookup_join
from playlake.operators.stack import union_with_label
from playlake.storage.workspace import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def _get_listening_days(events: DataFrame) -> DataFrame:
    user_days = filter_plays(events, "user_id", "ts").select(
        "user_id", utc_day("ts").alias("day")
    )
    return user_days.filter(all_not_null("day"))


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact active user counts for the 1, 7 and 30-day windows ending on each day.

    Each listening day emits a +1 delta, then a -1 when the window expires or on the user's next
    listening day, whichever comes first. A running sum of the deltas by day gives the counts.
    """
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    user_days = _get_listening_days(events).distinct().withColumn("next_day", next_day)
    deltas = [
        F.struct(
            day.alias("day"),
            F.lit(window_days).alias("span"),
            F.lit(delta).alias("step"),
        )
        for window_days in ACTIVE_WINDOW_DAYS
        for day, delta in (
            (F.col("day"), 1),
            (F.least("next_day", F.date_add("day", window_days)), -1),
        )
    ]
    column_names = {
        window_days: f"users_{window_days}d" for window_days in ACTIVE_WINDOW_DAYS
    }
    daily_deltas = (
        user_days.select(F.inline(F.array(*deltas)))
        .groupBy("day")
        .agg(
            *(
                F.sum(F.when(F.col("span") == days, F.col("step"))).alias(name)
                for days, name in column_names.items()
            )
        )
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy("day")) for name in column_names.values()
    }
    return daily_deltas.withColumns(running_totals).filter(F.col("users_1d") > 0)


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention, with users assigned to cohorts by the month of their first play."""
    user_months = _get_listening_days(events).select(
        "user_id", F.trunc("day", "month").alias("month")
    )
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    retained_counts = (
        user_months.distinct()
        .withColumn("cohort", cohort)
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("n_users"))
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort"))
    return retained_counts.withColumn("retention", F.col("n_users") / cohort_size)


def compute_listening_streaks(events: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive listening days and find the longest."""
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        _get_listening_days(events)
        .distinct()
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy("user_id", "run")
        .agg(F.count("*").alias("days"), F.min("day").alias("start"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("n_days"),
        F.count("*").alias("n_streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count free users who go on to view the upgrade offer, confirm it and play as paid users.

    Users are counted in the month of their first free play. Each step uses their earliest matching
    event at or after the previous step.
    """
    level, ts = F.col("level"), F.col("ts")
    first_free_ts = F.min(F.when(level == "free", ts))
    listeners = (
        filter_plays(events, "user_id", "ts")
        .groupBy("user_id")
        .agg(
            first_free_ts.alias("first_free"),
            F.max(F.when(level == "paid", ts)).alias("last_paid"),
            first_free_ts.alias("reached"),
        )
    )
    free_users = materialize(
        listeners.filter(all_not_null("first_free")), "free-listeners"
    )
    offer_viewers = _advance_funnel_step(free_users, events, "Upgrade")
    upgraded_users = _advance_funnel_step(offer_viewers, events, "ConfirmUpgrade")

    steps = union_with_label(
        "step",
        {"free": free_users, "viewed": offer_viewers, "upgraded": upgraded_users},
    )
    step = F.col("step")
    has_paid_play = F.col("last_paid") >= F.col("reached")
    by_month = steps.withColumns(year_and_month("first_free")).groupBy("year", "month")
    return by_month.agg(
        *(
            F.count_if(step == name).alias(f"n_{name}")
            for name in ("free", "viewed", "upgraded")
        ),
        F.count_if((step == "upgraded") & has_paid_play).alias("n_played_paid"),
    )


def _advance_funnel_step(users: DataFrame, events: DataFrame, page: str) -> DataFrame:
    """Return users who visit `page` at or after `reached`, updating it to the first such visit."""
    visits = with_user_id(events.filter(F.col("page") == page), "user_id").select(
        "user_id", "ts"
    )
    eligible_visits = lookup_join(visits, users, ["user_id"]).filter(
        F.col("ts") >= F.col("reached")
    )
    return eligible_visits.groupBy(*users.drop("reached").columns).agg(
        F.min("ts").alias("reached")
    )
