"""Month-over-month changes in paid subscriber counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.activity import ACCOUNT_CLOSED_PAGE, with_user_id
from playlake.functions.clock import year_and_month
from playlake.functions.columns import all_not_null
from playlake.plans.lake import MONTH_PARTITION_COLUMNS


def compute_subscriber_movements(events: DataFrame) -> DataFrame:
    """Compute opening and closing subscriber counts and movements for each month with events.

    A user's state changes only in months in which they have events, so the totals are running sums
    of the movements and no rows are needed for a user's inactive months.
    """
    is_paid, was_paid, had_paid, is_closed = map(
        F.col, ("pays", "paid", "had_paid", "closed")
    )
    movements = {
        "n_new": is_paid & ~had_paid,
        "n_returned": is_paid & ~was_paid & had_paid,
        "n_downgraded": was_paid & ~is_paid & ~is_closed,
        "n_cancelled": was_paid & is_closed,
    }
    by_month = _get_month_end_states(events).groupBy(*MONTH_PARTITION_COLUMNS)
    monthly_counts = by_month.agg(
        *(F.count_if(condition).alias(name) for name, condition in movements.items()),
        (F.count_if(is_paid) - F.count_if(was_paid)).alias("change"),
    )
    closing = F.sum("change").over(Window.orderBy(*MONTH_PARTITION_COLUMNS))
    opening = (closing - F.col("change")).alias("n_opening")
    return monthly_counts.select(
        *MONTH_PARTITION_COLUMNS, opening, *movements, closing.alias("n_closing")
    )


def _get_month_end_states(events: DataFrame) -> DataFrame:
    """Return each user's subscription state at the end of each month in which they were active.

    `closed` flags a closed account. `pays`, `paid` and `had_paid` flag a paid subscription at the
    end of this month, the previous active month and any earlier month, respectively.
    """
    dated_events = with_user_id(events, "user_id", "ts").withColumns(
        year_and_month("ts")
    )
    by_user_month = dated_events.filter(all_not_null("year")).groupBy(
        "user_id", *MONTH_PARTITION_COLUMNS
    )
    user_months = by_user_month.agg(
        F.max(F.when(all_not_null("level"), F.struct("ts", "level")))["level"].alias(
            "level"
        ),
        F.count_if(F.col("page") == ACCOUNT_CLOSED_PAGE).alias("n_closings"),
    )
    user_window = Window.partitionBy("user_id").orderBy(*MONTH_PARTITION_COLUMNS)
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_closed = F.sum("n_closings").over(user_window) > 0
    is_paid = ~is_closed & F.last("level", ignorenulls=True).over(
        user_window
    ).eqNullSafe("paid")
    return (
        user_months.withColumns({"closed": is_closed, "pays": is_paid})
        .withColumn("paid", F.lag("pays", 1, False).over(user_window))
        .withColumn("had_paid", F.count_if("pays").over(preceding_window) > 0)
    )
