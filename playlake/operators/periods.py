"""Time ranges affected by a batch, used to prune reads of existing data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.clock import DAY_MS, HOUR_MS, format_timestamp
from playlake.functions.columns import any_of, floor_div, all_not_null

# A filter with more ranges would be slow to plan. Above this limit, the closest ranges are merged.
_MAX_PERIODS = 128
_LONG_MAX = 2**63 - 1
# Timestamp strings sort chronologically for years 1 to 9999.
_TEXT_SORTABLE_RANGE_MS = range(-62_135_596_800_000, 253_402_300_800_000)


@dataclass(frozen=True)
class Periods:
    """Inclusive time ranges in epoch milliseconds."""

    ranges: list[tuple[int, int]]

    @classmethod
    def around(
        cls, df: DataFrame, start_col: str, end_col: str, margin_ms: int = 0
    ) -> "Periods":
        """Build ranges covering all rows, split at gaps of over an hour and padded by `margin_ms`.

        A late-arriving row gets its own short range instead of extending another by weeks.
        """
        by_hour = df.filter(all_not_null(start_col)).groupBy(
            floor_div(start_col, HOUR_MS)
        )
        hourly_bounds = by_hour.agg(
            F.min(start_col).alias("low"), F.max(end_col).alias("high")
        )
        preceding_window = Window.orderBy("low").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prev_max_end, max_end = (
            F.max("high").over(window)
            for window in (preceding_window, Window.partitionBy())
        )
        gap = F.col("low").cast("double") - F.col("reach")
        range_starts = sorted(
            hourly_bounds.select(
                "low", prev_max_end.alias("reach"), max_end.alias("top")
            )
            .filter(gap.isNull() | (gap > HOUR_MS))
            .orderBy(gap.desc_nulls_first())
            .take(_MAX_PERIODS)
        )
        range_ends = [row.reach for row in range_starts[1:]] + [
            row.top for row in range_starts[:1]
        ]
        return cls(
            [
                (
                    max(row.low - margin_ms, -_LONG_MAX - 1),
                    min(high + margin_ms, _LONG_MAX),
                )
                for row, high in zip(range_starts, range_ends)
            ]
        )

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for intervals overlapping any range. Supports Parquet data skipping."""
        return any_of(
            (F.col(end_col) >= low) & (F.col(start_col) <= high)
            for low, high in self.ranges
        )

    def may_hold(self, timestamp_col: str) -> Column:
        """Like `overlap`, but for a `format_timestamp` string column and whole-second ranges."""
        if not all(
            ms in _TEXT_SORTABLE_RANGE_MS for bounds in self.ranges for ms in bounds
        ):
            return F.lit(True)
        bounds = (
            [format_timestamp(F.lit(ms).cast("bigint")) for ms in period]
            for period in self.ranges
        )
        return any_of(F.col(timestamp_col).between(low, high) for low, high in bounds)


def days_around(
    df: DataFrame, timestamp_col: str, n_before: int, n_after: int
) -> list[int]:
    """Return the epoch days in `df`, plus `n_before` days before and `n_after` days after each."""
    days = df.select(floor_div(timestamp_col, DAY_MS)).distinct().collect()
    return sorted(
        {day + offset for (day,) in days for offset in range(-n_before, n_after + 1)}
    )
