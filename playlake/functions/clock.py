"""UTC date and time helpers for epoch milliseconds.

These do not depend on the session time zone, so results are consistent across clusters. Values
outside the timestamp range convert to null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, as_column, floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = date(1970, 1, 1)
_LIMIT_MS = 9 * 10**15


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def _null_if_out_of_range(ms: ColumnOrName) -> Column:
    ms = as_column(ms)
    return F.when(ms.between(-_LIMIT_MS, _LIMIT_MS), ms)


def truncate_to_second(ms: ColumnOrName) -> Column:
    """Truncate epoch milliseconds toward zero to a whole second, e.g. -1500 becomes -1000."""
    return _null_if_out_of_range(ms) - as_column(ms) % SECOND_MS


def floor_to_interval(
    ms: ColumnOrName, interval_ms: int, intervals_back: int = 0
) -> Column:
    """Round down to a multiple of `interval_ms`, then subtract `intervals_back` intervals."""
    return F.try_multiply(
        floor_div(ms, interval_ms) - intervals_back, F.lit(interval_ms)
    )


def utc_day(ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        floor_div(_null_if_out_of_range(ms), DAY_MS).cast("int")
    )


def utc_hour(ms: ColumnOrName) -> Column:
    return F.pmod(floor_div(_null_if_out_of_range(ms), HOUR_MS), F.lit(24)).cast("int")


def year_and_month(ms: ColumnOrName) -> dict[str, Column]:
    """Return the `year` and `month` columns as a mapping for `withColumns`."""
    day = utc_day(ms)
    return {"year": F.year(day), "month": F.month(day)}


def format_month(ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as `yyyy-MM`."""
    date_str = utc_day(ms).cast("string")
    return F.left(date_str, F.length(date_str) - len("-dd"))


def format_timestamp(truncated_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds, already truncated to a second, as `yyyy-MM-dd HH:mm:ss`.

    Avoids `date_format`, which uses the session time zone and shifts times that fall in a DST gap.
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add(
        "MILLISECOND", _null_if_out_of_range(truncated_ms), epoch
    ).cast("string")
