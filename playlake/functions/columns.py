"""General-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in names)


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def most_frequent(value: ColumnOrName, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest `count_col`, taking the smallest on ties."""
    value = as_column(value)
    sort_key = F.struct((-F.col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
