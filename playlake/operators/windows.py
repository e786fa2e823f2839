"""Ordered window functions for groups too large for one task.

Each group is split into blocks, for example by hour, and the window is evaluated per block. A
second window over one aggregate row per block computes the values carried over between blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, any_of, as_column


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_sort_key(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    value = as_column(value)
    return F.when(value.isNotNull(), F.struct(*order_by, value.alias("_value")))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value before the current row."""

    value: ColumnOrName

    def of_block(self, order_by: Sequence[str]) -> Column:
        return F.max(_with_sort_key(self.value, order_by))["_value"]

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.last(value, ignorenulls=True).over(
            _preceding_rows_window(keys, order_by)
        )

    def combine(self, block_value: Column, carryover: Column) -> Column:
        return F.coalesce(block_value, carryover)


@dataclass(frozen=True)
class NextValue:
    """The first non-null value after the current row."""

    value: ColumnOrName

    def of_block(self, order_by: Sequence[str]) -> Column:
        return F.min(_with_sort_key(self.value, order_by))["_value"]

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark rescans an unbounded following frame for every row, so reverse the sort order and
        # use a preceding frame instead.
        return F.last(value, ignorenulls=True).over(
            _preceding_rows_window(keys, [*map(F.desc, order_by)])
        )

    def combine(self, block_value: Column, carryover: Column) -> Column:
        return F.coalesce(block_value, carryover)


@dataclass(frozen=True)
class PrecedingSum:
    """The running total excluding the current row; 0 for the first row."""

    value: ColumnOrName

    def of_block(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.sum(value).over(_preceding_rows_window(keys, order_by))

    def combine(self, block_value: Column, carryover: Column) -> Column:
        return F.coalesce(block_value, F.lit(0)) + F.coalesce(carryover, F.lit(0))


def apply_blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **measures: PreviousValue | NextValue | PrecedingSum,
) -> DataFrame:
    """Add one column per measure, as if evaluated over `PARTITION BY keys ORDER BY order_by`.

    `order_by` must be unique within a group, `block` must be non-decreasing in that order, and
    `block` and the keys must be non-null. Each window partition contains either a single block
    of a group or one aggregate row per block.
    """
    block_keys = [*keys, "_block"]
    blocks = df.withColumn("_block", block)
    if not all(isinstance(measure, PrecedingSum) for measure in measures.values()):
        # Sums benefit from map-side aggregation. For other aggregates it is cheaper to reuse the
        # shuffle of the input rows.
        blocks = blocks.repartition(*block_keys)
    carryover_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    carryovers = (
        blocks.groupBy(*block_keys)
        .agg(
            *(
                measure.of_block(order_by).alias(name)
                for name, measure in carryover_measures.items()
            )
        )
        .withColumns(
            {
                name: m.over(name, keys, ["_block"])
                for name, m in carryover_measures.items()
            }
        )
        .filter(any_of(F.col(name).isNotNull() for name in carryover_measures))
    )
    return blocks.join(carryovers, block_keys, "left").select(
        *df.columns,
        *(
            m.combine(
                m.over(m.value, block_keys, order_by), F.col(f"_carried_{name}")
            ).alias(name)
            for name, m in measures.items()
        ),
    )
