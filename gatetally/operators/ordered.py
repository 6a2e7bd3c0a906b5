"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, which does not scale to an account with a third of all orders
or to a global ranking of outlets. Instead, rows are range-partitioned into evenly sized slices, the window runs within
each slice, and a carryover table with one row per slice holds the state of groups that span slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from gatetally.functions.columns import ColumnOrName, as_column
from gatetally.operators.joins import null_safe_join
from gatetally.storage.scratch import materialize

SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the preceding rows in the group, returning 0 for the first row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows in the group, optionally only those matching ``condition``."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the preceding rows, or null if none. For ascending values, this is the previous value."""
    return RunningAggregate(as_column(value), F.max, greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over the preceding rows, or null if none. For ascending values, this is the first value."""
    return RunningAggregate(as_column(value), F.min, least)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per keyword argument, aggregating the preceding rows of each group as sorted by ``order_by``.

    ``order_by`` should have no ties within a group; ``group_by`` may be empty. The result retains ``SLICE_COLUMN`` and
    is partitioned by it, so subsequent windows within a slice need no shuffle.
    """
    # Range boundaries are sampled, so materialize the slice ids to keep them stable downstream.
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        ),
        "slices",
    )
    num_slices = max(len(sliced.inputFiles()), 1)
    preceding_window = (
        Window.partitionBy(SLICE_COLUMN, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Use one task per slice. Hash partitioning would send several slices of a large group to the same task.
    partials = sliced.repartitionById(num_slices, SLICE_COLUMN).withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggs.items()
        }
    )
    if num_slices == 1:
        return partials.withColumns(
            {name: agg.merge(col(name), lit(None)) for name, agg in aggs.items()}
        )
    return (
        null_safe_join(
            partials,
            broadcast(_compute_slice_carryover(sliced, group_by, aggs)),
            [SLICE_COLUMN, *group_by],
            "left",
        )
        .withColumns(
            {
                name: agg.merge(col(name), col(f"_carried.{name}"))
                for name, agg in aggs.items()
            }
        )
        .drop("_carried")
    )


def _compute_slice_carryover(
    sliced: DataFrame, group_by: Sequence[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Return at most one row per slice, holding the previous slice's last group and its cumulative aggregates."""
    if group_by:
        last_groups = (
            sliced.groupBy(SLICE_COLUMN)
            .agg(F.max(struct(*group_by)).alias("last"))
            .select(SLICE_COLUMN, "last.*")
        )
        sliced = null_safe_join(
            sliced, broadcast(last_groups), [SLICE_COLUMN, *group_by], "left_semi"
        )
    partials = sliced.groupBy(SLICE_COLUMN, *group_by).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    )
    cumulative_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    carryover = struct(
        *[
            agg.aggregate(col(name)).over(cumulative_window).alias(name)
            for name, agg in aggs.items()
        ]
    )
    next_slice = lead(SLICE_COLUMN).over(Window.orderBy(SLICE_COLUMN))
    return partials.withColumn("_next", next_slice).select(
        col("_next").alias(SLICE_COLUMN), *group_by, carryover.alias("_carried")
    )


def exact_quantiles(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str,
    **percentiles: int,
) -> DataFrame:
    """Compute exact quantiles per group from a frequency table with one row per group and value.

    Each keyword argument names an output column holding the value at rank ``ceil(n * percentile / 100)`` of the group's
    ``n`` values. ``weight_col`` holds each value's frequency in the input and ``n`` in the result.
    """
    ranked = with_running_aggregates(
        counts.select(*group_by, value_col, weight_col),
        group_by,
        [value_col],
        _below=sum_before(weight_col),
    )
    group_sizes = ranked.groupBy(*group_by).agg(F.sum(weight_col).alias("_size"))
    scaled_cumulative_weight = (col("_below") + col(weight_col)) * 100
    quantiles = [
        F.min(
            when(scaled_cumulative_weight >= col("_size") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        null_safe_join(ranked, group_sizes, group_by)
        .groupBy(*group_by)
        .agg(F.max("_size").alias(weight_col), *quantiles)
    )
