"""Approximate aggregations using mergeable, bounded-size sketches to minimize shuffle volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gatetally.functions.money import sum_money
from gatetally.functions.times import day_of, month_of, week_of
from gatetally.operators.activity import all_money, filter_named_outlets
from gatetally.operators.attribution import MANAGER
from gatetally.operators.outlets import tier

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# Each shard emits its top-k values. These sizes keep the count error below 0.2% of the column's rows.
_SHARDS = 256
_LISTED_VALUES = 1000
_TRACKED_VALUES = 3000
_COUNT_ERROR_TOLERANCE = 0.002

_PERIODS = {"day": day_of, "week": week_of, "month": month_of}


def _outlet_sketch(condition: Column | None = None) -> Column:
    # Hash first, because the sketch would ignore an outlet whose name is an empty string.
    outlet_hash = xxhash64("retailer")
    return hll_sketch_agg(
        outlet_hash if condition is None else when(condition, outlet_hash),
        HLL_PRECISION,
    )


def roll_up_outlets_approx(attributed_activity: DataFrame) -> DataFrame:
    """Estimate distinct outlets per manager, head and company, from activity with a manager and ``retailer``."""
    sketches = {
        "pg2_outlets": _outlet_sketch(col("pg2_entries") > 0),
        "pg5_outlets": _outlet_sketch(col("pg5_entries") > 0),
        "total_outlets": _outlet_sketch(),
    }
    manager_sketches = (
        filter_named_outlets(attributed_activity)
        .groupBy(*MANAGER)
        .agg(*[sketch.alias(name) for name, sketch in sketches.items()])
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketches
    ]
    return manager_sketches.rollup(*MANAGER).agg(*estimates).select(tier(), "*")


def build_daily_outlet_sketches(attributed_activity: DataFrame) -> DataFrame:
    """Compute the exact total amount and a HyperLogLog outlet sketch per head and ``entry_day``."""
    grouped = filter_named_outlets(attributed_activity).groupBy("head", "entry_day")
    return grouped.agg(
        sum_money(all_money()).alias("total_amount"),
        _outlet_sketch().alias("outlet_sketch"),
    )


def estimate_outlets_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into each head's total amount and estimated outlet count per day, week and month."""
    periods = [
        struct(
            lit(kind).alias("period_kind"), start_of("entry_day").alias("period_start")
        )
        for kind, start_of in _PERIODS.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("period_kind", "period_start", "head")
        .agg(
            sum_money("total_amount").alias("total_amount"),
            hll_sketch_estimate(hll_union_agg("outlet_sketch")).alias("outlets"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, in a single pass.

    Counts are accurate to 0.2% of the column's rows, so values up to twice that far below the threshold may also be
    returned.
    """
    values = df.unpivot([], list(columns), "key_name", "key_value").filter(
        isnotnull("key_value")
    )
    top_k = expr(f"approx_top_k(key_value, {_LISTED_VALUES}, {_TRACKED_VALUES})")
    # Each map task builds one sketch per column. Shard by partition id so that no single reducer merges them all.
    sharded = values.withColumn("shard", spark_partition_id() % _SHARDS)
    shard_counts = sharded.groupBy("key_name", "shard").agg(
        top_k.alias("frequent"), count("*").alias("rows")
    )
    estimates = (
        shard_counts.withColumn(
            "total_rows", F.sum("rows").over(Window.partitionBy("key_name"))
        )
        .select(
            "key_name", inline("frequent").alias("key_value", "count"), "total_rows"
        )
        .groupBy("key_name", "key_value")
        .agg(
            F.sum("count").alias("estimated_rows"),
            F.max("total_rows").alias("total_rows"),
        )
    )
    return estimates.filter(
        col("estimated_rows")
        >= (min_share - _COUNT_ERROR_TOLERANCE) * col("total_rows")
    )
