"""Outlet-level metrics: distinct counts, rankings, retention and dormancy.

Each function takes activity from :mod:`gatetally.operators.activity` at the grain stated in its docstring. Window
partitions cover one outlet's days or managers, so their size is bounded by the number of days or managers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from gatetally.functions.columns import sum_count
from gatetally.functions.money import safe_ratio, sum_money, total_amount
from gatetally.operators.activity import total_entries, all_money, filter_named_outlets
from gatetally.operators.attribution import MANAGER
from gatetally.operators.ordered import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from gatetally.operators.summaries import zero_fill
from gatetally.storage.scratch import materialize


def tier() -> Column:
    """Return the aggregation level of a row in a rollup over head and manager."""
    return (
        when(isnull("head"), "all")
        .when(isnull("asm"), "head")
        .otherwise("manager")
        .alias("tier")
    )


def roll_up_outlets_exact(outlet_activity: DataFrame) -> DataFrame:
    """Return exact distinct outlet counts per manager, head and company, from activity per manager and ``retailer``.

    ``summed_outlets`` matches the report's total, which counts an outlet once for each of its managers.
    """
    grouping_sets = [[*MANAGER, "retailer"], ["head", "retailer"], ["retailer"]]
    grouped = filter_named_outlets(outlet_activity).groupingSets(
        grouping_sets, *MANAGER, "retailer"
    )
    outlet_channels = grouped.agg(
        bool_or(col("pg2_entries") > 0).alias("pg2"),
        bool_or(col("pg5_entries") > 0).alias("pg5"),
        count("*").alias("managers"),
    )
    uses_pg2, uses_pg5 = col("pg2"), col("pg5")
    counts = outlet_channels.groupBy(*MANAGER).agg(
        count("*").alias("outlets"),
        count_if(uses_pg2 & ~uses_pg5).alias("pg2_only"),
        count_if(uses_pg5 & ~uses_pg2).alias("pg5_only"),
        count_if(uses_pg2 & uses_pg5).alias("both_channels"),
        F.sum("managers").alias("summed_outlets"),
    )
    return counts.select(tier(), "*")


def find_shared_outlets(outlet_activity: DataFrame) -> DataFrame:
    """Return outlets attributed to multiple managers, from activity per manager and ``retailer``."""
    outlet_window = Window.partitionBy("retailer")
    return (
        filter_named_outlets(outlet_activity)
        .select(
            "retailer",
            *MANAGER,
            all_money().alias("amount"),
            count("*").over(outlet_window).alias("managers"),
            size(collect_set("head").over(outlet_window)).cast("long").alias("heads"),
        )
        .filter(col("managers") > 1)
    )


def get_top_outlets(outlet_activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each manager's ``top_n`` outlets by total amount, from activity per manager and ``retailer``.

    Spark applies the limit in every task before the shuffle, so no task gets all the outlets of a large manager.
    """
    rank_window = Window.partitionBy(*MANAGER).orderBy(all_money().desc(), "retailer")
    ranked = filter_named_outlets(outlet_activity).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        *MANAGER,
        "place",
        "retailer",
        all_money().alias("total_amount"),
        total_entries().alias("entries"),
    )


def compute_concentration(outlet_activity: DataFrame) -> DataFrame:
    """Rank outlets with a positive total by amount and add their cumulative share, from activity per ``retailer``."""
    totals = outlet_activity.select("retailer", all_money().alias("total_amount"))
    totals = materialize(
        totals.filter(isnotnull("retailer") & (col("total_amount") > 0)),
        "outlet-totals",
    )
    ranked = with_running_aggregates(
        totals,
        [],
        [desc("total_amount"), "retailer"],
        larger=count_before(),
        before=sum_before("total_amount"),
    )
    cumulative = total_amount("before", "total_amount")
    return ranked.withColumn(
        "everything", totals.agg(sum_money("total_amount")).scalar()
    ).select(
        "retailer",
        (col("larger") + 1).alias("place"),
        "total_amount",
        cumulative.alias("cumulative_amount"),
        safe_ratio(cumulative, "everything").alias("cumulative_share"),
    )


def count_rolling_active_outlets(
    daily_activity: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct outlets per head over trailing windows, from activity per manager, outlet and ``entry_day``.

    Each active day starts an interval that ends by the outlet's next active day, so no outlet is counted twice on any
    day. This turns the distinct counts into sums, and only daily totals are exploded, never individual outlets.
    """
    max_days = max(window_days)
    next_day = lead("entry_day").over(
        Window.partitionBy("head", "retailer").orderBy("entry_day")
    )
    intervals = filter_named_outlets(daily_activity).withColumn(
        "days", least(datediff(next_day, "entry_day"), lit(max_days))
    )
    # A zero-length interval is a duplicate of the same outlet and day under another manager.
    intervals = materialize(
        intervals.filter(col("days") > 0).groupBy("head", "entry_day", "days").count(),
        "outlet-stints",
    )

    measures = {
        f"outlets_{days}d": sum_count("count", col("age") < days)
        for days in window_days
    }
    counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy("head", date_add("entry_day", "age").alias("entry_day"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    heads = (
        intervals.select("head")
        .distinct()
        .withColumn("calendar", intervals.agg(collect_set("entry_day")).scalar())
    )
    date_spine = heads.select("head", explode("calendar").alias("entry_day"))
    return zero_fill(
        date_spine.join(counts, ["head", "entry_day"], "left"), list(measures)
    )


def build_retention_cohorts(weekly_activity: DataFrame) -> DataFrame:
    """Compute weekly outlet retention by first active week, from activity per ``retailer`` and ``week``."""
    first_week = F.min("week").over(Window.partitionBy("retailer"))
    active_counts = (
        weekly_activity.filter(isnotnull("retailer"))
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_outlets"))
    )
    # Every outlet is active in its cohort's first week, so the maximum count is the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_outlets").over(Window.partitionBy("cohort_week"))
    )
    retention = safe_ratio("active_outlets", "cohort_size").alias("retention")
    return cohorts.select(
        "cohort_week", "weeks_since", "cohort_size", "active_outlets", retention
    )


def find_dormant_outlets(
    daily_activity: DataFrame, as_of_date: Column, min_idle_days: int = 14
) -> DataFrame:
    """Return outlets that are dormant at ``as_of_date``, from activity per manager, outlet and ``entry_day``."""
    grouped = filter_named_outlets(daily_activity).groupBy(*MANAGER, "retailer")
    totals = grouped.agg(
        F.max("entry_day").alias("last_day"),
        count("*").alias("active_days"),
        sum_money(all_money()).alias("total_amount"),
    )
    idle_days = datediff(as_of_date, "last_day").alias("idle_days")
    outlet_recency = totals.select(
        *MANAGER, "retailer", "last_day", idle_days, "active_days", "total_amount"
    )
    return outlet_recency.filter(col("idle_days") >= min_idle_days)
