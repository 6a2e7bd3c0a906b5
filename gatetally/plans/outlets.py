"""Outlet-level plans that break down the report's merchant counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.times import day_of, week_of
from gatetally.incremental.periods import get_arrival_periods
from gatetally.operators import names, outlets, sketches
from gatetally.operators.activity import (
    all_money,
    channel_activity,
    credit_managers,
    manager_activity,
)
from gatetally.operators.attribution import has_manager
from gatetally.operators.channels import prepare_order_channel, prepare_payment_channel
from gatetally.sinks.tables import (
    read_table,
    overwrite_date_partitions,
    list_partition_dates,
)
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir


def _aggregate_by_outlet(tables: Tables) -> DataFrame:
    return manager_activity(*tables.report_inputs, by=["retailer"])


def _aggregate_by_outlet_and_day(tables: Tables) -> DataFrame:
    return manager_activity(
        *tables.report_inputs, by=["retailer"], own={"entry_day": day_of("received_at")}
    )


def outlet_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entry counts and amounts by manager and outlet; the rows sum to each manager's totals."""
    return (
        _aggregate_by_outlet(Tables(spark, data_dir))
        .filter(has_manager())
        .withColumn("total_amount", all_money())
    )


def exact_outlet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct outlet counts at manager, head and company level, split by channel usage."""
    return outlets.roll_up_outlets_exact(_aggregate_by_outlet(Tables(spark, data_dir)))


def shared_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlets attributed to multiple managers, which the report's totals count more than once."""
    return outlets.find_shared_outlets(_aggregate_by_outlet(Tables(spark, data_dir)))


def top_outlets_per_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's top ten outlets by total amount."""
    return outlets.get_top_outlets(_aggregate_by_outlet(Tables(spark, data_dir)))


def outlet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all outlets company-wide and compute their cumulative share of the total amount."""
    return outlets.compute_concentration(
        channel_activity(*Tables(spark, data_dir).transactions, by=["retailer"])
    )


def rolling_active_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active outlets per head and day over rolling 1-, 7- and 28-day windows."""
    return outlets.count_rolling_active_outlets(
        _aggregate_by_outlet_and_day(Tables(spark, data_dir))
    )


def outlet_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly outlet retention, with cohorts defined by the week of the first transaction."""
    derived_columns = {"week": week_of("received_at")}
    return outlets.build_retention_cohorts(
        channel_activity(
            *Tables(spark, data_dir).transactions, by=["retailer"], own=derived_columns
        )
    )


def dormant_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each manager's outlets with no activity in the last two weeks of the data, for follow-up."""
    tables = Tables(spark, data_dir)
    entries = prepare_order_channel(tables.orders).unionByName(
        prepare_payment_channel(tables.payments), allowMissingColumns=True
    )
    return outlets.find_dormant_outlets(
        _aggregate_by_outlet_and_day(tables),
        entries.agg(day_of(F.max("received_at"))).scalar(),
    )


def retailer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlet names that differ only in case, whitespace or Unicode normalization form."""
    return names.find_name_variants(Tables(spark, data_dir).orders)


def similar_retailer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate outlet names that may refer to the same merchant."""
    return names.find_similar_names(Tables(spark, data_dir).orders)


def approx_outlet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct outlet counts at manager, head and company level."""
    tables = Tables(spark, data_dir)
    account_activity = channel_activity(*tables.transactions, by=["code", "retailer"])
    return sketches.roll_up_outlets_approx(
        credit_managers(account_activity, tables.hierarchy)
    )


def outlet_sketch_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an outlet sketch per head and day, and estimate daily, weekly and monthly counts from the sketches alone.

    Only partitions for the dates in ``data_dir`` are overwritten; other partitions are preserved.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'sketches')}/outlet_summaries"
    account_activity = channel_activity(
        *tables.transactions,
        by=["code", "retailer"],
        own={"entry_day": day_of("received_at")},
    )
    daily_sketches = sketches.build_daily_outlet_sketches(
        credit_managers(account_activity, tables.hierarchy)
    )
    dates_to_overwrite = (
        get_arrival_periods(day_of, *tables.transactions)
        if list_partition_dates(spark, path, "entry_day")
        else []
    )
    overwrite_date_partitions(daily_sketches, path, "entry_day", dates_to_overwrite)
    return sketches.estimate_outlets_per_period(
        read_table(spark, path, daily_sketches.schema)
    )
