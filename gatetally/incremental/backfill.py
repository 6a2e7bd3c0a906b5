"""Backfill the daily reports over the full history."""

from collections.abc import Collection
from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.times import day_of
from gatetally.incremental.periods import get_arrival_periods, arrived_between
from gatetally.operators.activity import manager_activity
from gatetally.operators.report import build_report_from_activity
from gatetally.sinks.tables import (
    read_table,
    overwrite_date_partitions,
    list_partition_dates,
)
from gatetally.storage.store import Store, Table

REPORT_DAY = "report_day"
FINISHED_DAYS = Table("finished_days", f"{REPORT_DAY} date")

# Payments are joined to the full order history, so every step scans all orders. Large steps amortize that cost.
DAYS_PER_STEP = 120


def daily_reports(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Build one report per ``report_day`` (each order's or payment's own arrival date), limited to ``days`` if given.

    Payments are still matched to orders from any day.
    """
    day = day_of("received_at")
    day_filter = lit(days is None)
    if days:
        day_filter = arrived_between(min(days), max(days)) & day.isin(*map(str, days))
    derived_columns = {REPORT_DAY: day, "wanted": day_filter}
    activity = manager_activity(
        orders, payments, hierarchy, config, by=["retailer"], own=derived_columns
    )
    return build_report_from_activity(activity.filter("wanted"), [REPORT_DAY])


def backfill(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    folder: str,
    config: ReportConfig = DEFAULT_CONFIG,
    days: Collection[date] | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Rebuild ``<folder>/daily_reports``, partitioned by day, and return the full table.

    Without ``days``, the full history is rebuilt in steps, and an interrupted run resumes with its unfinished
    days. With ``days``, only those partitions are overwritten. A partition whose report is now empty is cleared.
    """
    spark = orders.sparkSession
    path = f"{folder}/daily_reports"
    schema = daily_reports(orders, payments, hierarchy, config).schema

    def rebuild_partitions(dates: Collection[date]) -> None:
        overwrite_date_partitions(
            daily_reports(orders, payments, hierarchy, config, dates),
            path,
            REPORT_DAY,
            dates,
        )

    if days is not None:
        rebuild_partitions(days)
        return read_table(spark, path, schema)

    progress = Store(spark, f"{folder}/progress")
    all_days = {
        *get_arrival_periods(day_of, orders, payments),
        *list_partition_dates(spark, path, REPORT_DAY),
    }
    finished_days = {row[REPORT_DAY] for row in progress.read(FINISHED_DAYS).collect()}
    *steps, last_step = list(
        batched(sorted(all_days - finished_days), days_per_step)
    ) or [()]
    for step in steps:
        rebuild_partitions(step)
        with progress.commit(f"through {step[-1]}") as commit:
            commit.add(
                FINISHED_DAYS, spark.createDataFrame(pa.table({REPORT_DAY: step}))
            )
    rebuild_partitions(last_step)
    # The run is complete, so reset the checkpoint to make the next one start from the beginning.
    with progress.commit("complete") as commit:
        commit.replace(FINISHED_DAYS, progress.read(FINISHED_DAYS).filter(lit(False)))
    return read_table(spark, path, schema)
