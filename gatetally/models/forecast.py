"""Forecast each manager's daily transaction amount for the next week.

Weekly seasonality is visible in company totals, but per-manager series are too noisy. The forecast is therefore the
manager's share of the daily total times the company's recent total for that weekday. Both are medians, which are
robust to holidays and data entry errors and minimize absolute error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    median,
    sequence,
    try_divide,
    weekday,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.times import day_literal, day_of
from gatetally.models.holdout import in_last_days
from gatetally.operators.activity import all_money, manager_activity
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.summaries import zero_fill
from gatetally.storage.scratch import materialize, materialize_with_metrics

WEEK = 7
SHARE_DAYS = 6 * WEEK
LEVEL_DAYS = 3 * WEEK


def daily_money(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the total ``amount`` across both channels per head, manager and ``day``. Head and manager may be null."""
    daily_activity = manager_activity(
        orders, payments, hierarchy, config, own={"day": day_of("received_at")}
    )
    return daily_activity.select(*MANAGER, "day", all_money().alias("amount"))


def forecast_week(daily_amounts: DataFrame, as_of_date: Column) -> DataFrame:
    """Forecast each manager's next seven days from :func:`daily_money` output up to and including ``as_of_date``."""
    observed = materialize(
        daily_amounts.filter(has_manager() & (col("day") <= as_of_date)), "known-money"
    )
    start_date = greatest(F.min("day"), date_sub(as_of_date, SHARE_DAYS - 1))
    date_spine = observed.groupBy(*MANAGER).agg(
        explode(sequence(start_date, as_of_date)).alias("day")
    )
    history = zero_fill(
        date_spine.join(observed, [*MANAGER, "day"], "left"), ["amount"]
    )
    history = history.withColumn(
        "company", F.sum("amount").over(Window.partitionBy("day")).cast("double")
    )
    manager_shares = history.groupBy(*MANAGER).agg(
        median(try_divide("amount", "company")).alias("share")
    )
    weekday_medians = (
        history.filter(datediff(as_of_date, "day") < LEVEL_DAYS)
        .select("day", "company")
        .distinct()
        .groupBy(weekday("day").alias("weekday"))
        .agg(median("company").alias("level"))
    )
    next_week = _explode_next_week(manager_shares, as_of_date).join(
        weekday_medians, weekday("day") == col("weekday"), "left"
    )
    return next_week.selectExpr(
        *MANAGER, "day", "coalesce(share * level, 0) AS forecast_amount"
    )


def _explode_next_week(managers: DataFrame, as_of_date: Column) -> DataFrame:
    return managers.withColumn(
        "day", explode(sequence(date_add(as_of_date, 1), date_add(as_of_date, WEEK)))
    )


def backtest_week(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Forecast the latest seven days from data received before them, and return the forecasts with the actuals.

    ``baseline_amount`` is the seasonal naive forecast: the manager's amount seven days earlier.
    """
    actuals = daily_money(orders, payments, hierarchy, config)
    actuals, metrics = materialize_with_metrics(
        actuals, "daily-money", last=F.max("day")
    )
    last_day = day_literal(metrics["last"])
    cutoff = date_sub(last_day, WEEK)
    before_holdout = ~in_last_days(WEEK, last_day)
    # Recompute attribution to avoid leakage: holdout orders must not link earlier payments to a manager.
    forecast = forecast_week(
        daily_money(
            orders.filter(before_holdout),
            payments.filter(before_holdout),
            hierarchy,
            config,
        ),
        cutoff,
    )

    managers = (
        actuals.filter(has_manager() & (col("day") <= cutoff))
        .select(*MANAGER)
        .distinct()
    )
    baseline = actuals.selectExpr(
        *MANAGER, f"date_add(day, {WEEK}) AS day", "amount AS baseline_amount"
    )
    backtest_df = _explode_next_week(managers, cutoff)
    for amounts_df in (
        actuals.withColumnRenamed("amount", "actual_amount"),
        forecast,
        baseline,
    ):
        backtest_df = backtest_df.join(amounts_df, [*MANAGER, "day"], "left")
    amount_columns = ["actual_amount", "forecast_amount", "baseline_amount"]
    return zero_fill(backtest_df, amount_columns).selectExpr(
        *MANAGER, "day AS forecast_day", *amount_columns
    )


def forecast_metrics(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the seasonal naive baseline."""
    return backtest_df.agg(
        count("*").alias("manager_days"),
        avg(F.abs(col("actual_amount") - col("forecast_amount"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("actual_amount") - col("baseline_amount")).cast("double")).alias(
            "baseline_error"
        ),
    )
