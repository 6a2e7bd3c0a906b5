"""Plans for manager and gateway performance metrics, overall and over time."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import managers, orders
from gatetally.sources.tables import Tables


def manager_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both channels for every manager in the hierarchy, including those excluded from the report."""
    return managers.summarize_managers(*Tables(spark, data_dir).report_inputs)


def manager_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of each manager's accounts that have transactions."""
    return managers.compute_manager_coverage(*Tables(spark, data_dir).report_inputs)


def daily_manager_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date amounts and active outlet counts per manager."""
    return managers.summarize_daily_business(*Tables(spark, data_dir).report_inputs)


def weekly_manager_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's weekly rank and share under their head, and the week-over-week change in amount."""
    return managers.rank_managers_weekly(*Tables(spark, data_dir).report_inputs)


def manager_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each manager's monthly amount and outlet changes by new, reactivated, retained and churned outlets."""
    return managers.build_growth_bridge(*Tables(spark, data_dir).report_inputs)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction amounts per manager and channel."""
    return managers.compute_ticket_quantiles(*Tables(spark, data_dir).report_inputs)


def gateway_success_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of order volume and capture rate over gateway, head and month."""
    tables = Tables(spark, data_dir)
    return orders.build_success_cube(tables.orders, tables.hierarchy)


def order_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize order retries to distinguish recovered failures from lost orders."""
    return orders.sessionize_retries(Tables(spark, data_dir).orders)


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving orders restate each day's captured amount."""
    return orders.restate_late_orders(Tables(spark, data_dir).orders)
