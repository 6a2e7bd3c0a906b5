"""Filter orders and payments to those that qualify for reporting.

Gateways are matched exactly and statuses case-insensitively. Values are not trimmed, and nulls never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_amount, has_status


def filter_captured_orders(
    orders: DataFrame,
    gateway: str = DEFAULT_CONFIG.order_gateway,
    status: str = DEFAULT_CONFIG.order_status,
) -> DataFrame:
    """Keep orders with the given ``gateway`` and ``status``."""
    return orders.filter((col("pg_type") == gateway) & has_status(status))


def filter_gateway_payments(
    payments: DataFrame, gateway: str = DEFAULT_CONFIG.payment_gateway
) -> DataFrame:
    """Keep payments on ``gateway``. If the export has no gateway column, all rows are assumed to be on it."""
    return (
        payments.filter(col("pg_type") == gateway)
        if "pg_type" in payments.columns
        else payments
    )


def filter_accepted_payments(
    payments: DataFrame, status: str = DEFAULT_CONFIG.payment_status
) -> DataFrame:
    """Keep payments with the given ``status``, on any gateway."""
    return payments.filter(has_status(status))


def filter_qualifying_payments(
    payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep payments with the configured gateway and status, leaving ``amount`` as a raw string."""
    return filter_accepted_payments(
        filter_gateway_payments(payments, config.payment_gateway), config.payment_status
    )


def prepare_order_channel(
    orders: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return qualifying orders with ``amount`` coerced to a numeric type."""
    captured_orders = filter_captured_orders(
        orders, config.order_gateway, config.order_status
    )
    return captured_orders.withColumn("amount", coerce_amount("amount"))


def prepare_payment_channel(
    payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return qualifying payments with ``amount`` coerced to a numeric type."""
    return filter_qualifying_payments(payments, config).withColumn(
        "amount", coerce_amount("amount")
    )
