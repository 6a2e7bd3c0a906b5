"""Aggregate entry counts and amounts for both channels to a given grain.

An *entry* is one counted occurrence of a transaction: a qualifying order, or a qualifying payment per matching order,
repeated for each hierarchy row of the account. Rows are pre-aggregated before each join and duplicate keys are applied
as multipliers, so skewed keys (a placeholder order id, a retail chain's account) are reduced before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.columns import ColumnOrName
from gatetally.functions.money import sum_measures, sum_money
from gatetally.operators.attribution import (
    MANAGER,
    has_manager,
    match_managers,
    match_orders,
)
from gatetally.operators.channels import prepare_order_channel, prepare_payment_channel

ORDER_MEASURES = ("pg2_entries", "pg2_amount")
PAYMENT_MEASURES = ("pg5_entries", "pg5_amount")
MEASURES = ORDER_MEASURES + PAYMENT_MEASURES


def sum_activity(activity: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return activity.groupBy(*keys).agg(*sum_measures(MEASURES))


def total_entries() -> Column:
    return F.expr("pg2_entries + pg5_entries")


def all_money() -> Column:
    return F.expr("pg2_amount + pg5_amount")


def scale_measures(
    activity: DataFrame, factor: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Multiply each measure by the ``factor`` column, treating a null factor as 1."""
    return activity.withColumns(
        {name: F.expr(f"{name} * coalesce({factor}, 1)") for name in measures}
    )


def _count_and_sum(measures: Sequence[str]) -> list[Column]:
    count_alias, amount_alias = measures
    return [count("*").alias(count_alias), sum_money("amount").alias(amount_alias)]


def sum_orders(
    orders: DataFrame, config: ReportConfig, *keys: ColumnOrName
) -> DataFrame:
    """Return the count and total amount of qualifying orders, grouped by ``keys``."""
    return (
        prepare_order_channel(orders, config)
        .groupBy(*keys)
        .agg(*_count_and_sum(ORDER_MEASURES))
    )


def sum_payments(
    payments: DataFrame, config: ReportConfig, *keys: ColumnOrName
) -> DataFrame:
    """Return the count and total amount of qualifying payments, grouped by ``keys``."""
    return (
        prepare_payment_channel(payments, config)
        .groupBy(*keys)
        .agg(*_count_and_sum(PAYMENT_MEASURES))
    )


def channel_entries(
    orders: DataFrame,
    payments: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    by: Sequence[str],
    own: Mapping[str, Column] | None = None,
    scope: Sequence[str] = (),
    latest: Sequence[str] = (),
    merge_orders: bool = False,
) -> DataFrame:
    """Return each channel's entry counts and amounts, possibly with several rows per combination of dimensions.

    Args:
        by: dimension columns from the orders; a payment inherits them from its order, or gets nulls if unmatched.
        own: named expressions evaluated on the order or payment row itself, such as its date.
        scope: columns in both tables that identify independent sets of exports.
        latest: non-dimension columns in both tables; aggregated rows keep the maximum value.
        merge_orders: pre-aggregate duplicate orders before the join. This adds a shuffle, and is worthwhile when
            ``own`` is too fine-grained for aggregation to reduce a request's payments.
    """
    own = own or {}
    derived_columns = [expr.alias(name) for name, expr in own.items()]
    order_entries = prepare_order_channel(orders, config).select(
        *scope,
        *by,
        *derived_columns,
        *latest,
        F.expr("1 AS pg2_entries"),
        F.expr("amount AS pg2_amount"),
    )
    payment_totals = (
        prepare_payment_channel(payments, config)
        .groupBy(*scope, "order_id", *derived_columns)
        .agg(
            *_count_and_sum(PAYMENT_MEASURES),
            *[F.max(name).alias(name) for name in latest],
        )
    )
    if merge_orders:
        order_counts = orders.groupBy(*scope, "request_no", *by).agg(
            count("*").alias("copies")
        )
        payment_entries = match_orders(
            payment_totals, order_counts, [*by, "copies"], config.match_null_keys, scope
        )
        payment_entries = scale_measures(payment_entries, "copies", PAYMENT_MEASURES)
    else:
        payment_entries = match_orders(
            payment_totals, orders, by, config.match_null_keys, scope
        )
    return order_entries.unionByName(payment_entries, allowMissingColumns=True).drop(
        "order_id", "order_found", "copies"
    )


def channel_activity(
    orders: DataFrame,
    payments: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    by: Sequence[str],
    own: Mapping[str, Column] | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Aggregate :func:`channel_entries` to one row per combination of dimensions, with zeros for an unused channel."""
    entries = channel_entries(orders, payments, config, by=by, own=own, scope=scope)
    return sum_activity(entries, *scope, *by, *(own or {}))


def credit_managers(
    activity: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Attribute the activity of each ``code`` to its heads and managers, multiplied by their hierarchy row count."""
    return scale_measures(
        match_managers(activity, hierarchy, config.match_null_keys, scope), "listings"
    ).drop("listings")


def manager_activity(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    by: Sequence[str] = (),
    own: Mapping[str, Column] | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`channel_activity` additionally grouped by ``head`` and ``asm``, either of which may be null."""
    account_totals = channel_activity(
        orders, payments, config, by=["code", *by], own=own, scope=scope
    )
    return sum_activity(
        credit_managers(account_totals, hierarchy, config, scope),
        *scope,
        *MANAGER,
        *by,
        *(own or {}),
    )


def filter_named_outlets(activity: DataFrame) -> DataFrame:
    """Keep rows with a non-null head, manager and outlet name."""
    return activity.filter(has_manager() & col("retailer").isNotNull())
