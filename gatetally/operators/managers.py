"""Manager performance metrics: totals, account coverage, and daily, weekly and monthly trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    rank,
    stack,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.money import safe_ratio, sum_money
from gatetally.functions.times import day_of, month_of, week_of
from gatetally.operators.activity import (
    all_money,
    channel_activity,
    channel_entries,
    credit_managers,
    manager_activity,
    filter_named_outlets,
    sum_activity,
)
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.joins import null_safe_join
from gatetally.operators.ordered import exact_quantiles
from gatetally.operators.report import is_active
from gatetally.operators.summaries import (
    densify_roster,
    manager_roster,
    summarize_outlets,
)
from gatetally.storage.scratch import materialize

TICKET_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}
OUTLET_KINDS = ("new", "returned", "kept", "lost")


def summarize_managers(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the six measures for every manager on the roster; ``active`` flags those included in the report."""
    outlets = manager_activity(orders, payments, hierarchy, config, by=["retailer"])
    return densify_roster(
        manager_roster(hierarchy), summarize_outlets(outlets)
    ).withColumn("active", is_active())


def compute_manager_coverage(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the number and share of each manager's accounts that have at least one entry."""
    trading_accounts = channel_activity(orders, payments, config, by=["code"]).select(
        "code", col("code").alias("traded")
    )
    accounts = hierarchy.filter(has_manager()).select(*MANAGER, "code").distinct()
    account_count = count("code")
    trading_count = count("traded")
    return (
        null_safe_join(accounts, trading_accounts, ["code"], "left")
        .groupBy(*MANAGER)
        .agg(
            account_count.alias("accounts"),
            trading_count.alias("trading_accounts"),
            (account_count - trading_count).alias("idle_accounts"),
            safe_ratio(trading_count, account_count).alias("coverage"),
        )
    )


def summarize_daily_business(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each manager's daily and month-to-date amounts and outlet counts.

    An outlet is counted on its first active day of the month, turning the running distinct count into a running sum.
    """
    date_cols = {"entry_day": day_of("received_at")}
    outlet_days = manager_activity(
        orders, payments, hierarchy, config, by=["retailer"], own=date_cols
    ).filter(has_manager())
    month = month_of("entry_day")
    first_day = F.min("entry_day").over(Window.partitionBy(*MANAGER, "retailer", month))
    daily = (
        outlet_days.withColumn(
            "is_new", isnotnull("retailer") & (col("entry_day") == first_day)
        )
        .groupBy(*MANAGER, "entry_day")
        .agg(
            sum_money("pg2_amount").alias("pg2_amount"),
            sum_money("pg5_amount").alias("pg5_amount"),
            count("retailer").alias("outlets"),
            count_if("is_new").alias("new_outlets"),
        )
    )
    mtd_window = Window.partitionBy(*MANAGER, month).orderBy("entry_day")
    mtd_cols = {
        "mtd_amount": F.sum(all_money()).over(mtd_window),
        "mtd_outlets": F.sum("new_outlets").over(mtd_window),
    }
    return daily.withColumns(mtd_cols).drop("new_outlets")


def rank_managers_weekly(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each manager's weekly rank and share under their head, and the change from the previous calendar week."""
    date_cols = {"week_start": week_of("received_at")}
    weekly = manager_activity(
        orders, payments, hierarchy, config, own=date_cols
    ).filter(has_manager())
    weekly = weekly.select("week_start", *MANAGER, all_money().alias("total_amount"))
    head_window = Window.partitionBy("week_start", "head")
    manager_window = Window.partitionBy(*MANAGER).orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(manager_window)) == 7
    )
    prev_week_amount = when(
        is_consecutive_week, lag("total_amount").over(manager_window)
    ).otherwise(0)
    return weekly.withColumns(
        {
            "rank_in_head": rank()
            .over(head_window.orderBy(desc("total_amount")))
            .cast("long"),
            "head_share": safe_ratio(
                "total_amount", F.sum("total_amount").over(head_window)
            ),
            "amount_change": col("total_amount") - prev_week_amount,
        }
    )


def compute_ticket_quantiles(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of positive entry amounts per manager and channel.

    Equal amounts are pre-aggregated before each join and weighted by count, so duplicate keys never fan out.
    """
    entries = channel_entries(
        orders,
        payments,
        config,
        by=["code"],
        own={"amount": col("amount")},
        merge_orders=True,
    )
    attributed = credit_managers(
        sum_activity(entries.filter("amount > 0"), "code", "amount"), hierarchy, config
    )
    order_gateway = lit(config.order_gateway)
    payment_gateway = lit(config.payment_gateway)
    channels = stack(
        lit(2), order_gateway, "pg2_entries", payment_gateway, "pg5_entries"
    )
    amounts = sum_activity(attributed.filter(has_manager()), *MANAGER, "amount")
    counts = amounts.select(
        *MANAGER, "amount", channels.alias("channel", "entries")
    ).filter("entries > 0")
    return exact_quantiles(
        counts, [*MANAGER, "channel"], "amount", "entries", **TICKET_PERCENTILES
    )


def build_growth_bridge(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Break down each manager's month-over-month change by new, reactivated, retained and churned outlets.

    An outlet churns (``lost``) in an inactive month that follows an active one, up to the last month with any entries.
    """
    date_cols = {"month_start": month_of("received_at")}
    monthly = filter_named_outlets(
        manager_activity(
            orders, payments, hierarchy, config, by=["retailer"], own=date_cols
        )
    )
    monthly = materialize(
        monthly.select(*MANAGER, "retailer", *date_cols, all_money().alias("money")),
        "outlet-months",
    )
    # Each window partition holds a single outlet, with one row per month.
    outlet_window = Window.partitionBy(*MANAGER, "retailer").orderBy("month_start")
    prev_active_month = lag("month_start").over(outlet_window)
    next_active_month = lead("month_start").over(outlet_window)
    is_retained = prev_active_month == add_months("month_start", -1)
    next_month = add_months("month_start", 1)
    active_record = struct(
        "month_start",
        when(is_retained, "kept")
        .when(isnull(prev_active_month), "new")
        .otherwise("returned")
        .alias("kind"),
        when(is_retained, lag("money").over(outlet_window))
        .otherwise(0)
        .alias("before"),
        col("money").alias("now"),
    )
    churn_record = struct(
        next_month.alias("month_start"),
        *map(expr, ("'lost' AS kind", "money AS before", "0 AS now")),
    )
    changes = monthly.withColumn(
        "steps",
        array(
            active_record, when(~next_active_month.eqNullSafe(next_month), churn_record)
        ),
    )
    changes = changes.select(*MANAGER, inline("steps"))
    is_kind = {kind: col("kind") == kind for kind in OUTLET_KINDS}
    return (
        changes.filter(col("month_start") <= monthly.agg(F.max("month_start")).scalar())
        .groupBy(*MANAGER, "month_start")
        .agg(
            sum_money("before").alias("previous_amount"),
            sum_money("now").alias("total_amount"),
            *[
                count_if(cond).alias(f"{kind}_outlets")
                for kind, cond in is_kind.items()
            ],
            *[
                sum_money(expr("now - before"), cond).alias(f"{kind}_change")
                for kind, cond in is_kind.items()
            ],
        )
    )
