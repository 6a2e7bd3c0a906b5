"""Detect amounts that the report excludes or misattributes because of inconsistent spelling or formatting."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import has_status, parse_amount
from gatetally.functions.money import sum_money
from gatetally.operators.activity import all_money, manager_activity
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.summaries import zero_fill

_NOT_ALPHANUMERIC = "[^a-z0-9]"
_CURRENCY_SIGN = r"\p{Sc}"
# Digits grouped by thousands, or by lakhs and crores. Excludes decimal commas, as in 12,50 or 1.250,00.
_GROUPED_DIGITS = r"^ *[+-]?[1-9](?:[0-9]{0,2}(?:,[0-9]{3})+|[0-9]?(?:,[0-9]{2})+,[0-9]{3})(?:\.[0-9]*)? *\z"


def find_near_misses(
    orders: DataFrame, payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize transactions that are excluded or undercounted because of non-canonical values.

    Returns one row per channel, gateway spelling, status spelling and ``defect``, which is the first invalid field of
    "gateway", "status" and "amount", or "no_amount" for a blank amount. Gateways and statuses are normalized to
    lowercase alphanumerics for matching. ``missed_amount`` sums amounts after stripping currency symbols and
    digit-grouping commas; amounts that still fail to parse are counted in ``unreadable_rows``.
    """
    return _find_channel_near_misses(
        orders, config.order_gateway, config.order_status
    ).unionByName(
        _find_channel_near_misses(
            payments, config.payment_gateway, config.payment_status
        )
    )


def _find_channel_near_misses(df: DataFrame, gateway: str, status: str) -> DataFrame:
    defect = (
        when(col("pg_type") != gateway, "gateway")
        .when(~has_status(status), "status")
        .when(coalesce(trim("amount") == "", lit(True)), "no_amount")
        .when(parse_amount("amount").isNull(), "amount")
    )
    for column, expected in {"pg_type": gateway, "status": status}.items():
        normalized = regexp_replace(lower(column), _NOT_ALPHANUMERIC, "")
        df = df.filter(normalized == re.sub(_NOT_ALPHANUMERIC, "", expected.lower()))
    near_misses = df.withColumn("defect", defect).filter(isnotnull("defect"))
    stripped_amount = regexp_replace("amount", _CURRENCY_SIGN, "")
    normalized_amount = when(
        stripped_amount.rlike(_GROUPED_DIGITS), translate(stripped_amount, ",", "")
    ).otherwise(stripped_amount)
    return (
        near_misses.withColumn("amount", normalized_amount)
        .withColumn("amount", parse_amount("amount"))
        .groupBy(lit(gateway).alias("channel"), "defect", "pg_type", "status")
        .agg(
            count("*").alias("row_count"),
            sum_money("amount").alias("missed_amount"),
            count_if(isnull("amount")).alias("unreadable_rows"),
        )
    )


def find_manager_name_variants(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Find managers with multiple name variants in the hierarchy, which split their totals in the report.

    Variants refer to the same manager if head and name differ only in case or spacing. Each row has the variant's
    account count and amount, the variant with the most accounts, and the combined amount of all variants.
    """
    variants = (
        hierarchy.filter(has_manager())
        .groupBy(*MANAGER)
        .agg(count_distinct("code").alias("accounts"))
    )
    amounts = manager_activity(orders, payments, hierarchy, config).select(
        *MANAGER, all_money().alias("total_amount")
    )
    manager_window = Window.partitionBy(
        *[trim(regexp_replace(lower(name), " +", " ")) for name in MANAGER]
    )
    rank_window = manager_window.orderBy(desc("accounts"), *MANAGER)
    variant_stats = zero_fill(
        variants.join(amounts, list(MANAGER), "left"), ["total_amount"]
    ).withColumns(
        {
            "usual_head": first("head").over(rank_window),
            "usual_asm": first("asm").over(rank_window),
            "spellings": count("*").over(manager_window),
            "combined_amount": F.sum("total_amount").over(manager_window),
        }
    )
    return variant_stats.filter("spellings > 1")
