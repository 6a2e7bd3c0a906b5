"""Account graphs built from the distributor hierarchy and from shared outlet names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.text import is_blank
from gatetally.operators.activity import all_money, channel_activity
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.graphs import (
    find_terminal_nodes,
    connected_components,
    upstream_sums,
)
from gatetally.operators.joins import null_safe_join
from gatetally.operators.summaries import zero_fill
from gatetally.storage.scratch import materialize


def build_account_links(hierarchy: DataFrame) -> DataFrame:
    """Return one row per account (``node``) with its ``parent_code`` and ``manager``.

    Conflicting rows resolve to the minimum parent and the minimum complete manager; self-loops are ignored.
    ``next`` is the parent if it is a known account, and null otherwise.
    """
    accounts = (
        hierarchy.filter(isnotnull("code"))
        .groupBy(col("code").alias("node"))
        .agg(
            F.min(when(col("parent_code") != col("code"), col("parent_code"))).alias(
                "parent_code"
            ),
            F.min(when(has_manager(), struct(*MANAGER))).alias("manager"),
        )
    )
    parent_lookup = accounts.select(
        col("node").alias("parent_code"), col("node").alias("next")
    )
    return null_safe_join(accounts, parent_lookup, ["parent_code"], "left")


def resolve_account_ancestry(hierarchy: DataFrame) -> DataFrame:
    """Resolve each account's top ancestor, its depth, and whether its chain ends in a root, unknown parent or cycle."""
    accounts = materialize(build_account_links(hierarchy).drop("manager"), "accounts")
    terminal_type = when(isnull("parent_code"), "root").otherwise("unknown_parent")
    return accounts.join(
        find_terminal_nodes(accounts, terminal_type), "node", "left"
    ).select(
        col("node").alias("code"),
        "parent_code",
        col("end").alias("top_code"),
        col("hops").cast("int").alias("depth"),
        coalesce("about", lit("ring")).alias("ending"),
    )


def resolve_inherited_managers(hierarchy: DataFrame) -> DataFrame:
    """For each account without a complete manager, return the manager of the nearest ancestor that has one, if any."""
    accounts = materialize(build_account_links(hierarchy), "accounts")
    is_unmapped = isnull("manager")
    terminal_nodes = find_terminal_nodes(
        accounts.withColumn("next", when(is_unmapped, col("next"))), col("manager")
    )
    resolved_managers = terminal_nodes.filter(isnotnull("about")).select(
        "node", "end", "hops", "about.*"
    )
    return (
        accounts.filter(is_unmapped)
        .join(resolved_managers, "node", "left")
        .select(
            col("node").alias("code"),
            col("end").alias("from_code"),
            col("hops").cast("int"),
            *MANAGER
        )
    )


def distributor_rollup(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each account's own amount, and roll up account counts and amounts over itself and all its descendants."""
    amount_cols = ["pg2_amount", "pg5_amount"]
    activity = channel_activity(orders, payments, config, by=["code"]).select(
        col("code").alias("node"), *amount_cols
    )
    accounts = zero_fill(
        build_account_links(hierarchy)
        .select("node", "next")
        .join(activity, "node", "left"),
        amount_cols,
    )
    accounts = materialize(
        accounts.withColumn("network_accounts", lit(1).cast("long")), "accounts"
    )
    networks = upstream_sums(accounts, ["network_accounts", *amount_cols])
    own_amounts = accounts.select("node", all_money().alias("own_amount"))
    return networks.join(own_amounts, "node").select(
        col("node").alias("code"), "network_accounts", "own_amount", *amount_cols
    )


def merchant_groups(orders: DataFrame) -> DataFrame:
    """Group accounts into connected components based on shared outlet names.

    Each account is linked only to the minimum account code that uses the same name (the ``anchor``), which yields
    the same components as linking every pair.
    """
    account_outlets = (
        orders.filter(~is_blank("code") & ~is_blank("retailer"))
        .select("code", "retailer")
        .distinct()
    )
    anchors = account_outlets.groupBy("retailer").agg(F.min("code").alias("anchor"))
    # Count each outlet only under its anchor account to avoid double counting in the group totals.
    outlet_count = count_if(col("code") == col("anchor")).alias("outlets")
    links = materialize(
        null_safe_join(account_outlets, anchors, ["retailer"])
        .groupBy("code", "anchor")
        .agg(outlet_count),
        "ties",
    )

    edges = (
        links.filter(col("code") != col("anchor"))
        .select("code", "anchor")
        .toDF("high", "low")
    )
    components = connected_components(edges).toDF("code", "component")
    accounts = (
        links.groupBy("code")
        .agg(F.sum("outlets").alias("outlets"))
        .join(components, "code", "left")
    )
    accounts = accounts.withColumn("group_code", coalesce("component", "code"))
    group_sizes = accounts.groupBy("group_code").agg(
        count("*").alias("group_accounts"), F.sum("outlets").alias("group_outlets")
    )
    return null_safe_join(
        accounts.select("code", "group_code"), group_sizes, ["group_code"]
    )
