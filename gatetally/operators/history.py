"""Track account mapping history. Each correction replaces or deletes all hierarchy rows for its code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.money import sum_money
from gatetally.operators.activity import (
    channel_activity,
    channel_entries,
    credit_managers,
    sum_activity,
)
from gatetally.operators.attribution import MANAGER
from gatetally.operators.deduplication import get_latest_rows
from gatetally.operators.joins import null_safe_join, lookup_join
from gatetally.operators.ordered import max_before, min_before, with_running_aggregates
from gatetally.operators.summaries import summarize_outlets

MAPPING_COLUMNS = (*MANAGER, "parent_code")


def corrections(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null code. ``removed`` defaults to false, and removals have null mapping columns."""
    is_removed = col("removed").eqNullSafe(True)
    mapping_cols = [
        when(~is_removed, col(name)).alias(name) for name in MAPPING_COLUMNS
    ]
    valid_updates = updates.filter(isnotnull("code"))
    return valid_updates.select(
        "code", "received_at", "row_no", *mapping_cols, is_removed.alias("removed")
    )


def get_latest_corrections(updates: DataFrame) -> DataFrame:
    """Return the latest correction for each corrected account."""
    return get_latest_rows(
        corrections(updates),
        "code",
        ["received_at", "row_no", *MAPPING_COLUMNS, "removed"],
    )


def build_mapping_history(hierarchy: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of account mappings, valid from ``valid_from`` to ``valid_to`` (exclusive).

    Original hierarchy rows have a null ``valid_from``. A removal closes a version without opening another.
    """
    changes = (
        corrections(updates)
        .groupBy("code", col("received_at").alias("valid_from"))
        .agg(max_by(struct(*MAPPING_COLUMNS, "removed"), "row_no").alias("change"))
        .select("code", "valid_from", "change.*")
    )
    change_periods = with_running_aggregates(
        changes, ["code"], [desc("valid_from")], valid_to=min_before("valid_from")
    )
    first_changes = (
        corrections(updates).groupBy("code").agg(F.min("received_at").alias("valid_to"))
    )
    initial_versions = null_safe_join(
        hierarchy.filter(isnotnull("code")).distinct(), first_changes, ["code"], "left"
    )
    versions = change_periods.filter(~col("removed")).unionByName(
        initial_versions, allowMissingColumns=True
    )
    return versions.select(
        "code",
        "valid_from",
        *MAPPING_COLUMNS,
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def summarize_as_of(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    updates: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the six measures per head and manager, using the account mapping in effect when each entry arrived.

    The as-of join sorts entries and corrections into one timeline per account and forward-fills the latest
    correction. This is linear, whereas a range join on validity periods would pair every entry with every version.
    """
    time_dimension = {"received_at": col("received_at")}
    entries = channel_entries(
        orders,
        payments,
        config,
        by=["code", "retailer"],
        own=time_dimension,
        merge_orders=True,
    )
    entries = _preaggregate_outside_change_window(entries, updates)
    change = struct("received_at", "row_no", struct(*MANAGER).alias("manager")).alias(
        "change"
    )
    changes = corrections(updates).select("code", "received_at", change)
    timeline = entries.unionByName(changes, allowMissingColumns=True).withColumn(
        "is_entry", isnull("change")
    )
    # A correction sorts before entries with the same timestamp, so it applies to them.
    filled = with_running_aggregates(
        timeline,
        ["code"],
        ["received_at", "is_entry", "retailer"],
        held=max_before("change"),
    )
    totals = sum_activity(
        filled.filter("is_entry"),
        "code",
        "retailer",
        col("held.manager").alias("corrected"),
    )

    # Only entries without a correction may join to the original hierarchy.
    totals = totals.withColumn("original", isnull("corrected"))
    attributed = credit_managers(
        totals, hierarchy.withColumn("original", lit(True)), config, scope=["original"]
    )
    manager_cols = [
        coalesce(col("corrected")[name], name).alias(name) for name in MANAGER
    ]
    return summarize_outlets(sum_activity(attributed, *manager_cols, "retailer"))


def _preaggregate_outside_change_window(
    entries: DataFrame, updates: DataFrame
) -> DataFrame:
    """Pre-aggregate entries, keeping exact timestamps only between an account's first and last correction.

    Earlier entries get a null timestamp, which sorts before every correction; later ones get the last correction's.
    """
    bounds = F.min("received_at").alias("first_change"), F.max("received_at").alias(
        "last_change"
    )
    change_windows = corrections(updates).groupBy("code").agg(*bounds)
    clamped_time = expr(
        "CASE WHEN received_at >= first_change THEN least(received_at, last_change) END AS received_at"
    )
    return sum_activity(
        lookup_join(entries, change_windows, ["code"]), "code", "retailer", clamped_time
    )


def compute_reassigned_amounts(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    updates: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the account count and amounts reassigned from each old manager to each new one after all corrections."""

    def alias_manager_cols(prefix: str) -> list[Column]:
        return [col(name).alias(f"{prefix}_{name}") for name in MANAGER]

    reassigned = (
        channel_activity(orders, payments, config, by=["code"])
        .join(
            get_latest_corrections(updates).select("code", *alias_manager_cols("new")),
            "code",
        )
        .join(
            hierarchy.select("code", *alias_manager_cols("old")).distinct(),
            "code",
            "left",
        )
        .filter(
            ~(equal_null("old_head", "new_head") & equal_null("old_asm", "new_asm"))
        )
    )
    return reassigned.groupBy("old_head", "old_asm", "new_head", "new_asm").agg(
        count("*").alias("accounts"),
        sum_money("pg2_amount").alias("pg2_amount"),
        sum_money("pg5_amount").alias("pg5_amount"),
    )
