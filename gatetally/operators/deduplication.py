"""Deduplicate rows by key, and detect duplicate payments and export files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_amount, parse_amount
from gatetally.functions.money import sum_money
from gatetally.functions.times import arrival_order, seconds_between
from gatetally.operators.channels import filter_qualifying_payments
from gatetally.operators.joins import null_safe_join
from gatetally.operators.ordered import (
    count_before,
    max_before,
    min_before,
    with_running_aggregates,
)
from gatetally.storage.scratch import materialize

# Metadata columns added during ingestion; they are not part of the source export.
INGESTION_COLUMNS = ("row_no", "source_file", "received_at")


def get_latest_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the most recently received row for each non-null ``key``.

    Uses an aggregate rather than a window, so that rows with a skewed key are reduced before the shuffle.
    """
    latest = max_by(struct(*columns), arrival_order()).alias("latest")
    return df.filter(isnotnull(key)).groupBy(key).agg(latest).select(key, "latest.*")


def get_latest_orders(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest order for each request."""
    return get_latest_rows(orders, "request_no", columns)


def unique_orders(orders: DataFrame) -> DataFrame:
    """Keep the latest order per request. Orders without a request number cannot be deduplicated, so all are kept."""
    latest_orders = get_latest_orders(
        orders, [name for name in orders.columns if name != "request_no"]
    )
    return orders.filter(isnull("request_no")).unionByName(latest_orders)


def deduplicate_accounts(hierarchy: DataFrame) -> DataFrame:
    """Keep the first hierarchy row per code, ordered by head, manager and parent code with nulls last."""
    sort_key = struct(
        isnull("head"),
        "head",
        isnull("asm"),
        "asm",
        isnull("parent_code"),
        "parent_code",
    )
    deduplicated = hierarchy.groupBy("code").agg(F.min(sort_key).alias("chosen"))
    return deduplicated.select(
        "code", "chosen.head", "chosen.asm", "chosen.parent_code"
    )


def duplicate_payments(
    payments: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return qualifying payments that duplicate an earlier order id and amount, with the time since the last copy."""
    valid_payments = (
        filter_qualifying_payments(payments, config)
        .select("order_id", parse_amount("amount").alias("amount"), *INGESTION_COLUMNS)
        .dropna(subset=["order_id", "amount"])
    )
    ranked = with_running_aggregates(
        valid_payments,
        ["order_id", "amount"],
        ["received_at", "row_no"],
        earlier=count_before(),
        previous_at=max_before("received_at"),
        first=min_before(struct("received_at", "row_no", "source_file")),
    )
    return ranked.filter(col("earlier") > 0).select(
        "row_no",
        "order_id",
        "amount",
        col("first.row_no").alias("first_row_no"),
        (col("earlier") + 1).alias("copy_no"),
        seconds_between("previous_at", "received_at").alias("seconds_since_previous"),
        (col("source_file") == col("first.source_file")).alias("same_file"),
    )


def find_duplicate_exports(df: DataFrame) -> DataFrame:
    """Return a feed's exports that contain the same rows as an earlier one, in any order, with the duplicated amount.

    An export's fingerprint is its row count plus sums over 126 hash bits per row. Sums need no sorting and
    are partially aggregated before the shuffle, regardless of file size.
    """
    data_cols = [name for name in df.columns if name not in INGESTION_COLUMNS]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in data_cols)
    hashed = df.selectExpr(
        "*",
        f"xxhash64(1, {hash_args}) AS hash_a",
        f"xxhash64(2, {hash_args}) AS hash_b",
    )
    # Sum the hashes in 21-bit chunks, which cannot overflow below four trillion rows.
    hash_sums = [
        f"sum(shiftright({name}, {shift}) & {2**21 - 1})"
        for name in ("hash_a", "hash_b")
        for shift in (0, 21, 42)
    ]
    exports = hashed.groupBy("source_file").agg(
        expr(f"concat_ws('/', count(*), {', '.join(hash_sums)}) AS fingerprint"),
        F.min("received_at").alias("received_at"),
        count("*").alias("row_count"),
        sum_money(coerce_amount("amount")).alias("amount"),
    )
    exports = materialize(exports, "export-fingerprints")
    original_file = min_by("source_file", struct("received_at", "source_file")).alias(
        "original_file"
    )
    matched = null_safe_join(
        exports, exports.groupBy("fingerprint").agg(original_file), ["fingerprint"]
    )
    return matched.filter("source_file <> original_file").select(
        "source_file", "original_file", "row_count", "amount"
    )
