"""Conform parsed exports with varying layouts into one table per feed.

``sheets`` has one row per export with its ``headers``; ``rows`` has each row's ``cells`` in header order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_amount, coerce_timestamp, has_status
from gatetally.functions.money import TOTAL_TYPE
from gatetally.operators.joins import null_safe_join
from gatetally.sources.feeds import (
    FEEDS,
    HIERARCHY,
    ORDERS,
    PAYMENTS,
    find_amount_column,
    find_missing_fields,
)
from gatetally.storage.scratch import materialize


def resolve_field_positions(feed: str) -> Column:
    """Return a ``positions`` struct with the 1-based position of each ``feed`` field in ``headers``."""
    positions_sql = ", ".join(
        f"{field.position} AS {field.name}" for field in FEEDS[feed]
    )
    return expr(f"struct({positions_sql}) AS positions")


def extract_field_values(
    feed: str, config: ReportConfig = DEFAULT_CONFIG, positions_col: str = "positions"
) -> list[Column]:
    """Extract the feed's fields from ``cells`` as strings using ``positions_col``; null where a row is too short."""
    values = {
        field.name: expr(f"try_element_at(cells, {positions_col}.{field.name})")
        for field in FEEDS[feed]
    }
    if feed == PAYMENTS:
        # An export without a gateway column comes from the payment gateway itself. Blank cells are not defaulted.
        is_column_missing = isnull(f"{positions_col}.pg_type")
        values["pg_type"] = when(is_column_missing, config.payment_gateway).otherwise(
            values["pg_type"]
        )
    return [value.alias(name) for name, value in values.items()]


def with_missing_columns(sheets: DataFrame) -> DataFrame:
    """Add ``missing_columns``, the required headers that each sheet lacks; it is empty for a valid sheet."""
    return sheets.withColumn("missing_columns", find_missing_fields()["missing_column"])


def find_invalid_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that fail header validation, with their ``missing_columns``."""
    return with_missing_columns(sheets).filter(size("missing_columns") > 0)


def conform_rows(
    sheets: DataFrame, rows: DataFrame, feed: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows of the feed's valid sheets, with fields as raw strings. Headers are resolved once per sheet."""
    valid_sheets = sheets.filter(
        (col("feed") == feed) & (size(find_missing_fields()) == 0)
    )
    layouts = valid_sheets.select("sheet_id", resolve_field_positions(feed))
    return rows.join(layouts, "sheet_id").select(
        "sheet_id", "row_no", *extract_field_values(feed, config)
    )


def conform_feeds(
    sheets: DataFrame, rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> dict[str, DataFrame]:
    """Like :func:`conform_rows`, but for all feeds in one scan, materialized to allow downstream column pruning."""
    valid_sheets = sheets.filter(
        col("feed").isin(*FEEDS) & (size(find_missing_fields()) == 0)
    )
    layouts = valid_sheets.select(
        "sheet_id",
        "feed",
        *[resolve_field_positions(feed).alias(f"{feed}_at") for feed in FEEDS],
    )
    feed_structs = [
        when(
            col("feed") == feed,
            struct(*extract_field_values(feed, config, f"{feed}_at")),
        ).alias(feed)
        for feed in FEEDS
    ]
    conformed_df = materialize(
        rows.join(layouts, "sheet_id").select(
            "feed", "sheet_id", "row_no", *feed_structs
        ),
        "sheet-fields",
    )
    return {
        feed: conformed_df.filter(col("feed") == feed).select(
            "sheet_id", "row_no", f"{feed}.*"
        )
        for feed in FEEDS
    }


def parse_order_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return orders from all valid sheets, with parsed amounts and timestamps."""
    typed_cols = {
        "amount": coerce_amount("amount"),
        "added_at": coerce_timestamp("added_at"),
    }
    return conform_rows(sheets, rows, ORDERS).withColumns(typed_cols)


def parse_payment_rows(
    sheets: DataFrame, rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse payments from all valid sheets. ``accepted_pg5`` flags those with the configured gateway and status."""
    is_accepted = col("pg_type").eqNullSafe(config.payment_gateway) & has_status(
        config.payment_status
    )
    typed_cols = {"amount": coerce_amount("amount"), "accepted_pg5": is_accepted}
    return conform_rows(sheets, rows, PAYMENTS, config).withColumns(typed_cols)


def parse_hierarchy_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the hierarchy from all valid sheets, with an ``issue`` on rows that would drop or double-count amounts."""
    hierarchy = conform_rows(sheets, rows, HIERARCHY)
    duplicate_codes = (
        hierarchy.groupBy("code")
        .agg((count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    issue = (
        when(isnull("code"), "null_code")
        .when(col("repeated"), "repeated_code")
        .when(isnull("head"), "null_head")
        .when(isnull("asm"), "null_asm")
    )
    return (
        null_safe_join(hierarchy, duplicate_codes, ["code"], "left")
        .withColumn("issue", issue)
        .drop("repeated")
    )


def compute_control_totals(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Identify the amount column of every payment sheet, valid or not, and sum it over all rows."""
    matches_df = sheets.filter(col("feed") == PAYMENTS).select(
        "sheet_id", "headers", find_amount_column().alias("chosen")
    )
    matches_df = matches_df.select(
        "sheet_id",
        "chosen.*",
        try_element_at("headers", "chosen.col_no").alias("header"),
    )
    totals = (
        null_safe_join(rows, matches_df.select("sheet_id", "col_no"), ["sheet_id"])
        .groupBy("sheet_id")
        .agg(
            count("*").alias("rows"),
            F.sum(coerce_amount(try_element_at("cells", "col_no"))).alias("total"),
        )
    )
    return matches_df.join(totals, "sheet_id", "left").select(
        "sheet_id",
        coalesce("match_rule", lit("none")).alias("match_rule"),
        "header",
        "col_no",
        coalesce("rows", lit(0)).alias("row_count"),
        when(isnotnull("col_no"), coalesce("total", lit(0)))
        .cast(TOTAL_TYPE)
        .alias("control_total"),
    )
