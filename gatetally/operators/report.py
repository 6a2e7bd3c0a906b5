"""Build the reconciliation report: active managers, a subtotal per head and a grand total.

Business rules that are easy to get wrong in plain SQL:

* Payments not matched to a head count in the grand total only. Orders not matched to a head are excluded.
* Amounts with a head but no manager are excluded.
* A manager is shown if either channel's amount is positive. Other managers are also excluded from the totals.
* Totals sum the managers' outlet counts, so an outlet under two managers counts twice.
* The report is empty if there are no active managers.

``scope`` columns, such as a batch or a day, partition the data into separate reports.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    current_date,
    expr,
    isnull,
    lit,
    min_by,
    row_number,
    when,
)
from pyspark.sql.types import IntegralType

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_timestamp, total_amount
from gatetally.functions.columns import ColumnOrName, as_column
from gatetally.functions.money import sum_measures
from gatetally.functions.times import day_literal, day_of
from gatetally.operators.activity import manager_activity
from gatetally.operators.attribution import MANAGER, has_manager
from gatetally.operators.summaries import REPORT_MEASURES, summarize_outlets

DETAIL = "detail"
SUBTOTAL = "subtotal"
GRAND_TOTAL = "grand_total"

# User-facing column headers and total labels.
DISPLAY_HEADERS = {
    "head": "Head",
    "asm": "ASM",
    "pg2_amount": "FTD PG-2",
    "pg2_outlets": "Outlet Count PG-2",
    "pg5_amount": "FTD PG-5",
    "pg5_outlets": "Outlet Count PG-5",
    "total_amount": "Total PG",
    "total_outlets": "Total Outlet Count",
}
SUBTOTAL_SUFFIX = " Total"
GRAND_TOTAL_LABEL = "Grand Total"

SUMMARY_SCHEMA = (
    "head string, asm string, pg2_amount decimal(38,4), pg2_outlets bigint, pg5_amount decimal(38,4), "
    "pg5_outlets bigint, total_amount decimal(38,4), total_outlets bigint"
)
REPORT_SCHEMA = f"row_order bigint, row_kind string, {SUMMARY_SCHEMA}"

_MEASURES_INCLUDING_UNMATCHED = ("pg5_amount", "total_amount")
_DATE_SEARCH_LIMITS = (2**12, 2**24, 2**32)


def reconciliation_report(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the full report, including ``report_date``, as a single lazy plan."""
    date_df = report_date(
        orders, fallback=config.fallback_date, formats=config.time_formats
    ).select("report_date")
    return build_undated_report(orders, payments, hierarchy, config).withColumn(
        "report_date", date_df.scalar()
    )


def build_undated_report(
    orders: DataFrame,
    payments: DataFrame,
    hierarchy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the report without its date. ``scope`` columns are additional join keys across the three inputs."""
    return build_report_from_activity(
        manager_activity(
            orders, payments, hierarchy, config, by=["retailer"], scope=scope
        ),
        scope,
    )


def build_report_from_activity(
    outlet_activity: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the numbered and labelled report from activity with one row per scope, head, manager and outlet."""
    return build_report_from_summary(
        summarize_outlets(outlet_activity, [*scope, *MANAGER]), scope
    )


def build_report_from_summary(
    summary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the numbered and labelled report from measures per scope, head and manager."""
    return _finalize_report(roll_up(summary, scope), scope)


def is_active() -> Column:
    """Return whether either channel has a positive amount, even if the net total is negative."""
    return expr("pg2_amount > 0 OR pg5_amount > 0")


def filter_active_groups(summary: DataFrame) -> DataFrame:
    """Filter a manager summary to the active rows shown in the report."""
    return summary.filter(is_active())


def roll_up(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute details, subtotals (null ``asm``) and the grand total (null ``head`` too) in one pass over a summary.

    Summary rows with a null head contribute the unmatched payments to the grand total, which avoids recomputing the
    upstream joins.
    """
    measure_exprs = [
        f"IF(shown, {name}, {'pg5_amount' if name in _MEASURES_INCLUDING_UNMATCHED else 0}) AS {name}"
        for name in REPORT_MEASURES
    ]
    grouping_sets = [[*scope, *MANAGER], [*scope, "head"], [*scope]]
    return (
        summary.withColumn("shown", has_manager() & is_active())
        .filter("shown OR head IS NULL")
        .selectExpr(*scope, *MANAGER, "shown", *measure_exprs)
        .groupingSets(grouping_sets, *scope, *MANAGER)
        .agg(*sum_measures(REPORT_MEASURES), bool_or("shown").alias("shown"))
        .filter("shown")
        .drop("shown")
    )


def compute_head_subtotals(detail: DataFrame) -> DataFrame:
    """Sum the manager-level measures for each head."""
    return detail.groupBy("head").agg(*sum_measures(REPORT_MEASURES))


def grand_total(detail: DataFrame, unmatched_total: DataFrame) -> DataFrame:
    """Sum all managers' measures into one row, adding unmatched payments to the payment and total amounts."""
    unmatched_amount = unmatched_total.select("unmatched_amount").scalar()
    totals = detail.agg(*sum_measures(REPORT_MEASURES))
    return totals.withColumns(
        {
            name: total_amount(name, unmatched_amount)
            for name in _MEASURES_INCLUDING_UNMATCHED
        }
    )


def suppress_empty_report(df: DataFrame, detail: DataFrame) -> DataFrame:
    """Drop all rows of ``df`` if ``detail`` is empty, so that a grand total is never shown alone."""
    return df.filter(detail.agg(count("*")).scalar() > 0)


def assemble_report(
    detail: DataFrame, subtotals: DataFrame, grand_total_df: DataFrame
) -> DataFrame:
    """Union separately computed details, subtotals and grand total into a numbered and labelled report."""
    totals = subtotals.unionByName(
        suppress_empty_report(grand_total_df, detail), allowMissingColumns=True
    )
    return _finalize_report(detail.unionByName(totals, allowMissingColumns=True))


def sort_report(
    df: DataFrame, keys: Sequence[str] = MANAGER, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_order``, ordering ``keys`` by code point with nulls last so that totals follow their detail rows.

    Each window partition holds the manager-level rows of one report, never individual transactions.
    """
    order_window = Window.partitionBy(*scope).orderBy(
        *[asc_nulls_last(key) for key in keys]
    )
    return df.withColumn("row_order", row_number().over(order_window).cast("long"))


def label_rows(rolled_up: DataFrame) -> DataFrame:
    """Label the total rows and add ``row_kind``, which is derived from null keys and never from a name."""

    def case_by_level(
        grand_total_sql: str, subtotal_sql: str, detail_sql: str
    ) -> Column:
        return expr(
            f"CASE WHEN head IS NULL THEN {grand_total_sql} WHEN asm IS NULL THEN {subtotal_sql} ELSE {detail_sql} END"
        )

    return rolled_up.withColumns(
        {
            "row_kind": case_by_level(
                f"'{GRAND_TOTAL}'", f"'{SUBTOTAL}'", f"'{DETAIL}'"
            ),
            "head": case_by_level(
                f"'{GRAND_TOTAL_LABEL}'", f"head || '{SUBTOTAL_SUFFIX}'", "head"
            ),
            "asm": case_by_level("''", "''", "asm"),
        }
    )


def project_report(report: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the eight user-facing columns under their display headers, followed by ``extra_columns``."""
    return report.select(
        *[col(name).alias(header) for name, header in DISPLAY_HEADERS.items()],
        *extra_columns,
    )


def first_date(added_at: ColumnOrName, order_by: ColumnOrName = "row_no") -> Column:
    """Aggregate to the date of the first non-null timestamp in file order, which is not necessarily the earliest."""
    return min_by(
        day_of(added_at), when(as_column(added_at).isNotNull(), as_column(order_by))
    )


def report_date(
    orders: DataFrame,
    order_by: ColumnOrName = "row_no",
    fallback: date | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Return one row with ``report_date`` and ``used_fallback``, which is true if no order has a parseable timestamp.

    The date only labels the report; no transaction is filtered by it. ``formats`` lists additional timestamp formats.
    """
    timestamp = coerce_timestamp(
        "added_at" if "added_at" in orders.columns else lit(None), formats
    )
    first_date_df = orders.withColumn("added_at", timestamp).agg(
        first_date("added_at", order_by).alias("found")
    )
    fallback_date = current_date() if fallback is None else day_literal(fallback)
    return first_date_df.select(
        coalesce("found", fallback_date).alias("report_date"),
        isnull("found").alias("used_fallback"),
    )


def find_report_date(orders: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> Row:
    """Collect the :func:`report_date` row, scanning widening ``row_no`` ranges since the date is usually found early."""
    limits = (
        _DATE_SEARCH_LIMITS
        if isinstance(orders.schema["row_no"].dataType, IntegralType)
        else ()
    )
    for subset in [*(orders.filter(col("row_no") < limit) for limit in limits), orders]:
        date_row = report_date(
            subset, fallback=config.fallback_date, formats=config.time_formats
        ).first()
        if not date_row.used_fallback:
            break
    return date_row


def _finalize_report(rolled_up: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    # Number rows before labelling, because the label "North Total" would sort after the head "North East".
    labelled = label_rows(sort_report(rolled_up, scope=scope))
    return labelled.select(*scope, "row_order", "row_kind", *MANAGER, *REPORT_MEASURES)
