"""DuckDB SQL equivalents of the jobs in :mod:`gatetally.plans.reports`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    NEWEST_FIRST,
    REPORT_CTES,
    REPORT_DATE,
    SHEET_FEED_CTES,
    TITLE_EXPR,
    build_entry_ctes,
    build_report_ctes,
)

RECONCILIATION_REPORT_SQL = f"WITH {REPORT_CTES} SELECT * EXCLUDE (scope), {REPORT_DATE} AS report_date FROM report"

CONFIGURED_REPORT_SQL = f"""
WITH {build_entry_ctes(gateways=("PG-1", "PG-3"), equals="=")}, {build_report_ctes()}
SELECT row_order, row_kind, head, asm, pg2_amount AS order_amount, pg2_outlets AS order_outlets,
       pg5_amount AS payment_amount, pg5_outlets AS payment_outlets, total_amount, total_outlets
FROM report"""

PUBLISH_REPORT_SQL = f"""
SELECT report_date, row_order, {TITLE_EXPR} AS title, * EXCLUDE (report_date, row_order)
FROM ({RECONCILIATION_REPORT_SQL})"""

POOLED_EXPORTS_REPORT_SQL = f"""
WITH {SHEET_FEED_CTES}, {build_entry_ctes("sheet_orders", "sheet_payments", "sheet_hierarchy", equals="=")}, {build_report_ctes()}
SELECT * EXCLUDE (scope) FROM report"""

DEDUPLICATED_REPORT_SQL = f"""
WITH kept_orders AS (
        SELECT * FROM gateway_orders
        QUALIFY request_no IS NULL OR row_number() OVER (PARTITION BY request_no {NEWEST_FIRST}) = 1),
    kept_accounts AS (
        SELECT * FROM account_hierarchy
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY head NULLS LAST, asm NULLS LAST) = 1),
    {build_entry_ctes(orders="kept_orders", hierarchy="kept_accounts", equals="=")}, {build_report_ctes()}
SELECT * EXCLUDE (scope, row_order) FROM report"""

DAILY_REPORT_BACKFILL_SQL = f"""
WITH {ENTRY_CTES}, {build_report_ctes("received_at::DATE")} SELECT scope AS report_day, * EXCLUDE (scope) FROM report"""
