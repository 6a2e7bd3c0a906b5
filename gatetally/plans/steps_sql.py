"""DuckDB SQL equivalents of the jobs in :mod:`gatetally.plans.steps`."""

from gatetally.plans import reports_sql
from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    FIRST_ORDER_DATE,
    HAS_MANAGER,
    PG2_AMOUNT_SUM,
    PG5_AMOUNT_SUM,
    REPORT_CTES,
    REPORT_DATE,
    SHEET_FEED_CTES,
    MEASURE_AGGREGATES,
    TITLE_EXPR,
    money,
    parse_amount_sql,
    parse_timestamp_sql,
)

CONFORM_COLUMNS_SQL = (
    f"WITH {SHEET_FEED_CTES} SELECT * EXCLUDE (received_at) FROM sheet_orders"
)

COERCE_AMOUNT_SQL = f"""
SELECT row_no, p.amount AS written, coalesce({parse_amount_sql("p.amount")}, 0) AS amount FROM payments p"""

COERCE_TIMESTAMP_SQL = f"""
SELECT row_no, o.added_at AS written, {parse_timestamp_sql("o.added_at")} AS added_at FROM gateway_orders o"""

NORMALIZE_STATUS_SQL = """
SELECT o.status AS written, lower(coalesce(o.status, '')) AS status, count(*) AS order_count
FROM gateway_orders o GROUP BY o.status"""

CAPTURED_ORDERS_SQL = (
    "SELECT * FROM gateway_orders WHERE pg_type = 'PG-2' AND lower(status) = 'captured'"
)

GATEWAY_PAYMENTS_SQL = "SELECT * FROM payments WHERE pg_type = 'PG-5'"

ACCEPTED_PAYMENTS_SQL = "SELECT * FROM payments WHERE lower(status) = 'accepted'"

MAPPED_ROWS_SQL = f"WITH {ENTRY_CTES} SELECT * FROM ledger WHERE head IS NOT NULL"

UNION_OUTLETS_SQL = f"""
WITH {ENTRY_CTES} SELECT head, asm, retailer FROM ledger WHERE {HAS_MANAGER} AND retailer IS NOT NULL"""

SUMMARIZE_ORDERS_SQL = f"""
WITH {ENTRY_CTES}
SELECT head, asm, {PG2_AMOUNT_SUM} AS pg2_amount, count(DISTINCT retailer) AS pg2_outlets
FROM ledger WHERE channel = 'PG-2' AND {HAS_MANAGER} GROUP BY head, asm"""

SUMMARIZE_PAYMENTS_SQL = f"""
WITH {ENTRY_CTES}
SELECT head, asm, {PG5_AMOUNT_SUM} AS pg5_amount, count(DISTINCT retailer) AS pg5_outlets
FROM ledger WHERE channel = 'PG-5' AND {HAS_MANAGER} GROUP BY head, asm"""

COMBINED_OUTLETS_SQL = f"""
SELECT head, asm, count(DISTINCT retailer) AS total_outlets FROM ({UNION_OUTLETS_SQL}) GROUP BY head, asm"""

ATTACH_OUTLET_COUNT_SQL = f"WITH {REPORT_CTES} SELECT * EXCLUDE (scope, total_amount) FROM summary WHERE {HAS_MANAGER}"

COMBINE_CHANNELS_SQL = (
    f"SELECT * EXCLUDE (total_outlets) FROM ({ATTACH_OUTLET_COUNT_SQL})"
)

TOTAL_AMOUNT_SQL = f"""
WITH {REPORT_CTES} SELECT head, asm, pg2_amount, pg5_amount, total_amount FROM summary WHERE {HAS_MANAGER}"""

MANAGER_ROSTER_SQL = (
    f"SELECT DISTINCT head, asm FROM account_hierarchy WHERE {HAS_MANAGER}"
)

DENSIFY_ROSTER_SQL = f"""
WITH {ENTRY_CTES}
SELECT * EXCLUDE (total_amount, total_outlets)
FROM (SELECT head, asm, {MEASURE_AGGREGATES}
      FROM ({MANAGER_ROSTER_SQL}) LEFT JOIN ledger USING (head, asm) GROUP BY head, asm)"""

ZERO_FILL_SQL = f"SELECT head, asm, pg2_amount, pg2_outlets FROM ({DENSIFY_ROSTER_SQL})"

ACTIVE_GROUPS_SQL = f"WITH {REPORT_CTES} SELECT * EXCLUDE (scope) FROM detail"

SORT_REPORT_SQL = f"SELECT *, row_number() OVER (ORDER BY head, asm) AS row_order FROM ({ACTIVE_GROUPS_SQL})"

HEAD_SUBTOTALS_SQL = f"""
WITH {REPORT_CTES}
SELECT sort_head AS head, * EXCLUDE (sort_head, row_kind, scope, head, asm) FROM lines WHERE row_kind = 'subtotal'"""

UNMATCHED_TOTAL_SQL = f"WITH {ENTRY_CTES} SELECT {PG5_AMOUNT_SUM} AS unmatched_amount FROM ledger WHERE head IS NULL"

GRAND_TOTAL_SQL = f"""
SELECT {money("pg2_amount")} AS pg2_amount, coalesce(sum(pg2_outlets), 0)::BIGINT AS pg2_outlets,
       {money("pg5_amount")} + ({UNMATCHED_TOTAL_SQL}) AS pg5_amount,
       coalesce(sum(pg5_outlets), 0)::BIGINT AS pg5_outlets,
       {money("total_amount")} + ({UNMATCHED_TOTAL_SQL}) AS total_amount,
       coalesce(sum(total_outlets), 0)::BIGINT AS total_outlets
FROM ({ACTIVE_GROUPS_SQL})"""

LABEL_ROWS_SQL = f"""
WITH {REPORT_CTES} SELECT * EXCLUDE (sort_head, scope, row_kind), row_kind FROM lines"""

SUPPRESS_EMPTY_REPORT_SQL = f"""
SELECT * EXCLUDE (head, asm, row_kind) FROM ({LABEL_ROWS_SQL}) WHERE row_kind = 'grand_total'"""

ASSEMBLE_REPORT_SQL = f"WITH {REPORT_CTES} SELECT * EXCLUDE (scope) FROM report"

REPORT_DATE_SQL = (
    f"SELECT {REPORT_DATE} AS report_date, {FIRST_ORDER_DATE} IS NULL AS used_fallback"
)

REPORT_TITLE_SQL = f"SELECT report_date, {TITLE_EXPR} AS title FROM ({REPORT_DATE_SQL})"

PROJECT_REPORT_SQL = f"""
WITH {REPORT_CTES}
SELECT head AS "Head", asm AS "ASM", pg2_amount AS "FTD PG-2", pg2_outlets AS "Outlet Count PG-2",
       pg5_amount AS "FTD PG-5", pg5_outlets AS "Outlet Count PG-5", total_amount AS "Total PG",
       total_outlets AS "Total Outlet Count", row_order
FROM report"""

WRITE_REPORT_SQL = reports_sql.RECONCILIATION_REPORT_SQL
