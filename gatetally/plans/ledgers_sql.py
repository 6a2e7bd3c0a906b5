"""DuckDB SQL equivalents of the plans in :mod:`gatetally.plans.ledgers`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    NEWEST_FIRST,
    PG2_AMOUNT_SUM,
    PG5_AMOUNT_SUM,
    UNMATCHED_CTES,
    parse_amount_sql,
)

ATTRIBUTE_ORDERS_SQL = f"""
WITH {ENTRY_CTES}
SELECT row_no, request_no, o.code, retailer, amount, head, asm, head IS NOT NULL AS mapped
FROM ordered o LEFT JOIN account_hierarchy h ON o.code IS NOT DISTINCT FROM h.code"""

LINK_PAYMENTS_SQL = f"WITH {ENTRY_CTES} SELECT * EXCLUDE (received_at) FROM linked"

ATTRIBUTE_PAYMENTS_SQL = f"""
WITH {ENTRY_CTES}
SELECT l.* EXCLUDE (received_at), head, asm
FROM linked l LEFT JOIN account_hierarchy h ON l.code IS NOT DISTINCT FROM h.code"""

UNMATCHED_PAYMENTS_SQL = f"""
WITH {UNMATCHED_CTES} SELECT payment_row_no, order_id, order_row_no, code, retailer, amount, reason FROM unmatched"""

FLAG_UNMATCHED_PAYMENTS_SQL = UNMATCHED_PAYMENTS_SQL

ATTRIBUTED_LEDGER_SQL = f"""
WITH {ENTRY_CTES}
SELECT channel, source_row_no, received_at::DATE AS entry_day, code, retailer, head, asm, amount FROM ledger"""

INCREMENTAL_LEDGER_MERGE_SQL = f"""
WITH {ENTRY_CTES},
    months AS (
        SELECT date_trunc('month', received_at)::DATE AS through_month FROM gateway_orders
        UNION SELECT date_trunc('month', received_at)::DATE FROM payments),
    orders_so_far AS (SELECT * FROM months JOIN gateway_orders ON date_trunc('month', received_at) <= through_month),
    entries_so_far AS (
        SELECT through_month, 'PG-2' AS channel, code, amount
        FROM months JOIN ordered ON date_trunc('month', received_at) <= through_month
        UNION ALL
        SELECT m.through_month, 'PG-5', o.code, p.amount
        FROM months m JOIN paid p ON date_trunc('month', p.received_at) <= m.through_month
        LEFT JOIN orders_so_far o ON o.through_month = m.through_month AND o.request_no IS NOT DISTINCT FROM p.order_id)
SELECT through_month, head, asm, count(*) AS entries, {PG2_AMOUNT_SUM} AS pg2_amount, {PG5_AMOUNT_SUM} AS pg5_amount
FROM entries_so_far e LEFT JOIN account_hierarchy h ON e.code IS NOT DISTINCT FROM h.code
GROUP BY through_month, head, asm"""

ORDER_STATE_UPSERT_SQL = f"""
SELECT request_no, row_no, code, retailer, status, pg_type, coalesce({parse_amount_sql("amount")}, 0) AS amount,
       received_at, min(received_at) OVER request AS first_received_at, count(*) OVER request AS versions
FROM gateway_orders WHERE request_no IS NOT NULL
WINDOW request AS (PARTITION BY request_no)
QUALIFY row_number() OVER (PARTITION BY request_no {NEWEST_FIRST}) = 1"""
