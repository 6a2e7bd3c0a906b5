"""DuckDB SQL fragments shared across jobs. They use plain row-level logic and are not optimized for scale."""


def parse_amount_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST(trim({column}) AS DECIMAL(20,4)) END"


def parse_timestamp_sql(column: str) -> str:
    return rf"""CASE
        WHEN {column} LIKE '0000%' OR {column} LIKE '__/__/0000%' THEN NULL
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN TRY_CAST({column} AS TIMESTAMP)
        WHEN regexp_full_match({column}, '\d\d/\d\d/\d{{4}} \d\d:\d\d') THEN try_strptime({column}, '%m/%d/%Y %H:%M')
    END"""


def money(column: str, condition: str = "true") -> str:
    """Return SQL that sums ``column`` over rows matching ``condition``, defaulting to zero."""
    return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)::DECIMAL(38,4)"


PG2_AMOUNT_SUM = money("amount", "channel = 'PG-2'")
PG5_AMOUNT_SUM = money("amount", "channel = 'PG-5'")
HAS_MANAGER = "head IS NOT NULL AND asm IS NOT NULL"
NEWEST_FIRST = "ORDER BY received_at DESC, row_no DESC"

MEASURE_AGGREGATES = f"""
    {PG2_AMOUNT_SUM} AS pg2_amount, count(DISTINCT retailer) FILTER (WHERE channel = 'PG-2') AS pg2_outlets,
    {PG5_AMOUNT_SUM} AS pg5_amount, count(DISTINCT retailer) FILTER (WHERE channel = 'PG-5') AS pg5_outlets,
    {money("amount")} AS total_amount, count(DISTINCT retailer) AS total_outlets"""

FIRST_ORDER_DATE = f"""(
    SELECT day FROM (SELECT row_no, ({parse_timestamp_sql("added_at")})::DATE AS day FROM gateway_orders)
    WHERE day IS NOT NULL ORDER BY row_no LIMIT 1)"""
REPORT_DATE = f"coalesce({FIRST_ORDER_DATE}, current_date)"
TITLE_EXPR = "'ASM WISE PG BUSINESS WITH MERCHANT COUNT ' || upper(strftime(report_date, '%d %b %Y'))"


def build_entry_ctes(
    orders: str = "gateway_orders",
    payments: str = "payments",
    hierarchy: str = "account_hierarchy",
    gateways: tuple[str, str] = ("PG-2", "PG-5"),
    equals: str = "IS NOT DISTINCT FROM",
) -> str:
    """Build the ``ordered``, ``paid``, ``linked``, ``entries`` and ``ledger`` CTEs."""
    amount_expr = f"coalesce({parse_amount_sql('amount')}, 0) AS amount"
    return f"""
    ordered AS (
        SELECT * REPLACE ({amount_expr}) FROM {orders} WHERE pg_type = '{gateways[0]}' AND lower(status) = 'captured'),
    paid AS (
        SELECT * REPLACE ({amount_expr}) FROM {payments} WHERE pg_type = '{gateways[1]}' AND lower(status) = 'accepted'),
    linked AS (
        SELECT p.row_no AS payment_row_no, o.row_no AS order_row_no, p.order_id, o.code, o.retailer, p.amount,
               p.received_at
        FROM paid p LEFT JOIN {orders} o ON p.order_id {equals} o.request_no),
    entries AS (
        SELECT 'PG-2' AS channel, row_no AS source_row_no, received_at, code, retailer, amount FROM ordered
        UNION ALL
        SELECT 'PG-5', payment_row_no, received_at, code, retailer, amount FROM linked),
    ledger AS (SELECT e.*, h.head, h.asm FROM entries e LEFT JOIN {hierarchy} h ON e.code {equals} h.code)"""


def build_report_ctes(scope_expr: str = "'all'") -> str:
    """Build the CTEs that aggregate ``ledger`` into ``report``, with one report per value of ``scope_expr``."""

    def build_totals(unmatched_expr: str) -> str:
        return f"""{money("pg2_amount")} AS pg2_amount, sum(pg2_outlets)::BIGINT AS pg2_outlets,
            {money("pg5_amount")} + {unmatched_expr} AS pg5_amount, sum(pg5_outlets)::BIGINT AS pg5_outlets,
            {money("total_amount")} + {unmatched_expr} AS total_amount, sum(total_outlets)::BIGINT AS total_outlets"""

    return f"""
    summary AS (SELECT {scope_expr} AS scope, head, asm, {MEASURE_AGGREGATES} FROM ledger GROUP BY ALL),
    detail AS (SELECT * FROM summary WHERE {HAS_MANAGER} AND (pg2_amount > 0 OR pg5_amount > 0)),
    unmatched AS (SELECT scope, {money("pg5_amount", "head IS NULL")} AS unmatched FROM summary GROUP BY scope),
    lines AS (
        SELECT head AS sort_head, 'detail' AS row_kind, * FROM detail
        UNION ALL
        SELECT head, 'subtotal', scope, head || ' Total', '', {build_totals("0")} FROM detail GROUP BY scope, head
        UNION ALL
        SELECT NULL, 'grand_total', scope, 'Grand Total', '', {build_totals("unmatched")}
        FROM detail JOIN unmatched USING (scope) GROUP BY scope, unmatched),
    report AS (
        SELECT row_number() OVER (PARTITION BY scope ORDER BY sort_head NULLS LAST, row_kind, asm) AS row_order,
               * EXCLUDE (sort_head)
        FROM lines)"""


ENTRY_CTES = build_entry_ctes()
REPORT_CTES = f"{ENTRY_CTES}, {build_report_ctes()}"

UNMATCHED_CTES = f"""{ENTRY_CTES},
    unmatched AS (
        SELECT l.*, CASE WHEN order_row_no IS NULL THEN 'no_order' WHEN listed IS NULL THEN 'unknown_code'
                         ELSE 'null_head' END AS reason
        FROM linked l LEFT JOIN (SELECT *, true AS listed FROM account_hierarchy) h
            ON l.code IS NOT DISTINCT FROM h.code
        WHERE h.head IS NULL)"""

SHEETS_SUBQUERY = """(
    SELECT * REPLACE (coalesce(headers, []) AS headers), [lower(h) FOR h IN coalesce(headers, [])] AS lowered
    FROM export_sheets)"""

SHEET_FEED_CTES = f"""
    sheet_cells AS (SELECT * FROM sheet_rows JOIN {SHEETS_SUBQUERY} USING (sheet_id)),
    sheet_orders AS (
        SELECT sheet_id, row_no, cells[list_position(headers, 'RequestNo')] AS request_no,
               cells[list_position(headers, 'code')] AS code, cells[list_position(headers, 'Retailer')] AS retailer,
               cells[list_position(lowered, 'status')] AS status, cells[list_position(lowered, 'pgtype')] AS pg_type,
               cells[list_position(lowered, 'amount')] AS amount,
               cells[list_position(lowered, 'addeddate')] AS added_at, received_at
        FROM sheet_cells
        WHERE feed = 'orders' AND list_has_all(headers, ['RequestNo', 'code', 'Retailer'])
          AND list_has_all(lowered, ['status', 'pgtype', 'amount'])),
    sheet_payments AS (
        SELECT sheet_id, row_no, cells[list_position(headers, 'Order Id')] AS order_id,
               cells[list_position(headers, 'Status')] AS status,
               cells[list_position(headers, 'Total Amount')] AS amount,
               CASE WHEN list_contains(headers, 'PGType') THEN cells[list_position(headers, 'PGType')]
                    ELSE 'PG-5' END AS pg_type, received_at
        FROM sheet_cells WHERE feed = 'payments' AND list_has_all(headers, ['Order Id', 'Status', 'Total Amount'])),
    sheet_hierarchy AS (
        SELECT sheet_id, row_no, cells[list_position(headers, 'code')] AS code,
               cells[list_position(headers, 'head')] AS head, cells[list_position(headers, 'asmname')] AS asm,
               cells[list_position(headers, 'parentcode')] AS parent_code
        FROM sheet_cells
        WHERE feed = 'hierarchy' AND list_has_all(headers, ['code', 'head', 'asmname', 'parentcode']))"""
