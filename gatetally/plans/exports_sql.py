"""DuckDB SQL equivalents of the plans in :mod:`gatetally.plans.exports`."""

from gatetally.plans.shared_sql import (
    SHEET_FEED_CTES,
    SHEETS_SUBQUERY,
    TITLE_EXPR,
    money,
    parse_amount_sql,
    parse_timestamp_sql,
)

VALIDATE_COLUMNS_SQL = f"""
WITH rules(feed, names, match_rule) AS (VALUES
        ('hierarchy', ['code', 'head', 'asmname', 'parentcode'], 'exact'),
        ('orders', ['RequestNo', 'code', 'Retailer'], 'exact'),
        ('orders', ['status', 'PGType', 'amount'], 'any_case'),
        ('payments', ['Order Id', 'Status', 'Total Amount'], 'exact')),
    required AS (SELECT feed, unnest(names) AS missing_column, match_rule FROM rules)
SELECT sheet_id, feed, source_file, missing_column, match_rule
FROM {SHEETS_SUBQUERY} JOIN required USING (feed)
WHERE NOT CASE WHEN match_rule = 'exact' THEN list_contains(headers, missing_column)
               ELSE list_contains(lowered, lower(missing_column)) END"""

LOAD_ORDER_EXPORTS_SQL = f"""
WITH {SHEET_FEED_CTES}
SELECT * EXCLUDE (received_at)
    REPLACE (coalesce({parse_amount_sql("amount")}, 0) AS amount, {parse_timestamp_sql("added_at")} AS added_at)
FROM sheet_orders"""

LOAD_PAYMENT_EXPORTS_SQL = f"""
WITH {SHEET_FEED_CTES}
SELECT * EXCLUDE (received_at) REPLACE (coalesce({parse_amount_sql("amount")}, 0) AS amount),
       coalesce(pg_type = 'PG-5' AND lower(status) = 'accepted', false) AS accepted_pg5
FROM sheet_payments"""

LOAD_HIERARCHY_EXPORTS_SQL = f"""
WITH {SHEET_FEED_CTES}
SELECT *, CASE WHEN code IS NULL THEN 'null_code' WHEN count(*) OVER (PARTITION BY code) > 1 THEN 'repeated_code'
               WHEN head IS NULL THEN 'null_head' WHEN asm IS NULL THEN 'null_asm' END AS issue
FROM sheet_hierarchy"""

RESOLVE_AMOUNT_COLUMN_SQL = f"""
WITH sheets AS (SELECT * FROM export_sheets WHERE feed = 'payments'),
    names AS (SELECT sheet_id, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS col_no FROM sheets),
    ranked AS (
        SELECT *, CASE WHEN header = 'Total Amount' THEN 1 WHEN contains(lower(header), 'total') THEN 2
                       ELSE 3 END AS fit
        FROM names WHERE contains(lower(header), 'amount')),
    chosen AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY fit, col_no) = 1)
SELECT sheet_id, coalesce(['exact', 'total_amount', 'amount'][fit], 'none') AS match_rule, header, col_no,
       count(row_no) AS row_count,
       CASE WHEN col_no IS NOT NULL THEN {money(parse_amount_sql("cells[col_no]"))} END AS control_total
FROM sheets LEFT JOIN chosen USING (sheet_id) LEFT JOIN sheet_rows USING (sheet_id)
GROUP BY sheet_id, fit, header, col_no"""

TYPED_ORDERS_SQL = f"""
SELECT row_no, request_no, code, retailer, lower(coalesce(o.status, '')) AS status, pg_type,
       coalesce({parse_amount_sql("o.amount")}, 0) AS amount,
       {parse_amount_sql("o.amount")} IS NOT NULL AS amount_readable,
       {parse_timestamp_sql("o.added_at")} AS added_at
FROM gateway_orders o"""

EXPORT_REPORT_DATES_SQL = f"""
WITH dated AS (SELECT *, ({parse_timestamp_sql("added_at")})::DATE AS day FROM gateway_orders),
    firsts AS (
        SELECT source_file, first(day ORDER BY day IS NULL, row_no) AS first_day,
               coalesce(first_day, max(received_at)::DATE) AS report_date
        FROM dated GROUP BY source_file)
SELECT source_file, report_date, {TITLE_EXPR} AS title, first_day IS NULL AS used_fallback, count(*) AS row_count,
       count(*) FILTER (WHERE day <> report_date) AS other_day_rows
FROM dated JOIN firsts USING (source_file) GROUP BY ALL"""

_PROFILED_COLUMNS = {
    "gateway_orders": [
        "request_no",
        "code",
        "retailer",
        "status",
        "pg_type",
        "amount",
        "added_at",
    ],
    "payments": ["order_id", "status", "amount", "pg_type"],
    "account_hierarchy": ["code", "head", "asm", "parent_code"],
}
_UNPARSEABLE_COUNT_EXPRS = {
    "amount": f"count(amount) - count({parse_amount_sql('amount')})",
    "added_at": f"count(added_at) - count({parse_timestamp_sql('added_at')})",
}

FEED_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER (WHERE trim({column}, ' ') = '') AS blank_count,
           count(*) FILTER (WHERE trim({column}, ' ') NOT IN ('', {column})) AS padded_count,
           count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length,
           {_UNPARSEABLE_COUNT_EXPRS.get(column, "NULL::BIGINT")} AS unreadable_count
    FROM {table}"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns
)

RESENT_EXPORTS_SQL = f"""
WITH contents AS (
        SELECT 'orders' AS feed, source_file, received_at, amount,
               [request_no, code, retailer, status, pg_type, amount, added_at] AS content
        FROM gateway_orders
        UNION ALL
        SELECT 'payments', source_file, received_at, amount, [order_id, status, amount, pg_type] FROM payments),
    exports AS (
        SELECT feed, source_file, min(received_at) AS arrived, list(content ORDER BY content) AS content,
               count(*) AS row_count, {money(parse_amount_sql("amount"))} AS amount
        FROM contents GROUP BY feed, source_file)
SELECT feed, source_file,
       first_value(source_file) OVER (PARTITION BY feed, content ORDER BY arrived, source_file) AS original_file,
       row_count, amount
FROM exports QUALIFY source_file <> original_file"""

EXPORT_LAYOUTS_SQL = f"""
WITH layouts AS (
        SELECT min(sheet_id) AS first_sheet_id, feed, headers, count(*) AS sheets,
               min(received_at) AS first_received_at, max(received_at) AS last_received_at
        FROM {SHEETS_SUBQUERY} GROUP BY feed, headers),
    compared AS (
        SELECT *, row_number() OVER commonest = 1 AS is_usual, first_value(headers) OVER commonest AS usual
        FROM layouts WINDOW commonest AS (PARTITION BY feed ORDER BY sheets DESC, first_sheet_id))
SELECT * EXCLUDE (usual),
       list_sort(list_distinct([h FOR h IN headers IF NOT list_contains(usual, h)])) AS added,
       list_sort(list_distinct([h FOR h IN usual IF NOT list_contains(headers, h)])) AS dropped
FROM compared"""
