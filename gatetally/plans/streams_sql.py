"""DuckDB SQL equivalents of the final output tables of :mod:`gatetally.plans.streams`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    HAS_MANAGER,
    REPORT_CTES,
    money,
    parse_timestamp_sql,
)

STREAM_RECONCILIATION_REPORT_SQL = (
    f"WITH {REPORT_CTES} SELECT * EXCLUDE (scope, row_order) FROM report"
)

_CREDITED = f"""{ENTRY_CTES},
    credited AS (
        SELECT o.*, head, asm, {parse_timestamp_sql("added_at")} AS placed_at
        FROM ordered o JOIN account_hierarchy h ON o.code IS NOT DISTINCT FROM h.code WHERE {HAS_MANAGER})"""

STREAM_MANAGER_DAILY_TOTALS_SQL = f"""
WITH {_CREDITED}
SELECT placed_at::DATE AS order_day, head, asm, count(*) AS order_count, {money("amount")} AS amount,
       count(DISTINCT retailer) AS outlets
FROM credited WHERE received_at <= placed_at + INTERVAL 48 HOUR GROUP BY ALL"""

STREAM_OUTLET_ACTIVATIONS_SQL = f"""
WITH {_CREDITED}
SELECT date_trunc('month', received_at)::DATE AS month_start, head, asm, retailer, received_at AS activated_at, row_no,
       amount
FROM credited WHERE retailer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month_start, head, asm, retailer ORDER BY received_at, row_no) = 1"""

STREAM_PAYMENT_MATCHING_SQL = f"""
WITH {ENTRY_CTES}
SELECT p.row_no AS payment_row_no, o.row_no AS order_row_no, order_id, code, retailer, p.amount,
       o.row_no IS NULL AS alert
FROM paid p LEFT JOIN gateway_orders o
    ON o.request_no = p.order_id
   AND o.received_at BETWEEN p.received_at - INTERVAL 7 DAY AND p.received_at + INTERVAL 1 HOUR"""

# Which duplicate is kept depends on batch boundaries; this query assumes the backlog fits in one micro-batch.
STREAM_PAYMENT_DEDUP_SQL = """
SELECT order_id, status, amount, pg_type, row_no, received_at FROM payments WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, status, amount, pg_type ORDER BY row_no) = 1"""

STREAM_GATEWAY_HEALTH_SQL = """
WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           pg_type, status
    FROM gateway_orders WHERE pg_type IS NOT NULL)
SELECT window_start, pg_type, count(*) AS order_count,
       count(*) FILTER (WHERE lower(status) = 'captured') AS captured_count,
       captured_count / order_count AS capture_rate, order_count >= 10 AND 2 * captured_count < order_count AS alert
FROM windows GROUP BY window_start, pg_type"""

STREAM_FAILURE_ALERTS_SQL = """
WITH numbered AS (
        SELECT code, row_no, received_at, coalesce(lower(status) = 'failed', false) AS failed,
               row_number() OVER (PARTITION BY code ORDER BY received_at, row_no) AS place,
               row_number() OVER (PARTITION BY code, failed ORDER BY received_at, row_no) AS place_among_same,
               count(*) OVER (PARTITION BY code) AS last_place
        FROM gateway_orders WHERE code IS NOT NULL)
SELECT first(row_no ORDER BY place) AS first_row_no, code, list(received_at ORDER BY place)[3] AS alerted_at,
       max(received_at) AS last_failed_at, count(*) AS failures, bool_or(place = last_place) AS still_open
FROM numbered WHERE failed GROUP BY code, place - place_among_same HAVING count(*) >= 3"""
