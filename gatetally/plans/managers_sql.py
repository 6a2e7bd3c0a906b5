"""DuckDB SQL equivalents of the plans in :mod:`gatetally.plans.managers`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    HAS_MANAGER,
    PG2_AMOUNT_SUM,
    PG5_AMOUNT_SUM,
    MEASURE_AGGREGATES,
    money,
    parse_amount_sql,
    parse_timestamp_sql,
)

MANAGER_SUMMARY_SQL = f"""
WITH {ENTRY_CTES}
SELECT head, asm, {MEASURE_AGGREGATES}, pg2_amount > 0 OR pg5_amount > 0 AS active
FROM (SELECT DISTINCT head, asm FROM account_hierarchy WHERE {HAS_MANAGER}) LEFT JOIN ledger USING (head, asm)
GROUP BY head, asm"""

MANAGER_COVERAGE_SQL = f"""
WITH {ENTRY_CTES}
SELECT head, asm, count(DISTINCT code) AS accounts,
       count(DISTINCT code) FILTER (WHERE code IN (SELECT code FROM entries)) AS trading_accounts,
       accounts - trading_accounts AS idle_accounts, trading_accounts / nullif(accounts, 0) AS coverage
FROM account_hierarchy WHERE {HAS_MANAGER} GROUP BY head, asm"""

DAILY_MANAGER_BUSINESS_SQL = f"""
WITH {ENTRY_CTES},
    dated AS (
        SELECT *, received_at::DATE AS entry_day, date_trunc('month', received_at) AS month
        FROM ledger WHERE {HAS_MANAGER}),
    daily AS (
        SELECT head, asm, entry_day, month, {PG2_AMOUNT_SUM} AS pg2_amount, {PG5_AMOUNT_SUM} AS pg5_amount,
               count(DISTINCT retailer) AS outlets
        FROM dated GROUP BY ALL)
SELECT d.* EXCLUDE (month), {money("amount")} AS mtd_amount, count(DISTINCT retailer) AS mtd_outlets
FROM daily d JOIN dated e USING (head, asm, month) WHERE e.entry_day <= d.entry_day GROUP BY ALL"""

WEEKLY_MANAGER_RANKING_SQL = f"""
WITH {ENTRY_CTES},
    weekly AS (
        SELECT date_trunc('week', received_at)::DATE AS week_start, head, asm, {money("amount")} AS total_amount
        FROM ledger WHERE {HAS_MANAGER} GROUP BY ALL)
SELECT w.*, rank() OVER (peers ORDER BY w.total_amount DESC) AS rank_in_head,
       CASE WHEN sum(w.total_amount) OVER peers > 0
            THEN w.total_amount::DOUBLE / (sum(w.total_amount) OVER peers)::DOUBLE END AS head_share,
       w.total_amount - coalesce(p.total_amount, 0) AS amount_change
FROM weekly w LEFT JOIN weekly p ON (p.head, p.asm, p.week_start + 7) = (w.head, w.asm, w.week_start)
WINDOW peers AS (PARTITION BY w.week_start, w.head)"""

GATEWAY_SUCCESS_CUBE_SQL = f"""
WITH credited AS (
    SELECT pg_type, head, date_trunc('month', received_at)::DATE AS month_start, lower(status) = 'captured' AS captured,
           retailer, {parse_amount_sql("amount")} AS amount
    FROM gateway_orders o LEFT JOIN account_hierarchy h ON o.code IS NOT DISTINCT FROM h.code)
SELECT grouping(pg_type, head, month_start)::INT AS rolled_up, pg_type, head, month_start, count(*) AS order_count,
       count(*) FILTER (WHERE captured) AS captured_count, captured_count / order_count AS capture_rate,
       {money("amount", "captured")} AS captured_amount, count(DISTINCT retailer) FILTER (WHERE captured) AS outlets
FROM credited GROUP BY CUBE (pg_type, head, month_start) HAVING count(*) > 0"""

ORDER_RETRY_SESSIONS_SQL = f"""
WITH attempts AS (
        SELECT row_no, code, retailer, {parse_amount_sql("amount")} AS amount, {parse_timestamp_sql("added_at")} AS tried_at,
               coalesce(lower(status) = 'captured', false) AS captured
        FROM gateway_orders),
    paused AS (
        SELECT *, tried_at > INTERVAL 15 MINUTE
                      + lag(tried_at) OVER (PARTITION BY code, retailer, amount ORDER BY tried_at, row_no) AS pause
        FROM attempts WHERE code IS NOT NULL AND amount IS NOT NULL AND tried_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (WHERE pause)
                      OVER (PARTITION BY code, retailer, amount ORDER BY tried_at, row_no) AS session_no
        FROM paused)
SELECT first(row_no ORDER BY tried_at, row_no) AS first_row_no, code, retailer, amount, min(tried_at) AS started_at,
       max(tried_at) AS ended_at, count(*) AS attempts,
       CASE WHEN first(captured ORDER BY tried_at, row_no) THEN 'first_try' WHEN bool_or(captured) THEN 'recovered'
            ELSE 'lost' END AS outcome
FROM numbered GROUP BY code, retailer, amount, session_no"""

LATE_ORDER_RESTATEMENT_SQL = f"""
WITH {ENTRY_CTES},
    dated AS (SELECT *, ({parse_timestamp_sql("added_at")})::DATE AS order_day FROM ordered),
    arrivals AS (
        SELECT order_day, greatest(received_at::DATE - order_day, 0)::INT AS days_late, count(*) AS order_count,
               {money("amount")} AS amount
        FROM dated WHERE order_day IS NOT NULL GROUP BY ALL)
SELECT *, sum(amount) OVER (PARTITION BY order_day ORDER BY days_late) AS known_amount,
       sum(amount) OVER (PARTITION BY order_day) - known_amount AS outstanding_amount
FROM arrivals"""

_OUTLET_KINDS = ("new", "returned", "kept", "lost")

MANAGER_GROWTH_BRIDGE_SQL = f"""
WITH {ENTRY_CTES},
    monthly AS (
        SELECT head, asm, retailer, date_trunc('month', received_at)::DATE AS month_start, sum(amount) AS money
        FROM ledger WHERE {HAS_MANAGER} AND retailer IS NOT NULL GROUP BY ALL),
    carried AS (
        SELECT head, asm, retailer, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, money AS earlier
        FROM monthly),
    firsts AS (SELECT head, asm, retailer, min(month_start) AS first_month FROM monthly GROUP BY ALL),
    compared AS (
        SELECT *, CASE WHEN money IS NULL THEN 'lost' WHEN earlier IS NOT NULL THEN 'kept'
                       WHEN month_start = first_month THEN 'new' ELSE 'returned' END AS kind,
               coalesce(money, 0) - coalesce(earlier, 0) AS change
        FROM monthly FULL JOIN carried USING (head, asm, retailer, month_start) JOIN firsts USING (head, asm, retailer))
SELECT head, asm, month_start, {money("earlier")} AS previous_amount, {money("money")} AS total_amount,
       {", ".join(f"count(*) FILTER (WHERE kind = '{kind}') AS {kind}_outlets" for kind in _OUTLET_KINDS)},
       {", ".join(f"{money('change', f'kind = {kind!r}')} AS {kind}_change" for kind in _OUTLET_KINDS)}
FROM compared WHERE month_start <= (SELECT max(month_start) FROM monthly) GROUP BY ALL"""
