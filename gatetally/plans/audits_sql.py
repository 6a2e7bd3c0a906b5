"""DuckDB SQL equivalents of the plans in :mod:`gatetally.plans.audits`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    HAS_MANAGER,
    NEWEST_FIRST,
    PG2_AMOUNT_SUM,
    PG5_AMOUNT_SUM,
    REPORT_CTES,
    UNMATCHED_CTES,
    money,
    parse_amount_sql,
    parse_timestamp_sql,
)

UNMATCHED_AGEING_SQL = f"""
WITH {UNMATCHED_CTES},
    daily AS (
        SELECT reason, received_at::DATE AS payment_day, count(*) AS entries, {money("amount")} AS amount
        FROM unmatched GROUP BY ALL)
SELECT reason, payment_day, ((SELECT max(received_at)::DATE FROM payments) - payment_day)::INT AS age_days, entries,
       amount, sum(amount) OVER (PARTITION BY reason ORDER BY payment_day) AS backlog_amount
FROM daily"""

MONEY_BRIDGE_SQL = f"""
WITH {REPORT_CTES},
    sources AS (
        SELECT 'PG-2' AS channel, {money("amount")} AS source_amount FROM ordered
        UNION ALL SELECT 'PG-5', {money("amount")} FROM paid),
    split AS (
        SELECT channel, source_amount, {money("amount")} - source_amount AS repeat_amount,
               {money("amount", "head IS NULL")} AS null_head_amount,
               {money("amount", "head IS NOT NULL AND asm IS NULL")} AS null_asm_amount,
               {money("amount", f"{HAS_MANAGER} AND scope IS NULL")} AS inactive_amount,
               {money("amount", "scope IS NOT NULL")} AS detail_amount
        FROM sources LEFT JOIN ledger USING (channel) LEFT JOIN detail USING (head, asm)
        GROUP BY channel, source_amount)
SELECT *, CASE WHEN EXISTS (SELECT * FROM detail)
               THEN detail_amount + CASE WHEN channel = 'PG-5' THEN null_head_amount ELSE 0 END END AS grand_amount
FROM split"""

UNMAPPED_ACCOUNTS_SQL = f"""
WITH {ENTRY_CTES}
SELECT code,
       CASE WHEN NOT EXISTS (SELECT * FROM account_hierarchy h WHERE h.code = e.code) THEN 'unknown_code'
            WHEN EXISTS (SELECT * FROM account_hierarchy h WHERE h.code = e.code AND head IS NOT NULL) THEN 'null_asm'
            ELSE 'null_head' END AS reason,
       count(*) AS entries, {PG2_AMOUNT_SUM} AS pg2_amount, {PG5_AMOUNT_SUM} AS pg5_amount, max(received_at) AS last_received_at
FROM entries e
WHERE code IS NOT NULL AND NOT EXISTS (SELECT * FROM account_hierarchy h WHERE h.code = e.code AND {HAS_MANAGER})
GROUP BY code"""

REPEATED_KEY_AUDIT_SQL = f"""
WITH {ENTRY_CTES},
    repeated AS (
        SELECT 'code' AS key_name, code AS key_value, count(*) AS copies, count(DISTINCT [head, asm]) AS variants
        FROM account_hierarchy GROUP BY code
        UNION ALL
        SELECT 'request_no', request_no, count(*), count(DISTINCT [code, retailer])
        FROM gateway_orders GROUP BY request_no),
    affected AS (
        SELECT 'code' AS key_name, code AS key_value, amount FROM ordered
        UNION ALL SELECT 'request_no', order_id, amount FROM paid)
SELECT r.*, count(amount) AS affected_rows, {money("amount * (copies - 1)")} AS extra_amount
FROM repeated r LEFT JOIN affected a ON a.key_name = r.key_name AND a.key_value IS NOT DISTINCT FROM r.key_value
WHERE copies > 1 GROUP BY ALL"""

DUPLICATE_PAYMENTS_SQL = f"""
WITH accepted AS (
    SELECT * REPLACE ({parse_amount_sql("amount")} AS amount) FROM payments
    WHERE pg_type = 'PG-5' AND lower(status) = 'accepted')
SELECT row_no, order_id, amount, first_value(row_no) OVER copies AS first_row_no, row_number() OVER copies AS copy_no,
       (epoch_us(received_at) - epoch_us(lag(received_at) OVER copies)) // 1000000 AS seconds_since_previous,
       source_file = first_value(source_file) OVER copies AS same_file
FROM accepted WHERE order_id IS NOT NULL AND amount IS NOT NULL
WINDOW copies AS (PARTITION BY order_id, amount ORDER BY received_at, row_no)
QUALIFY copy_no > 1"""

_PAID_PER_REQUEST = f"""(
    SELECT order_id AS request_no, count(*) AS payments, {money("amount")} AS paid FROM paid
    WHERE order_id IS NOT NULL GROUP BY order_id)"""

ORDER_PAYMENT_BALANCE_SQL = f"""
WITH {ENTRY_CTES},
    latest AS (
        SELECT request_no, coalesce(pg_type = 'PG-5' AND lower(status) = 'captured', false) AS due,
               coalesce({parse_amount_sql("amount")}, 0) AS asked
        FROM gateway_orders WHERE request_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_no {NEWEST_FIRST}) = 1)
SELECT request_no, CASE WHEN due THEN asked ELSE 0 END AS due_amount, coalesce(payments, 0) AS payment_count,
       coalesce(paid, 0) AS paid_amount, paid_amount - due_amount AS difference,
       CASE WHEN due IS NULL THEN 'no_order' WHEN NOT due THEN 'not_due' WHEN payments IS NULL THEN 'unpaid'
            WHEN difference = 0 THEN 'settled' WHEN difference < 0 THEN 'short' ELSE 'over' END AS outcome
FROM latest FULL JOIN {_PAID_PER_REQUEST} USING (request_no)
WHERE due OR payments > 0"""

DOUBLE_COUNTED_ORDERS_SQL = f"""
WITH {ENTRY_CTES}
SELECT request_no, count(*) AS order_count, {money("amount")} AS pg2_amount, payments AS payment_count,
       paid AS pg5_amount, pg2_amount = paid AS same_amount
FROM ordered JOIN {_PAID_PER_REQUEST} USING (request_no) GROUP BY request_no, payments, paid"""

SETTLEMENT_SPEED_SQL = f"""
WITH {ENTRY_CTES},
    latest AS (
        SELECT *, coalesce({parse_timestamp_sql("added_at")}, received_at) AS placed_at
        FROM gateway_orders WHERE request_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_no {NEWEST_FIRST}) = 1),
    due AS (
        SELECT placed_at, (SELECT min(received_at) FROM paid WHERE order_id = request_no) AS paid_at
        FROM latest WHERE pg_type = 'PG-5' AND lower(status) = 'captured')
SELECT date_trunc('week', placed_at)::DATE AS week_start, count(*) AS due_requests,
       count(*) FILTER (WHERE paid_at <= placed_at + INTERVAL 15 MINUTE) AS paid_within_15m,
       count(*) FILTER (WHERE paid_at <= placed_at + INTERVAL 1 HOUR) AS paid_within_1h,
       count(*) FILTER (WHERE paid_at <= placed_at + INTERVAL 1 DAY) AS paid_within_1d,
       count(paid_at) AS paid_requests, paid_requests / due_requests AS paid_share
FROM due GROUP BY week_start"""

_AMOUNT_WITHOUT_CURRENCY = r"regexp_replace(amount, '\p{Sc}', '', 'g')"
_GROUPED_DIGITS = r" *[+-]?([1-9]\d?\d?(,\d\d\d)+|[1-9]\d?(,\d\d)+,\d\d\d)(\.\d*)? *"
_NORMALIZED_AMOUNT = f"if(regexp_full_match({_AMOUNT_WITHOUT_CURRENCY}, '{_GROUPED_DIGITS}'), replace({_AMOUNT_WITHOUT_CURRENCY}, ',', ''), {_AMOUNT_WITHOUT_CURRENCY})"

NEAR_MISS_TRANSACTIONS_SQL = f"""
WITH transactions AS (
    SELECT 'PG-2' AS channel, 'captured' AS wanted, pg_type, status, amount FROM gateway_orders
    UNION ALL SELECT 'PG-5', 'accepted', pg_type, status, amount FROM payments)
SELECT channel,
       CASE WHEN pg_type <> channel THEN 'gateway' WHEN lower(status) <> wanted THEN 'status'
            WHEN trim(coalesce(amount, ''), ' ') = '' THEN 'no_amount'
            WHEN {parse_amount_sql("amount")} IS NULL THEN 'amount' END AS defect,
       pg_type, status, count(*) AS row_count, {money(parse_amount_sql(_NORMALIZED_AMOUNT))} AS missed_amount,
       count(*) - count({parse_amount_sql(_NORMALIZED_AMOUNT)}) AS unreadable_rows
FROM transactions
WHERE regexp_replace(lower(pg_type), '[^a-z0-9]', '', 'g') = replace(lower(channel), '-', '')
  AND regexp_replace(lower(status), '[^a-z0-9]', '', 'g') = wanted AND defect IS NOT NULL
GROUP BY ALL"""

SPLIT_MANAGERS_SQL = f"""
WITH {ENTRY_CTES},
    spelled AS (
        SELECT head, asm, count(DISTINCT code) AS accounts,
               (SELECT {money("amount")} FROM ledger l WHERE l.head = h.head AND l.asm = h.asm) AS total_amount,
               [trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') FOR name IN [head, asm]] AS person
        FROM account_hierarchy h WHERE {HAS_MANAGER} GROUP BY head, asm),
    people AS (
        SELECT person, first(head ORDER BY accounts DESC, head, asm) AS usual_head,
               first(asm ORDER BY accounts DESC, head, asm) AS usual_asm, count(*) AS spellings,
               sum(total_amount) AS combined_amount
        FROM spelled GROUP BY person)
SELECT * EXCLUDE (person) FROM spelled JOIN people USING (person) WHERE spellings > 1"""

ORPHAN_PAYMENT_CANDIDATES_SQL = f"""
WITH {ENTRY_CTES},
    requests AS (
        SELECT DISTINCT request_no, ltrim(upper(regexp_replace(request_no, '[^A-Za-z0-9]', '', 'g')), '0') AS meant
        FROM gateway_orders),
    orphans AS (
        SELECT request_no AS order_id, payments, paid,
               ltrim(upper(regexp_replace(request_no, '[^A-Za-z0-9]', '', 'g')), '0') AS typed
        FROM {_PAID_PER_REQUEST} ANTI JOIN requests USING (request_no))
SELECT order_id, request_no, levenshtein(typed, meant)::INT AS distance, payments AS payment_count, paid AS amount
FROM orphans JOIN requests ON length(meant) BETWEEN length(typed) - 1 AND length(typed) + 1
WHERE typed <> '' AND meant <> '' AND levenshtein(typed, meant) <= 1"""

AMOUNT_OUTLIERS_SQL = f"""
WITH {ENTRY_CTES},
    sorted AS (
        SELECT code, count(*) AS n, list(amount ORDER BY amount) AS amounts
        FROM entries WHERE amount > 0 GROUP BY code),
    quartiles AS (SELECT code, amounts[(n + 3) // 4] AS q1, amounts[(3 * n + 3) // 4] AS q3 FROM sorted WHERE n >= 20)
SELECT channel, source_row_no, code, amount, q1, q3 FROM entries JOIN quartiles USING (code)
WHERE amount > q3 + 3 * (q3 - q1)"""

PAYMENT_AUDIT_SAMPLE_SQL = f"""
WITH {ENTRY_CTES},
    running AS (
        SELECT row_no, order_id, amount, sum(amount) OVER (ORDER BY row_no) AS cumulative_amount
        FROM paid WHERE amount > 0),
    points AS (SELECT (2 * k - 1) * (SELECT sum(amount) FROM running) AS point FROM range(1, 201) t(k))
SELECT r.*, count(*)::INT AS hits
FROM running r JOIN points ON point > 400 * (cumulative_amount - amount) AND point <= 400 * cumulative_amount
GROUP BY ALL"""
