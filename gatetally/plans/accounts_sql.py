"""DuckDB SQL equivalents of the plans in :mod:`gatetally.plans.accounts`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    HAS_MANAGER,
    NEWEST_FIRST,
    PG2_AMOUNT_SUM,
    PG5_AMOUNT_SUM,
    MEASURE_AGGREGATES,
    money,
)

_UPDATES = f"""
    changes AS (
        SELECT * REPLACE (coalesce(removed, false) AS removed) FROM hierarchy_updates WHERE code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY code, received_at ORDER BY row_no DESC) = 1),
    latest AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY code {NEWEST_FIRST}) = 1)"""

HIERARCHY_UPSERT_SQL = f"""
WITH {_UPDATES}
SELECT code, head, asm, parent_code, received_at AS updated_at FROM latest WHERE NOT removed
UNION ALL SELECT *, NULL FROM account_hierarchy ANTI JOIN latest USING (code)"""

HIERARCHY_HISTORY_SQL = f"""
WITH {_UPDATES},
    versions AS (
        SELECT code, received_at AS valid_from, head, asm, parent_code FROM changes WHERE NOT removed
        UNION SELECT code, NULL, head, asm, parent_code FROM account_hierarchy WHERE code IS NOT NULL)
SELECT v.*, min(c.received_at) AS valid_to, min(c.received_at) IS NULL AS is_current
FROM versions v LEFT JOIN changes c ON c.code = v.code AND c.received_at > coalesce(v.valid_from, '-infinity')
GROUP BY ALL"""

AS_OF_ATTRIBUTION_SQL = f"""
WITH {ENTRY_CTES}, {_UPDATES},
    held AS (
        SELECT e.*, c.removed, c.head, c.asm
        FROM entries e ASOF LEFT JOIN changes c ON e.code = c.code AND e.received_at >= c.received_at),
    credited AS (
        SELECT channel, retailer, amount, head, asm FROM held WHERE NOT removed
        UNION ALL SELECT channel, retailer, amount, NULL, NULL FROM held WHERE removed
        UNION ALL SELECT channel, retailer, amount, h.head, h.asm
        FROM held LEFT JOIN account_hierarchy h ON held.code IS NOT DISTINCT FROM h.code WHERE removed IS NULL)
SELECT head, asm, {MEASURE_AGGREGATES} FROM credited GROUP BY head, asm"""

REASSIGNMENT_RESTATEMENT_SQL = f"""
WITH {ENTRY_CTES}, {_UPDATES},
    moves AS (
        SELECT DISTINCT code, h.head AS old_head, h.asm AS old_asm, CASE WHEN NOT removed THEN l.head END AS new_head,
               CASE WHEN NOT removed THEN l.asm END AS new_asm
        FROM latest l LEFT JOIN account_hierarchy h USING (code))
SELECT old_head, old_asm, new_head, new_asm, count(DISTINCT code) AS accounts, {PG2_AMOUNT_SUM} AS pg2_amount,
       {PG5_AMOUNT_SUM} AS pg5_amount
FROM moves JOIN entries USING (code)
WHERE old_head IS DISTINCT FROM new_head OR old_asm IS DISTINCT FROM new_asm GROUP BY ALL"""

_WALKS = """
    accounts AS (
        SELECT code, min(parent_code) FILTER (WHERE parent_code <> code) AS parent_code
        FROM account_hierarchy WHERE code IS NOT NULL GROUP BY code),
    walks AS (
        SELECT code, code AS reached, parent_code AS above, [code] AS visited FROM accounts
        UNION ALL
        SELECT w.code, a.code, a.parent_code, list_append(visited, a.code)
        FROM walks w JOIN accounts a ON a.code = w.above WHERE NOT list_contains(visited, a.code))"""

ACCOUNT_ANCESTRY_SQL = f"""
WITH RECURSIVE {_WALKS},
    ends AS (SELECT w.* FROM walks w ANTI JOIN accounts a ON a.code = w.above)
SELECT code, parent_code, reached AS top_code, (len(visited) - 1)::INT AS depth,
       CASE WHEN reached IS NULL THEN 'ring' WHEN above IS NULL THEN 'root' ELSE 'unknown_parent' END AS ending
FROM accounts LEFT JOIN ends USING (code)"""

INHERITED_MANAGERS_SQL = f"""
WITH RECURSIVE {_WALKS},
    mapped AS (
        SELECT code, head, asm FROM account_hierarchy WHERE {HAS_MANAGER}
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY head, asm) = 1),
    nearest AS (
        SELECT w.code, reached AS from_code, (len(visited) - 1)::INT AS hops, head, asm
        FROM walks w JOIN mapped m ON m.code = w.reached
        QUALIFY row_number() OVER (PARTITION BY w.code ORDER BY hops) = 1)
SELECT code, from_code, hops, head, asm FROM accounts ANTI JOIN mapped USING (code) LEFT JOIN nearest USING (code)"""

DISTRIBUTOR_ROLLUP_SQL = f"""
WITH RECURSIVE {ENTRY_CTES}, {_WALKS}
SELECT reached AS code, count(DISTINCT w.code) AS network_accounts, {money("amount", "w.code = reached")} AS own_amount,
       {PG2_AMOUNT_SUM} AS pg2_amount, {PG5_AMOUNT_SUM} AS pg5_amount
FROM walks w LEFT JOIN entries e ON e.code = w.code GROUP BY reached"""

MERCHANT_GROUPS_SQL = """
WITH RECURSIVE
    links AS (
        SELECT DISTINCT code, retailer FROM gateway_orders WHERE trim(code, ' ') <> '' AND trim(retailer, ' ') <> ''),
    neighbours AS (SELECT DISTINCT a.code, b.code AS other FROM links a JOIN links b USING (retailer)),
    reach AS (
        SELECT code AS origin, code FROM links
        UNION SELECT origin, other FROM reach JOIN neighbours USING (code) WHERE other > origin),
    members AS (SELECT code, min(origin) AS group_code FROM reach GROUP BY code),
    sizes AS (
        SELECT group_code, count(DISTINCT code) AS group_accounts, count(DISTINCT retailer) AS group_outlets
        FROM members JOIN links USING (code) GROUP BY group_code)
SELECT * FROM members JOIN sizes USING (group_code)"""
