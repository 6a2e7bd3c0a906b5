"""DuckDB SQL equivalents of the jobs in :mod:`gatetally.plans.outlets`."""

from gatetally.plans.shared_sql import (
    ENTRY_CTES,
    HAS_MANAGER,
    PG2_AMOUNT_SUM,
    PG5_AMOUNT_SUM,
    money,
)

_NAMED_OUTLET_CTES = f"""{ENTRY_CTES},
    named AS (SELECT *, received_at::DATE AS entry_day FROM ledger WHERE {HAS_MANAGER} AND retailer IS NOT NULL)"""

OUTLET_BREAKDOWN_SQL = f"""
WITH {ENTRY_CTES}
SELECT head, asm, retailer, count(*) FILTER (WHERE channel = 'PG-2') AS pg2_entries, {PG2_AMOUNT_SUM} AS pg2_amount,
       count(*) FILTER (WHERE channel = 'PG-5') AS pg5_entries, {PG5_AMOUNT_SUM} AS pg5_amount,
       {money("amount")} AS total_amount
FROM ledger WHERE {HAS_MANAGER} GROUP BY head, asm, retailer"""

EXACT_OUTLET_ROLLUP_SQL = f"""
WITH {_NAMED_OUTLET_CTES},
    tiers AS (
        SELECT 'manager' AS tier, head, asm, [head, asm] AS manager, retailer, channel FROM named
        UNION ALL SELECT 'head', head, NULL, [head, asm], retailer, channel FROM named
        UNION ALL SELECT 'all', NULL, NULL, [head, asm], retailer, channel FROM named),
    seen AS (
        SELECT tier, head, asm, retailer, min(channel) || max(channel) AS channels, count(DISTINCT manager) AS managers
        FROM tiers GROUP BY ALL)
SELECT tier, head, asm, count(*) AS outlets, count(*) FILTER (WHERE channels = 'PG-2PG-2') AS pg2_only,
       count(*) FILTER (WHERE channels = 'PG-5PG-5') AS pg5_only,
       count(*) FILTER (WHERE channels = 'PG-2PG-5') AS both_channels, sum(managers)::BIGINT AS summed_outlets
FROM seen GROUP BY tier, head, asm"""

SHARED_OUTLETS_SQL = f"""
WITH {_NAMED_OUTLET_CTES},
    spread AS (
        SELECT retailer, count(DISTINCT [head, asm]) AS managers, count(DISTINCT head) AS heads
        FROM named GROUP BY retailer)
SELECT retailer, head, asm, {money("amount")} AS amount, managers, heads
FROM named JOIN spread USING (retailer) WHERE managers > 1 GROUP BY ALL"""

TOP_OUTLETS_PER_MANAGER_SQL = f"""
WITH {_NAMED_OUTLET_CTES},
    totals AS (
        SELECT head, asm, retailer, {money("amount")} AS total_amount, count(*) AS entries FROM named GROUP BY ALL)
SELECT head, asm, (row_number() OVER (PARTITION BY head, asm ORDER BY total_amount DESC, retailer))::INT AS place,
       retailer, total_amount, entries
FROM totals QUALIFY place <= 10"""

OUTLET_CONCENTRATION_SQL = f"""
WITH {ENTRY_CTES},
    totals AS (SELECT retailer, {money("amount")} AS total_amount FROM entries WHERE retailer IS NOT NULL GROUP BY ALL)
SELECT retailer, row_number() OVER largest AS place, total_amount, sum(total_amount) OVER largest AS cumulative_amount,
       cumulative_amount::DOUBLE / (sum(total_amount) OVER ())::DOUBLE AS cumulative_share
FROM totals WHERE total_amount > 0 WINDOW largest AS (ORDER BY total_amount DESC, retailer)"""

ROLLING_ACTIVE_OUTLETS_SQL = f"""
WITH {_NAMED_OUTLET_CTES},
    seen AS (SELECT DISTINCT head, retailer, entry_day AS seen_on FROM named),
    grid AS (SELECT head, unnest((SELECT list(DISTINCT entry_day) FROM named)) AS entry_day FROM named GROUP BY head)
SELECT head, entry_day, count(DISTINCT retailer) FILTER (WHERE seen_on = entry_day) AS outlets_1d,
       count(DISTINCT retailer) FILTER (WHERE seen_on BETWEEN entry_day - 6 AND entry_day) AS outlets_7d,
       count(DISTINCT retailer) FILTER (WHERE seen_on BETWEEN entry_day - 27 AND entry_day) AS outlets_28d
FROM grid JOIN seen USING (head) GROUP BY head, entry_day"""

OUTLET_RETENTION_COHORTS_SQL = f"""
WITH {ENTRY_CTES},
    weeks AS (
        SELECT retailer, date_trunc('week', received_at)::DATE AS week,
               min(week) OVER (PARTITION BY retailer) AS cohort_week
        FROM entries WHERE retailer IS NOT NULL),
    cohorts AS (SELECT cohort_week, count(DISTINCT retailer) AS cohort_size FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT retailer) AS active_outlets, active_outlets / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

DORMANT_OUTLETS_SQL = f"""
WITH {_NAMED_OUTLET_CTES},
    today AS (SELECT max(received_at)::DATE FROM ledger)
SELECT head, asm, retailer, max(entry_day) AS last_day, ((FROM today) - max(entry_day))::INT AS idle_days,
       count(DISTINCT entry_day) AS active_days, {money("amount")} AS total_amount
FROM named GROUP BY head, asm, retailer HAVING (FROM today) - max(entry_day) >= 14"""
