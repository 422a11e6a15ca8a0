"""DuckDB statements of the final state each stream must reach once its input is read."""

from __future__ import annotations

LOGINS = "login_sessions s JOIN registers r ON r.register_id = s.machine_id"

STORE_LOGIN_DAYS_STREAM_SQL = f"""
SELECT r.store_id, CAST(date_trunc('month', s.login_time) AS DATE) AS month,
       count(DISTINCT CAST(s.login_time AS DATE)) AS login_days, count(*) AS logins
FROM {LOGINS} WHERE r.store_id IS NOT NULL GROUP BY 1, 2
"""

HOURLY_LOGIN_COUNTS_STREAM_SQL = f"""
SELECT r.store_id, date_trunc('hour', s.login_time) AS window_start, count(*) AS logins,
       count(DISTINCT r.register_id) AS registers_used
FROM {LOGINS} WHERE r.store_id IS NOT NULL GROUP BY 1, 2
"""

SALE_DAYS_STREAM_SQL = """
SELECT store_id, fiscal_date, count(*) AS slip_rows, count(DISTINCT sale_num) AS slip_nums
FROM sale_slips WHERE effective = 'T' AND CAST(entered_at AS DATE) - fiscal_date <= 3
GROUP BY store_id, fiscal_date
"""

# Straight from the definition: every entry instant, in order, against the minimum before it.
GO_LIVE_STREAM_SQL = """
WITH e AS (SELECT store_id, entered_at, min(fiscal_date) AS lo FROM sale_slips WHERE effective = 'T' GROUP BY 1, 2),
     w AS (SELECT *, min(lo) OVER (PARTITION BY store_id ORDER BY entered_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM e)
SELECT store_id, min(lo) AS first_sale_date, min(entered_at) AS first_seen_at,
       count(*) FILTER (WHERE before IS NULL OR lo < before) AS revisions
FROM w GROUP BY store_id
"""
