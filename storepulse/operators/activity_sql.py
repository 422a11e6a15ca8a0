"""DuckDB statements of what the login and sales operators return (default parameters)."""

from __future__ import annotations

import datetime as dt

from storepulse.functions.sqltext import sql_date, sql_ts
from storepulse.params import DEFAULT_FROM_DATE, DEFAULT_TO_DATE

A = sql_date(DEFAULT_FROM_DATE)
B = sql_date(DEFAULT_TO_DATE)
LOGINS = "login_sessions s JOIN registers r ON r.register_id = s.machine_id"

STORE_LOGINS_SQL = f"""
SELECT r.store_id, r.register_id, s.login_time, CAST(s.login_time AS DATE) AS login_date FROM {LOGINS}
"""


def login_days_sql(a: dt.date = DEFAULT_FROM_DATE, b: dt.date = DEFAULT_TO_DATE) -> str:
    lo = sql_ts(dt.datetime.combine(a, dt.time()))
    hi = sql_ts(dt.datetime.combine(b, dt.time()))
    return f"""
SELECT r.store_id, count(DISTINCT CAST(s.login_time AS DATE)) AS login_days
FROM {LOGINS} WHERE s.login_time BETWEEN {lo} AND {hi} GROUP BY r.store_id
"""


def sales_activity_sql(a: dt.date = DEFAULT_FROM_DATE, b: dt.date = DEFAULT_TO_DATE) -> str:
    return f"""
SELECT store_id, count(DISTINCT fiscal_date) AS sale_days, count(sale_num) AS sale_count
FROM sale_slips WHERE effective = 'T' AND fiscal_date BETWEEN {sql_date(a)} AND {sql_date(b)}
GROUP BY store_id
"""


LOGIN_DAYS_SQL = login_days_sql()
SALES_ACTIVITY_SQL = sales_activity_sql()

FIRST_SALE_DATE_SQL = """
SELECT store_id, min(fiscal_date) AS first_sale_date FROM sale_slips WHERE effective = 'T' GROUP BY store_id
"""

STORE_DAILY_ACTIVITY_SQL = f"""
WITH l AS (SELECT r.store_id, CAST(s.login_time AS DATE) AS d, count(*) AS login_count,
                  count(DISTINCT r.register_id) AS active_registers
           FROM {LOGINS} WHERE r.store_id IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT store_id, fiscal_date AS d, count(*) AS sale_rows, count(DISTINCT sale_num) AS sale_nums
           FROM sale_slips WHERE effective = 'T' AND store_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.store_id, s.store_id) AS store_id, coalesce(l.d, s.d) AS activity_date,
       coalesce(login_count, 0) AS login_count, coalesce(active_registers, 0) AS active_registers,
       coalesce(sale_rows, 0) AS sale_rows, coalesce(sale_nums, 0) AS sale_nums
FROM l FULL JOIN s ON l.store_id = s.store_id AND l.d = s.d
"""

MONTHLY_ACTIVITY_DAYS_SQL = f"""
WITH l AS (SELECT r.store_id, CAST(date_trunc('month', s.login_time) AS DATE) AS m,
                  count(DISTINCT CAST(s.login_time AS DATE)) AS login_days
           FROM {LOGINS} WHERE r.store_id IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT store_id, CAST(date_trunc('month', fiscal_date) AS DATE) AS m,
                  count(DISTINCT fiscal_date) AS sale_days
           FROM sale_slips WHERE effective = 'T' AND store_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.store_id, s.store_id) AS store_id, coalesce(l.m, s.m) AS month,
       coalesce(login_days, 0) AS login_days, coalesce(sale_days, 0) AS sale_days
FROM l FULL JOIN s ON l.store_id = s.store_id AND l.m = s.m
"""

LOGIN_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT r.store_id, CAST(s.login_time AS DATE) AS d FROM {LOGINS} WHERE r.store_id IS NOT NULL),
     g AS (SELECT store_id, d, d - CAST(row_number() OVER (PARTITION BY store_id ORDER BY d) AS INTEGER) AS grp FROM d),
     runs AS (SELECT store_id, grp, count(*) AS len, min(d) AS start FROM g GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY len DESC, start) AS rn,
                       sum(len) OVER (PARTITION BY store_id) AS total FROM runs)
SELECT store_id, len AS longest_streak, start AS streak_start, CAST(total AS BIGINT) AS login_days
FROM ranked WHERE rn = 1
"""

REGISTER_UTILISATION_SQL = f"""
SELECT r.register_id, r.store_id,
       count(DISTINCT CASE WHEN CAST(s.login_time AS DATE) BETWEEN {A} AND {B}
                           THEN CAST(s.login_time AS DATE) END) AS login_days,
       max(s.login_time) AS last_login
FROM registers r LEFT JOIN login_sessions s ON s.machine_id = r.register_id
GROUP BY r.register_id, r.store_id
"""

SALES_WITHOUT_LOGIN_SQL = f"""
WITH sd AS (SELECT DISTINCT store_id, fiscal_date AS d FROM sale_slips
            WHERE effective = 'T' AND store_id IS NOT NULL AND fiscal_date BETWEEN {A} AND {B}),
     ld AS (SELECT DISTINCT r.store_id, CAST(s.login_time AS DATE) AS d FROM {LOGINS} WHERE r.store_id IS NOT NULL)
SELECT sd.store_id, count(*) AS sale_days, count(*) FILTER (WHERE ld.d IS NULL) AS unlogged_days
FROM sd LEFT JOIN ld ON sd.store_id = ld.store_id AND sd.d = ld.d GROUP BY sd.store_id
"""

LATE_SALE_ENTRIES_SQL = """
SELECT store_id, count(*) AS slip_rows,
       count(*) FILTER (WHERE CAST(entered_at AS DATE) - fiscal_date > 3) AS late_rows,
       max(CAST(entered_at AS DATE) - fiscal_date) AS max_lag
FROM sale_slips WHERE effective = 'T' GROUP BY store_id
"""

GO_LIVE_COHORTS_SQL = """
WITH f AS (SELECT store_id, min(fiscal_date) AS fd,
                  bool_or(fiscal_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') AS still
           FROM sale_slips WHERE effective = 'T' GROUP BY store_id)
SELECT CAST(date_trunc('month', fd) AS DATE) AS cohort_month, count(*) AS stores,
       count(*) FILTER (WHERE still) AS still_selling
FROM f GROUP BY 1
"""

UNKNOWN_MACHINE_LOGINS_SQL = """
SELECT machine_id, count(*) AS logins, min(login_time) AS first_login, max(login_time) AS last_login
FROM login_sessions s WHERE NOT EXISTS (SELECT 1 FROM registers r WHERE r.register_id = s.machine_id)
GROUP BY machine_id
"""

REGISTER_IDLE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT store_id, fiscal_date FROM sale_slips WHERE effective = 'T' AND store_id IS NOT NULL),
e AS (SELECT max(fiscal_date) AS data_end FROM d),
last AS (SELECT machine_id, max(login_time) AS last_login FROM login_sessions GROUP BY machine_id),
r AS (SELECT g.register_id, g.store_id, l.last_login, CAST(l.last_login AS DATE) AS day
      FROM registers g LEFT JOIN last l ON l.machine_id = g.register_id WHERE g.store_id IS NOT NULL),
x AS (SELECT r.register_id, r.store_id, r.last_login, CAST(e.data_end - r.day AS BIGINT) AS idle_days,
             (SELECT count(*) FROM d WHERE d.store_id = r.store_id
                AND (r.day IS NULL OR d.fiscal_date > r.day)) AS sale_days_since
      FROM r, e
      WHERE EXISTS (SELECT 1 FROM d WHERE d.store_id = r.store_id))
SELECT * FROM x WHERE (last_login IS NULL OR idle_days >= 14) AND sale_days_since > 0
"""
