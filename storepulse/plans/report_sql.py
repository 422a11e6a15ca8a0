"""DuckDB statements of what the scorecard plans return."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from storepulse.functions.sqltext import pct_sql, sql_date, sql_ts
from storepulse.operators.documents_sql import WAREHOUSE_SUMMARY_CTE
from storepulse.operators.renovations_sql import (
    FIRST_SALE_CTE,
    PERIODS_CTE,
    business_days_sql_expr,
    excluded_days_sql_expr,
)
from storepulse.operators.stores_sql import eligible_cte
from storepulse.params import (
    ACTIVE_LABEL,
    DEFAULT_FROM_DATE,
    DEFAULT_TO_DATE,
    NOT_LIVE_LABEL,
    NOT_LIVE_SENTINEL,
    RENOVATING_LABEL,
)
from storepulse.sources import SOURCE_NAMES


def _activity_ctes(a: dt.date, b: dt.date) -> str:
    lo = sql_ts(dt.datetime.combine(a, dt.time()))
    hi = sql_ts(dt.datetime.combine(b, dt.time()))
    return f"""lg AS (
  SELECT r.store_id, count(DISTINCT CAST(s.login_time AS DATE)) AS login_days
  FROM login_sessions s JOIN registers r ON r.register_id = s.machine_id
  WHERE s.login_time BETWEEN {lo} AND {hi} GROUP BY r.store_id),
sa AS (
  SELECT store_id, count(DISTINCT fiscal_date) AS sale_days, count(sale_num) AS sale_count
  FROM sale_slips WHERE effective = 'T' AND fiscal_date BETWEEN {sql_date(a)} AND {sql_date(b)}
  GROUP BY store_id)"""


def day_ratios_cte(a: dt.date, b: dt.date, brand_ids=None, store_codes=None) -> str:
    """CTEs ending in ``dr``: one row per eligible store and distinct renovation period."""
    bd = business_days_sql_expr("fs.fd", a, b)
    ex = excluded_days_sql_expr("fs.fd", "p.start_date", "p.completion_date", a, b)
    login_ratio = (f"CASE WHEN coalesce(business_days, 0) = 0 THEN '0%' "
                   f"ELSE {pct_sql('login_days', 'business_days', 8)} END")
    net = "(business_days - excluded_days)"
    sale_ratio = (f"CASE WHEN coalesce(business_days, 0) = 0 THEN '0%' "
                  f"WHEN business_days = {NOT_LIVE_SENTINEL} THEN '{NOT_LIVE_LABEL}' "
                  f"WHEN coalesce({net}, 0) = 0 THEN '{RENOVATING_LABEL}' "
                  f"WHEN sale_days / {net} > 1 THEN '100%' "
                  f"ELSE {pct_sql('sale_days', net, 8)} END")
    return f"""{eligible_cte(brand_ids, store_codes)},
{PERIODS_CTE}, {FIRST_SALE_CTE}, {_activity_ctes(a, b)},
base AS (
  SELECT e.*, p.start_date AS period_start, p.completion_date AS period_completion,
         fs.fd AS first_sale_date,
         coalesce(lg.login_days, 0) AS login_days, coalesce(sa.sale_days, 0) AS sale_days,
         coalesce(sa.sale_count, 0) AS sale_count,
         {bd} AS business_days,
         CAST({ex} AS BIGINT) AS excluded_days
  FROM eligible e
  LEFT JOIN (SELECT DISTINCT unit_id, start_date, completion_date FROM rp WHERE unit_id IS NOT NULL) p
         ON p.unit_id = e.store_id
  LEFT JOIN fs ON fs.store_id = e.store_id
  LEFT JOIN lg ON lg.store_id = e.store_id
  LEFT JOIN sa ON sa.store_id = e.store_id),
dr AS (SELECT *, {login_ratio} AS login_days_ratio, {sale_ratio} AS sale_days_ratio FROM base)"""


def store_day_ratios_sql(a: dt.date = DEFAULT_FROM_DATE, b: dt.date = DEFAULT_TO_DATE) -> str:
    return f"""WITH {day_ratios_cte(a, b)}
SELECT store_id, period_start, period_completion, first_sale_date, login_days, sale_days, sale_count,
       business_days, excluded_days, login_days_ratio, sale_days_ratio FROM dr"""


def store_operations_report_sql(a: dt.date = DEFAULT_FROM_DATE, b: dt.date = DEFAULT_TO_DATE,
                                brand_ids: Sequence[int] | None = None,
                                store_codes: Sequence[str] | None = None) -> str:
    return f"""WITH {day_ratios_cte(a, b, brand_ids, store_codes)}, {WAREHOUSE_SUMMARY_CTE}
SELECT area, dealer_code, dealer_name, store_code, store_name, first_sale_date, login_days, business_days,
       excluded_days, login_days_ratio, sale_days, business_days AS total_sale_days, sale_count, sale_days_ratio,
       coalesce(w.negative_sku_count, 0) AS negative_sku_count, coalesce(w.sku_count, 0) AS sku_count,
       coalesce(w.negative_sku_ratio, '0%') AS negative_sku_ratio,
       coalesce(w.purchase_count, 0) AS purchase_count,
       coalesce(w.overdue_purchase_count, 0) AS overdue_purchase_count,
       coalesce(w.overdue_purchase_ratio, '0%') AS overdue_purchase_ratio,
       coalesce(w.transfer_count, 0) AS transfer_count,
       coalesce(w.overdue_transfer_count, 0) AS overdue_transfer_count,
       coalesce(w.overdue_transfer_ratio, '0%') AS overdue_transfer_ratio,
       '{ACTIVE_LABEL}' AS status
FROM dr LEFT JOIN summary w ON w.warehouse_id = dr.store_id"""


STORE_DAY_RATIOS_SQL = store_day_ratios_sql()
STORE_OPERATIONS_REPORT_SQL = store_operations_report_sql()
STORE_OPERATIONS_REPORT_BRANDS_SQL = store_operations_report_sql(brand_ids=[101, 102])
STORE_OPERATIONS_REPORT_STORES_SQL = store_operations_report_sql(
    store_codes=["W00000000", "W00000001", "W00000003"])

MONTHLY_SCORECARD_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT {sql_date(dt.date(2024, m, 1))} AS month_start, * FROM ("
    f"{store_operations_report_sql(dt.date(2024, m, 1), (dt.date(2024 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)))})"
    for m in range(1, 13))

DEALER_SCORECARD_SQL = f"""WITH {eligible_cte()}, {_activity_ctes(DEFAULT_FROM_DATE, DEFAULT_TO_DATE)},
{WAREHOUSE_SUMMARY_CTE}
SELECT e.dealer_code, min(e.dealer_name) AS dealer_name, count(DISTINCT e.store_id) AS store_count,
       sum(coalesce(lg.login_days, 0)) AS login_days, sum(coalesce(sa.sale_days, 0)) AS sale_days,
       sum(coalesce(sa.sale_count, 0)) AS sale_count,
       sum(coalesce(w.negative_sku_count, 0)) AS negative_sku_count, sum(coalesce(w.sku_count, 0)) AS sku_count,
       sum(coalesce(w.purchase_count, 0)) AS purchase_count,
       sum(coalesce(w.overdue_purchase_count, 0)) AS overdue_purchase_count,
       sum(coalesce(w.transfer_count, 0)) AS transfer_count,
       sum(coalesce(w.overdue_transfer_count, 0)) AS overdue_transfer_count
FROM eligible e LEFT JOIN lg ON lg.store_id = e.store_id LEFT JOIN sa ON sa.store_id = e.store_id
LEFT JOIN summary w ON w.warehouse_id = e.store_id
GROUP BY e.dealer_code"""

AREA_SCORECARD_SQL = f"""WITH {eligible_cte()}, {_activity_ctes(DEFAULT_FROM_DATE, DEFAULT_TO_DATE)},
ns AS (SELECT warehouse_id, count(*) FILTER (WHERE on_hand < 0) AS negative_sku_count, count(*) AS sku_count
       FROM warehouse_stock GROUP BY warehouse_id)
SELECT e.area, count(DISTINCT e.store_id) AS store_count,
       sum(coalesce(lg.login_days, 0)) AS login_days, sum(coalesce(sa.sale_days, 0)) AS sale_days,
       sum(coalesce(sa.sale_count, 0)) AS sale_count,
       sum(coalesce(ns.negative_sku_count, 0)) AS negative_sku_count, sum(coalesce(ns.sku_count, 0)) AS sku_count
FROM eligible e LEFT JOIN lg ON lg.store_id = e.store_id LEFT JOIN sa ON sa.store_id = e.store_id
LEFT JOIN ns ON ns.warehouse_id = e.store_id
GROUP BY e.area"""

STORE_RANK_WITHIN_DEALER_SQL = f"""WITH {eligible_cte()}, {_activity_ctes(DEFAULT_FROM_DATE, DEFAULT_TO_DATE)},
m AS (SELECT e.dealer_code, e.store_id, coalesce(sa.sale_days, 0) AS sale_days,
             coalesce(lg.login_days, 0) AS login_days
      FROM eligible e LEFT JOIN lg ON lg.store_id = e.store_id LEFT JOIN sa ON sa.store_id = e.store_id)
SELECT dealer_code, store_id, sale_days, login_days,
       CAST(rank() OVER (PARTITION BY dealer_code ORDER BY sale_days DESC) AS INTEGER) AS sale_rank,
       count(*) OVER (PARTITION BY dealer_code) AS stores_in_dealer
FROM m"""

LIVE_STORES_WITHOUT_LOGINS_SQL = f"""WITH {eligible_cte()}, {FIRST_SALE_CTE},
{_activity_ctes(DEFAULT_FROM_DATE, DEFAULT_TO_DATE)}
SELECT e.store_id, e.store_code, fs.fd AS first_sale_date, coalesce(sa.sale_days, 0) AS sale_days
FROM eligible e JOIN fs ON fs.store_id = e.store_id LEFT JOIN sa ON sa.store_id = e.store_id
WHERE fs.fd < {sql_date(DEFAULT_FROM_DATE)} AND NOT EXISTS (SELECT 1 FROM lg WHERE lg.store_id = e.store_id)"""

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, count(*) AS row_count FROM {name}" for name in SOURCE_NAMES)

STORE_SCORECARD_TREND_SQL = f"""WITH {eligible_cte()},
f AS (SELECT store_id, min(fiscal_date) AS first_sale_date FROM sale_slips WHERE effective = 'T' GROUP BY store_id),
e AS (SELECT max(fiscal_date) AS data_end FROM sale_slips WHERE effective = 'T'),
cal AS (SELECT el.store_id, el.store_code, f.first_sale_date, e.data_end,
               CAST(unnest(generate_series(CAST(date_trunc('month', f.first_sale_date) AS TIMESTAMP),
                                           CAST(date_trunc('month', e.data_end) AS TIMESTAMP),
                                           INTERVAL 1 MONTH)) AS DATE) AS month
        FROM eligible el JOIN f ON f.store_id = el.store_id, e),
l AS (SELECT r.store_id, CAST(date_trunc('month', s.login_time) AS DATE) AS month,
             count(DISTINCT CAST(s.login_time AS DATE)) AS login_days
      FROM login_sessions s JOIN registers r ON r.register_id = s.machine_id GROUP BY 1, 2),
s AS (SELECT store_id, CAST(date_trunc('month', fiscal_date) AS DATE) AS month,
             count(DISTINCT fiscal_date) AS sale_days
      FROM sale_slips WHERE effective = 'T' GROUP BY 1, 2),
j AS (SELECT cal.store_id, cal.store_code, cal.month,
             CAST(least(last_day(cal.month), cal.data_end) - greatest(cal.month, cal.first_sale_date) + 1
                  AS BIGINT) AS business_days,
             coalesce(l.login_days, 0) AS login_days, coalesce(s.sale_days, 0) AS sale_days
      FROM cal LEFT JOIN l ON l.store_id = cal.store_id AND l.month = cal.month
               LEFT JOIN s ON s.store_id = cal.store_id AND s.month = cal.month),
r AS (SELECT *, login_days / business_days AS login_ratio, sale_days / business_days AS sale_ratio FROM j)
SELECT store_id, store_code, month, business_days, login_days, sale_days, login_ratio, sale_ratio,
       login_ratio - lag(login_ratio) OVER (PARTITION BY store_id ORDER BY month) AS login_ratio_change,
       sale_ratio - lag(sale_ratio) OVER (PARTITION BY store_id ORDER BY month) AS sale_ratio_change
FROM r
"""

SCORECARD_SUBTOTALS_SQL = f"""
WITH {eligible_cte()}, {_activity_ctes(DEFAULT_FROM_DATE, DEFAULT_TO_DATE)},
b AS (SELECT DISTINCT s.store_id, s.area, s.brand_id, e.dealer_code FROM store_brands s JOIN eligible e USING (store_id) WHERE s.status = 'T'),
w AS (SELECT DISTINCT x.a, x.d, x.r, CASE WHEN x.a THEN area END AS area, CASE WHEN x.d THEN dealer_code END AS dealer_code,
             CASE WHEN x.r THEN brand_id END AS brand_id, store_id
      FROM b, (SELECT a, d, r FROM (VALUES (true), (false)) i(a), (VALUES (true), (false)) j(d), (VALUES (true), (false)) k(r)) x)
SELECT a AS by_area, d AS by_dealer, r AS by_brand, area, dealer_code, brand_id, count(*) AS store_count,
       CAST(sum(coalesce(lg.login_days, 0)) AS BIGINT) AS login_days, CAST(sum(coalesce(sa.sale_days, 0)) AS BIGINT) AS sale_days,
       CAST(sum(coalesce(sa.sale_count, 0)) AS BIGINT) AS sale_count
FROM w LEFT JOIN lg USING (store_id) LEFT JOIN sa USING (store_id) GROUP BY ALL
"""
