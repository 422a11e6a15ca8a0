"""DuckDB statements of what the renovation operators return (default window)."""

from __future__ import annotations

import datetime as dt

from storepulse.functions.sqltext import sql_date
from storepulse.params import DEFAULT_FROM_DATE, DEFAULT_TO_DATE, NOT_LIVE_SENTINEL

FAR = "DATE '9999-12-31'"

PERIODS_CTE = """rp AS (
  SELECT DISTINCT u.unit_id, r.store_code, r.start_date, r.completion_date
  FROM renovations r LEFT JOIN units u ON u.unit_code = r.store_code)"""

USABLE_CTE = """up AS (
  SELECT DISTINCT unit_id, start_date AS s, completion_date AS c FROM rp
  WHERE unit_id IS NOT NULL AND start_date IS NOT NULL
    AND (completion_date IS NULL OR completion_date >= start_date))"""

FIRST_SALE_CTE = """fs AS (
  SELECT store_id, min(fiscal_date) AS fd FROM sale_slips WHERE effective = 'T' GROUP BY store_id)"""


def business_days_sql_expr(f: str, a: dt.date, b: dt.date) -> str:
    A, B = sql_date(a), sql_date(b)
    return (f"CASE WHEN {f} > {B} THEN CAST({NOT_LIVE_SENTINEL} AS DECIMAL(18,8)) "
            f"WHEN {f} < {A} THEN CAST(({B} - {A}) + 1 AS DECIMAL(18,8)) "
            f"ELSE CAST(({B} - {f}) + 1 AS DECIMAL(18,8)) END")


def excluded_days_sql_expr(f: str, s: str, c: str, a: dt.date, b: dt.date) -> str:
    A, B = sql_date(a), sql_date(b)
    return f"""CASE WHEN {f} IS NULL OR {f} > {B} THEN 0
  WHEN {f} < {A} THEN CASE
      WHEN {c} < {A} THEN 0
      WHEN {s} IS NULL THEN 0
      WHEN {c} IS NULL THEN CASE WHEN {s} <= {A} THEN {B} - {A} + 1 ELSE {B} - {s} + 1 END
      WHEN {s} <= {A} THEN CASE WHEN {c} < {B} THEN {c} - {A} + 1 ELSE {B} - {A} + 1 END
      ELSE CASE WHEN {c} >= {B} THEN {B} - {s} + 1 ELSE {c} - {s} + 1 END END
  ELSE CASE
      WHEN {c} < {A} THEN 0
      WHEN {s} <= {A} AND {A} <= {c} THEN CASE WHEN {f} < {c} THEN {f} - {A} + 1 ELSE 0 END
      WHEN {s} > {B} THEN 0
      WHEN {s} <= {B} AND {B} <= {c} THEN {B} - {s}
      WHEN {s} IS NOT NULL AND {c} IS NOT NULL THEN CASE WHEN {c} < {s} AND {s} = {f} THEN 0 ELSE {c} - {s} + 1 END
      WHEN {c} IS NULL AND {s} < {A} THEN {B} - {A} + 1
      WHEN {c} IS NULL AND {s} >= {A} AND {s} <= {B} THEN {B} - {s} + 1
      ELSE 0 END
END"""


RENOVATION_PERIODS_SQL = f"WITH {PERIODS_CTE} SELECT * FROM rp"

BUSINESS_DAYS_SQL = f"""
WITH {FIRST_SALE_CTE}
SELECT u.unit_id, fs.fd AS first_sale_date,
       {business_days_sql_expr('fs.fd', DEFAULT_FROM_DATE, DEFAULT_TO_DATE)} AS business_days
FROM units u LEFT JOIN fs ON fs.store_id = u.unit_id
"""

RENOVATION_EXCLUDED_DAYS_SQL = f"""
WITH {PERIODS_CTE}, {FIRST_SALE_CTE}
SELECT DISTINCT rp.unit_id, rp.start_date, rp.completion_date, fs.fd AS first_sale_date,
       CAST({excluded_days_sql_expr('fs.fd', 'rp.start_date', 'rp.completion_date',
                                    DEFAULT_FROM_DATE, DEFAULT_TO_DATE)} AS BIGINT) AS excluded_days
FROM rp LEFT JOIN fs ON fs.store_id = rp.unit_id WHERE rp.unit_id IS NOT NULL
"""

RENOVATION_OVERLAPS_SQL = f"""
WITH {PERIODS_CTE}, {USABLE_CTE}
SELECT a.unit_id, a.s AS start_1, a.c AS completion_1, b.s AS start_2, b.c AS completion_2,
       CASE WHEN a.c IS NULL AND b.c IS NULL THEN NULL
            ELSE least(coalesce(a.c, {FAR}), coalesce(b.c, {FAR})) - greatest(a.s, b.s) + 1 END AS overlap_days
FROM up a JOIN up b ON a.unit_id = b.unit_id
 AND (a.s < b.s OR (a.s = b.s AND coalesce(a.c, {FAR}) < coalesce(b.c, {FAR})))
WHERE greatest(a.s, b.s) <= least(coalesce(a.c, {FAR}), coalesce(b.c, {FAR}))
"""

# Brute force: a day-by-day calendar of every usable period, then islands of consecutive days.
RENOVATION_COALESCED_PERIODS_SQL = f"""
WITH {PERIODS_CTE}, {USABLE_CTE},
last AS (SELECT unit_id, max(s) AS last_s FROM up GROUP BY unit_id),
days AS (SELECT DISTINCT up.unit_id, CAST(unnest(generate_series(up.s, coalesce(up.c, last.last_s), INTERVAL 1 DAY)) AS DATE) AS d
         FROM up JOIN last ON last.unit_id = up.unit_id),
isl AS (SELECT unit_id, d, d - CAST(row_number() OVER (PARTITION BY unit_id ORDER BY d) AS INTEGER) AS grp FROM days),
spells AS (SELECT unit_id, grp, min(d) AS lo, max(d) AS hi FROM isl GROUP BY 1, 2)
SELECT sp.unit_id, sp.lo AS spell_start,
       CASE WHEN bool_or(up.c IS NULL) THEN NULL ELSE sp.hi END AS spell_end, count(*) AS periods
FROM spells sp JOIN up ON up.unit_id = sp.unit_id AND up.s BETWEEN sp.lo AND sp.hi
GROUP BY sp.unit_id, sp.lo, sp.hi
"""

SALES_DURING_RENOVATION_SQL = f"""
WITH {PERIODS_CTE}, {USABLE_CTE}
SELECT s.store_id, count(*) AS sale_rows, count(DISTINCT s.fiscal_date) AS sale_days
FROM sale_slips s
WHERE s.effective = 'T' AND EXISTS (
  SELECT 1 FROM up WHERE up.unit_id = s.store_id AND s.fiscal_date >= up.s
   AND (up.c IS NULL OR s.fiscal_date <= up.c))
GROUP BY s.store_id
"""


def renovation_days_in_window_sql(a: dt.date = DEFAULT_FROM_DATE, b: dt.date = DEFAULT_TO_DATE) -> str:
    A, B = sql_date(a), sql_date(b)
    return f"""
WITH {PERIODS_CTE}, {USABLE_CTE}, {FIRST_SALE_CTE},
cal AS (SELECT CAST(unnest(generate_series({A}, {B}, INTERVAL 1 DAY)) AS DATE) AS d),
cnt AS (SELECT unit_id, count(DISTINCT CASE WHEN start_date IS NOT NULL
                 AND (completion_date IS NULL OR completion_date >= start_date)
                 THEN (start_date, completion_date) END) AS period_count
        FROM rp WHERE unit_id IS NOT NULL GROUP BY unit_id),
hit AS (SELECT up.unit_id, count(DISTINCT cal.d) AS n
        FROM up JOIN fs ON fs.store_id = up.unit_id
        JOIN cal ON cal.d >= up.s AND (up.c IS NULL OR cal.d <= up.c) AND cal.d >= fs.fd
        GROUP BY up.unit_id)
SELECT cnt.unit_id, cnt.period_count, coalesce(hit.n, 0) AS renovation_days
FROM cnt LEFT JOIN hit ON hit.unit_id = cnt.unit_id
"""


RENOVATION_DAYS_IN_WINDOW_SQL = renovation_days_in_window_sql()

ORPHAN_RENOVATIONS_SQL = r"""
WITH o AS (SELECT store_code, start_date, completion_date, count(*) AS "rows" FROM renovations r
           WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_code = r.store_code)
           GROUP BY 1, 2, 3),
     c AS (SELECT unit_code, count(*) AS n, min(unit_id) AS uid FROM units GROUP BY unit_code)
SELECT o.store_code, o.start_date, o.completion_date, o."rows",
       CASE WHEN c.n = 1 THEN c.uid END AS likely_unit_id
FROM o LEFT JOIN c ON c.unit_code = upper(regexp_replace(o.store_code,
     '^[ \t\n\x0B\f\r\x{3000}]+|[ \t\n\x0B\f\r\x{3000}]+$', '', 'g'))
"""

RENOVATION_SALES_DIP_SQL = f"""
WITH spells AS ({RENOVATION_COALESCED_PERIODS_SQL}),
p AS (SELECT unit_id, spell_start AS start_date, spell_end AS completion_date FROM spells WHERE spell_end IS NOT NULL),
d AS (SELECT store_id, fiscal_date, count(*) AS slips FROM sale_slips WHERE effective = 'T'
      GROUP BY store_id, fiscal_date),
live AS (SELECT store_id, min(fiscal_date) AS lo, (SELECT max(fiscal_date) FROM d) AS hi FROM d GROUP BY store_id),
days AS (SELECT p.unit_id, p.start_date, p.completion_date, TRUE AS before,
                CAST(p.start_date - INTERVAL (g.k) DAY AS DATE) AS day
         FROM p, range(1, 29) g(k)
         UNION ALL
         SELECT p.unit_id, p.start_date, p.completion_date, FALSE AS before,
                CAST(p.completion_date + INTERVAL (g.k) DAY AS DATE) AS day
         FROM p, range(1, 29) g(k)),
seen AS (SELECT days.*, coalesce(d.slips, 0) AS slips
         FROM days JOIN live ON live.store_id = days.unit_id AND days.day BETWEEN live.lo AND live.hi
         LEFT JOIN d ON d.store_id = days.unit_id AND d.fiscal_date = days.day
         WHERE NOT EXISTS (SELECT 1 FROM spells s WHERE s.unit_id = days.unit_id AND days.day >= s.spell_start
                           AND (s.spell_end IS NULL OR days.day <= s.spell_end))),
a AS (SELECT unit_id, start_date, completion_date,
             count(*) FILTER (WHERE before) AS days_before,
             coalesce(sum(slips) FILTER (WHERE before), 0) AS slips_before,
             count(*) FILTER (WHERE before AND slips > 0) AS sale_days_before,
             count(*) FILTER (WHERE NOT before) AS days_after,
             coalesce(sum(slips) FILTER (WHERE NOT before), 0) AS slips_after,
             count(*) FILTER (WHERE NOT before AND slips > 0) AS sale_days_after
      FROM seen GROUP BY 1, 2, 3),
j AS (SELECT p.unit_id, p.start_date, p.completion_date,
             coalesce(days_before, 0) AS days_before, CAST(coalesce(slips_before, 0) AS BIGINT) AS slips_before,
             coalesce(sale_days_before, 0) AS sale_days_before,
             coalesce(days_after, 0) AS days_after, CAST(coalesce(slips_after, 0) AS BIGINT) AS slips_after,
             coalesce(sale_days_after, 0) AS sale_days_after
      FROM p LEFT JOIN a USING (unit_id, start_date, completion_date)),
r AS (SELECT *, CASE WHEN days_before > 0 THEN slips_before / days_before END AS daily_slips_before,
                CASE WHEN days_after > 0 THEN slips_after / days_after END AS daily_slips_after FROM j)
SELECT *, CASE WHEN daily_slips_before > 0 THEN daily_slips_after / daily_slips_before END AS recovery_ratio FROM r
"""
