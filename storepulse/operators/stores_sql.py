"""DuckDB statements of what the store-selection operators return (default parameters)."""

from __future__ import annotations

from collections.abc import Sequence

from storepulse.functions.sqltext import sql_list
from storepulse.params import ACTIVE_LABEL, DEFAULT_BLOCKED_TERMS, DEFAULT_EXCLUDED_DEALERS, INACTIVE_LABEL

ACTIVE_STORE_BRANDS_SQL = "SELECT store_id, brand_id, area, status FROM store_brands WHERE status = 'T'"

STORE_AREAS_SQL = """
SELECT store_id, string_agg(DISTINCT area, ',' ORDER BY area) AS area
FROM store_brands WHERE status = 'T' GROUP BY store_id
"""

STORE_DEALERS_SQL = """
SELECT u.unit_id, u.unit_code, u.unit_name, u.unit_status, u.parent_unit_id AS dealer_id,
       d.unit_code AS dealer_code, d.unit_name AS dealer_name
FROM units u LEFT JOIN units d ON d.unit_id = u.parent_unit_id
"""

UNIT_STATUS_LABELS_SQL = f"""
SELECT unit_id, unit_code,
       CASE WHEN unit_status = 'A' THEN '{ACTIVE_LABEL}' ELSE '{INACTIVE_LABEL}' END AS status_label
FROM units
"""

STORE_CODE_CONFLICTS_SQL = """
SELECT unit_code, count(*) AS unit_count,
       string_agg(CAST(unit_id AS VARCHAR), ',' ORDER BY unit_id) AS unit_ids
FROM units GROUP BY unit_code HAVING count(*) > 1
"""


def blocked_store_names_sql(terms: Sequence[str] = DEFAULT_BLOCKED_TERMS) -> str:
    return f"""
WITH t AS (SELECT unnest([{sql_list(sorted(set(terms)))}]) AS term),
m AS (SELECT u.unit_id, u.unit_code, u.unit_name, t.term
      FROM units u JOIN t ON contains(u.unit_name, t.term))
SELECT unit_id, unit_code, unit_name,
       string_agg(DISTINCT term, ',' ORDER BY term) AS matched_terms,
       count(DISTINCT term) AS term_count
FROM m GROUP BY unit_id, unit_code, unit_name
"""


BLOCKED_STORE_NAMES_SQL = blocked_store_names_sql()


def eligible_cte(brand_ids: Sequence[int] | None = None, store_codes: Sequence[str] | None = None,
                 terms: Sequence[str] = DEFAULT_BLOCKED_TERMS,
                 dealers: Sequence[str] = DEFAULT_EXCLUDED_DEALERS) -> str:
    """A CTE named ``eligible``: the stores the scorecard covers."""
    brand = "" if brand_ids is None else (
        f" AND brand_id IN ({sql_list(brand_ids)})" if brand_ids else " AND FALSE")
    codes = "" if store_codes is None else (
        f" AND u.unit_code IN ({sql_list(store_codes)})" if store_codes else " AND FALSE")
    names = "".join(f" AND NOT contains(u.unit_name, {sql_list([t])})" for t in terms)
    excl = f" AND d.unit_code NOT IN ({sql_list(dealers)})" if dealers else ""
    return f"""eligible AS (
  SELECT u.unit_id AS store_id, u.unit_code AS store_code, u.unit_name AS store_name,
         d.unit_code AS dealer_code, d.unit_name AS dealer_name, a.area
  FROM (SELECT store_id, string_agg(DISTINCT area, ',' ORDER BY area) AS area
        FROM store_brands WHERE status = 'T'{brand} GROUP BY store_id) a
  JOIN units u ON u.unit_id = a.store_id
  JOIN units d ON d.unit_id = u.parent_unit_id
  WHERE u.unit_status = 'A' AND u.unit_name IS NOT NULL{names}
    AND d.unit_code IS NOT NULL{excl}{codes})"""


ELIGIBLE_STORES_SQL = f"WITH {eligible_cte()} SELECT * FROM eligible"
