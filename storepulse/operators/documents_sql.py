"""DuckDB statements of what the stock and document operators return (default parameters)."""

from __future__ import annotations

import datetime as dt

from storepulse.functions.sqltext import ratio_sql, sql_ts
from storepulse.params import DEFAULT_AS_OF, PURCHASE_LIMIT, TRANSFER_LIMIT

AS_OF = sql_ts(DEFAULT_AS_OF)
PURCHASE_DUE = sql_ts(DEFAULT_AS_OF - dt.timedelta(days=PURCHASE_LIMIT - 1))
TRANSFER_DUE = sql_ts(DEFAULT_AS_OF - dt.timedelta(days=TRANSFER_LIMIT - 1))
RECEIVABLE = "effective = 'T' AND cancelled = 'F' AND progress IN ('DD', 'RG', 'RD')"
AGE_DAYS = f"CAST(floor(date_diff('microsecond', check_time, {AS_OF}) / 86400000000.0) AS BIGINT)"

PURCHASE_DOCS_CTE = """pd AS (
  SELECT r.receipt_num, o.order_num, o.warehouse_id, r.check_time, o.effective, o.cancelled, o.progress
  FROM purchase_receipts r JOIN purchase_orders o ON o.order_num = r.order_num)"""

TRANSFER_DOCS_CTE = """td AS (
  SELECT 'transfers_a' AS source_table, doc_num, warehouse_id, unit_id, check_time, effective, cancelled, progress FROM transfers_a
  UNION ALL
  SELECT 'transfers_b', doc_num, warehouse_id, unit_id, check_time, effective, cancelled, progress FROM transfers_b
  UNION ALL
  SELECT 'transfers_c', doc_num, warehouse_id, unit_id, check_time, effective, cancelled, progress FROM transfers_c)"""

NEGATIVE_STOCK_SQL = """
SELECT warehouse_id, count(*) FILTER (WHERE on_hand < 0) AS negative_sku_count, count(*) AS sku_count
FROM warehouse_stock GROUP BY warehouse_id
"""

NEGATIVE_STOCK_LINES_SQL = """
SELECT DISTINCT warehouse_id, sku_id, on_hand FROM warehouse_stock WHERE on_hand < 0
"""

TOP_NEGATIVE_STOCK_WAREHOUSES_SQL = f"""
WITH ns AS ({NEGATIVE_STOCK_SQL}),
     top AS (SELECT * FROM ns WHERE negative_sku_count > 0
             ORDER BY negative_sku_count DESC, warehouse_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY negative_sku_count DESC, warehouse_id) AS INTEGER) AS rank,
       top.warehouse_id, u.unit_code, u.unit_name, negative_sku_count, sku_count
FROM top LEFT JOIN units u ON u.unit_id = top.warehouse_id
"""

PURCHASE_DOCUMENTS_SQL = f"WITH {PURCHASE_DOCS_CTE} SELECT * FROM pd"

TRANSFER_DOCUMENTS_SQL = f"WITH {TRANSFER_DOCS_CTE} SELECT * FROM td"

OVERDUE_PURCHASES_SQL = f"""
WITH {PURCHASE_DOCS_CTE}
SELECT warehouse_id, count(*) AS purchase_count,
       count(*) FILTER (WHERE progress IN ('DD', 'RG') AND check_time < {PURCHASE_DUE}) AS overdue_purchase_count
FROM pd WHERE {RECEIVABLE} GROUP BY warehouse_id
"""

OVERDUE_TRANSFERS_SQL = f"""
WITH {TRANSFER_DOCS_CTE}
SELECT warehouse_id, count(*) AS transfer_count,
       count(*) FILTER (WHERE progress IN ('DD', 'RG') AND check_time < {TRANSFER_DUE}) AS overdue_transfer_count
FROM td WHERE {RECEIVABLE} GROUP BY warehouse_id
"""

OVERDUE_DOCUMENT_LIST_SQL = f"""
WITH {PURCHASE_DOCS_CTE}, {TRANSFER_DOCS_CTE}
SELECT 'purchase' AS doc_type, order_num AS doc_num, warehouse_id, check_time, progress, {AGE_DAYS} AS age_days
FROM pd WHERE {RECEIVABLE} AND progress IN ('DD', 'RG') AND check_time < {PURCHASE_DUE}
UNION ALL
SELECT source_table, doc_num, warehouse_id, check_time, progress, {AGE_DAYS}
FROM td WHERE {RECEIVABLE} AND progress IN ('DD', 'RG') AND check_time < {TRANSFER_DUE}
"""

OVERDUE_AGING_BUCKETS_SQL = f"""
WITH {PURCHASE_DOCS_CTE}, {TRANSFER_DOCS_CTE},
docs AS (SELECT warehouse_id, 'purchase' AS doc_kind, check_time FROM pd
         WHERE {RECEIVABLE} AND progress IN ('DD', 'RG') AND check_time IS NOT NULL
         UNION ALL
         SELECT warehouse_id, 'transfer', check_time FROM td
         WHERE {RECEIVABLE} AND progress IN ('DD', 'RG') AND check_time IS NOT NULL),
b AS (SELECT warehouse_id, doc_kind,
             CASE WHEN check_time > {AS_OF} THEN 'future'
                  WHEN {AGE_DAYS} <= 6 THEN '0-6' WHEN {AGE_DAYS} <= 14 THEN '7-14'
                  WHEN {AGE_DAYS} <= 30 THEN '15-30' ELSE '31+' END AS bucket
      FROM docs)
SELECT warehouse_id, doc_kind, bucket, count(*) AS documents FROM b GROUP BY 1, 2, 3
"""

ORDERS_WITHOUT_RECEIPTS_SQL = f"""
SELECT order_num, warehouse_id, order_date, progress FROM purchase_orders o
WHERE {RECEIVABLE} AND NOT EXISTS (SELECT 1 FROM purchase_receipts r WHERE r.order_num = o.order_num)
"""

DUPLICATE_TRANSFER_DOCUMENTS_SQL = f"""
WITH {TRANSFER_DOCS_CTE}
SELECT doc_num, count(*) AS row_count, count(DISTINCT source_table) AS table_count,
       count(DISTINCT (warehouse_id, unit_id, check_time, effective, cancelled, progress)) AS distinct_contents
FROM td GROUP BY doc_num HAVING count(*) > 1
"""

WAREHOUSE_SUMMARY_CTE = f"""ns AS ({NEGATIVE_STOCK_SQL}),
{PURCHASE_DOCS_CTE}, {TRANSFER_DOCS_CTE},
op AS (SELECT warehouse_id, count(*) AS purchase_count,
              count(*) FILTER (WHERE progress IN ('DD', 'RG') AND check_time < {PURCHASE_DUE}) AS overdue_purchase_count
       FROM pd WHERE {RECEIVABLE} GROUP BY warehouse_id),
ot AS (SELECT warehouse_id, count(*) AS transfer_count,
              count(*) FILTER (WHERE progress IN ('DD', 'RG') AND check_time < {TRANSFER_DUE}) AS overdue_transfer_count
       FROM td WHERE {RECEIVABLE} GROUP BY warehouse_id),
w AS (SELECT warehouse_id FROM ns UNION SELECT warehouse_id FROM op UNION SELECT warehouse_id FROM ot),
wc AS (SELECT w.warehouse_id,
              coalesce(negative_sku_count, 0) AS negative_sku_count, coalesce(sku_count, 0) AS sku_count,
              coalesce(purchase_count, 0) AS purchase_count,
              coalesce(overdue_purchase_count, 0) AS overdue_purchase_count,
              coalesce(transfer_count, 0) AS transfer_count,
              coalesce(overdue_transfer_count, 0) AS overdue_transfer_count
       FROM w LEFT JOIN ns ON ns.warehouse_id = w.warehouse_id
              LEFT JOIN op ON op.warehouse_id = w.warehouse_id
              LEFT JOIN ot ON ot.warehouse_id = w.warehouse_id
       WHERE w.warehouse_id IS NOT NULL),
summary AS (SELECT warehouse_id, negative_sku_count, sku_count,
                   {ratio_sql('negative_sku_count', 'sku_count')} AS negative_sku_ratio,
                   purchase_count, overdue_purchase_count,
                   {ratio_sql('overdue_purchase_count', 'purchase_count')} AS overdue_purchase_ratio,
                   transfer_count, overdue_transfer_count,
                   {ratio_sql('overdue_transfer_count', 'transfer_count')} AS overdue_transfer_ratio
            FROM wc)"""

WAREHOUSE_EXCEPTION_SUMMARY_SQL = f"WITH {WAREHOUSE_SUMMARY_CTE} SELECT * FROM summary"

RECEIVED_DOCS_CTE = f"""{PURCHASE_DOCS_CTE}, {TRANSFER_DOCS_CTE},
rd AS (SELECT 'purchase' AS doc_kind, warehouse_id, progress, check_time, check_time + INTERVAL 14 DAY AS due, received_at
       FROM pd LEFT JOIN purchase_completions USING (order_num) WHERE {RECEIVABLE}
       UNION ALL
       SELECT 'transfer', warehouse_id, progress, check_time, check_time + INTERVAL 6 DAY, received_at
       FROM td LEFT JOIN transfer_completions USING (doc_num) WHERE {RECEIVABLE})"""

RECEIVING_PUNCTUALITY_SQL = f"""
WITH {RECEIVED_DOCS_CTE}
SELECT warehouse_id, doc_kind, CAST(date_trunc('month', check_time) AS DATE) AS month,
       count(*) FILTER (WHERE progress = 'RD' AND received_at <= due) AS in_time,
       count(*) FILTER (WHERE progress = 'RD' AND received_at > due) AS late,
       count(*) FILTER (WHERE progress = 'RD' AND received_at IS NULL) AS unknown,
       count(*) FILTER (WHERE progress <> 'RD' AND due < TIMESTAMP '2025-01-15 12:00:00') AS overdue,
       count(*) FILTER (WHERE progress <> 'RD' AND due >= TIMESTAMP '2025-01-15 12:00:00') AS pending,
       median(epoch_us(received_at) - epoch_us(check_time)) FILTER (WHERE progress = 'RD') / 86400000000 AS median_days
FROM rd WHERE check_time IS NOT NULL GROUP BY ALL
"""

DEALER_OVERDUE_TREND_SQL = f"""
WITH {RECEIVED_DOCS_CTE},
o AS (SELECT rd.*, parent_unit_id AS dealer_id FROM rd JOIN units ON unit_id = warehouse_id
      WHERE parent_unit_id IS NOT NULL),
w AS (SELECT CAST(DATE '2023-01-08' + INTERVAL (7 * k) DAY AS DATE) AS week_end,
             TIMESTAMP '2023-01-09' + INTERVAL (7 * k) DAY AS e FROM range(0, 106) g(k))
SELECT dealer_id, week_end,
       count(*) FILTER (WHERE doc_kind = 'purchase' AND due < e AND (progress <> 'RD' OR received_at >= e))
           AS overdue_purchase_count,
       count(*) FILTER (WHERE doc_kind = 'transfer' AND due < e AND (progress <> 'RD' OR received_at >= e))
           AS overdue_transfer_count
FROM o, w GROUP BY dealer_id, week_end
"""
