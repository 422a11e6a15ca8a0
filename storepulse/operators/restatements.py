"""How sale days of a month still change as late slips and corrections arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days after a month's last midnight at which its figures are taken again.
LATER_DAYS = (7, 30)


def _known_at(days_after: int | None) -> Column:
    """Whether a version was the one that counted some days after the end of its month; None: with all that is known."""
    if days_after is None:
        return F.col("_replaced_at").isNull()
    cut_off = F.date_add(F.add_months(F.col("month"), 1), days_after).cast("timestamp_ntz")
    return (F.col("entered_at") < cut_off) & (F.col("_replaced_at").isNull() | (F.col("_replaced_at") >= cut_off))


def sale_days_restatements(sales: DataFrame) -> DataFrame:
    """Sale days per store and month as known at the month's end, 7 and 30 days later, and now.

    The versions of a slip number follow each other, so each counts from when it
    was entered until the next one was: one pass over the slips tells at which
    of its own month's cut-offs a version counts. Slips without a number have no
    versions; their partitions are spread by content, as no order matters there.
    """
    apart = F.when(F.col("sale_num").isNull(), F.xxhash64("store_id", "fiscal_date", "effective", "entered_at"))
    order = Window.partitionBy("sale_num", "_apart").orderBy("entered_at", "effective", "store_id", "fiscal_date")
    later = F.when(F.col("sale_num").isNotNull(), F.lead("entered_at").over(order))
    versions = (sales.select("sale_num", "store_id", "fiscal_date", "effective", "entered_at", apart.alias("_apart"))
                .select("store_id", "fiscal_date", "effective", "entered_at", later.alias("_replaced_at"))
                .where(F.col("effective") == "T").withColumn("month", F.trunc("fiscal_date", "month")))
    figures = {"days_at_close": 0, **{f"days_after_{n}": n for n in LATER_DAYS}, "days_final": None}
    per_day = versions.groupBy("store_id", "month", "fiscal_date").agg(*(F.max(_known_at(n)).alias(name) for name, n in figures.items()))
    return (per_day.groupBy("store_id", "month").agg(*(F.count_if(name).alias(name) for name in figures))
            .where(F.greatest(*figures) > 0))


SALE_DAYS_RESTATEMENTS_SQL = """
WITH cut AS (SELECT DISTINCT date_trunc('month', fiscal_date)::DATE AS month, k.name, CASE WHEN k.days IS NULL THEN TIMESTAMP '9999-01-01'
                    ELSE date_trunc('month', fiscal_date) + INTERVAL 1 MONTH + to_days(k.days) END AS t
             FROM sale_slips, (VALUES ('close', 0), ('7', 7), ('30', 30), ('final', NULL)) k(name, days)),
     known AS (SELECT c.month, c.name, s.*, row_number() OVER (PARTITION BY c.month, c.name, s.sale_num ORDER BY s.entered_at DESC,
                      s.effective DESC NULLS LAST, s.store_id DESC NULLS LAST, s.fiscal_date DESC NULLS LAST) AS rn
               FROM cut c JOIN sale_slips s ON s.entered_at < c.t),
     d AS (SELECT store_id, month, name, count(DISTINCT fiscal_date) AS n FROM known
           WHERE (rn = 1 OR sale_num IS NULL) AND effective = 'T' AND date_trunc('month', fiscal_date) = month GROUP BY ALL)
SELECT store_id, month, coalesce(max(n) FILTER (name = 'close'), 0) AS days_at_close, coalesce(max(n) FILTER (name = '7'), 0) AS days_after_7,
       coalesce(max(n) FILTER (name = '30'), 0) AS days_after_30, coalesce(max(n) FILTER (name = 'final'), 0) AS days_final
FROM d GROUP BY store_id, month
"""
