"""When stores opened, closed and reopened, told from their activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import date_lit
from storepulse.operators.activity import effective_sales, store_logins
from storepulse.operators.renovations import usable_periods

DATA_END = dt.date(2024, 12, 31)


def active_days(registers: DataFrame, sessions: DataFrame, sales: DataFrame) -> DataFrame:
    """Each store and day with a login or an effective slip, once."""
    logins = store_logins(registers, sessions).select("store_id", F.col("login_date").alias("day"))
    slips = effective_sales(sales).select("store_id", F.col("fiscal_date").alias("day"))
    return logins.unionByName(slips).where(F.col("store_id").isNotNull()).distinct()


def store_operating_periods(days: DataFrame, periods: DataFrame, max_idle: int = 60,
                            data_end: dt.date = DATA_END) -> DataFrame:
    """Runs of activity with at most ``max_idle`` idle days between two active ones.

    Days inside a closure are not idle. A closure without a completion lasts
    until the next active day. Only gaps longer than ``max_idle`` can end a
    period, so each store's days shrink to these few gaps (and the one up to
    ``data_end``) before closures are looked at, and a period's first day and
    number of days follow from the gap before it.
    """
    order = Window.partitionBy("store_id").orderBy("day")
    after_end = date_lit(data_end + dt.timedelta(days=1))
    ends = (days.select("store_id", "day", F.lead("day").over(order).alias("_next"), F.row_number().over(order).alias("_n"),
                        F.min("day").over(Window.partitionBy("store_id")).alias("_first"))
            .where(F.col("_next").isNull() | (F.datediff("_next", "day") - 1 > max_idle)))
    until = F.date_sub(F.coalesce("_next", after_end), 1)
    gaps = ends.select("store_id", "day", F.date_add("day", 1).alias("_from"), until.alias("_to")).where(F.col("_from") <= F.col("_to"))
    closures = usable_periods(periods).select(F.col("unit_id").alias("store_id"), "start_date", "completion_date")
    reaches = F.when(F.col("completion_date").isNull(), F.col("start_date") >= F.col("day")).otherwise(F.col("completion_date") >= F.col("_from"))
    closed = (gaps.join(closures, "store_id").where((F.col("start_date") <= F.col("_to")) & reaches)
              .select("store_id", "day", F.explode(F.sequence(F.greatest("start_date", "_from"), F.least("completion_date", "_to"))).alias("_closed"))
              .groupBy("store_id", "day").agg(F.count_distinct("_closed").alias("_closed")))
    idle = F.greatest(F.datediff(until, F.col("day")), F.lit(0)) - F.coalesce("_closed", F.lit(0))
    breaks = (ends.join(closed, ["store_id", "day"], "left").withColumn("_idle", idle)
              .where(F.col("_next").isNull() | (F.col("_idle") > max_idle)))
    return breaks.select("store_id", F.coalesce(F.lag("_next").over(order), F.col("_first")).alias("opened_on"),
                         F.col("day").alias("last_active_on"),
                         (F.col("_n") - F.coalesce(F.lag("_n").over(order), F.lit(0))).cast("bigint").alias("active_days"),
                         (F.col("_next").isNull() & (F.col("_idle") <= max_idle)).alias("is_open"))


STORE_OPERATING_PERIODS_SQL = """
WITH d AS (SELECT r.store_id, CAST(s.login_time AS DATE) AS day FROM login_sessions s JOIN registers r ON r.register_id = s.machine_id
           UNION SELECT store_id, fiscal_date FROM sale_slips WHERE effective = 'T'),
     a AS (SELECT store_id, day, lead(day) OVER (PARTITION BY store_id ORDER BY day) AS nxt FROM d WHERE store_id IS NOT NULL),
     c AS (SELECT DISTINCT u.unit_id, r.start_date, r.completion_date FROM renovations r JOIN units u ON u.unit_code = r.store_code
           WHERE r.start_date IS NOT NULL AND (r.completion_date IS NULL OR r.completion_date >= r.start_date)),
     e AS (SELECT c.unit_id, c.start_date, coalesce(c.completion_date, min(d.day), DATE '2030-12-31') AS completion_date
           FROM c LEFT JOIN d ON d.store_id = c.unit_id AND d.day > c.start_date AND c.completion_date IS NULL
           GROUP BY c.unit_id, c.start_date, c.completion_date),
     g AS (SELECT a.*, (SELECT count(*) FROM range(a.day + 1, coalesce(a.nxt, DATE '2025-01-01'), INTERVAL 1 DAY) t(x)
                        WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.unit_id = a.store_id AND t.x BETWEEN e.start_date AND e.completion_date)) AS idle
           FROM a WHERE a.nxt IS NULL OR a.nxt - a.day > 60),
     p AS (SELECT a.store_id, a.day, a.nxt, g.idle, coalesce(sum(CASE WHEN g.idle > 60 AND a.nxt IS NOT NULL THEN 1 ELSE 0 END)
                  OVER (PARTITION BY a.store_id ORDER BY a.day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS period
           FROM a LEFT JOIN g ON g.store_id = a.store_id AND g.day = a.day)
SELECT store_id, min(day) AS opened_on, max(day) AS last_active_on, count(*) AS active_days,
       bool_or(nxt IS NULL AND idle <= 60) AS is_open
FROM p GROUP BY store_id, period
"""
