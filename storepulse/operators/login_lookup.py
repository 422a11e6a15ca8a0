"""The login that each sales slip was keyed in under."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slip_logins(sales: DataFrame, logins: DataFrame) -> DataFrame:
    """Every slip with its store's newest login at or before its entry.

    Of logins at the same instant the lowest register counts. Slips and logins
    of a store and day are sorted together, and each slip takes the last login
    before it: stores are cut by day, so a store with a large share of all slips
    is spread over its days. So that a day's first slips find an older login,
    the last login of each day is repeated on the days up to the next login.

    A login is one column, which slips lack. It sorts by time and then by the
    register's complement, so the greatest is the one that counts. The window
    takes this column as it is; an expression would travel as a further column.
    """
    slips = sales.select("sale_num", "store_id", F.to_date("entered_at").alias("_day"), F.col("entered_at").alias("_at"))
    known = logins.where(F.col("store_id").isNotNull()).select(
        "store_id", F.to_date("login_time").alias("_day"), F.struct("login_time", F.bitwise_not("register_id").alias("complement")).alias("_login"))
    last_slip = sales.agg(F.max(F.to_date("entered_at"))).scalar()
    newest = known.groupBy("store_id", "_day").agg(F.max("_login").alias("_login"))
    until = F.coalesce(F.lead("_day").over(Window.partitionBy("store_id").orderBy("_day")), last_slip)
    older = (newest.select("store_id", "_login", F.date_add("_day", 1).alias("_from"), until.alias("_to")).where(F.col("_from") <= F.col("_to"))
             .select("store_id", F.explode(F.sequence("_from", "_to")).alias("_day"), "_login"))
    seen = known.unionByName(older).withColumn("_at", F.col("_login.login_time"))
    so_far = Window.partitionBy("store_id", "_day").orderBy("_at", F.asc_nulls_last("_login")).rowsBetween(Window.unboundedPreceding, 0)
    found = (slips.unionByName(seen, allowMissingColumns=True).withColumn("_last", F.last("_login", ignorenulls=True).over(so_far))
             .where(F.col("_login").isNull()))
    return found.select("sale_num", "store_id", F.col("_at").alias("entered_at"), F.bitwise_not("_last.complement").alias("register_id"), "_last.login_time",
                        F.timestamp_diff("MINUTE", F.col("_last.login_time"), F.col("_at")).alias("minutes_since_login"))


SLIP_LOGINS_SQL = """
WITH l AS (SELECT r.store_id, s.login_time, min(r.register_id) AS register_id
           FROM login_sessions s JOIN registers r ON r.register_id = s.machine_id WHERE r.store_id IS NOT NULL GROUP BY ALL)
SELECT s.sale_num, s.store_id, s.entered_at, l.register_id, l.login_time,
       CAST(floor((epoch_us(s.entered_at) - epoch_us(l.login_time)) / 60000000) AS BIGINT) AS minutes_since_login
FROM sale_slips s ASOF LEFT JOIN l ON s.store_id = l.store_id AND s.entered_at >= l.login_time
"""
