"""Forecasts, anomaly flags and segments built on the per-store daily facts.

These have no single right answer; each is a transparent statistical rule
expressed as grouped aggregates and joins, so it scales like the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import date_lit
from storepulse.operators.activity import effective_sales, store_daily_activity


def daily_slip_counts(sales: DataFrame) -> DataFrame:
    return (effective_sales(sales).groupBy("store_id", "fiscal_date")
            .agg(F.count(F.lit(1)).alias("slips")))


#: Days after which a sale counts half, for a store's present level and for the shape of its week.
LEVEL_HALF_LIFE, WEEK_HALF_LIFE = 8.0, 56.0


def _faded_days(first_age, days, step: int, half_life: float):
    """Summed weights of so many days, step days apart, of which the newest has the given age."""
    fade = 0.5 ** (1 / half_life)
    return F.pow(F.lit(fade), first_age) * (1 - F.pow(F.lit(fade**step), days)) / (1 - fade**step)


def store_sales_forecast(sales: DataFrame, units: DataFrame, horizon: int = 14, data_end: dt.date | None = None) -> DataFrame:
    """Daily effective-slip forecast per store for ``horizon`` days after the data ends.

    All sales since a store's first one count, with weights that fade with
    age, and days without sales count as zero. The forecast is the weekday's
    mean, times how the store's present level compares with its longer one;
    a store that fell silent fades to nothing. ``data_end`` (default: the
    latest fiscal date) allows back-testing on a held-out tail.
    """
    daily = daily_slip_counts(sales)
    if data_end is None:
        end = daily.agg(F.max("fiscal_date")).scalar()
    else:
        end = date_lit(data_end)
        daily = daily.where(F.col("fiscal_date") <= end)
    age = F.datediff(end, "fiscal_date")
    level, week = (F.col("slips") * F.pow(F.lit(0.5), age / days) for days in (LEVEL_HALF_LIFE, WEEK_HALF_LIFE))
    stores = daily.groupBy("store_id").agg(
        F.max(age).alias("_oldest"), F.sum(level).alias("_level"), F.sum(week).alias("_week"),
        F.array(*(F.sum(F.when(F.pmod(age, F.lit(7)) == k, week).otherwise(0.0)) for k in range(7))).alias("_weekdays"))
    future = stores.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead"))
    newest = F.pmod(-F.col("_ahead"), F.lit(7))
    same_days = F.floor((F.col("_oldest") - newest) / 7) + 1
    days = F.col("_oldest") + 1
    long_level = F.col("_week") / _faded_days(F.lit(0), days, 1, WEEK_HALF_LIFE)
    weekday = F.when(same_days > 0, F.element_at("_weekdays", (newest + 1).cast("int")) / _faded_days(newest, same_days, 7, WEEK_HALF_LIFE)).otherwise(long_level)
    shift = F.col("_level") / _faded_days(F.lit(0), days, 1, LEVEL_HALF_LIFE) / long_level
    names = units.select(F.col("unit_id").alias("store_id"), "unit_code")
    return (future.select("store_id", F.date_add(end, F.col("_ahead")).alias("forecast_date"), weekday.alias("weekday_mean"), shift.alias("level_shift"))
            .join(names, "store_id", "left")
            .select("store_id", "unit_code", "forecast_date", (F.col("weekday_mean") * F.col("level_shift")).alias("forecast_slips"),
                    "weekday_mean", "level_shift"))


def flag_unusual_days(days: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows of (store_id, activity_date, login_count, sale_rows) that deviate sharply from the store's other days.

    From a store's first active day to the last day of the data, days without
    a row count as silent. Each day is compared with the mean and deviation
    of the store's other days on that weekday, so it cannot hide itself; the
    deviation is at least what counts of that size vary by chance.
    """
    last = days.agg(F.max("activity_date")).scalar()
    calendar = (days.groupBy("store_id").agg(F.min("activity_date").alias("_first"))
                .select("store_id", F.explode(F.sequence("_first", last)).alias("activity_date")))
    filled = (calendar.join(days.select("store_id", "activity_date", "login_count", "sale_rows"), ["store_id", "activity_date"], "left")
              .fillna(0, subset=["login_count", "sale_rows"]).withColumn("weekday", F.dayofweek("activity_date")))
    sums = filled.groupBy("store_id", "weekday").agg(
        F.count(F.lit(1)).alias("_n"), *(f(c).alias(f"_{k}_{c}") for c in ("login_count", "sale_rows")
                                         for k, f in (("sum", F.sum), ("squares", lambda c: F.sum(F.pow(c, F.lit(2)))))))

    def z(count: str):
        others, x = F.col("_n") - 1, F.col(count)
        mean = (F.col(f"_sum_{count}") - x) / others
        variance = (F.col(f"_squares_{count}") - x * x - others * mean * mean) / (others - 1)
        return (x - mean) / F.sqrt(F.greatest(variance, mean, F.lit(1.0)))

    scored = filled.join(sums, ["store_id", "weekday"]).where(F.col("_n") > 2).select(
        "store_id", "activity_date", "login_count", "sale_rows", z("login_count").alias("login_z"), z("sale_rows").alias("sale_z"))
    kind = F.concat_ws(",",
                       F.when(F.col("login_z") >= threshold, F.lit("logins_high")),
                       F.when(F.col("login_z") <= -threshold, F.lit("logins_low")),
                       F.when(F.col("sale_z") >= threshold, F.lit("sales_high")),
                       F.when(F.col("sale_z") <= -threshold, F.lit("sales_low")))
    return scored.withColumn("anomaly", kind).where(F.col("anomaly") != "")


def store_activity_anomalies(registers: DataFrame, sessions: DataFrame, sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store-days whose logins or slips deviate sharply from the store's usual weekday, silent days included."""
    return flag_unusual_days(store_daily_activity(registers, sessions, sales), threshold)


SEGMENTS = ("not_live", "dormant", "irregular_entry", "document_backlog", "stock_issues", "healthy")


def segment_stores(metrics: DataFrame, to_date: dt.date) -> DataFrame:
    """One segment per store from its scorecard profile, first matching rule wins.

    not_live: no go-live, or go-live after the window; dormant: live but no
    sale day; irregular_entry: sale days under half of business days;
    document_backlog: at least a fifth of receivable documents overdue;
    stock_issues: at least a tenth of stock rows negative; else healthy.
    """
    b = date_lit(to_date)
    live_days = F.col("business_days")
    docs = F.col("purchase_count") + F.col("transfer_count")
    overdue = F.col("overdue_purchase_count") + F.col("overdue_transfer_count")
    seg = (F.when(F.col("first_sale_date").isNull() | (F.col("first_sale_date") > b), F.lit("not_live"))
           .when(F.col("sale_days") == 0, F.lit("dormant"))
           .when(F.col("sale_days") * 2 < live_days, F.lit("irregular_entry"))
           .when((docs > 0) & (overdue * 5 >= docs), F.lit("document_backlog"))
           .when((F.col("sku_count") > 0) & (F.col("negative_sku_count") * 10 >= F.col("sku_count")),
                 F.lit("stock_issues"))
           .otherwise(F.lit("healthy")))
    return metrics.withColumn("segment", seg)
