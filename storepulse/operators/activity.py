"""Logins and sales entry per store: window counts, calendars, streaks and go-live.

Every aggregate groups facts by key before anything is joined, so the wide
fact tables are reduced map-side (partial aggregation) and only per-key rows
cross the network. Distinct counts are exact; Spark plans them as two
aggregation levels, the first keyed by (store, day), which also spreads a hot
store over its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import date_lit, timestamp_lit


def _midnight(day: dt.date) -> Column:
    return timestamp_lit(dt.datetime.combine(day, dt.time()))


def effective_sales(sales: DataFrame) -> DataFrame:
    """Sales slips whose flag is exactly 'T' (not 't', not NULL)."""
    return sales.where(F.col("effective") == "T")


def within_period(df: DataFrame, column: str, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Rows whose ``column`` lies in the closed window.

    For a timestamp column the bounds are midnight of both days, so on the
    last day only a login at exactly 00:00:00 is inside.
    """
    c = F.col(column)
    if dict(df.dtypes)[column].startswith("timestamp"):
        return df.where(c.between(_midnight(from_date), _midnight(to_date)))
    return df.where(c.between(date_lit(from_date), date_lit(to_date)))


def store_logins(registers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each login attributed to the store of its register; unknown machines drop out."""
    regs = registers.select("register_id", "store_id")
    return (sessions.join(regs, sessions["machine_id"] == regs["register_id"], "inner")
            .select("store_id", "register_id", "login_time",
                    F.to_date("login_time").alias("login_date")))


def login_days(registers: DataFrame, sessions: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Distinct login days per store in the window (midnight bounds, see within_period).

    The window filter reaches the parquet scan; registers with a NULL store
    form one NULL group.
    """
    logins = store_logins(registers, within_period(sessions, "login_time", from_date, to_date))
    return logins.groupBy("store_id").agg(F.count_distinct("login_date").alias("login_days"))


def first_sale_date(sales: DataFrame) -> DataFrame:
    """Go-live: the earliest effective fiscal date per store, over all history."""
    return effective_sales(sales).groupBy("store_id").agg(F.min("fiscal_date").alias("first_sale_date"))


def sales_activity(sales: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Distinct sale days and numbered slips per store in the window."""
    return (within_period(effective_sales(sales), "fiscal_date", from_date, to_date)
            .groupBy("store_id")
            .agg(F.count_distinct("fiscal_date").alias("sale_days"),
                 F.count("sale_num").alias("sale_count")))


def sales_profile(sales: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """first_sale_date, sale_days and sale_count from a single scan of the slips.

    Slips are first reduced to one row per (store, fiscal date) with the count
    of numbered slips, then to one row per store. Both levels aggregate
    map-side, and the first level splits a hot store over its business days.
    """
    a, b = date_lit(from_date), date_lit(to_date)
    per_day = (effective_sales(sales).groupBy("store_id", "fiscal_date")
               .agg(F.count("sale_num").alias("_nums")))
    inside = F.col("fiscal_date").between(a, b)
    return (per_day.groupBy("store_id")
            .agg(F.min("fiscal_date").alias("first_sale_date"),
                 F.count_if(inside).alias("_days"),
                 F.sum(F.when(inside, F.col("_nums"))).alias("_count"))
            .select("store_id", "first_sale_date",
                    F.when(F.col("_days") > 0, F.col("_days")).alias("sale_days"),
                    F.when(F.col("_days") > 0, F.col("_count")).alias("sale_count")))


def store_daily_activity(registers: DataFrame, sessions: DataFrame, sales: DataFrame) -> DataFrame:
    """Daily calendar per store: logins, registers used, effective slips and numbers.

    Both sides are aggregated to (store, day) and then full-outer-joined on
    that key; the two aggregates share their hash partitioning, so the join
    adds no shuffle of its own.
    """
    logins = (store_logins(registers, sessions).where(F.col("store_id").isNotNull())
              .groupBy("store_id", F.col("login_date").alias("activity_date"))
              .agg(F.count(F.lit(1)).alias("login_count"),
                   F.count_distinct("register_id").alias("active_registers")))
    slips = (effective_sales(sales).where(F.col("store_id").isNotNull())
             .groupBy("store_id", F.col("fiscal_date").alias("activity_date"))
             .agg(F.count(F.lit(1)).alias("sale_rows"),
                  F.count_distinct("sale_num").alias("sale_nums")))
    return (logins.join(slips, ["store_id", "activity_date"], "full")
            .select("store_id", "activity_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("login_count", "active_registers", "sale_rows", "sale_nums")]))


def monthly_activity_days(registers: DataFrame, sessions: DataFrame, sales: DataFrame) -> DataFrame:
    """Login days and sale days per store and calendar month, whole history."""
    logins = (store_logins(registers, sessions).where(F.col("store_id").isNotNull())
              .groupBy("store_id", F.trunc("login_date", "month").alias("month"))
              .agg(F.count_distinct("login_date").alias("login_days")))
    slips = (effective_sales(sales).where(F.col("store_id").isNotNull())
             .groupBy("store_id", F.trunc("fiscal_date", "month").alias("month"))
             .agg(F.count_distinct("fiscal_date").alias("sale_days")))
    return (logins.join(slips, ["store_id", "month"], "full")
            .select("store_id", "month",
                    F.coalesce("login_days", F.lit(0)).cast("long").alias("login_days"),
                    F.coalesce("sale_days", F.lit(0)).cast("long").alias("sale_days")))


def login_streaks(registers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Longest run of consecutive login days per store (earliest run on ties).

    Logins are reduced to distinct (store, date) first, so each store's
    window partition holds at most one row per calendar day. Consecutive days
    share ``date - row_number``, the classic gaps-and-islands key.
    """
    days = (store_logins(registers, sessions).where(F.col("store_id").isNotNull())
            .select("store_id", "login_date").distinct())
    w = Window.partitionBy("store_id").orderBy("login_date")
    runs = (days.withColumn("_island", F.date_sub("login_date", F.row_number().over(w)))
            .groupBy("store_id", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("login_date").alias("_start")))
    best = F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start")))
    return (runs.groupBy("store_id")
            .agg(best.alias("_best"), F.sum("_len").alias("login_days"))
            .select("store_id",
                    (-F.col("_best.neg_len")).cast("long").alias("longest_streak"),
                    F.col("_best.start").alias("streak_start"),
                    F.col("login_days").cast("long").alias("login_days")))


def register_utilisation(registers: DataFrame, sessions: DataFrame,
                         from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per register: distinct login days in A..B (whole days) and its last login ever."""
    day = F.to_date("login_time")
    inside = day.between(date_lit(from_date), date_lit(to_date))
    per_machine = (sessions.groupBy("machine_id")
                   .agg(F.count_distinct(F.when(inside, day)).alias("_days"),
                        F.max("login_time").alias("last_login")))
    return (registers.join(per_machine, registers["register_id"] == per_machine["machine_id"], "left")
            .select("register_id", "store_id",
                    F.coalesce("_days", F.lit(0)).cast("long").alias("login_days"),
                    "last_login"))


def sales_without_login(registers: DataFrame, sessions: DataFrame, sales: DataFrame,
                        from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per store, window sale days and those with no login on any of its registers.

    Only login days inside the window can match a window sale day, so the
    login side is filtered to the window (whole days) before the join.
    """
    a, b = date_lit(from_date), date_lit(to_date)
    sale_days = (effective_sales(sales)
                 .where(F.col("store_id").isNotNull() & F.col("fiscal_date").between(a, b))
                 .select("store_id", F.col("fiscal_date").alias("day")).distinct())
    lo = _midnight(from_date)
    hi = _midnight(to_date + dt.timedelta(days=1))
    login_days_ = (store_logins(registers, sessions.where((F.col("login_time") >= lo) & (F.col("login_time") < hi)))
                   .where(F.col("store_id").isNotNull())
                   .select("store_id", F.col("login_date").alias("day"), F.lit(True).alias("_logged"))
                   .distinct())
    return (sale_days.join(login_days_, ["store_id", "day"], "left")
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("sale_days"),
                 F.count_if(F.col("_logged").isNull()).alias("unlogged_days")))


def late_sale_entries(sales: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per store: effective slips, those keyed in more than N days late, and the worst lag."""
    lag = F.datediff(F.to_date("entered_at"), F.col("fiscal_date"))
    return (effective_sales(sales).select("store_id", lag.alias("_lag"))
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("slip_rows"),
                 F.count_if(F.col("_lag") > late_after_days).alias("late_rows"),
                 F.max("_lag").cast("long").alias("max_lag")))


def go_live_cohorts(sales: DataFrame, last_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Stores going live per month and how many of them still sold in ``last_month``.

    One aggregate per store yields both its go-live date and whether it sold
    in the last month, so the slips are scanned once.
    """
    m0 = date_lit(last_month)
    m1 = F.add_months(m0, 1)
    in_last = (F.col("fiscal_date") >= m0) & (F.col("fiscal_date") < m1)
    per_store = (effective_sales(sales).groupBy("store_id")
                 .agg(F.min("fiscal_date").alias("_first"), F.max(in_last).alias("_still")))
    return (per_store.groupBy(F.trunc("_first", "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("stores"), F.count_if("_still").alias("still_selling")))


def unknown_machine_logins(registers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Logins on machines that are not registered cash registers, per machine."""
    known = registers.select(F.col("register_id").alias("machine_id"))
    return (sessions.join(known, "machine_id", "left_anti")
            .groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.min("login_time").alias("first_login"),
                 F.max("login_time").alias("last_login")))


def register_idle_alerts(registers: DataFrame, sessions: DataFrame, sales: DataFrame,
                         idle_days: int = 14) -> DataFrame:
    """Registers idle for at least ``idle_days`` while their live store kept selling.

    The reference day is the last effective fiscal date in the data. A
    register is reported when its last login is at least ``idle_days``
    before that day, or it never logged in, and its store has effective
    sale days after that last login (any sale day, for a register never
    used). ``sale_days_since`` counts those days.

    Sale days after a date come from a running count over each store's
    calendar of sale days, looked up with an equi-join on (store, day), so no
    register is paired with every sale day of its store.
    """
    per_day = (effective_sales(sales).where(F.col("store_id").isNotNull())
               .select("store_id", "fiscal_date").distinct())
    end = per_day.agg(F.max("fiscal_date")).scalar()
    totals = (per_day.groupBy("store_id").agg(F.count(F.lit(1)).alias("_total"),
                                              F.min("fiscal_date").alias("_first"))
              .withColumn("_end", end))
    spans = totals.select("store_id", "_total", F.explode(F.sequence("_first", "_end")).alias("day"), "_end")
    upto = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = (spans.join(per_day.select("store_id", F.col("fiscal_date").alias("day"), F.lit(1).alias("_sold")),
                          ["store_id", "day"], "left")
               .select("store_id", "day", "_total", "_end",
                       F.sum(F.coalesce("_sold", F.lit(0))).over(upto).alias("_upto")))
    last = sessions.groupBy("machine_id").agg(F.max("login_time").alias("last_login"))
    regs = (registers.where(F.col("store_id").isNotNull()).select("register_id", "store_id")
            .join(last, registers["register_id"] == last["machine_id"], "left")
            .select("register_id", "store_id", "last_login", F.to_date("last_login").alias("day")))
    store_end = totals.select("store_id", "_total", "_end")
    looked_up = (regs.join(store_end, "store_id", "inner")
                 .join(running.select("store_id", "day", "_upto"), ["store_id", "day"], "left"))
    # Before the store's first sale day nothing has been sold yet; after the data end, everything has.
    upto_day = (F.when(F.col("day").isNull(), F.lit(0))
                .when(F.col("day") > F.col("_end"), F.col("_total"))
                .otherwise(F.coalesce(F.col("_upto"), F.lit(0))))
    idle = F.datediff(F.col("_end"), F.col("day"))
    return (looked_up.select("register_id", "store_id", "last_login", idle.cast("long").alias("idle_days"),
                             (F.col("_total") - upto_day).cast("long").alias("sale_days_since"))
            .where((F.col("last_login").isNull() | (F.col("idle_days") >= idle_days))
                   & (F.col("sale_days_since") > 0)))
