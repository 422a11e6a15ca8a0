"""The store scorecard for a date window, and plans built on it.

Shape of the plan: every fact table is aggregated to one row per store (or
per warehouse) before it meets the store list, so each join is key-to-key.
All metric aggregates are hash-partitioned on the store key, which lets the
left joins onto the eligible stores reuse that partitioning; adaptive query
execution turns the small sides into broadcasts after measuring them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import with_pct
from storepulse.operators import activity, documents, renovations, stores
from storepulse.params import (
    NOT_LIVE_LABEL,
    NOT_LIVE_SENTINEL,
    RENOVATING_LABEL,
    ReportParams,
)
from storepulse.sources import Sources

REPORT_COLUMNS = [
    "area", "dealer_code", "dealer_name", "store_code", "store_name", "first_sale_date",
    "login_days", "business_days", "excluded_days", "login_days_ratio", "sale_days",
    "total_sale_days", "sale_count", "sale_days_ratio", "negative_sku_count", "sku_count",
    "negative_sku_ratio", "purchase_count", "overdue_purchase_count", "overdue_purchase_ratio",
    "transfer_count", "overdue_transfer_count", "overdue_transfer_ratio", "status",
]

COUNT_COLUMNS = ["negative_sku_count", "sku_count", "purchase_count", "overdue_purchase_count",
                 "transfer_count", "overdue_transfer_count"]
RATIO_COLUMNS = ["negative_sku_ratio", "overdue_purchase_ratio", "overdue_transfer_ratio"]


@dataclass
class ReportInputs:
    """The per-store building blocks of the scorecard.

    ``eligible``, ``periods`` and ``summary`` do not depend on the window, so
    a caller scoring many windows can compute them once and reuse them.
    ``profile`` (go-live, sale days and slips) and ``logins`` are windowed.
    """

    eligible: DataFrame
    periods: DataFrame
    profile: DataFrame
    logins: DataFrame
    summary: DataFrame | None


STORE_SOURCES = ("store_brands", "units", "registers", "login_sessions", "sale_slips", "renovations")
DOCUMENT_SOURCES = ("warehouse_stock", "purchase_orders", "purchase_receipts",
                    "transfers_a", "transfers_b", "transfers_c")


def eligible_stores(src: Sources, p: ReportParams) -> DataFrame:
    return stores.eligible_stores(src.store_brands, src.units, p.brand_ids, p.store_codes,
                                  p.blocked_terms, p.excluded_dealers)


def warehouse_summary(src: Sources, p: ReportParams) -> DataFrame:
    src.prefetch(*DOCUMENT_SOURCES)
    pdocs = documents.purchase_documents(src.purchase_receipts, src.purchase_orders)
    tdocs = documents.transfer_documents(src.transfers_a, src.transfers_b, src.transfers_c)
    return documents.warehouse_exception_summary(src.warehouse_stock, pdocs, tdocs, p.as_of,
                                                 p.purchase_limit, p.transfer_limit)


def report_inputs(src: Sources, p: ReportParams, with_summary: bool = True) -> ReportInputs:
    """The scorecard's building blocks; the warehouse summary only when asked for."""
    if with_summary:
        src.prefetch()
    else:
        src.prefetch(*STORE_SOURCES)
    return ReportInputs(
        eligible=eligible_stores(src, p),
        periods=renovations.renovation_periods(src.renovations, src.units),
        profile=activity.sales_profile(src.sale_slips, p.from_date, p.to_date),
        logins=activity.login_days(src.registers, src.login_sessions, p.from_date, p.to_date),
        summary=warehouse_summary(src, p) if with_summary else None,
    )


def login_days_ratio(df: DataFrame) -> DataFrame:
    """Adds login days over business days; '0%' when business days are NULL or 0. No cap."""
    bd = F.col("business_days")
    df = with_pct(df, "login_days_ratio", F.col("login_days"), bd, places=8)
    return df.withColumn("login_days_ratio", F.when(F.coalesce(bd, F.lit(0)) == 0, F.lit("0%"))
                         .otherwise(F.col("login_days_ratio")))


def sale_days_ratio(df: DataFrame) -> DataFrame:
    """Adds sale days over business days net of renovation, with labels and a 100% cap.

    First match: no business days -> '0%'; not live -> label; nothing left
    after renovation -> label; more sale days than net days -> '100%';
    otherwise the percentage, which may be negative.
    """
    bd = F.col("business_days")
    df = df.withColumn("_net", bd - F.col("excluded_days").cast("decimal(18,8)"))
    net = F.col("_net")
    sd = F.coalesce(F.col("sale_days"), F.lit(0))
    df = with_pct(df, "_sale_pct", sd, net, places=8)
    return df.withColumn(
        "sale_days_ratio",
        F.when(F.coalesce(bd, F.lit(0)) == 0, F.lit("0%"))
        .when(bd == F.lit(NOT_LIVE_SENTINEL).cast("decimal(18,8)"), F.lit(NOT_LIVE_LABEL))
        .when(F.coalesce(net, F.lit(0)) == 0, F.lit(RENOVATING_LABEL))
        .when((net > 0) & (sd > net), F.lit("100%"))
        .otherwise(F.col("_sale_pct"))).drop("_net", "_sale_pct")


def zero_fill_metrics(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL counts become 0; business days stay NULL where there is no go-live."""
    return df.fillna(0, subset=columns)


def attach_store_metrics(inputs: ReportInputs) -> DataFrame:
    """Eligible stores x their distinct renovation periods, with windowed activity.

    A store with n distinct periods yields n rows (one row, with NULL
    period, if it has none).
    """
    periods = (inputs.periods.where(F.col("unit_id").isNotNull())
               .select(F.col("unit_id").alias("store_id"),
                       F.col("start_date").alias("period_start"),
                       F.col("completion_date").alias("period_completion"))
               .distinct())
    return (inputs.eligible
            .join(periods, "store_id", "left")
            .join(inputs.profile, "store_id", "left")
            .join(inputs.logins, "store_id", "left"))


def store_day_ratios_from(inputs: ReportInputs, p: ReportParams) -> DataFrame:
    """Go-live, activity, business and excluded days and the two day ratios per store row."""
    df = zero_fill_metrics(attach_store_metrics(inputs), ["login_days", "sale_days", "sale_count"])
    f = F.col("first_sale_date")
    df = df.select(
        "*",
        renovations.business_days(f, p.from_date, p.to_date).alias("business_days"),
        renovations.excluded_days(f, F.col("period_start"), F.col("period_completion"),
                                  p.from_date, p.to_date).alias("excluded_days"),
    )
    return sale_days_ratio(login_days_ratio(df))


DAY_RATIO_COLUMNS = ["store_id", "period_start", "period_completion", "first_sale_date", "login_days",
                     "sale_days", "sale_count", "business_days", "excluded_days", "login_days_ratio",
                     "sale_days_ratio"]


def store_day_ratios(src: Sources, p: ReportParams) -> DataFrame:
    return store_day_ratios_from(report_inputs(src, p, with_summary=False), p).select(*DAY_RATIO_COLUMNS)


def report_from(inputs: ReportInputs, p: ReportParams) -> DataFrame:
    """The 24 scorecard columns; row order is not defined."""
    rows = store_day_ratios_from(inputs, p)
    summary = inputs.summary.withColumnRenamed("warehouse_id", "store_id")
    joined = rows.join(summary, "store_id", "left")
    joined = zero_fill_metrics(joined, COUNT_COLUMNS).fillna("0%", subset=RATIO_COLUMNS)
    return joined.select(
        *[F.col(c) for c in REPORT_COLUMNS[:8]],
        "excluded_days", "login_days_ratio", "sale_days",
        F.col("business_days").alias("total_sale_days"),
        "sale_count", "sale_days_ratio",
        *COUNT_COLUMNS[:2], "negative_sku_ratio",
        *COUNT_COLUMNS[2:4], "overdue_purchase_ratio",
        *COUNT_COLUMNS[4:6], "overdue_transfer_ratio",
        stores.status_label(F.lit("A")).alias("status"),
    )


def store_operations_report(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """Scorecard of every eligible store for the window of ``p``."""
    p = p or ReportParams()
    return report_from(report_inputs(src, p), p)


# ---------------------------------------------------------------- roll-ups

def _store_metrics(src: Sources, p: ReportParams, with_documents: bool) -> DataFrame:
    """One row per eligible store with its windowed activity and warehouse counts."""
    src.prefetch(*STORE_SOURCES[:5], *(DOCUMENT_SOURCES if with_documents else ("warehouse_stock",)))
    eligible = eligible_stores(src, p)
    sales = activity.sales_activity(src.sale_slips, p.from_date, p.to_date)
    logins = activity.login_days(src.registers, src.login_sessions, p.from_date, p.to_date)
    df = eligible.join(logins, "store_id", "left").join(sales, "store_id", "left")
    if with_documents:
        summary = warehouse_summary(src, p).select(
            F.col("warehouse_id").alias("store_id"), *COUNT_COLUMNS)
    else:
        summary = (documents.negative_stock(src.warehouse_stock)
                   .withColumnRenamed("warehouse_id", "store_id"))
    return zero_fill_metrics(df.join(summary, "store_id", "left"),
                             ["login_days", "sale_days", "sale_count"]
                             + (COUNT_COLUMNS if with_documents else COUNT_COLUMNS[:2]))


def dealer_scorecard(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """The window's scorecard summed per dealer, each store counted once."""
    p = p or ReportParams()
    m = _store_metrics(src, p, with_documents=True)
    sums = ["login_days", "sale_days", "sale_count"] + COUNT_COLUMNS
    return (m.groupBy("dealer_code")
            .agg(F.min("dealer_name").alias("dealer_name"),
                 F.count_distinct("store_id").alias("store_count"),
                 *[F.sum(c).cast("long").alias(c) for c in sums]))


def area_scorecard(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """The window's scorecard summed per area list text, each store counted once."""
    p = p or ReportParams()
    m = _store_metrics(src, p, with_documents=False)
    sums = ["login_days", "sale_days", "sale_count", "negative_sku_count", "sku_count"]
    return (m.groupBy("area")
            .agg(F.count_distinct("store_id").alias("store_count"),
                 *[F.sum(c).cast("long").alias(c) for c in sums]))


def store_rank_within_dealer(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """Each eligible store ranked within its dealer by window sale days (ties share a rank).

    The rank is computed on a histogram of (dealer, sale_days) rather than
    on the stores themselves, so a dealer's window partition holds at most
    one row per distinct sale-day count, however many stores it has.
    """
    p = p or ReportParams()
    eligible = eligible_stores(src, p).select("store_id", "dealer_code")
    sales = activity.sales_activity(src.sale_slips, p.from_date, p.to_date).select("store_id", "sale_days")
    logins = activity.login_days(src.registers, src.login_sessions, p.from_date, p.to_date)
    m = zero_fill_metrics(eligible.join(sales, "store_id", "left").join(logins, "store_id", "left"),
                          ["sale_days", "login_days"])
    hist = m.groupBy("dealer_code", "sale_days").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("dealer_code").orderBy(F.col("sale_days").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy("dealer_code")
    ranks = hist.select(
        "dealer_code", "sale_days",
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("sale_rank"),
        F.sum("_n").over(everyone).cast("long").alias("stores_in_dealer"))
    return (m.join(ranks, ["dealer_code", "sale_days"], "inner")
            .select("dealer_code", "store_id", F.col("sale_days").cast("long"),
                    F.col("login_days").cast("long"), "sale_rank", "stores_in_dealer"))


def live_stores_without_logins(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """Eligible stores live before the window that never logged in during it."""
    p = p or ReportParams()
    eligible = eligible_stores(src, p).select("store_id", "store_code")
    first = activity.first_sale_date(src.sale_slips).where(
        F.col("first_sale_date") < F.lit(p.from_date))
    logins = activity.login_days(src.registers, src.login_sessions, p.from_date, p.to_date)
    sales = activity.sales_activity(src.sale_slips, p.from_date, p.to_date).select("store_id", "sale_days")
    return (eligible.join(first, "store_id", "inner")
            .join(logins.select("store_id"), "store_id", "left_anti")
            .join(sales, "store_id", "left")
            .select("store_id", "store_code", "first_sale_date",
                    F.coalesce("sale_days", F.lit(0)).cast("long").alias("sale_days")))


def store_segments(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """Eligible stores grouped into follow-up segments by their scorecard profile.

    Defaults to the calendar year 2024 as the window; see
    :func:`storepulse.operators.analytics.segment_stores` for the rules.
    """
    from storepulse.operators import analytics

    p = p or ReportParams(from_date="2024-01-01", to_date="2024-12-31")
    m = _store_metrics(src, p, with_documents=True)
    first = activity.first_sale_date(src.sale_slips)
    m = m.join(first, "store_id", "left").withColumn(
        "business_days", renovations.business_days(F.col("first_sale_date"), p.from_date, p.to_date))
    cols = ["store_id", "store_code", "dealer_code", "first_sale_date", "business_days", "login_days",
            "sale_days"] + COUNT_COLUMNS
    return analytics.segment_stores(m.select(*cols), p.to_date)


TREND_COLUMNS = ["store_id", "store_code", "month", "business_days", "login_days", "sale_days",
                 "login_ratio", "sale_ratio", "login_ratio_change", "sale_ratio_change"]


def store_scorecard_trend(src: Sources, p: ReportParams | None = None) -> DataFrame:
    """Monthly login and sales-entry ratios of each eligible store, and their change month over month.

    A live store gets one row per calendar month from its go-live month to
    the last month holding any effective slip. ``business_days`` counts the
    month's days from go-live (or the 1st) to the month's end (or the last
    slip date). The ratios are plain fractions of those days, uncapped (a
    store may log in before it goes live); the changes are NULL in a
    store's first month.

    The data end is a scalar subquery, computed once; the month calendar
    has one row per store and month, and the change window runs per store
    over its months only.
    """
    p = p or ReportParams()
    eligible = eligible_stores(src, p).select("store_id", "store_code")
    first = activity.first_sale_date(src.sale_slips)
    end = activity.effective_sales(src.sale_slips).agg(F.max("fiscal_date")).scalar()
    live = eligible.join(first, "store_id", "inner").withColumn("_end", end)
    months = live.select(
        "store_id", "store_code", "first_sale_date", "_end",
        F.explode(F.sequence(F.trunc("first_sale_date", "month"), F.trunc("_end", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    business = (F.datediff(F.least(F.last_day("month"), F.col("_end")),
                           F.greatest(F.col("month"), F.col("first_sale_date"))) + 1).cast("long")
    monthly = activity.monthly_activity_days(src.registers, src.login_sessions, src.sale_slips)
    rows = (months.join(monthly, ["store_id", "month"], "left")
            .select("store_id", "store_code", "month", business.alias("business_days"),
                    F.coalesce("login_days", F.lit(0)).cast("long").alias("login_days"),
                    F.coalesce("sale_days", F.lit(0)).cast("long").alias("sale_days")))
    rows = rows.select("*", (F.col("login_days") / F.col("business_days")).alias("login_ratio"),
                       (F.col("sale_days") / F.col("business_days")).alias("sale_ratio"))
    w = Window.partitionBy("store_id").orderBy("month")
    return rows.select(
        *TREND_COLUMNS[:8],
        (F.col("login_ratio") - F.lag("login_ratio").over(w)).alias("login_ratio_change"),
        (F.col("sale_ratio") - F.lag("sale_ratio").over(w)).alias("sale_ratio_change"))
