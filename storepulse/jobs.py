"""Entry points: one function per query, each taking a session and a source folder.

Each job reads the sources it needs from ``source_dir`` (with declared
schemas) and returns a lazy DataFrame; nothing is collected. Keyword
arguments override the defaults of :class:`storepulse.params.ReportParams`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import (
    activity,
    analytics,
    approximate,
    documents,
    hierarchy,
    level_shifts,
    login_lookup,
    operating_periods,
    quality,
    receipt_risk,
    renovations,
    restatements,
    stock_moves,
    stores,
)
from storepulse.params import DEFAULT_FROM_DATE, DEFAULT_TO_DATE, ReportParams, check_window
from storepulse.plans import current_slips, dealer_scores, history, report, sold_items, subtotals
from storepulse.plans.tables import ensure_checkpoint_dir, next_batch, work_dir
from storepulse.sources import load_sources, source_row_counts


def _window(from_date, to_date) -> tuple[dt.date, dt.date]:
    return check_window(from_date, to_date)


def _params(kw: dict) -> ReportParams:
    return ReportParams(**kw)


# ---------------------------------------------------------------- sources

def load_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_row_counts(load_sources(spark, source_dir))


# ---------------------------------------------------------------- stores

def active_store_brands(spark: SparkSession, source_dir: str, brand_ids=None) -> DataFrame:
    return stores.active_store_brands(load_sources(spark, source_dir).store_brands, brand_ids)


def store_areas(spark: SparkSession, source_dir: str, brand_ids=None) -> DataFrame:
    src = load_sources(spark, source_dir)
    return stores.store_areas(stores.active_store_brands(src.store_brands, brand_ids))


def store_dealers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.store_dealers(load_sources(spark, source_dir).units)


def eligible_stores(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.eligible_stores(load_sources(spark, source_dir), _params(kw))


def blocked_store_names(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return stores.blocked_store_names(load_sources(spark, source_dir).units, _params(kw).blocked_terms)


def unit_status_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.unit_status_labels(load_sources(spark, source_dir).units)


def store_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.store_code_conflicts(load_sources(spark, source_dir).units)


# ---------------------------------------------------------------- logins and sales

def store_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions")
    return activity.store_logins(src.registers, src.login_sessions)


def login_days(spark: SparkSession, source_dir: str,
               from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions")
    return activity.login_days(src.registers, src.login_sessions, a, b)


def first_sale_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.first_sale_date(load_sources(spark, source_dir).sale_slips)


def sales_activity(spark: SparkSession, source_dir: str,
                   from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    return activity.sales_activity(load_sources(spark, source_dir).sale_slips, a, b)


def store_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips")
    return activity.store_daily_activity(src.registers, src.login_sessions, src.sale_slips)


def monthly_activity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips")
    return activity.monthly_activity_days(src.registers, src.login_sessions, src.sale_slips)


def login_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions")
    return activity.login_streaks(src.registers, src.login_sessions)


def register_utilisation(spark: SparkSession, source_dir: str,
                         from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions")
    return activity.register_utilisation(src.registers, src.login_sessions, a, b)


def sales_without_login(spark: SparkSession, source_dir: str,
                        from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips")
    return activity.sales_without_login(src.registers, src.login_sessions, src.sale_slips, a, b)


def late_sale_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.late_sale_entries(load_sources(spark, source_dir).sale_slips)


def register_idle_alerts(spark: SparkSession, source_dir: str, idle_days: int = 14) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips")
    return activity.register_idle_alerts(src.registers, src.login_sessions, src.sale_slips, idle_days)


def go_live_cohorts(spark: SparkSession, source_dir: str, last_month=dt.date(2024, 12, 1)) -> DataFrame:
    return activity.go_live_cohorts(load_sources(spark, source_dir).sale_slips, last_month)


def unknown_machine_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions")
    return activity.unknown_machine_logins(src.registers, src.login_sessions)


def slip_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips")
    return login_lookup.slip_logins(src.sale_slips, activity.store_logins(src.registers, src.login_sessions))


def store_operating_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips", "renovations", "units")
    return operating_periods.store_operating_periods(
        operating_periods.active_days(src.registers, src.login_sessions, src.sale_slips),
        renovations.renovation_periods(src.renovations, src.units))


def sale_days_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatements.sale_days_restatements(load_sources(spark, source_dir).sale_slips)


def sales_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_shifts.sales_level_shifts(load_sources(spark, source_dir).sale_slips)


def double_keyed_sales(spark: SparkSession, source_dir: str, min_items: int = 3) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("slip_skus", "sale_slips")
    return sold_items.double_keyed_sales(sold_items.sold_items(src.slip_skus, src.sale_slips), min_items)


def item_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("slip_skus", "sale_slips")
    return sold_items.item_demand_forecast(src.slip_skus, src.sale_slips)


# ---------------------------------------------------------------- stock and documents

def negative_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return documents.negative_stock(load_sources(spark, source_dir).warehouse_stock)


def negative_stock_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return documents.negative_stock_lines(load_sources(spark, source_dir).warehouse_stock)


def negative_stock_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    src = load_sources(spark, source_dir).prefetch("warehouse_stock", "slip_skus", "sale_slips")
    return sold_items.negative_stock_sales(src.warehouse_stock, sold_items.sold_items(src.slip_skus, src.sale_slips))


def top_negative_stock_warehouses(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("warehouse_stock", "units")
    return documents.top_negative_stock_warehouses(src.warehouse_stock, src.units, top)


def _purchase_docs(src) -> DataFrame:
    src.prefetch("purchase_receipts", "purchase_orders")
    return documents.purchase_documents(src.purchase_receipts, src.purchase_orders)


def _transfer_docs(src) -> DataFrame:
    src.prefetch(*documents.TRANSFER_TABLES)
    return documents.transfer_documents(src.transfers_a, src.transfers_b, src.transfers_c)


def purchase_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _purchase_docs(load_sources(spark, source_dir))


def transfer_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _transfer_docs(load_sources(spark, source_dir))


def overdue_purchases(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    p = _params(kw)
    return documents.overdue_purchases(_purchase_docs(load_sources(spark, source_dir)), p.as_of, p.purchase_limit)


def overdue_transfers(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    p = _params(kw)
    return documents.overdue_transfers(_transfer_docs(load_sources(spark, source_dir)), p.as_of, p.transfer_limit)


def overdue_document_list(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    p = _params(kw)
    src = load_sources(spark, source_dir)
    return documents.overdue_document_list(_purchase_docs(src), _transfer_docs(src), p.as_of,
                                           p.purchase_limit, p.transfer_limit)


def overdue_aging_buckets(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    p = _params(kw)
    src = load_sources(spark, source_dir)
    return documents.overdue_aging_buckets(_purchase_docs(src), _transfer_docs(src), p.as_of)


def _received_docs(src) -> DataFrame:
    return documents.received_documents(_purchase_docs(src), _transfer_docs(src), src.purchase_completions,
                                        src.transfer_completions)


def receiving_punctuality(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return documents.receiving_punctuality(_received_docs(load_sources(spark, source_dir)), _params(kw).as_of)


def dealer_overdue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return documents.dealer_overdue_trend(_received_docs(src), src.units)


def late_receipt_risk(spark: SparkSession, source_dir: str, cut_off: dt.datetime = receipt_risk.CUT_OFF) -> DataFrame:
    src = load_sources(spark, source_dir)
    return receipt_risk.late_receipt_risk(_received_docs(src), src.units, cut_off)


def stock_transfer_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("warehouse_stock", "units")
    return stock_moves.stock_transfer_proposals(src.warehouse_stock, src.units)


def orders_without_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("purchase_orders", "purchase_receipts")
    return documents.orders_without_receipts(src.purchase_orders, src.purchase_receipts)


def duplicate_transfer_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return documents.duplicate_transfer_documents(_transfer_docs(load_sources(spark, source_dir)))


def warehouse_exception_summary(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.warehouse_summary(load_sources(spark, source_dir), _params(kw))


# ---------------------------------------------------------------- renovations

def renovation_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("renovations", "units")
    return renovations.renovation_periods(src.renovations, src.units)


def business_days(spark: SparkSession, source_dir: str,
                  from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    from pyspark.sql import functions as F
    a, b = _window(from_date, to_date)
    src = load_sources(spark, source_dir)
    first = activity.first_sale_date(src.sale_slips).withColumnRenamed("store_id", "unit_id")
    return (src.units.select("unit_id").join(first, "unit_id", "left")
            .select("unit_id", "first_sale_date",
                    renovations.business_days(F.col("first_sale_date"), a, b).alias("business_days")))


def renovation_excluded_days(spark: SparkSession, source_dir: str,
                             from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    src = load_sources(spark, source_dir).prefetch("renovations", "units", "sale_slips")
    return renovations.renovation_excluded_days(
        renovations.renovation_periods(src.renovations, src.units),
        activity.first_sale_date(src.sale_slips), a, b)


def renovation_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("renovations", "units")
    return renovations.renovation_overlaps(renovations.renovation_periods(src.renovations, src.units))


def renovation_coalesced_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("renovations", "units")
    return renovations.renovation_coalesced_periods(renovations.renovation_periods(src.renovations, src.units))


def renovation_days_in_window(spark: SparkSession, source_dir: str,
                              from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    src = load_sources(spark, source_dir).prefetch("renovations", "units", "sale_slips")
    return renovations.renovation_days_in_window(
        renovations.renovation_periods(src.renovations, src.units),
        activity.first_sale_date(src.sale_slips), a, b)


def sales_during_renovation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("renovations", "units", "sale_slips")
    return renovations.sales_during_renovation(
        renovations.renovation_periods(src.renovations, src.units), src.sale_slips)


def renovation_sales_dip(spark: SparkSession, source_dir: str, span: int = 28) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("renovations", "units", "sale_slips")
    return renovations.renovation_sales_dip(
        renovations.renovation_periods(src.renovations, src.units), src.sale_slips, span)


def orphan_renovations(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("renovations", "units")
    return renovations.orphan_renovations(src.renovations, src.units)


# ---------------------------------------------------------------- the scorecard

def store_day_ratios(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.store_day_ratios(load_sources(spark, source_dir), _params(kw))


def store_operations_report(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """The scorecard for a window (validated before any source is read)."""
    p = _params(kw)
    return report.store_operations_report(load_sources(spark, source_dir), p)


def store_operations_report_brands(spark: SparkSession, source_dir: str, brand_ids=(101, 102), **kw) -> DataFrame:
    return store_operations_report(spark, source_dir, brand_ids=brand_ids, **kw)


def store_operations_report_stores(spark: SparkSession, source_dir: str,
                                   store_codes=("W00000000", "W00000001", "W00000003"), **kw) -> DataFrame:
    return store_operations_report(spark, source_dir, store_codes=store_codes, **kw)


def dealer_scorecard(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.dealer_scorecard(load_sources(spark, source_dir), _params(kw))


def revenue_weighted_scorecard(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return dealer_scores.revenue_weighted_scorecard(load_sources(spark, source_dir), _params(kw))


def past_dealer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return dealer_scores.past_dealer_scorecard(load_sources(spark, source_dir))


def area_scorecard(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.area_scorecard(load_sources(spark, source_dir), _params(kw))


def scorecard_subtotals(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return subtotals.scorecard_subtotals(load_sources(spark, source_dir), _params(kw))


def store_rank_within_dealer(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.store_rank_within_dealer(load_sources(spark, source_dir), _params(kw))


def live_stores_without_logins(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.live_stores_without_logins(load_sources(spark, source_dir), _params(kw))


# ---------------------------------------------------------------- approximate answers and samples

def approx_login_days(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions")
    return approximate.approx_login_days(src.registers, src.login_sessions)


def approx_distinct_skus_per_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("warehouse_stock", "units")
    return approximate.approx_distinct_skus_per_dealer(src.warehouse_stock, src.units)


def approx_pending_age_quantiles(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return approximate.approx_pending_age_quantiles(_purchase_docs(load_sources(spark, source_dir)),
                                                    _params(kw).as_of)


def approx_top_stores_by_slips(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    return approximate.approx_top_stores_by_slips(load_sources(spark, source_dir).sale_slips, top)


def sale_slip_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return approximate.sale_slip_sample(load_sources(spark, source_dir).sale_slips, fraction, seed)


# ---------------------------------------------------------------- hierarchy

def unit_hierarchy_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return hierarchy.unit_hierarchy_closure(load_sources(spark, source_dir).units)


def top_unit_rollup(spark: SparkSession, source_dir: str,
                    from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE) -> DataFrame:
    a, b = _window(from_date, to_date)
    ensure_checkpoint_dir(spark)
    src = load_sources(spark, source_dir).prefetch("units", "sale_slips")
    return hierarchy.top_unit_rollup(src.units, src.sale_slips, a, b)


# ---------------------------------------------------------------- tables written by jobs

def source_validation(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None, **kw) -> DataFrame:
    """Rule counts per source; breaking rows are written under ``quarantine_dir`` first."""
    p = _params(kw)
    src = load_sources(spark, source_dir).prefetch()
    folder = quarantine_dir or work_dir(spark, "quarantine")
    checked = quality.quarantine(src, folder, p.as_of)
    return quality.quarantined_counts(spark, folder, checked)


def sale_slips_current(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the whole slip table into a current-slips table and return that table."""
    folder = table_dir or work_dir(spark, "current-slips")
    current_slips.merge_slips(spark, folder, load_sources(spark, source_dir).sale_slips,
                              next_batch(spark, f"{folder}/versions"))
    return current_slips.read_current(spark, folder)


def monthly_scorecard_history(spark: SparkSession, source_dir: str, table_dir: str | None = None,
                              only_months=None, **kw) -> DataFrame:
    """The scorecard of every month of 2024 kept in a history table (resumable)."""
    p = _params(kw)
    folder = table_dir or work_dir(spark, "scorecard-history")
    return history.monthly_scorecard_history(spark, load_sources(spark, source_dir), folder,
                                             params=p, only_months=only_months)


def save_store_operations_report(spark: SparkSession, source_dir: str, table_dir: str | None = None, **kw) -> DataFrame:
    """Compute the scorecard and write it below ``table_dir``, replacing an earlier run with the same parameters."""
    p = _params(kw)
    folder = table_dir or work_dir(spark, "scorecard")
    return history.save_report(report.store_operations_report(load_sources(spark, source_dir), p), folder, p)


# ---------------------------------------------------------------- analytics

def store_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 14) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("sale_slips", "units")
    return analytics.store_sales_forecast(src.sale_slips, src.units, horizon)


def store_activity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir).prefetch("registers", "login_sessions", "sale_slips")
    return analytics.store_activity_anomalies(src.registers, src.login_sessions, src.sale_slips)


def store_scorecard_trend(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return report.store_scorecard_trend(load_sources(spark, source_dir), _params(kw))


def store_segments(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    year = {"from_date": "2024-01-01", "to_date": "2024-12-31"}
    return report.store_segments(load_sources(spark, source_dir), _params(year | kw))
