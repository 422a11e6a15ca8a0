"""Approximate answers against exact ones, the sampler's bounds, and the analytics rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.operators import analytics
from storepulse.sources import load_sources


def test_approx_login_days_within_five_percent(spark, sf001):
    est = {r["store_id"]: r["login_days_estimate"] for r in jobs.approx_login_days(spark, sf001).collect()}
    exact = {r["store_id"]: r["login_days"] for r in jobs.login_streaks(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, k


def test_approx_distinct_skus_per_dealer(spark, sf001):
    src = load_sources(spark, sf001)
    owners = src.units.where(F.col("parent_unit_id").isNotNull()).select(
        F.col("unit_id").alias("warehouse_id"), F.col("parent_unit_id").alias("dealer_id"))
    exact = {r["dealer_id"]: (r["n"], r["w"]) for r in
             src.warehouse_stock.join(owners, "warehouse_id").groupBy("dealer_id")
             .agg(F.count_distinct("sku_id").alias("n"), F.count_distinct("warehouse_id").alias("w")).collect()}
    got = {r["dealer_id"]: (r["sku_estimate"], r["warehouses"])
           for r in jobs.approx_distinct_skus_per_dealer(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (n, w) in exact.items():
        assert abs(got[k][0] - n) <= 0.05 * n and got[k][1] == w


def test_approx_pending_age_quantiles(spark, sf001):
    docs = jobs.purchase_documents(spark, sf001).toPandas()
    pending = docs[(docs.effective == "T") & (docs.cancelled == "F") & docs.progress.isin(["DD", "RG"])
                   & docs.check_time.notna()].copy()
    as_of = pd.Timestamp("2025-01-15 12:00:00")
    pending["age"] = (as_of - pending.check_time).dt.total_seconds() / 3600
    got = {(None if pd.isna(r["warehouse_id"]) else r["warehouse_id"]): r
           for r in jobs.approx_pending_age_quantiles(spark, sf001).collect()}
    for wid, grp in pending.groupby(pending.warehouse_id.astype("Int64"), dropna=False):
        ages = sorted(grp.age)
        key = None if pd.isna(wid) else int(wid)
        row = got[key]
        assert row["documents"] == len(ages)
        for q, col in ((0.5, "median_age_hours"), (0.9, "p90_age_hours")):
            exact = ages[max(0, math.ceil(q * len(ages)) - 1)]
            assert abs(row[col] - exact) <= max(0.05 * abs(exact), 1.0), (key, q)


def test_approx_top_stores(spark, sf001):
    src = load_sources(spark, sf001)
    counts = {r["store_id"]: r["n"] for r in src.sale_slips.where(F.col("effective") == "T")
              .groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    c10 = sorted(counts.values(), reverse=True)[9]
    rows = jobs.approx_top_stores_by_slips(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    returned = {r["store_id"] for r in rows}
    for r in rows:
        assert abs(r["slip_estimate"] - counts[r["store_id"]]) <= 0.01 * counts[r["store_id"]]
        assert counts[r["store_id"]] >= 0.99 * c10
    assert all(s in returned for s, c in counts.items() if c > 1.01 * c10)


def test_sale_slip_sample_bounds_and_determinism(spark, sf001):
    src = load_sources(spark, sf001)
    eff = src.sale_slips.where(F.col("effective") == "T")
    n = Counter(r["store_id"] for r in eff.select("store_id").collect())
    sample = jobs.sale_slip_sample(spark, sf001).collect()
    k = Counter(r["store_id"] for r in sample)
    assert k.keys() == n.keys()
    for store, total in n.items():
        assert k[store] >= 1
        assert abs(k[store] - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1, store
    source_rows = Counter(tuple(r) for r in eff.collect())
    for row, times in Counter(tuple(r) for r in sample).items():
        assert times <= source_rows[row]
    again = jobs.sale_slip_sample(spark, sf001).collect()
    assert Counter(tuple(r) for r in again) == Counter(tuple(r) for r in sample)


def test_forecast_beats_naive_baselines_on_held_out_fortnight(spark, sf001):
    src = load_sources(spark, sf001)
    daily = analytics.daily_slip_counts(src.sale_slips).toPandas()
    end = daily.fiscal_date.max()
    cut = end - dt.timedelta(days=14)
    fc = analytics.store_sales_forecast(src.sale_slips, src.units, 14, data_end=cut).toPandas()
    actual = daily.set_index(["store_id", "fiscal_date"]).slips
    fc["actual"] = [actual.get((s, d), 0) for s, d in zip(fc.store_id, fc.forecast_date)]
    model_err = (fc.forecast_slips - fc.actual).abs().mean()
    zero_err = fc.actual.abs().mean()
    hist = daily[(daily.fiscal_date > cut - dt.timedelta(days=56)) & (daily.fiscal_date <= cut)]
    flat = (hist.groupby("store_id").slips.sum() / 56.0)
    flat_err = (fc.store_id.map(flat).fillna(0) - fc.actual).abs().mean()
    assert model_err < zero_err
    assert model_err <= flat_err * 1.05


def test_a_store_silent_for_four_weeks_is_forecast_under_a_tenth(spark):
    day = dt.date(2024, 12, 31)
    rows = [(k, store, day - dt.timedelta(days=age), "T", None) for store, ages in ((1, range(28, 300)), (2, range(300))) for age in ages for k in range(10)]
    sales = spark.createDataFrame(rows, "sale_num long, store_id long, fiscal_date date, effective string, entered_at timestamp")
    units = spark.createDataFrame([(1, "W1"), (2, "W2")], "unit_id long, unit_code string")
    got = analytics.store_sales_forecast(sales, units, data_end=day).collect()
    assert all(r["forecast_slips"] < 1 if r["store_id"] == 1 else abs(r["forecast_slips"] - 10) < 0.01 for r in got)
    assert len(got) == 28


def test_silent_and_extreme_days_are_flagged(spark):
    monday = dt.date(2024, 1, 1)
    mondays = [monday + dt.timedelta(days=7 * k) for k in range(10)]
    rows = [(1, d, 20, 20) for d in mondays if d != mondays[4]]
    rows += [(2, d, 5, 750 if d == mondays[7] else 5) for d in mondays]
    days = spark.createDataFrame(rows, "store_id long, activity_date date, login_count long, sale_rows long")
    got = {(r["store_id"], r["activity_date"], r["anomaly"]) for r in analytics.flag_unusual_days(days).collect()}
    assert got == {(1, mondays[4], "logins_low,sales_low"), (2, mondays[7], "sales_high")}


def test_a_default_keyword_leaves_segments_unchanged(spark, sf0001):
    plain, same = (sorted(map(str, x.collect())) for x in (jobs.store_segments(spark, sf0001), jobs.store_segments(spark, sf0001, excluded_dealers=("600003",))))
    assert plain == same


def test_segment_rules(spark):
    from decimal import Decimal as Dec
    d = dt.date
    rows = [
        (1, None, None, 0, 0, 0, 0, 0, 0, 0, "not_live"),
        (2, d(2025, 1, 5), Dec("-0.01439323"), 0, 0, 0, 0, 0, 0, 0, "not_live"),
        (3, d(2023, 1, 1), Dec(366), 0, 0, 0, 0, 0, 0, 0, "dormant"),
        (4, d(2023, 1, 1), Dec(366), 100, 0, 0, 0, 0, 0, 0, "irregular_entry"),
        (5, d(2023, 1, 1), Dec(366), 300, 0, 10, 2, 10, 0, 0, "document_backlog"),
        (6, d(2023, 1, 1), Dec(366), 300, 10, 100, 1, 0, 0, 0, "stock_issues"),
        (7, d(2023, 1, 1), Dec(366), 300, 1, 100, 1, 10, 0, 0, "healthy"),
    ]
    df = spark.createDataFrame(
        [r[:-1] for r in rows],
        "store_id long, first_sale_date date, business_days decimal(18,8), sale_days long, "
        "negative_sku_count long, sku_count long, overdue_purchase_count long, purchase_count long, "
        "overdue_transfer_count long, transfer_count long")
    got = {r["store_id"]: r["segment"] for r in analytics.segment_stores(df, d(2024, 12, 31)).collect()}
    assert got == {r[0]: r[-1] for r in rows}
