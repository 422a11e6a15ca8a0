"""Invariants of the scorecard and plan checks over every batch job."""

from __future__ import annotations

import contextlib
import datetime as dt
import inspect
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans import report
from storepulse.params import ReportParams
from storepulse.sources import SOURCE_NAMES, load_sources

# Jobs that write tables or run streams as part of building their answer.
WRITING_JOBS = {"source_validation", "sale_slips_current", "monthly_scorecard_history",
                "save_store_operations_report"}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def full_report(spark, sf001):
    return jobs.store_operations_report(spark, sf001).cache()


def test_counts_never_exceed_totals(full_report):
    bad = full_report.where(
        (F.col("negative_sku_count") > F.col("sku_count"))
        | (F.col("overdue_purchase_count") > F.col("purchase_count"))
        | (F.col("overdue_transfer_count") > F.col("transfer_count")))
    assert bad.count() == 0


def test_store_filter_selects_a_subset(spark, sf001, full_report):
    codes = [r["store_code"] for r in full_report.select("store_code").distinct().limit(5).collect()]
    part = _rows(jobs.store_operations_report(spark, sf001, store_codes=codes))
    whole = _rows(full_report.where(F.col("store_code").isin(codes)))
    assert part == whole and sum(part.values()) > 0


def test_one_row_per_distinct_renovation_period(spark, sf001, full_report):
    src = load_sources(spark, sf001)
    periods = (report.renovations.renovation_periods(src.renovations, src.units)
               .where(F.col("unit_id").isNotNull())
               .select("unit_id", "start_date", "completion_date").distinct()
               .groupBy("unit_id").agg(F.count(F.lit(1)).alias("n")))
    n = {r["unit_id"]: r["n"] for r in periods.collect()}
    ids = {r["store_code"]: r["store_id"] for r in
           jobs.eligible_stores(spark, sf001).select("store_code", "store_id").collect()}
    per_store = Counter(r["store_code"] for r in full_report.select("store_code").collect())
    assert per_store.keys() == ids.keys()
    for code, rows in per_store.items():
        assert rows == max(1, n.get(ids[code], 0)), code


def test_moving_the_window_keeps_warehouse_columns(spark, sf001, full_report):
    cols = report.REPORT_COLUMNS[14:23]
    moved = jobs.store_operations_report(spark, sf001, from_date=dt.date(2024, 2, 1), to_date=dt.date(2024, 3, 15))
    a = {tuple(r) for r in full_report.select("store_code", *cols).collect()}
    b = {tuple(r) for r in moved.select("store_code", *cols).collect()}
    assert a == b


def test_repartitioning_the_inputs_changes_nothing(spark, sf001, full_report):
    src = load_sources(spark, sf001)
    for i, name in enumerate(SOURCE_NAMES):
        src._cache[name] = src[name].repartition(3 + i)
    again = report.store_operations_report(src, ReportParams())
    assert _rows(again) == _rows(full_report)


def _batch_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in WRITING_JOBS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            yield name, fn


@pytest.mark.parametrize("name,job", list(_batch_jobs()), ids=[n for n, _ in _batch_jobs()])
def test_plan_has_no_python_cartesian_or_nested_loop(spark, sf0001, name, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf0001).explain()
    plan = out.getvalue()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"
