"""Hand-worked cases for the decision tables, ratio texts, overdue rules and store filters.

Every input here is small and built in the test; expected values were worked
out by hand from the rules, not captured from a run.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.functions import with_pct, with_ratio
from storepulse.operators import activity, documents, renovations, stores
from storepulse.params import ReportParams, check_window
from storepulse.plans.report import login_days_ratio, sale_days_ratio

D = dt.date
A, B = D(2024, 3, 1), D(2024, 3, 31)


def d(m, day):
    return D(2024, m, day)


# (case, first sale, start, completion, business days, excluded days)
DECISION_ROWS = [
    ("X0", None, d(3, 10), d(3, 20), None, 0),
    ("X1", d(4, 5), d(3, 10), d(3, 20), Decimal("-0.01439323"), 0),
    ("X2", d(1, 15), d(2, 1), d(2, 20), 31, 0),
    ("X3", d(1, 15), d(2, 20), d(3, 10), 31, 10),
    ("X4", d(1, 15), d(3, 20), d(4, 10), 31, 12),
    ("X4b", d(1, 15), d(4, 10), d(4, 20), 31, -9),
    ("X5", d(1, 15), d(3, 10), d(3, 20), 31, 11),
    ("X6", d(1, 15), d(3, 1), d(3, 31), 31, 31),
    ("X7", d(1, 15), d(2, 20), None, 31, 31),
    ("X8", d(1, 15), d(3, 20), None, 31, 12),
    ("X8b", d(1, 15), d(4, 10), None, 31, -9),
    ("X9", d(1, 15), None, None, 31, 0),
    ("X10", d(3, 15), d(2, 1), d(2, 20), 17, 0),
    ("X11", d(3, 1), d(2, 20), d(3, 20), 31, 1),
    ("X11b", d(3, 25), d(2, 20), d(4, 10), 7, 25),
    ("X12", d(3, 15), d(2, 20), d(3, 15), 17, 0),
    ("X13", d(3, 15), d(4, 10), None, 17, 0),
    ("X14", d(3, 15), d(3, 20), d(4, 10), 17, 11),
    ("X15", d(3, 5), d(3, 10), d(3, 20), 27, 11),
    ("X15b", d(3, 15), d(3, 10), d(3, 20), 17, 11),
    ("X15c", d(3, 25), d(3, 10), d(3, 20), 7, 11),
    ("X16", d(3, 20), d(3, 20), d(3, 10), 12, 0),
    ("X17", d(3, 15), d(2, 20), None, 17, 31),
    ("X18", d(3, 15), d(3, 10), None, 17, 22),
    ("X19", d(3, 31), None, None, 1, 0),
]


def test_business_and_excluded_days(spark):
    df = spark.createDataFrame([r[:4] for r in DECISION_ROWS],
                               "case string, f date, s date, c date")
    out = df.select(
        "case",
        renovations.business_days(F.col("f"), A, B).alias("bd"),
        renovations.excluded_days(F.col("f"), F.col("s"), F.col("c"), A, B).alias("ex"),
    ).collect()
    got = {r["case"]: (r["bd"], r["ex"]) for r in out}
    for case, _f, _s, _c, bd, ex in DECISION_ROWS:
        want_bd = None if bd is None else Decimal(bd)
        assert got[case] == (want_bd, ex), case


# (login days, sale days, business days, excluded days, login ratio, sale ratio)
RATIO_ROWS = [
    (3, None, None, 0, "0%", "0%"),
    (None, None, "-0.01439323", 0, "0%", "该时段未上线"),
    (1, None, "-0.01439323", 0, "-6947.71%", "该时段未上线"),
    (10, 10, "31", 11, "32.26%", "50%"),
    (31, 25, "31", 11, "100%", "100%"),
    (0, 5, "31", 31, "0%", "装修全满"),
    (10, 10, "31", -9, "32.26%", "25%"),
    (14, 3, "7", 25, "200%", "-16.67%"),
    (1, 23, "183", 23, ".55%", "14.38%"),
]


def test_day_ratio_texts(spark):
    rows = [(i, ld, sd, None if bd is None else Decimal(bd), ex)
            for i, (ld, sd, bd, ex, _l, _s) in enumerate(RATIO_ROWS)]
    df = spark.createDataFrame(rows, "i int, login_days long, sale_days long, "
                                     "business_days decimal(18,8), excluded_days long")
    out = {r["i"]: (r["login_days_ratio"], r["sale_days_ratio"])
           for r in sale_days_ratio(login_days_ratio(df)).collect()}
    for i, (*_, lr, sr) in enumerate(RATIO_ROWS):
        assert out[i] == (lr, sr), RATIO_ROWS[i]


@pytest.mark.parametrize("n,total,text", [
    (None, None, "0%"), (0, 4, "0%"), (1, 8, "12.5%"), (2, 3, "66.67%"), (1, 4, "25%"),
    (23, 160, "14.38%"), (1, 1, "100%"), (1, 2000, ".05%"), (5, 3, "166.67%"),
])
def test_exception_ratio_text(spark, n, total, text):
    df = spark.createDataFrame([(n, total)], "n long, t long")
    assert with_ratio(df, "r", "n", "t").first()["r"] == text


def test_pct_of_negative_denominator(spark):
    df = spark.createDataFrame([(1, -3), (0, -3), (-1, 8)], "n long, d long")
    got = [r["p"] for r in with_pct(df, "p", F.col("n"), F.col("d")).collect()]
    assert got == ["-33.33%", "0%", "-12.5%"]


def test_overdue_rules(spark):
    as_of = dt.datetime(2024, 4, 15, 12)
    ts = dt.datetime
    docs = spark.createDataFrame([
        ("p1", ts(2024, 4, 1, 12), "T", "F", "DD", 1, 0),
        ("p2", ts(2024, 4, 1, 11, 59, 59), "T", "F", "DD", 1, 1),
        ("rd", ts(2024, 1, 1), "T", "F", "RD", 1, 0),
        ("nul", None, "T", "F", "DD", 1, 0),
        ("xx", ts(2024, 1, 1), "T", "F", "XX", 0, 0),
        ("cancelled", ts(2024, 1, 1), "T", "T", "DD", 0, 0),
        ("cancel_null", ts(2024, 1, 1), "T", None, "DD", 0, 0),
    ], "doc string, check_time timestamp_ntz, effective string, cancelled string, progress string, "
       "in_total int, overdue int")
    flagged = documents.flag_overdue(documents.receivable_documents(docs), as_of, 15).collect()
    got = {r["doc"]: int(r["is_overdue"]) for r in flagged}
    want = {r["doc"]: r["overdue"] for r in docs.collect() if r["in_total"]}
    assert got == want
    transfers = spark.createDataFrame([
        ("t1", ts(2024, 4, 9, 12), "RG", 0), ("t2", ts(2024, 4, 9, 11, 59, 59), "RG", 1),
    ], "doc string, check_time timestamp_ntz, progress string, overdue int")
    got = {r["doc"]: int(r["is_overdue"]) for r in documents.flag_overdue(transfers, as_of, 7).collect()}
    assert got == {"t1": 0, "t2": 1}


def _units(spark, rows):
    return spark.createDataFrame(rows, "unit_id long, unit_code string, unit_name string, "
                                       "unit_status string, parent_unit_id long")


def test_store_filters(spark):
    units = _units(spark, [
        (1, "S1", "临时店", "A", 100), (2, "S2", "KA店", "A", 100), (3, "S3", "ka店", "A", 100),
        (4, "S4", None, "A", 100), (5, "S5", "好店", "I", 100), (6, "S6", "无主店", "A", None),
        (7, "S7", "排除店", "A", 101), (8, "S8", "好店", "a", 100),
        (100, "D100", "经销商", "A", None), (101, "D9", "排除经销商", "A", None),
    ])
    brands = spark.createDataFrame([(i, 1, "West", "T") for i in range(1, 9)],
                                   "store_id long, brand_id long, area string, status string")
    kept = stores.eligible_stores(brands, units, blocked_terms=["临时", "KA"], excluded_dealers=["D9"])
    assert sorted(r["store_code"] for r in kept.collect()) == ["S3"]


def test_store_areas_and_brand_filter(spark):
    brands = spark.createDataFrame(
        [(1, 1, "West", "T"), (1, 2, "East", "T"), (1, 3, "West", "T"), (1, 4, None, "T"),
         (1, 5, "North", "F"), (2, 1, None, "T"), (2, 1, None, "T")],
        "store_id long, brand_id long, area string, status string")
    all_areas = {r["store_id"]: r["area"] for r in
                 stores.store_areas(stores.active_store_brands(brands)).collect()}
    assert all_areas == {1: "East,West", 2: None}
    one = {r["store_id"]: r["area"] for r in
           stores.store_areas(stores.active_store_brands(brands, [1])).collect()}
    assert one == {1: "West", 2: None}
    assert stores.active_store_brands(brands, []).count() == 0


def test_status_labels(spark):
    units = _units(spark, [(1, "a", "x", "A", None), (2, "b", "y", "I", None),
                           (3, "c", "z", None, None), (4, "d", "w", "a", None)])
    got = {r["unit_id"]: r["status_label"] for r in stores.unit_status_labels(units).collect()}
    assert got == {1: "活动", 2: "非活动", 3: "非活动", 4: "非活动"}


def test_login_midnight_bound_and_sales_counts(spark):
    registers = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "register_id long, store_id long")
    ts = dt.datetime
    sessions = spark.createDataFrame([
        (10, ts(2024, 3, 5, 9)), (11, ts(2024, 3, 5, 10)), (10, ts(2024, 3, 31, 9)),
        (12, ts(2024, 3, 31, 0, 0, 0)), (99, ts(2024, 3, 6, 9)),
    ], "machine_id long, login_time timestamp_ntz")
    got = {r["store_id"]: r["login_days"] for r in activity.login_days(registers, sessions, A, B).collect()}
    assert got == {1: 1, 2: 1}
    sales = spark.createDataFrame([
        (1, 1, d(3, 7), "T"), (None, 1, d(3, 7), "T"), (2, 1, d(3, 8), "t"), (3, 1, d(2, 1), "T"),
    ], "sale_num long, store_id long, fiscal_date date, effective string")
    row = activity.sales_activity(sales, A, B).first()
    assert (row["sale_days"], row["sale_count"]) == (1, 1)
    prof = activity.sales_profile(sales, A, B).first()
    assert (prof["first_sale_date"], prof["sale_days"], prof["sale_count"]) == (d(2, 1), 1, 1)


def test_negative_stock_counts_rows(spark):
    stock = spark.createDataFrame([(1, 1, Decimal("-1")), (1, 2, Decimal("0")), (1, 3, Decimal("5")),
                                   (1, 4, None)], "warehouse_id long, sku_id long, on_hand decimal(18,4)")
    r = documents.negative_stock(stock).first()
    assert (r["negative_sku_count"], r["sku_count"]) == (1, 4)


def test_transfer_copies_count_twice(spark):
    cols = ("doc_num long, warehouse_id long, unit_id long, check_time timestamp_ntz, effective string, "
            "cancelled string, progress string")
    row = [(5, 1, 2, dt.datetime(2024, 1, 1), "T", "F", "RD")]
    a = spark.createDataFrame(row, cols)
    b = spark.createDataFrame(row, cols)
    c = spark.createDataFrame([], cols)
    docs = documents.transfer_documents(a, b, c)
    assert documents.overdue_transfers(docs).first()["transfer_count"] == 2


def test_renovation_periods_keep_repeats_once_and_unknown_codes(spark):
    units = _units(spark, [(1, "S1", "x", "A", None), (2, "S2", "y", "A", None)])
    ren = spark.createDataFrame([("S1", d(1, 1), d(1, 5)), ("S1", d(1, 1), d(1, 5)), ("S1", d(2, 1), None),
                                 ("s1 ", d(1, 1), d(1, 2))],
                                "store_code string, start_date date, completion_date date")
    got = renovations.renovation_periods(ren, units).collect()
    assert sorted((r["unit_id"] or 0, r["store_code"]) for r in got) == [(0, "s1 "), (1, "S1"), (1, "S1")]


def test_window_validation():
    with pytest.raises(ValueError):
        check_window(D(2024, 3, 2), D(2024, 3, 1))
    with pytest.raises(ValueError):
        ReportParams(from_date=None)
    assert ReportParams(from_date="2024-01-01", to_date="2024-01-31").to_date == D(2024, 1, 31)


def test_register_idle_alerts_edge_cases(spark):
    ts = dt.datetime
    registers = spark.createDataFrame(
        [(1, 10), (2, 10), (3, 10), (4, 10), (5, 20), (6, None)], "register_id long, store_id long")
    sessions = spark.createDataFrame(
        [(1, ts(2024, 3, 30, 9)),   # one day before the data end: not idle
         (2, ts(2024, 3, 10, 9)),   # idle 21 days, store sold on 3/15 and 3/31 after it
         (2, ts(2024, 3, 1, 9)),
         (3, ts(2024, 2, 1, 9)),    # last login before the store's first sale: all 3 sale days follow
         (5, ts(2024, 1, 1, 9)),    # its store never sold effectively
         (6, ts(2024, 1, 1, 9))],   # no store
        "machine_id long, login_time timestamp_ntz")
    sales = spark.createDataFrame(
        [(100, 10, d(3, 5), "T", ts(2024, 3, 5, 12)),
         (101, 10, d(3, 15), "T", ts(2024, 3, 15, 12)),
         (102, 10, d(3, 31), "T", ts(2024, 3, 31, 12)),
         (103, 10, d(3, 31), "T", ts(2024, 3, 31, 13)),
         (104, 20, d(3, 20), "F", ts(2024, 3, 20, 12))],
        "sale_num long, store_id long, fiscal_date date, effective string, entered_at timestamp_ntz")
    got = {r["register_id"]: (r["idle_days"], r["sale_days_since"])
           for r in activity.register_idle_alerts(registers, sessions, sales, idle_days=14).collect()}
    # Register 4 never logged in: every sale day of its store counts, idle days unknown.
    assert got == {2: (21, 2), 3: (59, 3), 4: (None, 3)}


def test_sales_around_a_closure_count_only_days_live_and_open(spark):
    """One store is fitted out before it goes live, then closes in two overlapping periods and once more soon after."""
    day = dt.date(2024, 1, 1)
    at = lambda k: day + dt.timedelta(days=k)
    shut = set(range(40, 50)) | set(range(60, 65))
    sold = [(k, 1, at(k), "T", dt.datetime(2024, 6, 1)) for k in range(10, 100) if k not in shut]
    sales = spark.createDataFrame(sold, "sale_num long, store_id long, fiscal_date date, effective string, entered_at timestamp_ntz")
    periods = spark.createDataFrame(
        [(1, "s", at(0), at(9)), (1, "s", at(40), at(46)), (1, "s", at(44), at(49)), (1, "s", at(60), at(64))],
        "unit_id long, store_code string, start_date date, completion_date date")
    found = {(r.start_date - day).days: (r.days_before, r.slips_before, r.days_after, r.slips_after, r.recovery_ratio)
             for r in renovations.renovation_sales_dip(periods, sales).collect()}
    assert found == {0: (0, 0, 28, 28, None), 40: (28, 28, 23, 23, 1.0), 60: (18, 18, 28, 28, 1.0)}
