"""Operating periods, restated figures, level shifts, transfer proposals and receiving risk on hand-made rows and by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal
from functools import cache

import numpy as np
import pytest

from storepulse import jobs
from storepulse.operators import level_shifts, login_lookup, operating_periods, receipt_risk, renovations, restatements, stock_moves
from storepulse.sources import SCHEMAS

D, T = dt.date, dt.datetime


def test_transfers_serve_largest_shortage_first(spark):
    units = spark.createDataFrame([(k, None, None, None, 9) for k in range(1, 7)] + [(7, None, None, None, None)], SCHEMAS["units"])
    balances = [(1, 5, "-4"), (2, 5, "-4"), (3, 5, "6"), (4, 5, "6"), (5, 5, "1"), (6, 5, None), (7, 5, "99"), (3, 5, "6"),  # ties, a repeated row, no dealer
                (1, 6, "-10"), (2, 6, "2.5"), (3, 6, "0"), (1, 7, "-1"), (2, 8, "1")]
    stock = spark.createDataFrame([(w, s, None if n is None else Decimal(n)) for w, s, n in balances], SCHEMAS["warehouse_stock"])
    got = {tuple(r)[1:] for r in stock_moves.stock_transfer_proposals(stock, units).collect()}
    assert got == {(5, 3, 1, Decimal(4)), (5, 3, 2, Decimal(2)), (5, 4, 2, Decimal(2)), (6, 2, 1, Decimal("2.5"))}


def greedy(balances: dict[int, int]) -> dict[tuple[int, int], int]:
    short = sorted((b, w) for w, b in balances.items() if b < 0)
    surplus = [[-b, w] for b, w in sorted((-b, w) for w, b in balances.items() if b > 0)]
    moved = {}
    for need, to in short:
        while need and surplus:
            take = min(-need, surplus[0][0])
            moved[surplus[0][1], to] = take
            need, surplus[0][0] = need + take, surplus[0][0] - take
            if not surplus[0][0]:
                surplus.pop(0)
    return moved


def test_transfers_equal_greedy_rule(spark):
    rng = random.Random(4)
    groups = {sku: {w: rng.randint(-6, 6) for w in range(rng.randint(2, 15))} for sku in range(150)}
    units = spark.createDataFrame([(k, None, None, None, 1) for k in range(15)], SCHEMAS["units"])
    stock = spark.createDataFrame([(w, sku, Decimal(b)) for sku, own in groups.items() for w, b in own.items()], SCHEMAS["warehouse_stock"])
    got = {(r["sku_id"], r["from_warehouse_id"], r["to_warehouse_id"]): r["quantity"] for r in stock_moves.stock_transfer_proposals(stock, units).collect()}
    assert got == {(sku, *pair): n for sku, own in groups.items() for pair, n in greedy(own).items()}


def test_operating_periods_leave_out_closures(spark):
    day = lambda n: D(2024, 1, 1) + dt.timedelta(days=n)
    active = {1: [0, 61, 123],  # 60 idle days, then 61
              2: [0, 100],  # overlapping closures cover 40 of 99 days
              3: [0, 100],  # the same without the second closure
              4: [0, 200, 365],  # an open closure ends with the next active day, so doesn't excuse the next gap
              5: [0, 300]}  # an open closure without a later active day excuses the end
    rows = [(s, day(n)) for s, days in active.items() for n in days]
    closures = [(2, 10, 39), (2, 30, 49), (2, 30, 49), (3, 10, 39), (4, 0, None), (5, 300, None), (5, 0, None)]
    periods = spark.createDataFrame([(u, "x", day(s), None if c is None else day(c)) for u, s, c in closures], "unit_id long, store_code string, start_date date, completion_date date")
    got = {tuple(r) for r in operating_periods.store_operating_periods(spark.createDataFrame(rows, "store_id long, day date"), periods).collect()}
    assert got == {(1, day(0), day(61), 2, False), (1, day(123), day(123), 1, False), (2, day(0), day(100), 2, False), (3, day(0), day(0), 1, False),
                   (3, day(100), day(100), 1, False), (4, day(0), day(200), 2, False), (4, day(365), day(365), 1, True), (5, day(0), day(300), 2, True)}


def test_a_completion_in_the_year_9999_is_not_an_open_closure(spark):
    last = D(9999, 12, 31)
    periods = spark.createDataFrame([(1, "x", D(2024, 1, 1), last), (2, "y", D(2024, 1, 1), last), (2, "y", D(2024, 1, 1), None)],
                                    "unit_id long, store_code string, start_date date, completion_date date")
    assert {tuple(r) for r in renovations.renovation_coalesced_periods(periods).collect()} == {(1, D(2024, 1, 1), last, 1), (2, D(2024, 1, 1), None, 2)}
    assert [tuple(r)[:5] for r in renovations.renovation_overlaps(periods).collect()] == [(2, D(2024, 1, 1), last, D(2024, 1, 1), None)]


def test_corrections_lower_and_move_figures(spark):
    slips = [(1, 5, D(2024, 3, 4), "T", T(2024, 3, 4, 9)), (1, 5, D(2024, 3, 4), "F", T(2024, 4, 3)),  # withdrawn after the close
             (2, 5, D(2024, 3, 5), "T", T(2024, 4, 1)), (2, 5, D(2024, 3, 5), "T", T(2024, 4, 1)),  # entered at the cut-off itself, twice
             (3, 5, D(2024, 3, 6), "T", T(2024, 3, 6)), (3, 6, D(2024, 2, 1), "T", T(2024, 4, 20)),  # moved to another store and month
             (None, 5, D(2024, 3, 7), "T", T(2024, 3, 7)), (None, 5, D(2024, 3, 8), "T", T(2024, 6, 1)), (4, 7, D(2024, 3, 1), "F", T(2024, 3, 1))]
    got = {tuple(r) for r in restatements.sale_days_restatements(spark.createDataFrame(slips, SCHEMAS["sale_slips"])).collect()}
    assert got == {(5, D(2024, 3, 1), 3, 3, 2, 3), (6, D(2024, 2, 1), 0, 0, 0, 1)}


def test_slips_take_the_newest_login(spark):
    logins = [(1, 8, T(2024, 1, 1, 8)), (1, 7, T(2024, 1, 1, 8)), (1, 7, T(2024, 1, 1, 8)), (1, 9, T(2024, 1, 5, 10)), (None, 3, T(2024, 1, 2)), (2, 4, T(2024, 1, 9))]
    entries = [(1, T(2024, 1, 1, 7, 59)), (1, T(2024, 1, 1, 8)), (1, T(2024, 1, 5, 9, 59, 59)), (1, T(2024, 1, 5, 10, 0, 59)), (1, T(2024, 3, 1)), (1, T(2024, 3, 1)), (2, T(2024, 1, 8))]
    slips = spark.createDataFrame([(k, s, None, None, at) for k, (s, at) in enumerate(entries)], SCHEMAS["sale_slips"])
    known = spark.createDataFrame(logins, "store_id long, register_id long, login_time timestamp_ntz")
    got = {r["sale_num"]: (r["register_id"], r["minutes_since_login"]) for r in login_lookup.slip_logins(slips, known).collect()}
    assert got == {0: (None, None), 1: (7, 0), 2: (7, 4 * 1440 + 119), 3: (9, 0), 4: (9, 55 * 1440 + 840), 5: (9, 55 * 1440 + 840), 6: (None, None)}


def test_slips_and_logins_travel_as_narrow_rows(spark):
    """Odd rows keep their meaning, and what is sorted by store and day has no column twice."""
    logins = [(1, None, T(2024, 1, 1, 8)), (1, 6, T(2024, 1, 1, 8)), (1, -5, T(2024, 1, 1, 8)), (2, None, T(2024, 1, 1)), (3, 4, None), (3, 9, T(2024, 1, 2)), (None, 1, T(2024, 1, 1))]
    entries = [(1, T(2024, 1, 1, 8)), (1, T(2024, 1, 3)), (2, T(2024, 1, 1, 0, 1)), (3, None), (3, T(2024, 1, 1)), (3, T(2024, 1, 2)), (None, T(2024, 1, 5))]
    slips = spark.createDataFrame([(k, s, None, None, at) for k, (s, at) in enumerate(entries)] * 2, SCHEMAS["sale_slips"])
    found = login_lookup.slip_logins(slips, spark.createDataFrame(logins, "store_id long, register_id long, login_time timestamp_ntz"))
    early = T(2024, 1, 1, 8)
    assert Counter((r["sale_num"], r["register_id"], r["login_time"], r["minutes_since_login"]) for r in found.collect()) == Counter([
        (0, -5, early, 0), (1, -5, early, 2400), (2, None, T(2024, 1, 1), 1), (3, 4, None, None), (4, None, None, None), (5, 9, T(2024, 1, 2), 0), (6, None, None, None)] * 2)
    plan = found._jdf.queryExecution().executedPlan().initialPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 3
    while "Exchange" not in plan.nodeName():
        plan = plan.children().head()
    assert plan.output().size() == 5


def all_cuts(series: list[int], least: int) -> list[int]:
    """The best of all ways to cut a short series."""
    price = np.mean(np.diff(series) ** 2) * math.log(len(series))

    @cache
    def best(start: int) -> tuple[float, int, tuple[int, ...]]:
        ways = []
        for end in [*range(start + least, len(series) - least + 1), len(series)]:
            cost = round(float(np.var(series[start:end]) * (end - start)), 9)
            rest = best(end) if end < len(series) else (0.0, 0, ())
            ways.append((round(cost + rest[0] + price * (end < len(series)), 6), rest[1] + (end < len(series)), (end, *rest[2]) if end < len(series) else ()))
        return min(ways)

    return list(best(0)[2])


@pytest.mark.parametrize("seed", range(40))
def test_cuts_are_the_cheapest(seed):
    rng = random.Random(seed)
    series = [rng.randint(0, 3) + (4 if k // rng.choice([7, 11]) % 2 else 0) for k in range(rng.randint(8, 34))]
    assert level_shifts.best_cuts(np.array(series, float), 4) == all_cuts(series, 4)


def test_planted_shifts_are_found(spark):
    rng = random.Random(1)
    slips, start = [], D(2023, 1, 1)
    for store in range(1, 7):
        level = [9, 3, 12] if store < 6 else [9, 9, 9]
        for day in range(300):
            slips += [(len(slips) + k, store, start + dt.timedelta(days=day), "T", T(2024, 1, 1)) for k in range(max(0, round(rng.gauss(level[day // 100], 1.5))))]
    got = level_shifts.sales_level_shifts(spark.createDataFrame(slips, SCHEMAS["sale_slips"])).collect()
    assert len(got) == 10 and all(r["store_id"] < 6 for r in got)
    assert all(min(abs((r["shift_date"] - start).days - planted) for planted in (100, 200)) <= 7 for r in got)


def test_only_distinct_slip_numbers_make_a_level(spark):
    """Repeated, unnumbered and void slips raise no level; slips are dealt out once, and days once."""
    rng = random.Random(2)
    slips = []
    for day in range(120):
        numbers = [1000 * day + k for k in range(rng.randint(4, 6))]
        for store, sold in ((1, numbers), (2, numbers if day < 60 else [*numbers, *(1000 * day + k for k in range(500, 520))])):
            rows = [(n, store, "T") for n in sold] + ([(n, store, "T") for n in numbers * 3] + [(None, store, "T")] * 9 + [(n + 700, store, "F") for n in numbers] if day >= 60 else [])
            slips += [(n, s, D(2024, 1, 1) + dt.timedelta(days=day), flag, T(2024, 1, 1)) for n, s, flag in rows]
        slips.append((None, 1, D(2025, 1, 1), "T", T(2024, 1, 1)))
    found = level_shifts.sales_level_shifts(spark.createDataFrame(slips, SCHEMAS["sale_slips"]))
    got = found.collect()
    assert [(r["store_id"], r["shift_date"]) for r in got] == [(2, D(2024, 3, 1))]
    assert got[0]["mean_after"] - got[0]["mean_before"] == pytest.approx(20, abs=1)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 0
    assert found._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange hashpartitioning") == 2


def test_risk_beats_the_mean_outcome(spark, data_root):
    """On documents checked after the cut-off, of which nothing was learned."""
    source_dir = f"{data_root}/sf0.1"
    scored = {(r["doc_type"], r["doc_num"], r["check_time"]): r["late_risk"] for r in jobs.late_receipt_risk(spark, source_dir).collect()}
    docs = jobs._received_docs(jobs.load_sources(spark, source_dir)).withColumn("missed", receipt_risk.missed_limit()).where("missed is not null").collect()
    base = np.mean([r["missed"] for r in docs if r["due"] and r["due"] < receipt_risk.CUT_OFF])
    later = [(r["missed"], scored[r["doc_type"], r["doc_num"], r["check_time"]]) for r in docs if r["check_time"] and r["check_time"] >= receipt_risk.CUT_OFF]
    assert len(later) >= 1000 and all(0 <= risk <= 1 for risk in scored.values())
    assert np.mean([(y - risk) ** 2 for y, risk in later]) < 0.93 * np.mean([(y - base) ** 2 for y, _ in later])


def test_risk_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([("purchase", "purchase", 1, None, "DD", T(2024, 12, 1), T(2024, 12, 15), None)],
                                 "doc_type string, doc_kind string, doc_num long, warehouse_id long, progress string, check_time timestamp_ntz, due timestamp_ntz, received_at timestamp_ntz")
    assert receipt_risk.late_receipt_risk(docs, spark.createDataFrame([], SCHEMAS["units"])).first()["late_risk"] == pytest.approx(0.5)
