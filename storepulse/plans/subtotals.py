"""The scorecard's activity totalled by every combination of area, dealer and brand."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators import activity
from storepulse.operators.stores import active_store_brands
from storepulse.params import ReportParams
from storepulse.plans.report import eligible_stores
from storepulse.sources import Sources

BY = {"area": "by_area", "dealer_code": "by_dealer", "brand_id": "by_brand"}


def scorecard_subtotals(src: Sources, p: ReportParams) -> DataFrame:
    """Stores, login days, sale days and slips of each group, a store counted once in each.

    Logins and slips are reduced to one row per store before anything else. The
    store's brand rows are then grouped in all eight ways together with the
    store, which leaves each store once in a group, and totalled.
    """
    src.prefetch("store_brands", "units", "registers", "login_sessions", "sale_slips")
    brands = active_store_brands(src.store_brands, p.brand_ids).select("store_id", "area", "brand_id")
    rows = brands.join(eligible_stores(src, p).select("store_id", "dealer_code"), "store_id")
    ways = [[*way, "store_id"] for n in range(len(BY) + 1) for way in combinations(BY, n)]
    once = rows.groupingSets([[F.col(c) for c in way] for way in ways], *BY, "store_id").agg(
        *((F.grouping(c) == 0).alias(name) for c, name in BY.items()))
    measured = (once.join(activity.login_days(src.registers, src.login_sessions, p.from_date, p.to_date), "store_id", "left")
                .join(activity.sales_activity(src.sale_slips, p.from_date, p.to_date), "store_id", "left"))
    return (measured.groupBy(*BY.values(), *BY).agg(F.count(F.lit(1)).alias("store_count"), *(
        F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("login_days", "sale_days", "sale_count"))))
