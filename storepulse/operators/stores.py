"""Store selection: active brand rows, area lists, dealers, name and status filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.params import ACTIVE_LABEL, INACTIVE_LABEL


def _in_list(column: Column, values: Sequence | None) -> Column:
    """None keeps everything; an empty list keeps nothing."""
    if values is None:
        return F.lit(True)
    if len(values) == 0:
        return F.lit(False)
    return column.isin(list(values))


def active_store_brands(store_brands: DataFrame, brand_ids: Sequence[int] | None = None) -> DataFrame:
    """Store-brand rows in force: status exactly 'T', optionally for chosen brands."""
    return store_brands.where((F.col("status") == "T") & _in_list(F.col("brand_id"), brand_ids))


def store_areas(active_brands: DataFrame) -> DataFrame:
    """One row per store: its distinct non-NULL areas, sorted, joined with ','.

    NULL when every kept row has a NULL area. ``collect_set`` is merged
    map-side, so a store's partial sets are small whatever its row count.
    """
    areas = F.array_sort(F.collect_set("area"))
    return (active_brands.groupBy("store_id")
            .agg(areas.alias("_areas"))
            .select("store_id",
                    F.when(F.size("_areas") == 0, F.lit(None).cast("string"))
                    .otherwise(F.array_join("_areas", ",")).alias("area")))


def select_stores(units: DataFrame, store_codes: Sequence[str] | None = None) -> DataFrame:
    """Units with status exactly 'A', optionally only the listed store codes."""
    return units.where((F.col("unit_status") == "A") & _in_list(F.col("unit_code"), store_codes))


def name_is_clean(name: Column, blocked_terms: Sequence[str]) -> Column:
    """Non-NULL name containing none of the terms (case-sensitive substrings)."""
    terms = list(dict.fromkeys(blocked_terms))
    return reduce(lambda acc, t: acc & ~name.contains(t), terms, name.isNotNull())


def exclude_store_names(units: DataFrame, blocked_terms: Sequence[str]) -> DataFrame:
    """Drops units whose name contains a blocked term, and units with no name."""
    return units.where(name_is_clean(F.col("unit_name"), blocked_terms))


def exclude_dealers(stores: DataFrame, excluded_dealers: Sequence[str],
                    column: str = "dealer_code") -> DataFrame:
    """Drops rows whose dealer code is NULL or listed."""
    c = F.col(column)
    keep = c.isNotNull()
    if excluded_dealers:
        keep = keep & ~c.isin(list(excluded_dealers))
    return stores.where(keep)


def store_dealers(units: DataFrame) -> DataFrame:
    """Every unit with its own code, name and status and its parent's code and name.

    One hop only. The parent side is a projection of the same dimension, so
    the join is a plain equi-join on the unique unit id.
    """
    parents = units.select(
        F.col("unit_id").alias("_pid"),
        F.col("unit_code").alias("dealer_code"),
        F.col("unit_name").alias("dealer_name"),
    )
    return (units.join(parents, units["parent_unit_id"] == parents["_pid"], "left")
            .select("unit_id", "unit_code", "unit_name", "unit_status",
                    F.col("parent_unit_id").alias("dealer_id"), "dealer_code", "dealer_name"))


def eligible_stores(store_brands: DataFrame, units: DataFrame,
                    brand_ids: Sequence[int] | None = None,
                    store_codes: Sequence[str] | None = None,
                    blocked_terms: Sequence[str] = (),
                    excluded_dealers: Sequence[str] = ()) -> DataFrame:
    """The stores a scorecard covers, one row each, with dealer and area list.

    A candidate is a store with an active brand row (under the brand filter).
    It is kept when its unit is active, cleanly named, in the store list when
    one is given, and its parent unit exists with a non-excluded code. Store
    filters are applied to the dimension before any join.
    """
    candidates = store_areas(active_store_brands(store_brands, brand_ids))
    stores = exclude_store_names(select_stores(units, store_codes), blocked_terms).select(
        F.col("unit_id").alias("store_id"),
        F.col("unit_code").alias("store_code"),
        F.col("unit_name").alias("store_name"),
        F.col("parent_unit_id").alias("_parent"),
    )
    dealers = exclude_dealers(
        units.select(F.col("unit_id").alias("_parent"),
                     F.col("unit_code").alias("dealer_code"),
                     F.col("unit_name").alias("dealer_name")),
        excluded_dealers)
    return (candidates.join(stores, "store_id", "inner")
            .join(dealers, "_parent", "inner")
            .select("store_id", "store_code", "store_name", "dealer_code", "dealer_name", "area"))


def status_label(status: Column) -> Column:
    """'活动' for status exactly 'A', '非活动' for anything else, NULL included."""
    return F.when(status == "A", F.lit(ACTIVE_LABEL)).otherwise(F.lit(INACTIVE_LABEL))


def unit_status_labels(units: DataFrame) -> DataFrame:
    return units.select("unit_id", "unit_code", status_label(F.col("unit_status")).alias("status_label"))


def blocked_store_names(units: DataFrame, blocked_terms: Sequence[str]) -> DataFrame:
    """Units whose name contains blocked terms, with the distinct terms matched.

    The terms become one array literal; a higher-order ``filter`` keeps the
    ones the name contains, so each row is checked in a single pass.
    """
    terms = sorted(set(blocked_terms))
    if not terms:
        return units.where(F.lit(False)).select(
            "unit_id", "unit_code", "unit_name",
            F.lit(None).cast("string").alias("matched_terms"),
            F.lit(0).cast("long").alias("term_count"))
    matched = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.col("unit_name").contains(t))
    return (units.where(F.col("unit_name").isNotNull())
            .select("unit_id", "unit_code", "unit_name", matched.alias("_m"))
            .where(F.size("_m") > 0)
            .select("unit_id", "unit_code", "unit_name",
                    F.array_join("_m", ",").alias("matched_terms"),
                    F.size("_m").cast("long").alias("term_count")))


def store_code_conflicts(units: DataFrame) -> DataFrame:
    """Unit codes held by two or more units, with their ids in ascending order.

    Codes are counted first, so ids are gathered only for the few codes that
    actually conflict.
    """
    shared = (units.groupBy("unit_code").agg(F.count(F.lit(1)).alias("unit_count"))
              .where(F.col("unit_count") > 1))
    return (units.join(shared, "unit_code", "inner")
            .groupBy("unit_code", "unit_count")
            .agg(F.array_sort(F.collect_list("unit_id")).alias("_ids"))
            .select("unit_code", "unit_count",
                    F.array_join(F.transform("_ids", lambda x: x.cast("string")), ",").alias("unit_ids")))
