"""Renovation closures: period resolution, business and excluded days, overlaps and spells.

Interval questions (which periods overlap, which sale days fall in a closure,
how many window days a store was closed) are answered with equi-joins on
(unit, day or bucket) after expanding each period over the days or buckets
it covers, never by pairing every period of a unit with every other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import date_lit
from storepulse.operators.activity import effective_sales
from storepulse.params import NOT_LIVE_SENTINEL

BUSINESS_DAYS_TYPE = "decimal(18,8)"


def renovation_periods(renovations: DataFrame, units: DataFrame) -> DataFrame:
    """Renovation rows resolved to unit ids by exact code, de-duplicated.

    An unmatched code keeps a NULL id; a code held by two units gives a row
    for each. Dates are copied unchanged, reversed ones included.
    """
    codes = units.select(F.col("unit_code").alias("store_code"), "unit_id")
    return (renovations.join(codes, "store_code", "left")
            .select("unit_id", "store_code", "start_date", "completion_date")
            .distinct())


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("long")


def business_days(first_sale: Column, from_date: dt.date, to_date: dt.date) -> Column:
    """Window days on or after go-live, first match wins.

    No go-live gives NULL; go-live after the window gives the not-live
    sentinel; go-live before it gives the whole window; otherwise the days
    from go-live to the end of the window.
    """
    f = first_sale
    a, b = date_lit(from_date), date_lit(to_date)
    return (F.when(f > b, F.lit(NOT_LIVE_SENTINEL).cast(BUSINESS_DAYS_TYPE))
            .when(f < a, (_days(b, a) + 1).cast(BUSINESS_DAYS_TYPE))
            .otherwise((_days(b, f) + 1).cast(BUSINESS_DAYS_TYPE)))


def excluded_days(first_sale: Column, start: Column, completion: Column,
                  from_date: dt.date, to_date: dt.date) -> Column:
    """Days a renovation period discounts from the window, by the scorecard's decision table.

    The arms are kept in their original order and are not an overlap
    formula: some results are negative or exceed the window, and one arm has
    no ``+ 1``. A comparison with NULL never matches, so NULL dates fall to
    the arms that name them.
    """
    f, s, c = first_sale, start, completion
    a, b = date_lit(from_date), date_lit(to_date)
    zero = F.lit(0).cast("long")
    window_len = _days(b, a) + 1

    before = (  # live before the window opens
        F.when(c < a, zero)
        .when(s.isNull(), zero)
        .when(c.isNull(), F.when(s <= a, window_len).otherwise(_days(b, s) + 1))
        .when(s <= a, F.when(c < b, _days(c, a) + 1).otherwise(window_len))
        .otherwise(F.when(c >= b, _days(b, s) + 1).otherwise(_days(c, s) + 1))
    )
    during = (  # goes live inside the window
        F.when(c < a, zero)
        .when((s <= a) & (a <= c), F.when(f < c, _days(f, a) + 1).otherwise(zero))
        .when(s > b, zero)
        .when((s <= b) & (b <= c), _days(b, s))
        .when(s.isNotNull() & c.isNotNull(), F.when((c < s) & (s == f), zero).otherwise(_days(c, s) + 1))
        .when(c.isNull() & (s < a), window_len)
        .when(c.isNull() & (s >= a) & (s <= b), _days(b, s) + 1)
        .otherwise(zero)
    )
    return (F.when(f.isNull() | (f > b), zero)
            .when(f < a, before)
            .otherwise(during))


def renovation_excluded_days(periods: DataFrame, first_sales: DataFrame,
                             from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Excluded days of every resolved period, with the unit's go-live date."""
    resolved = periods.where(F.col("unit_id").isNotNull())
    fs = first_sales.select(F.col("store_id").alias("unit_id"), "first_sale_date")
    return (resolved.join(fs, "unit_id", "left")
            .select("unit_id", "start_date", "completion_date", "first_sale_date",
                    excluded_days(F.col("first_sale_date"), F.col("start_date"), F.col("completion_date"),
                                  from_date, to_date).alias("excluded_days"))
            .distinct())


def usable_periods(periods: DataFrame) -> DataFrame:
    """Distinct (unit, start, completion) with a known unit and start, not reversed."""
    return (periods.where(F.col("unit_id").isNotNull() & F.col("start_date").isNotNull()
                          & (F.col("completion_date").isNull()
                             | (F.col("completion_date") >= F.col("start_date"))))
            .select("unit_id", "start_date", "completion_date").distinct())


BUCKET_DAYS = 32


def _bucket(day: Column) -> Column:
    return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / F.lit(BUCKET_DAYS)).cast("long")


def renovation_overlaps(periods: DataFrame) -> DataFrame:
    """Pairs of distinct usable periods of one unit that share at least one day.

    Two closed ranges overlap exactly when the later-starting one starts
    inside the other. So each period probes only the bucket that holds its
    own start, against the periods that cover that bucket: a binned range
    join on (unit, bucket) that never pairs periods far apart in time. Open
    periods cover buckets up to the latest start of their unit.
    """
    p = usable_periods(periods)
    last_start = p.groupBy("unit_id").agg(F.max("start_date").alias("_last"))
    cover = (p.join(last_start, "unit_id")
             .select("unit_id", F.col("start_date").alias("s1"), F.col("completion_date").alias("c1"),
                     F.explode(F.sequence(_bucket(F.col("start_date")),
                                          _bucket(F.coalesce("completion_date", "_last")))).alias("_b")))
    probe = p.select("unit_id", F.col("start_date").alias("s2"), F.col("completion_date").alias("c2"),
                     _bucket(F.col("start_date")).alias("_b"))
    far = F.lit(dt.date(9999, 12, 31))
    first_is_earlier = ((F.col("s1") < F.col("s2"))
                        | ((F.col("s1") == F.col("s2"))
                           & ((F.col("c1") < F.col("c2")) | (F.col("c1").isNotNull() & F.col("c2").isNull()))))
    starts_inside = (F.col("s2") >= F.col("s1")) & (F.col("c1").isNull() | (F.col("s2") <= F.col("c1")))
    pairs = (cover.join(probe, ["unit_id", "_b"]).where(first_is_earlier & starts_inside))
    end = F.least(F.coalesce("c1", far), F.coalesce("c2", far))
    overlap = F.when(F.col("c1").isNull() & F.col("c2").isNull(), F.lit(None).cast("long")) \
        .otherwise(_days(end, F.col("s2")) + 1)
    return pairs.select("unit_id", F.col("s1").alias("start_1"), F.col("c1").alias("completion_1"),
                        F.col("s2").alias("start_2"), F.col("c2").alias("completion_2"),
                        overlap.alias("overlap_days"))


def renovation_coalesced_periods(periods: DataFrame) -> DataFrame:
    """Maximal closure spells per unit: overlapping or adjacent usable periods merged.

    Periods are sorted by start within their unit; a new spell begins where
    the start lies more than one day after the running latest completion of
    all earlier periods (an open period never ends).
    """
    p = usable_periods(periods)
    far = F.lit(dt.date(9999, 12, 31))
    order = Window.partitionBy("unit_id").orderBy("start_date", F.coalesce("completion_date", far))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.coalesce("completion_date", far)).over(earlier)
    new_spell = F.when(reach.isNull() | (F.datediff(F.col("start_date"), reach) > 1), 1).otherwise(0)
    tagged = p.withColumn("_new", new_spell).withColumn(
        "_spell", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (tagged.groupBy("unit_id", "_spell")
            .agg(F.min("start_date").alias("spell_start"),
                 F.max("completion_date").alias("_end"), F.bool_or(F.col("completion_date").isNull()).alias("_open"),
                 F.count(F.lit(1)).alias("periods"))
            .select("unit_id", "spell_start", F.when(~F.col("_open"), F.col("_end")).alias("spell_end"), "periods"))


def renovation_days_in_window(periods: DataFrame, first_sales: DataFrame,
                              from_date: dt.date, to_date: dt.date) -> DataFrame:
    """True count of live window days under renovation per unit, overlaps counted once.

    Each usable period is clipped to the live range [max(A, F), B] and
    expanded to its days; distinct (unit, day) pairs are then counted. The
    expansion is bounded by the window length.
    """
    a, b = date_lit(from_date), date_lit(to_date)
    resolved = periods.where(F.col("unit_id").isNotNull())
    counts = (resolved.groupBy("unit_id")
              .agg(F.count_distinct(F.when(
                  F.col("start_date").isNotNull()
                  & (F.col("completion_date").isNull() | (F.col("completion_date") >= F.col("start_date"))),
                  F.struct("start_date", "completion_date"))).alias("period_count")))
    fs = first_sales.select(F.col("store_id").alias("unit_id"), "first_sale_date")
    live_from = F.greatest(a, F.col("first_sale_date"))
    lo = F.greatest(F.col("start_date"), live_from)
    hi = F.least(F.coalesce("completion_date", b), b)
    days = (usable_periods(periods).join(fs, "unit_id", "inner")
            .where(F.col("first_sale_date") <= b)
            .select("unit_id", lo.alias("_lo"), hi.alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .select("unit_id", F.explode(F.sequence("_lo", "_hi")).alias("_day"))
            .groupBy("unit_id").agg(F.count_distinct("_day").alias("renovation_days")))
    return (counts.join(days, "unit_id", "left")
            .select("unit_id", F.col("period_count").cast("long"),
                    F.coalesce("renovation_days", F.lit(0)).cast("long").alias("renovation_days")))


def sales_during_renovation(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """Effective sales keyed on days their store was closed, over all history.

    Sales are first reduced to (store, fiscal date) row counts. Closure spells
    (merged periods, so a day is counted once) are expanded to their days,
    open spells up to the store's last effective sale; the two meet on an
    equi-join of (store, day).
    """
    per_day = (effective_sales(sales).groupBy("store_id", "fiscal_date")
               .agg(F.count(F.lit(1)).alias("_rows")))
    last_sale = per_day.groupBy("store_id").agg(F.max("fiscal_date").alias("_last"))
    spells = (renovation_coalesced_periods(periods)
              .join(last_sale.withColumnRenamed("store_id", "unit_id"), "unit_id", "inner")
              .select(F.col("unit_id").alias("store_id"), F.col("spell_start").alias("_lo"),
                      F.least(F.coalesce("spell_end", "_last"), F.col("_last")).alias("_hi"))
              .where(F.col("_lo") <= F.col("_hi"))
              .select("store_id", F.explode(F.sequence("_lo", "_hi")).alias("fiscal_date")))
    return (per_day.join(spells, ["store_id", "fiscal_date"], "inner")
            .groupBy("store_id")
            .agg(F.sum("_rows").cast("long").alias("sale_rows"),
                 F.count(F.lit(1)).alias("sale_days")))


def renovation_sales_dip(periods: DataFrame, sales: DataFrame, span: int = 28) -> DataFrame:
    """Effective slips in the ``span`` days before each finished closure and after it.

    Overlapping and adjacent periods count as one closure. Observed days are
    those on which the store was live (from its first effective sale to the
    last one of any store) and not closed for another renovation. Daily rates
    are slips over observed days, and ``recovery_ratio`` is the after rate over
    the before rate (NULL when the before rate is zero or unobserved, as for a
    fit-out before the store went live).
    """
    per_day = (effective_sales(sales).groupBy("store_id", "fiscal_date")
               .agg(F.count(F.lit(1)).alias("_slips")))
    last_day = per_day.agg(F.max("fiscal_date")).scalar()
    live = per_day.groupBy(F.col("store_id").alias("unit_id")).agg(F.min("fiscal_date").alias("_live"))
    spells = (renovation_coalesced_periods(periods)
              .select("unit_id", F.col("spell_start").alias("start_date"), F.col("spell_end").alias("completion_date")))
    closed = spells.where(F.col("completion_date").isNotNull())
    key = ["unit_id", "start_date", "completion_date"]
    around = F.explode(F.concat(
        F.transform(F.sequence(F.lit(1), F.lit(span)),
                    lambda k: F.struct(F.lit(True).alias("before"), F.date_sub("start_date", k).alias("day"))),
        F.transform(F.sequence(F.lit(1), F.lit(span)),
                    lambda k: F.struct(F.lit(False).alias("before"), F.date_add("completion_date", k).alias("day")))))
    shut = (spells.join(live, "unit_id")
            .select(F.col("unit_id").alias("store_id"), F.greatest("start_date", "_live").alias("_lo"),
                    F.least(F.coalesce("completion_date", last_day), last_day).alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .select("store_id", F.explode(F.sequence("_lo", "_hi")).alias("fiscal_date")))
    days = (closed.join(live, "unit_id").select(*key, "_live", around.alias("_d"))
            .select(*key, F.col("_d.before").alias("_before"), F.col("unit_id").alias("store_id"),
                    F.col("_d.day").alias("fiscal_date"), "_live")
            .where(F.col("fiscal_date").between(F.col("_live"), last_day))
            .join(shut, ["store_id", "fiscal_date"], "left_anti"))
    seen = days.join(per_day, ["store_id", "fiscal_date"], "left")
    slips = F.coalesce(F.col("_slips"), F.lit(0))

    def phase(is_before: bool, name: str) -> list[Column]:
        inside = F.col("_before") == F.lit(is_before)
        return [F.count_if(inside).cast("long").alias(f"days_{name}"),
                F.coalesce(F.sum(F.when(inside, slips)), F.lit(0)).cast("long").alias(f"slips_{name}"),
                F.count_if(inside & (slips > 0)).cast("long").alias(f"sale_days_{name}")]

    agg = seen.groupBy(*key).agg(*phase(True, "before"), *phase(False, "after"))
    shown = closed.join(agg, key, "left").fillna(0, subset=[
        f"{m}_{p}" for p in ("before", "after") for m in ("days", "slips", "sale_days")])
    def rate(p: str) -> Column:
        return F.when(F.col(f"days_{p}") > 0, F.col(f"slips_{p}") / F.col(f"days_{p}"))

    return (shown.select("*", rate("before").alias("daily_slips_before"), rate("after").alias("daily_slips_after"))
            .withColumn("recovery_ratio", F.when(F.col("daily_slips_before") > 0,
                                                 F.col("daily_slips_after") / F.col("daily_slips_before")))
            .select(*key, "days_before", "slips_before", "sale_days_before", "days_after", "slips_after",
                    "sale_days_after", "daily_slips_before", "daily_slips_after", "recovery_ratio"))


def orphan_renovations(renovations: DataFrame, units: DataFrame) -> DataFrame:
    """Renovation rows whose code names no unit, with the unit they probably meant.

    The likely unit is the only one whose code equals the trimmed (ASCII and
    ideographic spaces), upper-cased store code.
    """
    codes = units.select(F.col("unit_code").alias("store_code"))
    orphans = (renovations.join(codes, "store_code", "left_anti")
               .groupBy("store_code", "start_date", "completion_date")
               .agg(F.count(F.lit(1)).alias("rows")))
    cleaned = F.upper(F.regexp_replace("store_code", r"^[\s\u3000]+|[\s\u3000]+$", ""))
    candidates = (units.groupBy(F.col("unit_code").alias("_clean"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("unit_id").alias("_uid")))
    return (orphans.withColumn("_clean", cleaned)
            .join(candidates, "_clean", "left")
            .select("store_code", "start_date", "completion_date", "rows",
                    F.when(F.col("_n") == 1, F.col("_uid")).alias("likely_unit_id")))
