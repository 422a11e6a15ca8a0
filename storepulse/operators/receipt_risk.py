"""How likely a document is to miss its receiving limit, told when it is checked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import timestamp_lit
from storepulse.params import DEFAULT_AS_OF

CUT_OFF = dt.datetime(2024, 10, 1)
#: Days after which a document counts for a third (1/e) of a fresh one: dealers get faster or slower over the years.
MEMORY_DAYS = 60
#: How many fresh documents the rate of the wider group weighs as much as.
PRIOR_WEIGHT = 20


def missed_limit(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """1 if a document was received late or is overdue, 0 if in time, NULL if that isn't known."""
    received, time = F.col("progress") == "RD", F.col("received_at")
    return (F.when(received & time.isNotNull(), (time > F.col("due")).cast("int"))
            .when(~received & (F.col("due") < timestamp_lit(as_of)), F.lit(1)))


def late_receipt_risk(docs: DataFrame, units: DataFrame, cut_off: dt.datetime = CUT_OFF, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The chance that each document checked from ``cut_off`` on isn't received by its due time.

    Learned only from documents that were due before ``cut_off``, so whose
    outcome was known then. A warehouse's rate of missed limits is drawn towards
    its dealer's, and that towards the rate of all documents of the kind, the
    more so the fewer documents there are; older ones count less. Rates are sums
    per warehouse, so learning is one aggregation, and documents are scored by
    joins with its small results.
    """
    dealers = units.select(F.col("unit_id").alias("warehouse_id"), F.col("parent_unit_id").alias("_dealer"))
    age = F.timestamp_diff("HOUR", F.col("check_time"), timestamp_lit(cut_off)) / (24.0 * MEMORY_DAYS)
    known = (docs.where(F.col("due") < timestamp_lit(cut_off)).select("doc_kind", "warehouse_id", missed_limit(as_of).alias("_missed"), F.exp(-age).alias("_weight"))
             .where(F.col("_missed").isNotNull()))
    warehouses = (known.groupBy("doc_kind", "warehouse_id")
                  .agg(F.sum(F.col("_missed") * F.col("_weight")).alias("_missed"), F.sum("_weight").alias("_weight"))
                  .join(dealers, "warehouse_id", "left"))

    def summed(*by: str) -> DataFrame:
        name = by[-1].strip("_")
        return warehouses.groupBy(*by).agg(F.sum("_missed").alias(f"_{name}_missed"), F.sum("_weight").alias(f"_{name}_weight"))

    def drawn(name: str, towards: Column) -> Column:
        missed, weight = (F.coalesce(F.col(f"_{name}_{x}"), F.lit(0.0)) for x in ("missed", "weight"))
        return (missed + PRIOR_WEIGHT * towards) / (weight + PRIOR_WEIGHT)

    # Without any document to learn from, a limit is as likely missed as kept.
    overall = (F.coalesce("_doc_kind_missed", F.lit(0.0)) + 0.5) / (F.coalesce("_doc_kind_weight", F.lit(0.0)) + 1)
    asked = docs.where(F.col("check_time") >= timestamp_lit(cut_off)).select("doc_type", "doc_kind", "doc_num", "warehouse_id", "check_time")
    scored = (asked.join(dealers, "warehouse_id", "left").join(summed("doc_kind"), "doc_kind", "left")
              .join(summed("doc_kind", "_dealer"), ["doc_kind", "_dealer"], "left")
              .join(summed("doc_kind", "warehouse_id"), ["doc_kind", "warehouse_id"], "left"))
    return scored.select("doc_type", "doc_num", "warehouse_id", "check_time",
                         drawn("warehouse_id", drawn("dealer", overall)).alias("late_risk"))
