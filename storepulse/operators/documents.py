"""Stock balances and incoming documents: negative stock, receivable and overdue documents.

None of these metrics depends on the report window; ``as_of`` only moves the
clock that ages pending documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import timestamp_lit, with_ratio
from storepulse.params import (
    DEFAULT_AS_OF,
    PENDING_PROGRESS,
    PURCHASE_LIMIT,
    RECEIVABLE_PROGRESS,
    TRANSFER_LIMIT,
)

TRANSFER_TABLES = ("transfers_a", "transfers_b", "transfers_c")


# ---------------------------------------------------------------- stock

def negative_stock(stock: DataFrame) -> DataFrame:
    """Rows below zero and all rows per warehouse (rows, not distinct SKUs)."""
    return (stock.groupBy("warehouse_id")
            .agg(F.count_if(F.col("on_hand") < 0).alias("negative_sku_count"),
                 F.count(F.lit(1)).alias("sku_count")))


def negative_stock_lines(stock: DataFrame) -> DataFrame:
    """Each (warehouse, SKU) with a negative balance, once; copies collapse."""
    return (stock.where(F.col("on_hand") < 0)
            .select("warehouse_id", "sku_id", "on_hand").distinct())


def top_negative_stock_warehouses(stock: DataFrame, units: DataFrame, top: int = 20) -> DataFrame:
    """The warehouses with the most negative rows, ranked, with their unit's code and name.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, with no
    global sort. Only the ``top`` winners meet the units table, through a
    broadcast whose size is bounded by ``top``.
    """
    winners = (negative_stock(stock).where(F.col("negative_sku_count") > 0)
               .orderBy(F.col("negative_sku_count").desc(), F.col("warehouse_id").asc())
               .limit(top))
    named = (F.broadcast(winners)
             .join(units.select(F.col("unit_id").alias("warehouse_id"), "unit_code", "unit_name"),
                   "warehouse_id", "left"))
    w = Window.orderBy(F.col("negative_sku_count").desc(), F.col("warehouse_id").asc())
    return named.select(F.row_number().over(w).alias("rank"), "warehouse_id", "unit_code",
                        "unit_name", "negative_sku_count", "sku_count")


# ---------------------------------------------------------------- documents

def receivable_documents(docs: DataFrame) -> DataFrame:
    """Effective, uncancelled documents in progress DD, RG or RD (exact values)."""
    return docs.where((F.col("effective") == "T") & (F.col("cancelled") == "F")
                      & F.col("progress").isin(*RECEIVABLE_PROGRESS))


def overdue_threshold(as_of: dt.datetime, limit: int) -> Column:
    """Check times strictly before this instant are overdue: age + 1 day > limit."""
    return timestamp_lit(as_of - dt.timedelta(days=limit - 1))


def is_overdue(as_of: dt.datetime, limit: int) -> Column:
    """Pending (DD or RG) with a known check time older than the threshold."""
    return F.coalesce(F.col("progress").isin(*PENDING_PROGRESS)
                      & (F.col("check_time") < overdue_threshold(as_of, limit)), F.lit(False))


def flag_overdue(docs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, limit: int = PURCHASE_LIMIT) -> DataFrame:
    """Adds ``is_overdue``; a NULL check time is never overdue."""
    return docs.withColumn("is_overdue", is_overdue(as_of, limit))


def purchase_documents(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per receipt whose order exists: check time from the receipt, state from the order."""
    o = orders.select("order_num", "warehouse_id", "effective", "cancelled", "progress")
    return (receipts.select("receipt_num", "order_num", "check_time").join(o, "order_num", "inner")
            .select("receipt_num", "order_num", "warehouse_id", "check_time",
                    "effective", "cancelled", "progress"))


def transfer_documents(transfers_a: DataFrame, transfers_b: DataFrame, transfers_c: DataFrame) -> DataFrame:
    """Bag union of the three transfer tables, each row tagged with its table name."""
    cols = ["doc_num", "warehouse_id", "unit_id", "check_time", "effective", "cancelled", "progress"]
    parts = [df.select(F.lit(name).alias("source_table"), *cols)
             for name, df in zip(TRANSFER_TABLES, (transfers_a, transfers_b, transfers_c))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _document_counts(docs: DataFrame, as_of: dt.datetime, limit: int, total: str, overdue: str) -> DataFrame:
    return (receivable_documents(docs).select("warehouse_id", is_overdue(as_of, limit).alias("_o"))
            .groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias(total), F.count_if("_o").alias(overdue)))


def overdue_purchases(purchase_docs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      limit: int = PURCHASE_LIMIT) -> DataFrame:
    """Receivable and overdue purchase documents per receiving warehouse."""
    return _document_counts(purchase_docs, as_of, limit, "purchase_count", "overdue_purchase_count")


def overdue_transfers(transfer_docs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      limit: int = TRANSFER_LIMIT) -> DataFrame:
    """Receivable and overdue transfer documents per receiving warehouse."""
    return _document_counts(transfer_docs, as_of, limit, "transfer_count", "overdue_transfer_count")


def age_days(as_of: dt.datetime) -> Column:
    """Whole days between check time and the clock, rounded down (zone-free)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("check_time"), timestamp_lit(as_of))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def overdue_document_list(purchase_docs: DataFrame, transfer_docs: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF,
                          purchase_limit: int = PURCHASE_LIMIT,
                          transfer_limit: int = TRANSFER_LIMIT) -> DataFrame:
    """Every overdue purchase or transfer document row, with its age in days."""
    cols = ["doc_type", "doc_num", "warehouse_id", "check_time", "progress"]
    p = (receivable_documents(purchase_docs).where(is_overdue(as_of, purchase_limit))
         .select(F.lit("purchase").alias("doc_type"), F.col("order_num").alias("doc_num"),
                 "warehouse_id", "check_time", "progress"))
    t = (receivable_documents(transfer_docs).where(is_overdue(as_of, transfer_limit))
         .select(F.col("source_table").alias("doc_type"), "doc_num", "warehouse_id", "check_time", "progress"))
    return p.select(*cols).unionByName(t.select(*cols)).withColumn("age_days", age_days(as_of))


def overdue_aging_buckets(purchase_docs: DataFrame, transfer_docs: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending documents per warehouse, kind and age bucket."""
    def pending(df: DataFrame, kind: str) -> DataFrame:
        return (receivable_documents(df)
                .where(F.col("progress").isin(*PENDING_PROGRESS) & F.col("check_time").isNotNull())
                .select("warehouse_id", F.lit(kind).alias("doc_kind"), "check_time"))
    docs = pending(purchase_docs, "purchase").unionByName(pending(transfer_docs, "transfer"))
    age = age_days(as_of)
    bucket = (F.when(F.col("check_time") > timestamp_lit(as_of), F.lit("future"))
              .when(age <= 6, F.lit("0-6"))
              .when(age <= 14, F.lit("7-14"))
              .when(age <= 30, F.lit("15-30"))
              .otherwise(F.lit("31+")))
    return (docs.groupBy("warehouse_id", "doc_kind", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("documents")))


def orders_without_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receivable orders with no receiving document at all."""
    return (receivable_documents(orders)
            .join(receipts.select("order_num"), "order_num", "left_anti")
            .select("order_num", "warehouse_id", "order_date", "progress"))


def duplicate_transfer_documents(transfer_docs: DataFrame) -> DataFrame:
    """Document numbers on more than one transfer row, across all three tables."""
    content = ["warehouse_id", "unit_id", "check_time", "effective", "cancelled", "progress"]
    return (transfer_docs.groupBy("doc_num")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("source_table").alias("table_count"),
                 F.count_distinct(F.struct(*content)).alias("distinct_contents"))
            .where(F.col("row_count") > 1))


# ---------------------------------------------------------------- per-warehouse summary

def warehouse_exception_summary(stock: DataFrame, purchase_docs: DataFrame, transfer_docs: DataFrame,
                                as_of: dt.datetime = DEFAULT_AS_OF,
                                purchase_limit: int = PURCHASE_LIMIT,
                                transfer_limit: int = TRANSFER_LIMIT) -> DataFrame:
    """Negative-stock, purchase and transfer counts per warehouse, with percentage texts.

    Rather than full-outer-joining three aggregates, every stock row and every
    receivable document becomes one row of indicator counts; the union is then
    aggregated once. That is a single shuffle, combined map-side.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    cols = ["negative_sku_count", "sku_count", "purchase_count", "overdue_purchase_count",
            "transfer_count", "overdue_transfer_count"]

    def row(values: dict[str, Column]) -> list[Column]:
        return [F.col("warehouse_id")] + [values.get(c, zero).alias(c) for c in cols]

    s = stock.select(*row({"negative_sku_count": F.when(F.col("on_hand") < 0, one).otherwise(zero),
                           "sku_count": one}))
    p = receivable_documents(purchase_docs).select(*row({
        "purchase_count": one,
        "overdue_purchase_count": F.when(is_overdue(as_of, purchase_limit), one).otherwise(zero)}))
    t = receivable_documents(transfer_docs).select(*row({
        "transfer_count": one,
        "overdue_transfer_count": F.when(is_overdue(as_of, transfer_limit), one).otherwise(zero)}))
    totals = (s.unionByName(p).unionByName(t)
              .where(F.col("warehouse_id").isNotNull())
              .groupBy("warehouse_id")
              .agg(*[F.sum(c).alias(c) for c in cols]))
    return exception_ratios(totals)


def exception_ratios(df: DataFrame) -> DataFrame:
    """Adds the three percentage texts; '0%' for a NULL or zero total."""
    df = with_ratio(df, "negative_sku_ratio", "negative_sku_count", "sku_count")
    df = with_ratio(df, "overdue_purchase_ratio", "overdue_purchase_count", "purchase_count")
    df = with_ratio(df, "overdue_transfer_ratio", "overdue_transfer_count", "transfer_count")
    return df.select(
        "warehouse_id",
        "negative_sku_count", "sku_count", "negative_sku_ratio",
        "purchase_count", "overdue_purchase_count", "overdue_purchase_ratio",
        "transfer_count", "overdue_transfer_count", "overdue_transfer_ratio",
    )


# ---------------------------------------------------------------- receiving over time

def received_documents(purchase_docs: DataFrame, transfer_docs: DataFrame, purchase_completions: DataFrame,
                       transfer_completions: DataFrame, purchase_limit: int = PURCHASE_LIMIT,
                       transfer_limit: int = TRANSFER_LIMIT) -> DataFrame:
    """Receivable documents of both kinds with the instant they are due and when they were booked in, if known."""
    def one(docs: DataFrame, completions: DataFrame, key: str, kind: str, limit: int) -> DataFrame:
        due = F.col("check_time") + F.expr(f"INTERVAL '{limit - 1}' DAY")
        return (receivable_documents(docs).join(completions.select(key, "received_at"), key, "left")
                .select("doc_type", F.lit(kind).alias("doc_kind"), F.col(key).alias("doc_num"), "warehouse_id", "progress",
                        "check_time", due.alias("due"), "received_at"))

    purchase_docs = purchase_docs.withColumn("doc_type", F.lit("purchase"))
    transfer_docs = transfer_docs.withColumnRenamed("source_table", "doc_type")
    return (one(purchase_docs, purchase_completions, "order_num", "purchase", purchase_limit)
            .unionByName(one(transfer_docs, transfer_completions, "doc_num", "transfer", transfer_limit)))


def receiving_punctuality(docs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Received documents in time or late, and open ones, per warehouse, kind and month of check."""
    received = F.col("progress") == "RD"
    known = received & F.col("received_at").isNotNull()
    past_due = F.col("due") < timestamp_lit(as_of)
    took = F.timestamp_diff("MICROSECOND", F.col("check_time"), F.col("received_at"))
    return (docs.where(F.col("check_time").isNotNull())
            .groupBy("warehouse_id", "doc_kind", F.trunc("check_time", "month").alias("month"))
            .agg(F.count_if(known & (F.col("received_at") <= F.col("due"))).alias("in_time"),
                 F.count_if(known & (F.col("received_at") > F.col("due"))).alias("late"),
                 F.count_if(received & F.col("received_at").isNull()).alias("unknown"),
                 F.count_if(~received & past_due).alias("overdue"),
                 F.count_if(~received & ~past_due).alias("pending"),
                 (F.median(F.when(known, took)) / F.lit(86_400_000_000)).alias("median_days")))


def dealer_overdue_trend(docs: DataFrame, units: DataFrame, first_week_end: dt.date = dt.date(2023, 1, 8),
                         last_week_end: dt.date = dt.date(2025, 1, 12)) -> DataFrame:
    """Documents overdue at the end of each week per dealer, weeks without any included.

    A document is overdue over one run of weeks, so it adds one where the run
    starts and takes one away after its end. These changes are summed per dealer
    and week before their running total is taken: no document is expanded over
    its weeks.
    """
    last = (last_week_end - first_week_end).days // 7
    end_of_first = timestamp_lit(dt.datetime.combine(first_week_end + dt.timedelta(days=1), dt.time()))

    def weeks(instant: str) -> Column:
        micros = F.timestamp_diff("MICROSECOND", end_of_first, F.col(instant))
        return F.floor(micros / F.lit(7 * 86_400_000_000)).cast("int")

    dealers = units.where(F.col("parent_unit_id").isNotNull()).select(
        F.col("unit_id").alias("warehouse_id"), F.col("parent_unit_id").alias("dealer_id"))
    owned = docs.join(dealers, "warehouse_id")
    until = F.when(F.col("progress") == "RD", F.least(weeks("received_at"), F.lit(last))).otherwise(last)
    # least() skips NULL, so a received document without a known time is left out by name.
    runs = (owned.where(F.col("check_time").isNotNull() & ((F.col("progress") != "RD") | F.col("received_at").isNotNull()))
            .select("dealer_id", "doc_kind", F.greatest(weeks("due") + 1, F.lit(0)).alias("_from"), until.alias("_to"))
            .where(F.col("_from") <= F.col("_to")))
    changes = runs.select("dealer_id", "doc_kind", F.explode(F.array(
        F.struct(F.col("_from").alias("week"), F.lit(1).alias("n")),
        F.struct((F.col("_to") + 1).alias("week"), F.lit(-1).alias("n")))).alias("_c")).select(
        "dealer_id", "_c.week", *[F.when(F.col("doc_kind") == kind, F.col("_c.n")).otherwise(0).alias(kind)
                                  for kind in ("purchase", "transfer")])
    grid = owned.select("dealer_id").distinct().select(
        "dealer_id", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("week"),
        F.lit(0).alias("purchase"), F.lit(0).alias("transfer"))
    summed = (changes.where(F.col("week") <= last).unionByName(grid).groupBy("dealer_id", "week")
              .agg(F.sum("purchase").alias("purchase"), F.sum("transfer").alias("transfer")))
    so_far = Window.partitionBy("dealer_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select("dealer_id", F.date_add(F.lit(first_week_end), F.col("week") * 7).alias("week_end"),
                         F.sum("purchase").over(so_far).alias("overdue_purchase_count"),
                         F.sum("transfer").over(so_far).alias("overdue_transfer_count"))
