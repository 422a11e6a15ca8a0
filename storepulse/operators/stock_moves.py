"""Transfers between a dealer's own warehouses that clear negative balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_transfer_proposals(stock: DataFrame, units: DataFrame) -> DataFrame:
    """Serve the largest shortages of a dealer's SKU first, from the largest surpluses.

    Ties go to the lower warehouse id. Shortages are laid end to end on one
    line and surpluses on another, so each covers a stretch. Where both lines
    are laid over each other, every piece between two marks belongs to one
    shortage and one surplus, and its length is what moves between them. Running
    totals give the marks and the latest mark of each kind gives the owners, so
    no shortage is paired with surpluses that it does not use. Identical rows
    count once; warehouses without a dealer, and balances of 0 or NULL, take no
    part.
    """
    dealers = units.where(F.col("parent_unit_id").isNotNull()).select(
        F.col("unit_id").alias("warehouse_id"), F.col("parent_unit_id").alias("dealer_id"))
    key = ["dealer_id", "sku_id"]
    balances = (stock.where(F.col("on_hand") != 0).select("warehouse_id", "sku_id", "on_hand").distinct()
                .join(dealers, "warehouse_id").repartition(*key)
                .select(*key, "warehouse_id", (F.col("on_hand") < 0).alias("_short"), F.abs("on_hand").alias("_size")))
    line = Window.partitionBy(*key, "_short").orderBy(F.desc("_size"), "warehouse_id")
    laid = balances.select("*", F.coalesce(F.sum("_size").over(line.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)).alias("_start"))
    # A shortage and a surplus may start at the same mark; they then share its row.
    marks = laid.groupBy(*key, "_start").agg(
        F.max(F.when(F.col("_short"), F.col("warehouse_id"))).alias("_to"),
        F.max(F.when(~F.col("_short"), F.col("warehouse_id"))).alias("_from"),
        F.max(F.when(F.col("_short"), F.col("_start") + F.col("_size"))).alias("_short_end"),
        F.max(F.when(~F.col("_short"), F.col("_start") + F.col("_size"))).alias("_surplus_end"))
    along = Window.partitionBy(*key).orderBy("_start")
    so_far, whole = along.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(*key)
    pieces = marks.select(
        *key, "_start", F.last("_from", ignorenulls=True).over(so_far).alias("from_warehouse_id"),
        F.last("_to", ignorenulls=True).over(so_far).alias("to_warehouse_id"), F.lead("_start").over(along).alias("_next"),
        F.max("_short_end").over(whole).alias("_short_end"), F.max("_surplus_end").over(whole).alias("_surplus_end"))
    covered = F.when(F.col("_short_end").isNotNull() & F.col("_surplus_end").isNotNull(), F.least("_short_end", "_surplus_end"))
    return (pieces.where(covered > F.col("_start"))
            .select(*key, "from_warehouse_id", "to_warehouse_id",
                    (F.least("_next", covered) - F.col("_start")).cast("decimal(18,4)").alias("quantity")))


STOCK_TRANSFER_PROPOSALS_SQL = """
WITH b AS (SELECT DISTINCT u.parent_unit_id AS dealer_id, s.sku_id, s.warehouse_id, s.on_hand
           FROM warehouse_stock s JOIN units u ON u.unit_id = s.warehouse_id
           WHERE u.parent_unit_id IS NOT NULL AND s.on_hand <> 0),
     r AS (SELECT *, sum(abs(on_hand)) OVER (PARTITION BY dealer_id, sku_id, on_hand < 0
                                             ORDER BY abs(on_hand) DESC, warehouse_id) AS hi FROM b)
SELECT p.dealer_id, p.sku_id, p.warehouse_id AS from_warehouse_id, n.warehouse_id AS to_warehouse_id,
       CAST(least(p.hi, n.hi) - greatest(p.hi - p.on_hand, n.hi + n.on_hand) AS DECIMAL(18,4)) AS quantity
FROM r p JOIN r n ON p.dealer_id = n.dealer_id AND p.sku_id = n.sku_id AND p.on_hand > 0 AND n.on_hand < 0
WHERE least(p.hi, n.hi) > greatest(p.hi - p.on_hand, n.hi + n.on_hand)
"""
