"""Data-rule checks on the raw sources, with counts per rule and quarantined rows.

Every rule is a row predicate, possibly after a join to the table it refers
to (unit ids, register ids, order numbers). Counting is one aggregate per
source with one conditional count per rule. Quarantine writes each source's
breaking rows once, exploded over the rules they break and partitioned by
rule; the sources themselves are only read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from storepulse.functions import timestamp_lit
from storepulse.params import DEFAULT_AS_OF, RECEIVABLE_PROGRESS
from storepulse.sources import Sources

SALE_COLUMNS = ["sale_num", "store_id", "fiscal_date", "effective", "entered_at"]

# How many quarantine writes run at once.
QUARANTINE_WRITERS = 4


def _known(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the column's value exists among ``keys``."""
    k = keys.select(F.col(key).alias("_k")).distinct().withColumn(flag, F.lit(True))
    return (df.join(k, df[column] == k["_k"], "left").drop("_k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _units_rules(src: Sources, as_of: dt.datetime) -> tuple[DataFrame, dict[str, Column]]:
    df = _known(src.units, "parent_unit_id", src.units, "unit_id", "_parent_known")
    return df, {
        "name_null": F.col("unit_name").isNull(),
        "status_other": ~F.coalesce(F.col("unit_status").isin("A", "I"), F.lit(False)),
        "parent_unknown": F.col("parent_unit_id").isNotNull() & ~F.col("_parent_known"),
    }


def _store_brands_rules(src: Sources, as_of):
    df = _known(src.store_brands, "store_id", src.units, "unit_id", "_store_known")
    return df, {
        "status_other": ~F.coalesce(F.col("status").isin("T", "F"), F.lit(False)),
        "store_unknown": ~F.col("_store_known"),
    }


def _registers_rules(src: Sources, as_of):
    df = _known(src.registers, "store_id", src.units, "unit_id", "_store_known")
    return df, {
        "store_null": F.col("store_id").isNull(),
        "store_unknown": F.col("store_id").isNotNull() & ~F.col("_store_known"),
    }


def _sessions_rules(src: Sources, as_of):
    df = _known(src.login_sessions, "machine_id", src.registers, "register_id", "_machine_known")
    return df, {"machine_unknown": ~F.col("_machine_known")}


def _sale_slips_rules(src: Sources, as_of):
    """Slips, with exact repeats folded into one row carrying ``_copies``.

    Identical rows are grouped (the aggregate merges map-side, so even a
    huge group of copies costs one partial count per task); the rows beyond
    the first copy break ``repeated_row``.
    """
    grouped = src.sale_slips.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    df = _known(grouped, "store_id", src.units, "unit_id", "_store_known")
    return df, {
        "num_null": F.col("sale_num").isNull(),
        "flag_other": ~F.coalesce(F.col("effective").isin("T", "F"), F.lit(False)),
        "repeated_row": F.col("_copies") > 1,
        "store_unknown": ~F.col("_store_known"),
    }


def _renovations_rules(src: Sources, as_of):
    df = _known(src.renovations, "store_code", src.units, "unit_code", "_code_known")
    return df, {
        "code_unknown": ~F.col("_code_known"),
        "start_null": F.col("start_date").isNull(),
        "reversed": F.coalesce(F.col("completion_date") < F.col("start_date"), F.lit(False)),
    }


def _stock_rules(src: Sources, as_of):
    df = _known(src.warehouse_stock, "warehouse_id", src.units, "unit_id", "_wh_known")
    return df, {
        "on_hand_null": F.col("on_hand").isNull(),
        "warehouse_unknown": ~F.col("_wh_known"),
    }


def _orders_rules(src: Sources, as_of):
    df = _known(src.purchase_orders, "warehouse_id", src.units, "unit_id", "_wh_known")
    return df, {
        "progress_other": ~F.coalesce(F.col("progress").isin(*RECEIVABLE_PROGRESS), F.lit(False)),
        "warehouse_unknown": ~F.col("_wh_known"),
    }


def _receipts_rules(src: Sources, as_of):
    df = _known(src.purchase_receipts, "order_num", src.purchase_orders, "order_num", "_order_known")
    return df, {
        "order_unknown": ~F.col("_order_known"),
        "check_null": F.col("check_time").isNull(),
    }


def _transfer_rules(name: str):
    def rules(src: Sources, as_of: dt.datetime):
        return src[name], {
            "check_null": F.col("check_time").isNull(),
            "check_future": F.coalesce(F.col("check_time") > timestamp_lit(as_of), F.lit(False)),
            "progress_other": ~F.coalesce(F.col("progress").isin(*RECEIVABLE_PROGRESS), F.lit(False)),
        }
    return rules


RULES: dict[str, Callable] = {
    "units": _units_rules,
    "store_brands": _store_brands_rules,
    "registers": _registers_rules,
    "login_sessions": _sessions_rules,
    "sale_slips": _sale_slips_rules,
    "renovations": _renovations_rules,
    "warehouse_stock": _stock_rules,
    "purchase_orders": _orders_rules,
    "purchase_receipts": _receipts_rules,
    "transfers_a": _transfer_rules("transfers_a"),
    "transfers_b": _transfer_rules("transfers_b"),
    "transfers_c": _transfer_rules("transfers_c"),
}


def _bad_rows(rule: str, predicate: Column) -> Column:
    """Rows breaking a rule, repeats included; for repeats, the copies beyond the first."""
    weight = F.col("_copies") - 1 if rule == "repeated_row" else F.col("_copies")
    return F.sum(F.when(predicate, weight).otherwise(0))


def rule_counts(src: Sources, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per (source, rule) with the number of rows breaking it, zeros included."""
    parts = []
    for source, build in RULES.items():
        df, rules = build(src, as_of)
        if "_copies" not in df.columns:
            df = df.withColumn("_copies", F.lit(1).cast("long"))
        counts = df.agg(*[_bad_rows(r, p).cast("long").alias(r) for r, p in rules.items()])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(source).alias("source"), F.lit(r).alias("rule"), F.col(r).alias("bad_rows"))
            for r in rules])).alias("_r")).select("_r.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(src: Sources, folder: str,
               as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, tuple[list[str], T.StructType]]:
    """Write each source's breaking rows to ``folder/<source>/rule=<rule>/``.

    Repeated slips are written once per distinct row with ``_copies``
    holding how often it occurs. Returns, per source, the rule names checked
    and the schema of the quarantined rows (known even when none were written).
    """
    checked, writes = {}, []
    for source, build in RULES.items():
        df, rules = build(src, as_of)
        broken = F.filter(F.array(*[F.when(p, F.lit(r)) for r, p in rules.items()]), lambda x: x.isNotNull())
        keep = [c for c in df.columns if not c.startswith("_") or c == "_copies"]
        out = (df.select(*keep, broken.alias("_rules"))
               .where(F.size("_rules") > 0)
               .select(*keep, F.explode("_rules").alias("rule")))
        writes.append((out, f"{folder.rstrip('/')}/{source}"))
        checked[source] = (list(rules), out.schema)

    # Threads carry the caller's job group, scheduler pool and tags into the writes.
    @inheritable_thread_target(src.spark)
    def write(job: tuple[DataFrame, str]) -> None:
        job[0].write.mode("overwrite").partitionBy("rule").parquet(job[1])

    # The twelve writes are independent Spark jobs; submitting them together
    # lets small sources fill the cores a large one leaves idle.
    with ThreadPoolExecutor(max_workers=QUARANTINE_WRITERS) as pool:
        list(pool.map(write, writes))
    return checked


def quarantined_counts(spark: SparkSession, folder: str,
                       checked: dict[str, tuple[list[str], T.StructType]]) -> DataFrame:
    """Rule counts read back from a folder that :func:`quarantine` wrote.

    Equal to :func:`rule_counts` but reads only the quarantined rows, so a
    validation run scans each source once instead of twice.
    ``checked`` is what :func:`quarantine` returned; rules that no row
    breaks are listed with zero.
    """
    parts = []
    for source, (names, schema) in checked.items():
        rows = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{source}")
        copies = F.col("_copies") if "_copies" in rows.columns else F.lit(1).cast("long")
        weight = F.when(F.col("rule") == "repeated_row", copies - 1).otherwise(copies)
        found = rows.groupBy("rule").agg(F.sum(weight).cast("long").alias("bad_rows"))
        listed = spark.createDataFrame([(r,) for r in names], "rule string")
        parts.append(listed.join(found, "rule", "left")
                     .select(F.lit(source).alias("source"), "rule",
                             F.coalesce("bad_rows", F.lit(0).cast("long")).alias("bad_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_sql(source: str, rule: str, where: str, table: str | None = None) -> str:
    return (f"SELECT '{source}' AS source, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {where}) AS bad_rows FROM {table or source} t")


_UNIT = "(SELECT 1 FROM units u WHERE u.unit_id = t.{c})"
SOURCE_VALIDATION_SQL = "\nUNION ALL\n".join([
    _count_sql("units", "name_null", "unit_name IS NULL"),
    _count_sql("units", "status_other", "unit_status IS NULL OR unit_status NOT IN ('A', 'I')"),
    _count_sql("units", "parent_unknown", "parent_unit_id IS NOT NULL AND NOT EXISTS "
               + _UNIT.format(c="parent_unit_id")),
    _count_sql("store_brands", "status_other", "status IS NULL OR status NOT IN ('T', 'F')"),
    _count_sql("store_brands", "store_unknown", "NOT EXISTS " + _UNIT.format(c="store_id")),
    _count_sql("registers", "store_null", "store_id IS NULL"),
    _count_sql("registers", "store_unknown", "store_id IS NOT NULL AND NOT EXISTS " + _UNIT.format(c="store_id")),
    _count_sql("login_sessions", "machine_unknown",
               "NOT EXISTS (SELECT 1 FROM registers r WHERE r.register_id = t.machine_id)"),
    _count_sql("sale_slips", "num_null", "sale_num IS NULL"),
    _count_sql("sale_slips", "flag_other", "effective IS NULL OR effective NOT IN ('T', 'F')"),
    "SELECT 'sale_slips', 'repeated_row', (SELECT count(*) FROM sale_slips) - "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM sale_slips))",
    _count_sql("sale_slips", "store_unknown", "NOT EXISTS " + _UNIT.format(c="store_id")),
    _count_sql("renovations", "code_unknown",
               "NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_code = t.store_code)"),
    _count_sql("renovations", "start_null", "start_date IS NULL"),
    _count_sql("renovations", "reversed", "completion_date < start_date"),
    _count_sql("warehouse_stock", "on_hand_null", "on_hand IS NULL"),
    _count_sql("warehouse_stock", "warehouse_unknown", "NOT EXISTS " + _UNIT.format(c="warehouse_id")),
    _count_sql("purchase_orders", "progress_other", "progress IS NULL OR progress NOT IN ('DD', 'RG', 'RD')"),
    _count_sql("purchase_orders", "warehouse_unknown", "NOT EXISTS " + _UNIT.format(c="warehouse_id")),
    _count_sql("purchase_receipts", "order_unknown",
               "NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_num = t.order_num)"),
    _count_sql("purchase_receipts", "check_null", "check_time IS NULL"),
    *[q for name in ("transfers_a", "transfers_b", "transfers_c") for q in (
        _count_sql(name, "check_null", "check_time IS NULL"),
        _count_sql(name, "check_future", "check_time > TIMESTAMP '2025-01-15 12:00:00'"),
        _count_sql(name, "progress_other", "progress IS NULL OR progress NOT IN ('DD', 'RG', 'RD')"))],
])
