"""Incremental daily activity, the live scorecard and overdue alerts, all from streams.

Each run drains what arrived since the previous run (``availableNow``) and
leaves its progress in the stream checkpoints, so runs can be stopped and
restarted at any point.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import documents
from storepulse.params import DEFAULT_AS_OF, PURCHASE_LIMIT, TRANSFER_LIMIT, ReportParams
from storepulse.plans import history, report
from storepulse.plans.tables import ensure_checkpoint_dir, mark, merge_batches, path_exists, put_batch, read_table, work_dir
from storepulse.sources import load_sources, read_source
from storepulse.streaming.common import read_stream, run_until_caught_up
from storepulse.streaming.logins import _stream_logins

ACTIVITY_KEYS = ["store_id", "activity_date"]
LOGIN_DAY, SALE_DAY = ["store_id", "login_date"], ["store_id", "fiscal_date"]
ACTIVITY_COUNTS = ["login_count", "active_registers", "sale_rows", "sale_nums"]


def run_daily_activity(spark: SparkSession, source_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """One incremental run: new logins, then new slips; only touched store-days change.

    The activity table is kept in two parts, one written by each stream.
    """
    logins = (_stream_logins(spark, source_dir, max_files_per_trigger)
              .groupBy("store_id", F.col("login_date").alias("activity_date"), "register_id")
              .agg(F.count(F.lit(1)).alias("logins")))

    def on_logins(batch: DataFrame, batch_id: int) -> None:
        touched = put_batch(batch, f"{state_dir}/login_registers", batch_id).select(*ACTIVITY_KEYS).distinct()
        days = (read_table(batch.sparkSession, f"{state_dir}/login_registers", [*ACTIVITY_KEYS, "register_id"])
                .join(touched, ACTIVITY_KEYS, "left_semi").groupBy(*ACTIVITY_KEYS)
                .agg(F.sum("logins").alias("login_count"), F.count(F.lit(1)).alias("active_registers")))
        put_batch(days, f"{state_dir}/activity_logins", batch_id)

    run_until_caught_up(logins.writeStream.outputMode("update").foreachBatch(on_logins),
                        f"{state_dir}/checkpoints/logins", "activity_logins")

    slips = (read_stream(spark, source_dir, "sale_slips", max_files_per_trigger)
             .where((F.col("effective") == "T") & F.col("store_id").isNotNull())
             .groupBy("store_id", F.col("fiscal_date").alias("activity_date"), "sale_num")
             .agg(F.count(F.lit(1)).alias("rows")))

    def on_slips(batch: DataFrame, batch_id: int) -> None:
        touched = put_batch(batch, f"{state_dir}/slip_numbers", batch_id).select(*ACTIVITY_KEYS).distinct()
        days = (read_table(batch.sparkSession, f"{state_dir}/slip_numbers", [*ACTIVITY_KEYS, "sale_num"])
                .join(touched, ACTIVITY_KEYS, "left_semi").groupBy(*ACTIVITY_KEYS)
                .agg(F.sum("rows").alias("sale_rows"), F.count("sale_num").alias("sale_nums")))
        put_batch(days, f"{state_dir}/activity_slips", batch_id)

    run_until_caught_up(slips.writeStream.outputMode("update").foreachBatch(on_slips),
                        f"{state_dir}/checkpoints/slips", "activity_slips")
    merge_batches(spark, f"{state_dir}/login_registers", [*ACTIVITY_KEYS, "register_id"])
    merge_batches(spark, f"{state_dir}/slip_numbers", [*ACTIVITY_KEYS, "sale_num"])
    for part in ("activity_logins", "activity_slips"):
        merge_batches(spark, f"{state_dir}/{part}", ACTIVITY_KEYS)
    mark(spark, f"{state_dir}/_runs", f"run-{uuid.uuid4().hex}")


def daily_activity_incremental(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    state_dir = state_dir or work_dir(spark, "daily-activity")
    run_daily_activity(spark, source_dir, state_dir, max_files_per_trigger)
    parts = [read_table(spark, f"{state_dir}/{part}", ACTIVITY_KEYS) for part in ("activity_logins", "activity_slips")]
    return (parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy(*ACTIVITY_KEYS)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ACTIVITY_COUNTS]))


# ---------------------------------------------------------------- live scorecard

def _publish_report(session: SparkSession, state_dir: str, fixed: report.ReportInputs, p: ReportParams) -> None:
    """Rebuild the window's scorecard from the daily tables and the parts that no stream changes."""
    logins_path, sales_path = f"{state_dir}/daily_logins", f"{state_dir}/daily_sales"
    logins = read_table(session, logins_path, LOGIN_DAY)
    sales = (read_table(session, sales_path, SALE_DAY) if path_exists(session, sales_path)
             else session.createDataFrame([], "store_id long, fiscal_date date, nums long"))
    inputs = report.ReportInputs(fixed.eligible, fixed.periods, history.window_profile(sales, p.from_date, p.to_date),
                                 history.window_logins(logins, p.from_date, p.to_date), fixed.summary)
    report.report_from(inputs, p).write.mode("overwrite").parquet(f"{state_dir}/report")


def run_store_report(spark: SparkSession, source_dir: str, state_dir: str, params: ReportParams | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    p = params or ReportParams()
    ensure_checkpoint_dir(spark)
    fixed = history.fixed_inputs(load_sources(spark, source_dir), p)
    registers = read_source(spark, source_dir, "registers").select("register_id", "store_id")
    sessions = read_stream(spark, source_dir, "login_sessions", max_files_per_trigger)
    midnight = F.col("login_time") == F.to_date("login_time").cast("timestamp_ntz")
    logins = (sessions.join(registers, sessions["machine_id"] == registers["register_id"], "inner")
              .groupBy("store_id", F.to_date("login_time").alias("login_date"))
              .agg(F.max(midnight).alias("at_midnight")))

    def on_logins(batch: DataFrame, batch_id: int) -> None:
        put_batch(batch, f"{state_dir}/daily_logins", batch_id)
        _publish_report(batch.sparkSession, state_dir, fixed, p)

    run_until_caught_up(logins.writeStream.outputMode("update").foreachBatch(on_logins),
                        f"{state_dir}/checkpoints/logins", "report_logins")

    slips = (read_stream(spark, source_dir, "sale_slips", max_files_per_trigger)
             .where(F.col("effective") == "T")
             .groupBy("store_id", "fiscal_date").agg(F.count("sale_num").alias("nums")))

    def on_slips(batch: DataFrame, batch_id: int) -> None:
        put_batch(batch, f"{state_dir}/daily_sales", batch_id)
        _publish_report(batch.sparkSession, state_dir, fixed, p)

    run_until_caught_up(slips.writeStream.outputMode("update").foreachBatch(on_slips),
                        f"{state_dir}/checkpoints/slips", "report_slips")
    merge_batches(spark, f"{state_dir}/daily_logins", LOGIN_DAY)
    merge_batches(spark, f"{state_dir}/daily_sales", SALE_DAY)


def store_report_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None, **kw) -> DataFrame:
    """The window's scorecard, republished after every batch of logins or slips."""
    state_dir = state_dir or work_dir(spark, "live-scorecard")
    run_store_report(spark, source_dir, state_dir, ReportParams(**kw), max_files_per_trigger)
    return spark.read.parquet(f"{state_dir}/report").select(*report.REPORT_COLUMNS)


# ---------------------------------------------------------------- overdue alerts

def run_overdue_alerts(spark: SparkSession, source_dir: str, state_dir: str,
                       as_of=DEFAULT_AS_OF, purchase_limit: int = PURCHASE_LIMIT,
                       transfer_limit: int = TRANSFER_LIMIT, max_files_per_trigger: int | None = None) -> None:
    """Alert once per overdue document row, through an exactly-once file sink."""
    orders = read_source(spark, source_dir, "purchase_orders")
    receipts = read_stream(spark, source_dir, "purchase_receipts", max_files_per_trigger)
    pdocs = documents.purchase_documents(receipts, orders)
    tdocs = documents.transfer_documents(*[read_stream(spark, source_dir, t, max_files_per_trigger)
                                           for t in documents.TRANSFER_TABLES])
    alerts = documents.overdue_document_list(pdocs, tdocs, as_of, purchase_limit, transfer_limit)
    writer = (alerts.writeStream.format("parquet").option("path", f"{state_dir}/alerts")
              .outputMode("append"))
    run_until_caught_up(writer, f"{state_dir}/checkpoints/alerts", "overdue_alerts")


def overdue_alerts_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    state_dir = state_dir or work_dir(spark, "overdue-alerts")
    run_overdue_alerts(spark, source_dir, state_dir, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(f"{state_dir}/alerts").select(
        "doc_type", "doc_num", "warehouse_id", "check_time", "progress", "age_days")
