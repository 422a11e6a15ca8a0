"""Login streams: monthly login days per store and hourly login counts.

Both follow one pattern. A stateful streaming aggregation keeps exact totals
at a fine grain (store-day, or store-hour-register); in update mode every
micro-batch emits the new totals of the keys it touched. ``foreachBatch``
puts those totals into a keyed table and recomputes only the coarse rows
(store-month, store-hour) those keys belong to. Totals replace totals, so a
micro-batch replayed after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans.tables import merge_batches, put_batch, read_table, work_dir
from storepulse.sources import read_source
from storepulse.streaming.common import read_stream, run_until_caught_up

DAY_KEYS, MONTH_KEYS = ["store_id", "login_date"], ["store_id", "month"]
HOUR_KEYS = ["store_id", "window_start"]


def _stream_logins(spark: SparkSession, source_dir: str, max_files_per_trigger=None) -> DataFrame:
    registers = read_source(spark, source_dir, "registers").select("register_id", "store_id")
    sessions = read_stream(spark, source_dir, "login_sessions", max_files_per_trigger)
    return (sessions.join(registers, sessions["machine_id"] == registers["register_id"], "inner")
            .where(F.col("store_id").isNotNull())
            .select("store_id", "register_id", "login_time", F.to_date("login_time").alias("login_date")))


def run_store_login_days(spark: SparkSession, source_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process all logins that arrived since the last run."""
    days_path = f"{state_dir}/store_days"
    months_path = f"{state_dir}/store_months"
    per_day = (_stream_logins(spark, source_dir, max_files_per_trigger)
               .groupBy("store_id", "login_date").agg(F.count(F.lit(1)).alias("logins")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = put_batch(batch, days_path, batch_id)
        touched = stored.select("store_id", F.trunc("login_date", "month").alias("month")).distinct()
        months = (read_table(session, days_path, DAY_KEYS)
                  .withColumn("month", F.trunc("login_date", "month"))
                  .join(touched, ["store_id", "month"], "left_semi")
                  .groupBy("store_id", "month")
                  .agg(F.count(F.lit(1)).alias("login_days"), F.sum("logins").alias("logins")))
        put_batch(months, months_path, batch_id)

    writer = per_day.writeStream.outputMode("update").foreachBatch(handle)
    run_until_caught_up(writer, f"{state_dir}/checkpoints/login_days", "store_login_days")
    merge_batches(spark, days_path, DAY_KEYS)
    merge_batches(spark, months_path, MONTH_KEYS)


def store_login_days_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly login days and logins per store, kept current as logins stream in."""
    state_dir = state_dir or work_dir(spark, "store-login-days")
    run_store_login_days(spark, source_dir, state_dir, max_files_per_trigger)
    return read_table(spark, f"{state_dir}/store_months", MONTH_KEYS).select(
        "store_id", "month", F.col("login_days").cast("long"), F.col("logins").cast("long"))


def run_hourly_login_counts(spark: SparkSession, source_dir: str, state_dir: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Process all logins that arrived since the last run (no watermark: late logins still count)."""
    fine_path = f"{state_dir}/store_hour_registers"
    hours_path = f"{state_dir}/store_hours"
    fine = (_stream_logins(spark, source_dir, max_files_per_trigger)
            .groupBy("store_id", F.window("login_time", "1 hour").start.alias("window_start"), "register_id")
            .agg(F.count(F.lit(1)).alias("logins")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = put_batch(batch, fine_path, batch_id).select(*HOUR_KEYS).distinct()
        hours = (read_table(session, fine_path, [*HOUR_KEYS, "register_id"]).join(touched, HOUR_KEYS, "left_semi")
                 .groupBy(*HOUR_KEYS)
                 .agg(F.sum("logins").alias("logins"), F.count(F.lit(1)).alias("registers_used")))
        put_batch(hours, hours_path, batch_id)

    writer = fine.writeStream.outputMode("update").foreachBatch(handle)
    run_until_caught_up(writer, f"{state_dir}/checkpoints/hourly_logins", "hourly_login_counts")
    merge_batches(spark, fine_path, [*HOUR_KEYS, "register_id"])
    merge_batches(spark, hours_path, HOUR_KEYS)


def hourly_login_counts_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Logins and registers used per store in one-hour event-time windows."""
    state_dir = state_dir or work_dir(spark, "hourly-logins")
    run_hourly_login_counts(spark, source_dir, state_dir, max_files_per_trigger)
    return read_table(spark, f"{state_dir}/store_hours", HOUR_KEYS).select(
        "store_id", "window_start", F.col("logins").cast("long"), F.col("registers_used").cast("long"))
