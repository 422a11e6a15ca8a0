"""Slip streams: daily sale counts, go-live detection and the current-slips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.plans import current_slips
from storepulse.plans.tables import merge_batches, put_batch, read_table, work_dir
from storepulse.streaming.common import read_stream, run_until_caught_up

LATE_AFTER_DAYS = 3
STORE_DAY = ["store_id", "fiscal_date"]
EVENT_KEYS = ["store_id", "first_sale_date"]


def is_late(late_after_days: int = LATE_AFTER_DAYS):
    return F.datediff(F.to_date("entered_at"), F.col("fiscal_date")) > late_after_days


def run_sale_days(spark: SparkSession, source_dir: str, state_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Count on-time effective slips per store and business day; late rows go to a side table.

    Late rows are written by their own file-sink query, which the sink's
    commit log makes exactly-once. The counts keep a fine state per (store,
    day, sale number) so distinct numbers stay exact across batches.
    """
    slips = read_stream(spark, source_dir, "sale_slips", max_files_per_trigger)
    late_writer = (slips.where(is_late()).writeStream.format("parquet")
                   .option("path", f"{state_dir}/late_slips").outputMode("append"))
    run_until_caught_up(late_writer, f"{state_dir}/checkpoints/late_slips", "late_slips")

    fine_path = f"{state_dir}/store_day_nums"
    days_path = f"{state_dir}/store_days"
    fine = (slips.where((F.col("effective") == "T") & ~is_late())
            .groupBy("store_id", "fiscal_date", "sale_num").agg(F.count(F.lit(1)).alias("slip_rows")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = put_batch(batch, fine_path, batch_id).select(*STORE_DAY).distinct()
        days = (read_table(session, fine_path, [*STORE_DAY, "sale_num"]).join(touched, STORE_DAY, "left_semi")
                .groupBy(*STORE_DAY)
                .agg(F.sum("slip_rows").alias("slip_rows"), F.count("sale_num").alias("slip_nums")))
        put_batch(days, days_path, batch_id)

    writer = fine.writeStream.outputMode("update").foreachBatch(handle)
    run_until_caught_up(writer, f"{state_dir}/checkpoints/sale_days", "sale_days")
    merge_batches(spark, fine_path, [*STORE_DAY, "sale_num"])
    merge_batches(spark, days_path, STORE_DAY)


def sale_days_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    state_dir = state_dir or work_dir(spark, "sale-days")
    run_sale_days(spark, source_dir, state_dir, max_files_per_trigger)
    return read_table(spark, f"{state_dir}/store_days", STORE_DAY).select(
        "store_id", "fiscal_date", F.col("slip_rows").cast("long"), F.col("slip_nums").cast("long"))


def go_live_dates(first_entries: DataFrame) -> DataFrame:
    """Every date that was a store's go-live for a time, from (store, fiscal_date, first_entered) rows.

    A store's running minimum fiscal date can only be lowered at the instant
    a fiscal date is first entered, so the (at most one row per business
    day) first-entry table is enough: instants are ordered, each instant's
    smallest new date is compared with the minimum of all earlier instants,
    and the instants that lower it are kept (the first always does).
    """
    per_instant = (first_entries.groupBy("store_id", F.col("first_entered").alias("seen_at"))
                   .agg(F.min("fiscal_date").alias("first_sale_date")))
    earlier = Window.partitionBy("store_id").orderBy("seen_at").rowsBetween(Window.unboundedPreceding, -1)
    return (per_instant.withColumn("previous_date", F.min("first_sale_date").over(earlier))
            .where(F.col("previous_date").isNull() | (F.col("first_sale_date") < F.col("previous_date"))))


def new_events(dates: DataFrame, told: DataFrame) -> DataFrame:
    """One event for each go-live date that is earlier than any told so far.

    ``told`` has the earliest date told per store. A store's first event is
    its go-live, each further one a correction.
    """
    previous = F.least("previous_date", "_told")
    return (dates.join(told, "store_id", "left")
            .where(F.col("_told").isNull() | (F.col("first_sale_date") < F.col("_told")))
            .select(F.when(previous.isNull(), F.lit("go_live")).otherwise(F.lit("correction")).alias("event"),
                    "store_id", "first_sale_date", previous.alias("previous_date"), "seen_at"))


def run_go_live(spark: SparkSession, source_dir: str, state_dir: str,
                max_files_per_trigger: int | None = None) -> None:
    """Track each store's go-live; store 'go_live' and 'correction' events with every batch."""
    entries_path, live_path, events_path = (f"{state_dir}/{t}" for t in ("first_entries", "go_live", "events"))
    slips = read_stream(spark, source_dir, "sale_slips", max_files_per_trigger)
    fine = (slips.where(F.col("effective") == "T").groupBy(*STORE_DAY)
            .agg(F.min("entered_at").alias("first_entered")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stores = put_batch(batch, entries_path, batch_id).select("store_id").distinct()
        dates = go_live_dates(read_table(session, entries_path, STORE_DAY).join(stores, "store_id", "left_semi"))
        # A replayed batch must not see its own events.
        told = (read_events(session, state_dir, batch_id) if batch_id else dates.limit(0))
        put_batch(new_events(dates, told.groupBy("store_id").agg(F.min("first_sale_date").alias("_told"))),
                  events_path, batch_id)
        put_batch(dates.groupBy("store_id").agg(
            F.min("first_sale_date").alias("first_sale_date"), F.min("seen_at").alias("first_seen_at"),
            F.count(F.lit(1)).alias("revisions")), live_path, batch_id)

    writer = fine.writeStream.outputMode("update").foreachBatch(handle)
    run_until_caught_up(writer, f"{state_dir}/checkpoints/go_live", "go_live")
    merge_batches(spark, entries_path, STORE_DAY)
    merge_batches(spark, live_path, ["store_id"])
    merge_batches(spark, events_path, EVENT_KEYS)


def read_events(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """All events, or those of the batches before the given one."""
    return read_table(spark, f"{state_dir}/events", EVENT_KEYS, before_batch)


def go_live_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    state_dir = state_dir or work_dir(spark, "go-live")
    run_go_live(spark, source_dir, state_dir, max_files_per_trigger)
    return read_table(spark, f"{state_dir}/go_live", ["store_id"]).select(
        "store_id", "first_sale_date", "first_seen_at", F.col("revisions").cast("long"))


def run_slip_upserts(spark: SparkSession, source_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Merge every arriving batch of slips into the current-slips table."""
    slips = read_stream(spark, source_dir, "sale_slips", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current_slips.merge_slips(batch.sparkSession, f"{state_dir}/table", batch, batch_id)

    writer = slips.writeStream.foreachBatch(handle)
    run_until_caught_up(writer, f"{state_dir}/checkpoints/slip_upserts", "slip_upserts")
    current_slips.merge_stored_batches(spark, f"{state_dir}/table")


def sale_slips_upsert_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    state_dir = state_dir or work_dir(spark, "slip-upserts")
    run_slip_upserts(spark, source_dir, state_dir, max_files_per_trigger)
    return current_slips.read_current(spark, f"{state_dir}/table")
