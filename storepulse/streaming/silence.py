"""Alerts for stores that stop keying in sales, raised while slips stream in.

Each store has a timer that runs out when the stream's clock, the latest entry
of any store, has left it behind for too long. State holds one instant per store,
its latest entry. Slips arrive in the order of their entry; one that the clock
has passed by more than a millisecond when it arrives is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storepulse.functions import timestamp_lit
from storepulse.plans.tables import merge_batches, put_batch, read_table, work_dir
from storepulse.streaming.common import read_stream, run_until_caught_up

SILENT_DAYS = 21
SILENCE_KEY = ["store_id", "last_entered_at"]
ALERTS = "store_id bigint, last_us bigint, resumed_us bigint"
DAY_US = 86_400_000_000


def day_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last entry of each store and day in a batch: what lies between them can't bound a silence."""
    for batch in batches:
        rows = pa.Table.from_arrays([batch.column(0), batch.column(1), pa.array(batch.column(1).to_numpy(zero_copy_only=False) // DAY_US)],
                                    ["store_id", "entered_us", "day"])
        ends = rows.group_by(["store_id", "day"]).aggregate([("entered_us", "min"), ("entered_us", "max")])
        for name in ("entered_us_min", "entered_us_max"):
            for part in pa.table([ends["store_id"], ends[name]], ["store_id", "entered_us"]).to_batches():
                yield part


def silences(silent_us: int):
    """A state function that reports a store's silences and sets its timer."""
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            # The silence is reported once. Its start stays known, without a timer, for the store's return.
            state.update((last,))
            yield pd.DataFrame({"store_id": [key[0]], "last_us": [last], "resumed_us": pd.array([None], "Int64")})
            return
        entries = np.unique(np.concatenate([frame["entered_us"].to_numpy(np.int64) for frame in frames] + ([np.array([last])] if last is not None else [])))
        gaps = np.flatnonzero(np.diff(entries) > silent_us)
        state.update((int(entries[-1]),))
        # Timers run out once the watermark, a millisecond behind the clock, has passed them.
        state.setTimeoutTimestamp(max(int(entries[-1] + silent_us) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        if len(gaps):
            yield pd.DataFrame({"store_id": np.full(len(gaps), key[0]), "last_us": entries[gaps], "resumed_us": pd.array(entries[gaps + 1], "Int64")})

    return follow


def run_silent_store_alerts(spark: SparkSession, source_dir: str, state_dir: str, silent_days: int = SILENT_DAYS,
                            max_files_per_trigger: int | None = None) -> None:
    """Raise one alert per silence, and close it when the store resumes.

    An alert and its closing have the same key, so the table of alerts holds
    one row for both, and a replayed batch replaces its own rows.
    """
    epoch = timestamp_lit("1970-01-01 00:00:00")
    slips = read_stream(spark, source_dir, "sale_slips", max_files_per_trigger).select(
        "store_id", F.timestamp_diff("MICROSECOND", epoch, F.col("entered_at")).alias("entered_us"))
    clocked = (slips.mapInArrow(day_ends, "store_id bigint, entered_us bigint")
               .withColumn("_clock", F.timestamp_micros("entered_us")).withWatermark("_clock", "1 millisecond"))
    found = clocked.groupBy("store_id").applyInPandasWithState(
        silences(silent_days * DAY_US), ALERTS, "last_us bigint", "append", GroupStateTimeout.EventTimeTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        instant = {name: F.timestamp_add("MICROSECOND", F.col(f"{name}_us"), epoch) for name in ("last", "resumed")}
        rows = batch.groupBy("store_id", "last_us").agg(F.max("resumed_us").alias("resumed_us"))
        put_batch(rows.select("store_id", instant["last"].alias("last_entered_at"), instant["resumed"].alias("resumed_at")), f"{state_dir}/silences", batch_id)

    run_until_caught_up(found.writeStream.outputMode("append").foreachBatch(handle), f"{state_dir}/checkpoints/silences", "silent_stores")
    merge_batches(spark, f"{state_dir}/silences", SILENCE_KEY)


def silent_store_alerts(spark: SparkSession, source_dir: str, state_dir: str | None = None, silent_days: int = SILENT_DAYS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """All silences so far, with the instant each alert was due and when the store resumed, if it did."""
    state_dir = state_dir or work_dir(spark, "silent-stores")
    run_silent_store_alerts(spark, source_dir, state_dir, silent_days, max_files_per_trigger)
    alert_at = F.col("last_entered_at") + F.make_dt_interval(F.lit(silent_days))
    return read_table(spark, f"{state_dir}/silences", SILENCE_KEY).select("store_id", "last_entered_at", alert_at.alias("alert_at"), "resumed_at")


SILENT_STORE_ALERTS_SQL = """
WITH s AS (SELECT store_id, entered_at AS last_entered_at, lead(entered_at) OVER (PARTITION BY store_id ORDER BY entered_at) AS resumed_at FROM sale_slips)
SELECT store_id, last_entered_at, last_entered_at + INTERVAL 21 DAY AS alert_at, resumed_at
FROM s WHERE coalesce(resumed_at, (SELECT max(entered_at) FROM sale_slips)) > last_entered_at + INTERVAL 21 DAY
"""
