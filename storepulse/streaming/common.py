"""Stream readers over the source folders and a run-until-caught-up helper.

A source is streamed from ``<base>/<name>.parquet``: a folder of part files
(new files are new rows) or a single file. Its schema is checked against the
declared one exactly as for batch reads. Queries run with the
``availableNow`` trigger: each run processes everything that arrived since
the last run, in as many micro-batches as needed, then stops; progress lives
in the query's checkpoint, so a stopped run resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from storepulse.plans.tables import ensure_checkpoint_dir, is_directory
from storepulse.sources import checked_columns, source_path


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = source_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return stream.select(checked_columns(name, schema))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Start the query with the availableNow trigger and wait until it has drained its input."""
    spark = SparkSession.getActiveSession()
    ensure_checkpoint_dir(spark)
    query = (writer.queryName(name).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")
