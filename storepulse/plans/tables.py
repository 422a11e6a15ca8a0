"""Keyed parquet tables: work folders, tables kept as batches, and small progress markers.

A keyed table is a folder of batches. Each batch writes only its own rows, to
a folder of its own, so a replay after a failure replaces just that folder and
no stored copy of other rows is ever at risk. The table is the newest row of
each key. Once many batches have gathered, their newest rows are written to
one merged folder, which readers use from the moment it is marked as complete.
Merged batches stay on disk until whoever owns the folder clears them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"

# Batches that gather before their newest rows are merged into one folder.
MERGE_AFTER = 20


def _checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode, where that setting may be absent, a private folder is
    created and set; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="storepulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the checkpoint root."""
    return f"{_checkpoint_root(spark).rstrip('/')}/storepulse/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    _checkpoint_root(spark)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file ``folder/name`` (idempotent)."""
    p, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, True).close()


def marks(spark: SparkSession, folder: str) -> set[str]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return set()
    return {s.getPath().getName() for s in fs.listStatus(p)}


def _batches(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The last batch of the newest complete merged folder (-1 without one), and the batches after it."""
    names = marks(spark, path)
    merged = max((int(n.removeprefix("merged-")) for n in names
                  if n.startswith("merged-") and f"_complete-{n}" in names), default=-1)
    return merged, sorted(b for n in names if n.startswith("batch-") and (b := int(n.removeprefix("batch-"))) > merged)


def next_batch(spark: SparkSession, path: str) -> int:
    """A batch number above all those stored, for jobs that don't get one from a stream."""
    merged, later = _batches(spark, path)
    return max([merged, *later]) + 1


def put_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store one batch, which holds each key at most once, and return the stored rows."""
    folder = f"{path}/batch-{batch_id}"
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.parquet(folder).drop(BATCH)


def _newest(spark: SparkSession, path: str, keys: Sequence[str], before_batch: int | None = None) -> DataFrame:
    merged, later = _batches(spark, path)
    later = [b for b in later if before_batch is None or b < before_batch]
    folders = ([f"{path}/merged-{merged}"] if merged >= 0 else []) + [f"{path}/batch-{b}" for b in later]
    rows = spark.read.parquet(*folders)
    if len(folders) == 1:
        return rows
    values = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_newest"))
            .select(*keys, "_newest.*"))


def read_table(spark: SparkSession, path: str, keys: Sequence[str], before_batch: int | None = None) -> DataFrame:
    """The newest row of each key (NULL is a key like any other), as of now or before a batch that isn't merged yet."""
    return _newest(spark, path, keys, before_batch).drop(BATCH)


def merge_batches(spark: SparkSession, path: str, keys: Sequence[str], after: int = MERGE_AFTER) -> None:
    """Merge a table's batches once more than ``after`` have gathered; call it between runs, not within a batch."""
    _, later = _batches(spark, path)
    if len(later) > after:
        name = f"merged-{later[-1]}"
        _newest(spark, path, keys).write.mode("overwrite").parquet(f"{path}/{name}")
        mark(spark, path, f"_complete-{name}")
