"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.plans.tables import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet into a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not
    everything before the table. The folder is left for the cluster's own
    clean-up, as the caller's lazy result still reads it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_columns(docs: DataFrame, **kinds: str) -> DataFrame:
    """Only the named columns, cast to the given types; other columns of the input cannot clash."""
    return docs.select(*(F.col(f"`{name}`").cast(kind).alias(name) for name, kind in kinds.items()))
