"""Tables that jobs keep between runs."""

from __future__ import annotations

import datetime as dt

from storepulse import jobs
from storepulse.plans import tables
from storepulse.sources import load_sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_table_is_the_newest_row_of_each_key_whatever_is_merged_or_replayed(spark, tmp_path):
    path = str(tmp_path / "keyed")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    tables.put_batch(rows.limit(0), path, 0)
    assert _rows(tables.read_table(spark, path, ["k"])) == []
    tables.put_batch(rows, path, 1)
    for _ in range(2):
        tables.put_batch(spark.createDataFrame([(2, "c"), (None, None)], "k long, v string"), path, 2)
    expected = [(1, "a"), (2, "c"), (None, None)]
    assert _rows(tables.read_table(spark, path, ["k"])) == expected
    assert _rows(tables.read_table(spark, path, ["k"], before_batch=2)) == [(1, "a"), (2, "b"), (None, "n")]
    # A merged folder without its marker was not finished and is not used.
    rows.limit(0).write.parquet(f"{path}/merged-2")
    assert _rows(tables.read_table(spark, path, ["k"])) == expected
    tables.merge_batches(spark, path, ["k"], after=2)
    assert _rows(tables.read_table(spark, path, ["k"])) == expected
    tables.put_batch(spark.createDataFrame([(1, "z")], "k long, v string"), path, tables.next_batch(spark, path))
    assert _rows(tables.read_table(spark, path, ["k"])) == [(1, "z"), (2, "c"), (None, None)]


def test_the_saved_scorecard_equals_the_computed_one(spark, sf0001, tmp_path):
    saved = jobs.save_store_operations_report(spark, sf0001, str(tmp_path))
    assert sorted(map(str, saved.collect())) == sorted(map(str, jobs.store_operations_report(spark, sf0001).collect()))
