"""Quarantined rows are exactly the rows that break each rule."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from storepulse.operators import quality
from storepulse.sources import load_sources


def _odd(data_root):
    return os.path.join(data_root, "odd")


def test_quarantine_holds_breaking_rows(spark, data_root):
    src_dir = _odd(data_root)
    folder = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    checked = quality.quarantine(load_sources(spark, src_dir), folder)
    units = pd.read_parquet(os.path.join(src_dir, "units.parquet"))
    got = spark.read.parquet(f"{folder}/units").where("rule = 'name_null'").select("unit_id").toPandas()
    assert sorted(got.unit_id) == sorted(units[units.unit_name.isna()].unit_id)

    slips = pd.read_parquet(os.path.join(src_dir, "sale_slips.parquet"))
    cols = ["sale_num", "store_id", "fiscal_date", "effective", "entered_at"]
    copies = slips[cols].astype(str).value_counts()
    repeated = spark.read.parquet(f"{folder}/sale_slips").where("rule = 'repeated_row'").toPandas()
    assert int((repeated._copies - 1).sum()) == int((copies - 1).sum())
    assert sorted(repeated._copies) == sorted(copies[copies > 1])

    counts = {(r["source"], r["rule"]): r["bad_rows"]
              for r in quality.quarantined_counts(spark, folder, checked).collect()}
    direct = {(r["source"], r["rule"]): r["bad_rows"]
              for r in quality.rule_counts(load_sources(spark, src_dir)).collect()}
    assert counts == direct
    assert counts[("sale_slips", "repeated_row")] == int((copies - 1).sum())
