"""Sources stored as folders: every part file must have the declared columns."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storepulse.sources import load_sources
from storepulse.sources.catalog import SourceSchemaError


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "a b" / "registers.parquet").mkdir(parents=True)
    pq.write_table(pa.table({"register_id": [1, 2], "store_id": [5, None]}), tmp_path / "a b" / "registers.parquet" / "part 1.parquet")
    return tmp_path / "a b"


def test_one_bad_file_fails_and_is_named(spark, folder):
    pq.write_table(pa.table({"register_id": [3]}), folder / "registers.parquet" / "part-2.parquet")
    with pytest.raises(SourceSchemaError, match="part-2.parquet: missing column store_id"):
        load_sources(spark, str(folder)).registers
    pq.write_table(pa.table({"register_id": [3], "store_id": ["5"]}), folder / "registers.parquet" / "part-2.parquet")
    with pytest.raises(SourceSchemaError, match="part-2.parquet: column store_id is string"):
        load_sources(spark, str(folder)).registers


def test_files_stored_differently_are_read_together(spark, folder):
    pq.write_table(pa.table({"extra": ["x"], "store_id": pa.array([7], pa.int32()), "register_id": [3]}), folder / "registers.parquet" / "part-2.parquet")
    assert {tuple(r) for r in load_sources(spark, str(folder)).registers.collect()} == {(1, 5), (2, None), (3, 7)}
