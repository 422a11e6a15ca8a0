"""Streams reach the batch answer whatever the batch boundaries, and survive a restart.

The stream inputs are the smallest generated tables split into several part
files in a fresh scratch folder; each part file is one arrival.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from storepulse.sources import SOURCE_NAMES
from storepulse.streaming import logins, silence, slips

STREAMED = ("login_sessions", "sale_slips", "purchase_receipts", "transfers_a", "transfers_b", "transfers_c")


def _arrive(table: pa.Table, folder: str, part: int) -> None:
    """Write one part file a second after the one before it: streams take files in the order of their times."""
    path = os.path.join(folder, f"part-{part:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


def _staged(src: str, parts: int, first_parts: int | None = None) -> str:
    """Copy the tables; streamed ones become folders of ``parts`` files (only the first few if asked)."""
    root = tempfile.mkdtemp(prefix="storepulse-stream-", dir="/tmp")
    for name in SOURCE_NAMES:
        path = os.path.join(src, f"{name}.parquet")
        if name not in STREAMED:
            shutil.copy(path, os.path.join(root, f"{name}.parquet"))
            continue
        table = pq.read_table(path)
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        step = max(1, -(-table.num_rows // parts))
        for i in range(parts if first_parts is None else first_parts):
            _arrive(table.slice(i * step, step), folder, i)
    return root


def _add_remaining(root: str, src: str, parts: int, first_parts: int) -> None:
    for name in STREAMED:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        step = max(1, -(-table.num_rows // parts))
        for i in range(first_parts, parts):
            _arrive(table.slice(i * step, step), os.path.join(root, f"{name}.parquet"), i)


@pytest.fixture(scope="module")
def staged(sf0001):
    return _staged(sf0001, parts=4)


@pytest.mark.parametrize("arrivals", [[0, 1, 2, 3], [0], [3, 0]], ids=["each alone", "together", "backwards"])
def test_a_go_live_date_that_moves_back_twice_gives_two_corrections(spark, tmp_path, arrivals):
    """Slips made up for the test: store 1 goes live on the 10th, then late slips for the 8th and the 5th arrive."""
    day, noon = (lambda d: dt.date(2024, 3, d)), (lambda d: dt.datetime(2024, 3, d, 12))
    made = [(1, 1, day(10), "T", noon(10)), (2, 1, day(8), "T", noon(12)), (3, 1, day(9), "T", noon(13)),
            (4, 1, day(5), "T", noon(14))]
    schema = pa.schema([("sale_num", pa.int64()), ("store_id", pa.int64()), ("fiscal_date", pa.date32()),
                        ("effective", pa.string()), ("entered_at", pa.timestamp("us"))])
    folder = tmp_path / "sale_slips.parquet"
    folder.mkdir()

    def arrive(name, rows):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), folder / name)

    state = str(tmp_path / "state")
    arrive("empty.parquet", [])
    slips.run_go_live(spark, str(tmp_path), state)
    rest = made if arrivals == [0] else [made[i] for i in arrivals]
    for i, rows in enumerate([rest] if arrivals == [0] else [[r] for r in rest]):
        arrive(f"{i}.parquet", rows)
        slips.run_go_live(spark, str(tmp_path), state)
    events = sorted((r.event, r.first_sale_date.day) for r in slips.read_events(spark, state).collect())
    if arrivals == [3, 0]:
        assert events == [("go_live", 5)]
    else:
        assert events == [("correction", 5), ("correction", 8), ("go_live", 10)]


def test_a_silence_is_told_while_it_lasts_and_closed_later(spark, tmp_path):
    """Slips made up for the test: store 1 pauses for more than 21 days while store 2 goes on."""
    schema = pa.schema([("sale_num", pa.int64()), ("store_id", pa.int64()), ("fiscal_date", pa.date32()),
                        ("effective", pa.string()), ("entered_at", pa.timestamp("us"))])
    folder, state = tmp_path / "sale_slips.parquet", str(tmp_path / "state")
    folder.mkdir()

    def after(name, *entries):
        rows = [dict(zip(schema.names, (None, store, at.date(), "T", at))) for store, at in entries]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
        return [(r.store_id, r.last_entered_at, r.resumed_at) for r in silence.silent_store_alerts(spark, str(tmp_path), state).collect()]

    start, limit = dt.datetime(2024, 3, 1, 9), dt.timedelta(days=21)
    assert after("a", (1, start), (2, start)) == []
    assert after("b", (2, start + limit)) == []  # not longer than the limit yet
    assert after("c", (2, start + limit + dt.timedelta(seconds=1))) == [(1, start, None)]
    assert after("d", (2, start + 2 * limit)) == [(1, start, None)]
    back = start + 2 * limit + dt.timedelta(hours=1)
    assert after("e", (1, back), (1, back)) == [(1, start, back)]
