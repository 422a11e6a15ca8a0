"""Pieces of DuckDB SQL shared by the statements that state what the Spark plans return.

These build plain SQL text for fixed parameter values; they are used only to
state, in a second engine, what the DataFrame plans must return.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def sql_list(values: Sequence) -> str:
    return ", ".join(sql_str(v) if isinstance(v, str) else str(v) for v in values)


def sql_date(value: dt.date) -> str:
    return f"DATE '{value.isoformat()}'"


def sql_ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value.isoformat(sep=' ')}'"


def pct_sql(n: str, d: str, places: int = 0) -> str:
    """Percent text of n/d, rounded half away from zero on exact integers."""
    scale = f" * {10 ** places}" if places else ""
    ns = f"CAST(coalesce({n}, 0){scale} AS HUGEINT)"
    ds = f"CAST(({d}){scale} AS HUGEINT)"
    h = f"((20000 * abs({ns}) + abs({ds})) // (2 * abs({ds})))"
    digits = (f"regexp_replace(regexp_replace(printf('%d.%02d', CAST({h} // 100 AS BIGINT), "
              f"CAST({h} % 100 AS BIGINT)), '\\.?0{{1,2}}$', ''), '^0\\.', '.')")
    sign = f"CASE WHEN (({ns}) < 0) <> (({ds}) < 0) AND {h} > 0 THEN '-' ELSE '' END"
    return f"({sign} || CASE WHEN {h} = 0 THEN '0' ELSE {digits} END || '%')"


def ratio_sql(part: str, total: str) -> str:
    return f"CASE WHEN coalesce({total}, 0) = 0 THEN '0%' ELSE {pct_sql(part, total)} END"
