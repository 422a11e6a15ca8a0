"""Literal builders and the exact percentage text used by every ratio column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal; dates carry no zone, so nothing can shift them."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal built from text, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def _scaled(x: Column, places: int) -> Column:
    """x times 10**places as an exact long (x carries at most ``places`` decimals)."""
    if places == 0:
        return x.cast("long")
    return (x * F.lit(10 ** places)).cast("long")


def with_pct(df: DataFrame, out: str, n: Column, d: Column, places: int = 0) -> DataFrame:
    """Adds ``out``: 100*n/d rounded half away from zero to two places, as percent text.

    The rounding is done on exact integers, so ties round correctly (23/160
    gives 14.38%, where doubles give 14.37): hundredths of a percent are
    ``(20000*|n| + |d|) div (2*|d|)`` with the sign restored afterwards.
    ``places`` is the number of decimals the operands may carry (8 for
    business days); NULL ``n`` counts as 0 and a zero ``d`` gives NULL, for
    the caller's own label. The text drops trailing zeros and the zero
    before the point: '0%', '50%', '12.5%', '.55%', '-6947.71%'.

    The work is staged over named columns so that each intermediate value is
    computed once and the generated code stays small.
    """
    t = f"_{out}"
    df = df.withColumns({
        f"{t}_n": _scaled(F.coalesce(n, F.lit(0)), places),
        f"{t}_d": F.when(d != 0, _scaled(d, places)),
    })
    df = df.withColumns({
        f"{t}_h": F.expr(f"(20000 * abs({t}_n) + abs({t}_d)) div (2 * abs({t}_d))"),
        f"{t}_neg": (F.col(f"{t}_n") < 0) != (F.col(f"{t}_d") < 0),
    })
    h = F.col(f"{t}_h")
    whole = F.expr(f"{t}_h div 100")
    frac = (h % 100).cast("int")
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    body = F.when(h == 0, F.lit("0")).otherwise(F.concat(
        F.when(whole == 0, F.lit("")).otherwise(whole.cast("string")), frac_text))
    sign = F.when(F.col(f"{t}_neg") & (h > 0), F.lit("-")).otherwise(F.lit(""))
    text = F.when(h.isNotNull(), F.concat(sign, body, F.lit("%")))
    return df.withColumn(out, text).drop(f"{t}_n", f"{t}_d", f"{t}_h", f"{t}_neg")


def with_ratio(df: DataFrame, out: str, part: str, total: str) -> DataFrame:
    """Adds ``out``: '0%' for a NULL or zero total, else the percent text of part/total."""
    df = with_pct(df, out, F.col(part), F.col(total))
    return df.withColumn(out, F.when(F.coalesce(F.col(total), F.lit(0)) == 0, F.lit("0%"))
                         .otherwise(F.col(out)))
