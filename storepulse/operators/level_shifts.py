"""Dates at which a store's daily sales moved to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.activity import effective_sales

#: Days of the shortest stretch.
LEAST_DAYS = 28
#: Costs that differ by less, relative to the whole series, are equal.
ROUNDING = 1e-12


def best_cuts(series: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where to cut a series so that squared distances from each stretch's mean, and a price for each cut, are lowest.

    Solved exactly from the end: what is best from a day on needs only what is
    best from later days. Equal costs go to fewer cuts, then to earlier ones.
    """
    n = len(series)
    if n < 2 * least:
        return []
    price = np.mean(np.diff(series) ** 2) * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (series, series * series))
    same = ROUNDING * (1 + squares[-1])
    cost, cuts, follows = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = -price  # the last stretch has no cut after it
    cuts[n] = -1
    for start in range(n - least, -1, -1):
        if 0 < start < least:
            continue
        ends = np.arange(start + least, n + 1)
        totals = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + price + cost[ends]
        best = np.flatnonzero(totals <= totals.min() + same)
        end = best[np.argmin(cuts[ends[best]])]
        cost[start], cuts[start], follows[start] = totals[end], cuts[ends[end]] + 1, ends[end]
    found, at = [], int(follows[0])
    while at < n:
        found.append(at)
        at = int(follows[at])
    return found


def _shifts(days: pd.DataFrame) -> pd.DataFrame:
    """The cuts of one store, whose rows are its days with sales, numbered."""
    first = int(days["day"].min())
    series = np.zeros(int(days["day"].max()) - first + 1)
    series[days["day"] - first] = days["sale_nums"]
    cuts = best_cuts(series)
    means = np.array([part.mean() for part in np.split(series, cuts)])
    return pd.DataFrame({"store_id": np.full(len(cuts), days["store_id"].iloc[0]), "day": first + np.array(cuts, np.int64),
                         "mean_before": means[:-1], "mean_after": means[1:]})


def sales_level_shifts(sales: DataFrame) -> DataFrame:
    """Each lasting change in a store's daily number of slips, with the means before and after it.

    Slips are counted per store and day first, so a group holds one row for each
    day of a store's history, however many slips it has. Each day's slip numbers
    are ranked, and the last one's rank is their count: slips travel once, where
    a distinct count would also send the distinct ones.
    """
    numbers = Window.partitionBy("store_id", "fiscal_date").orderBy("sale_num")
    per_day = (effective_sales(sales).where(F.col("store_id").isNotNull() & F.col("sale_num").isNotNull())
               .select("store_id", "fiscal_date", F.dense_rank().over(numbers).alias("sale_nums"), F.lead("sale_num").over(numbers).isNull().alias("_last"))
               .where("_last").select("store_id", F.unix_date("fiscal_date").cast("bigint").alias("day"), F.col("sale_nums").cast("bigint")))
    found = per_day.groupBy("store_id").applyInPandas(_shifts, "store_id bigint, day bigint, mean_before double, mean_after double")
    return found.select("store_id", F.date_from_unix_date(F.col("day").cast("int")).alias("shift_date"), "mean_before", "mean_after")
