"""Days on which a region's daily sales moved to a lastingly higher or lower level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.functions.dates import AsOf, as_of_column
from bizmarts.plans.orders import enriched_lines

SHIFT_SCHEMA = "region_name string, shift_date date, median_before double, median_after double"


def level_starts(values: np.ndarray, least: int) -> list[int]:
    """Where to cut a series into levels of at least ``least`` values so that ranks differ least within levels.

    The cost is the squared distance of each rank from its level's mean rank, plus
    a penalty per cut that grows with the series.  Of equal costs the fewest, then the earliest cuts win.
    Working backwards, each day gets the best division of all days from it on.
    """
    n = len(values)
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    # Twice the mean rank of equal values is a whole number, which keeps all sums exact.
    ranks = (2 * np.cumsum(count) - count + 1)[place]
    sums = np.concatenate([[0], np.cumsum(ranks)])
    squares = np.concatenate([[0], np.cumsum(ranks * ranks)])
    penalty = 3 * np.log(n) * (n * n - 1) / 12
    best = np.full(n + 1, np.inf)
    best[n], cuts, after = -penalty, np.full(n + 1, -1), np.full(n + 1, n)
    for start in range(n - least, -1, -1):
        ends = np.concatenate([np.arange(start + least, n - least + 1), [n]])
        total, length = sums[ends] - sums[start], ends - start
        cost = (squares[ends] - squares[start] - total * total / length) / 4 + penalty + best[ends]
        good = np.flatnonzero(cost <= cost.min() + 1e-9 * max(1.0, abs(cost.min())))
        chosen = good[np.argmin(cuts[ends[good]])]
        best[start], cuts[start], after[start] = cost[chosen], cuts[ends[chosen]] + 1, ends[chosen]
    starts, at = [], 0
    while n >= least and after[at] < n:
        at = int(after[at])
        starts.append(at)
    return starts


def sales_level_shifts(lines: DataFrame, as_of: AsOf = None, least_days: int = 28) -> DataFrame:
    """One row per day on which a region's daily sales moved to another level, with the median sales on either side.

    Levels last at least ``least_days`` days.  They are found on the ranks of the
    daily sales, so that single extreme days don't count for more than others.
    Spark sums up the lines by day; what remains per region is one number for each day of the calendar.
    """
    known = lines.where(F.col("line_amount").isNotNull() & (F.col("order_date") < as_of_column(as_of)))
    daily = known.groupBy("region_name", "order_date").agg(F.sum("line_amount").alias("sales"))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(days["order_date"])
        # Cents as whole numbers, so that equal sales are found equal.
        cents = pd.Series([int(s * 100) for s in days["sales"]], index=at, dtype=object)
        series = cents.reindex(pd.date_range(at.min(), at.max()), fill_value=0)
        starts = level_starts(series.to_numpy(), least_days)
        bounds = [0, *starts, len(series)]
        medians = [float(np.median(series.to_numpy()[a:b].astype(float))) / 100 for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(
            {
                "region_name": [days["region_name"].iloc[0]] * len(starts),
                "shift_date": [series.index[s].date() for s in starts],
                "median_before": medians[:-1],
                "median_after": medians[1:],
            },
            dtype=object,
        )

    return daily.groupBy("region_name").applyInPandas(shifts, SHIFT_SCHEMA)


def sales_level_shifts_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return sales_level_shifts(enriched_lines(spark, tables_dir), as_of)
