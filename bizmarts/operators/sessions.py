"""Gap-based sessions over dated events.

Events are first reduced to one row per (key, day) with a count, so a key with
millions of events becomes at most one row per calendar day before any window
runs; the session window then sorts days, not events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(df: DataFrame, keys: Sequence[str], day: str, count_col: str = "events") -> DataFrame:
    return df.groupBy(*keys, day).agg(F.count(F.lit(1)).alias(count_col))


def gap_sessions(
    days: DataFrame, keys: Sequence[str], day: str, max_gap_days: int, session_col: str = "session_start"
) -> DataFrame:
    """Label each (key, day) row with the first day of its session.

    A new session starts at a key's first day and whenever a day is more than
    ``max_gap_days`` after the previous day.
    """
    by_day = Window.partitionBy(*keys).orderBy(day)
    gap = F.datediff(F.col(day), F.lag(day).over(by_day))
    starts = days.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    first_day = F.min(day).over(Window.partitionBy(*keys, "_session"))
    return numbered.withColumn(session_col, first_day).drop("_new", "_session")
