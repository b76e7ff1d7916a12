"""Sorting with explicit NULL order, per-group top-k, and a distributed global rank.

``top_k_per_group`` is a ``row_number() <= k`` filter, which Spark executes with a
``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows per
map task.

``count_below`` is a global rank without a global window (a window with no
partition runs in one task): values are reduced to a histogram of distinct
values, range-partitioned, and ranked range by range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmarts.sources.storage import checkpoint_root


def sort_nulls_high(column: Column | str, descending: bool = False) -> Column:
    """Sort key treating NULL as the largest value (first descending, last ascending)."""
    c = F.col(column) if isinstance(column, str) else column
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def sort_nulls_low(column: Column | str, descending: bool = False) -> Column:
    """Sort key treating NULL as the smallest value (last descending, first ascending)."""
    c = F.col(column) if isinstance(column, str) else column
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def count_below(df: DataFrame, value: str, out_col: str, ranges: int = 64, over: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the number of rows of ``over`` (default ``df``) whose ``value`` is strictly smaller.

    Rows with a NULL ``value`` get NULL and are not counted.  This is a global
    rank without a global window: values are reduced to a histogram of distinct
    values and range-partitioned into ``ranges`` contiguous value ranges (equal
    values share a range); per-range totals (at most ``ranges`` rows) give each
    range its offset, and a running count inside each range finishes the job.
    The ranges are checkpointed, so that both reads see the same ones.
    """
    checkpoint_root(df.sparkSession)
    known = (df if over is None else over).where(F.col(value).isNotNull())
    hist = (
        known.groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(ranges, value)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    totals = hist.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = hist.join(F.broadcast(offsets), "_range").select(
        value, (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(out_col)
    )
    return df.join(below, value, "left")
