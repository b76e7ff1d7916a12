"""Latest-record operators for effective-dated and versioned rows.

``latest_row_per_key`` keeps one winning row per key as the greatest struct of
(ordering columns, remaining columns).  ``max`` over a struct is an ordinary
aggregate, so Spark combines it map-side before the shuffle: a key holding a
third of all rows costs one partial row per map task, and no window is
needed.  Struct comparison orders NULL fields as smallest.

``rows_on_latest_value`` keeps *every* row tied on a key's greatest value, like
``WHERE d = (SELECT MAX(d) ... WHERE key = outer.key)``.  It is a ``rank() == 1``
filter; Spark plans a ``WindowGroupLimit`` below the shuffle, so each map task
forwards only its locally-latest rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order_by`` (then all other columns).

    Exact repeated rows collapse.  NULL compares as smallest in every position.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordering = list(order_by) + rest
    winner = F.max(F.struct(*[F.col(c) for c in ordering])).alias("_latest")
    out = [F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    return df.groupBy(*keys).agg(winner).select(*out)


def rows_on_latest_value(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its key's greatest non-NULL ``value`` (ties kept)."""
    window = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("_rank", F.rank().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def rows_on_latest_value_at(
    df: DataFrame, keys: Sequence[str], value: str, bound: Column
) -> DataFrame:
    """Like ``rows_on_latest_value`` among rows with ``value <= bound`` (point-in-time)."""
    return rows_on_latest_value(df.where(F.col(value) <= bound), keys, value)
