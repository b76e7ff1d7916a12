"""Joins of many rows, of which one key may hold a large share, with a table of one row per key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows of a large table that one task sorts or groups at a time.
TASK_ROWS = 500_000


def tasks_for(table: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many tasks share the rows of ``table``, so that each keeps at most about ``task_rows`` in memory.

    Meant for tables as they are stored, whose rows Spark counts without reading them.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / task_rows))


def hashed(lookup: DataFrame) -> DataFrame:
    """``lookup`` for a join whose other side has many rows with the same key.

    Each task keeps its share of ``lookup`` in a hash table, and the other side's
    rows stream past it.  Sorting them instead would hold all rows of the most
    frequent key in the memory of one task.
    """
    return lookup.hint("shuffle_hash")
