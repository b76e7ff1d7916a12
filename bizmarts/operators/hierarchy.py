"""Transitive closure of a parent-pointer hierarchy (employee -> manager).

Each node has at most one parent, so walking upward from a node follows one
chain.  The walk advances one level per step for all nodes at once: the rows
found at depth k are joined to the parent edges to get depth k + 1.  A step
keeps the path walked so far and stops a chain when the next parent is already
on it, so cycles end and an employee is never its own ancestor.  The first
depth at which a pair appears is its shortest distance.

The number of steps is the depth of the hierarchy.  Each level is checkpointed
to the shared checkpoint directory, which cuts the lineage so a lost executor
recomputes one step, not the whole walk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizmarts.sources.storage import checkpoint_root


def parent_edges(nodes: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """(child, parent) for rows whose parent is set, differs from the node and exists as a node."""
    known = nodes.select(F.col(node).alias("parent")).distinct()
    return (
        nodes.where(F.col(parent).isNotNull() & (F.col(parent) != F.col(node)))
        .select(F.col(node).alias("child"), F.col(parent).alias("parent"))
        .join(known, "parent", "left_semi")
    )


def ancestor_closure(edges: DataFrame) -> DataFrame:
    """All (employee_id, ancestor_id, depth) pairs reachable over ``edges`` (child, parent)."""
    checkpoint_root(edges.sparkSession)
    step = edges.select("child", "parent").withColumnRenamed("child", "_via").withColumnRenamed("parent", "_next")
    level = edges.select(
        F.col("child").alias("employee_id"),
        F.col("parent").alias("ancestor_id"),
        F.lit(1).alias("depth"),
        F.array(F.col("child"), F.col("parent")).alias("_path"),
    ).checkpoint()
    levels = []
    while not level.isEmpty():
        levels.append(level.select("employee_id", "ancestor_id", "depth"))
        level = (
            level.join(step, level["ancestor_id"] == step["_via"])
            .where(~F.array_contains(F.col("_path"), F.col("_next")))
            .select(
                "employee_id",
                F.col("_next").alias("ancestor_id"),
                (F.col("depth") + 1).alias("depth"),
                F.array_append(F.col("_path"), F.col("_next")).alias("_path"),
            )
            .checkpoint()
        )
    if not levels:
        return edges.sparkSession.createDataFrame([], "employee_id bigint, ancestor_id bigint, depth int")
    return reduce(DataFrame.unionByName, levels)
