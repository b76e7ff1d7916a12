"""Connected components of a table of links, named by their smallest member.

Each task first merges its own links, so long chains and repeated links shrink
before any shuffle.  Then every node's links are moved to its smallest
neighbour, in turn over all neighbours and over smaller ones only, until
all nodes are linked with their component's smallest; that takes about log(n) passes.  Every pass is checkpointed, so
a lost executor costs one pass at most.  A node with very many links is never
gathered in one place: its minimum is combined per task and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmarts.sources.storage import checkpoint_root, free_finished_shuffles

#: Links that a task merges at a time.
BLOCK = 1_000_000


class Forest:
    """Sets of numbers that are merged pair by pair; the root of a set is its smallest member."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        top = x
        while (above := self.up.get(top, top)) != top:
            top = above
        while x != top:
            self.up[x], x = top, self.up.get(x, x)
        return top

    def link(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.up[max(a, b)] = min(a, b)
        return True

    def stars(self) -> pa.RecordBatch:
        """Every member but the roots, with its root."""
        nodes = [x for x, above in self.up.items() if x != above]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([self.root(x) for x in nodes], pa.int64())], names=["a", "b"])


def _merge_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.link(a, b)
        if len(forest.up) > BLOCK:
            yield forest.stars()
            forest = Forest()
    yield forest.stars()


def _pairs(*pairs: tuple[str, str]) -> Column:
    """One row (a, b) for each of the given pairs of columns."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with each b replaced by the smallest of a's neighbours and a itself; a keeps a link to it."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a").select(_pairs(("b", "m"), ("a", "m")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node with a link down has one only, and no link leads on from where it ends."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("end")).where("down > 1 or (down = 1 and end = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (two BIGINT columns).

    Links with a null or from a node to itself connect nothing; an empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.toDF("a", "b").where("a != b")
    known = pairs.mapInArrow(_merge_within_task, "a bigint, b bigint").checkpoint()
    while not _all_stars(known):
        larger = _to_smallest(known.select(_pairs(("a", "b"), ("b", "a")))).where("a > b").distinct()
        known = _to_smallest(larger).where("a > b").distinct().checkpoint()
        free_finished_shuffles(links.sparkSession)
    roots = known.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
