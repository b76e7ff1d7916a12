"""Exact top-k search by inner product, one term of the query at a time.

Each component of a vector is a term and its whole number the term's weight.  A
tile of vectors holds a list of postings per term.  A query adds the postings of
its own terms, times its weights, to an array with one score per vector of the
tile; no vector is skipped.  The best k of each tile are selected by partition
and merged over all tiles.

Queries and vectors are dealt into blocks and tiles of bounded size, and every
pair of a block and a tile is one small group of rows.

Edge cases: vectors that are null or hold null or non-finite components take no
part, nor do rows without an id.  Rows with one id are one vector, the smallest
of them.  A shorter vector counts as filled up with zeros.  A query without
other vectors has no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.llm.vectors import as_matrix, is_whole, scaled_down
from bizmarts.operators.ranking import top_k_per_group

TILE_ROWS = 8192
BLOCK_ROWS = 4096
#: From this share of a tile's vectors on, a term's postings are kept with zeros in the gaps.
FULL = 0.25


def _one_per_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their ids; of repeated ids the smallest vector stays."""
    order = np.argsort(ids, kind="stable")
    if len(ids) and (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*values.T[::-1], ids])
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return ids[order], values[order]


def postings(values: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per component the vectors that have it (all of them if most do) and its weights there."""
    lists = []
    for column in values.T:
        column = np.ascontiguousarray(column)
        at = np.flatnonzero(column)
        lists.append((slice(None), column) if len(at) > FULL * len(column) else (at, column[at]))
    return lists


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's ``k`` best vectors; ``ids`` ascend."""
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(values).max(initial=0)) * max(1, values.shape[1])
    kind = np.int32 if bound < 2**31 else np.int64
    lists = postings(values.astype(kind))
    queries = queries.astype(kind)
    scores, part = np.zeros(len(ids), kind), np.zeros(len(ids), kind)
    own = np.searchsorted(ids, query_ids)
    found = []
    for number, query in enumerate(queries):
        scores[:] = 0
        for term in np.flatnonzero(query):
            at, weights = lists[term]
            if isinstance(at, slice):
                np.multiply(weights, query[term], out=part)
                np.add(scores, part, out=scores)
            else:
                scores[at] += weights * query[term]
        left = np.arange(len(ids))
        if own[number] < len(ids) and ids[own[number]] == query_ids[number]:
            left = np.delete(left, own[number])
        rest = scores[left]
        if len(rest) > k:
            least = np.partition(rest, len(rest) - k)[len(rest) - k]
            above = np.flatnonzero(rest > least)
            ties = np.flatnonzero(rest == least)[: k - len(above)]
            chosen = left[np.concatenate([above, ties])]
        else:
            chosen = left
        found.append((np.full(len(chosen), number), chosen, scores[chosen].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, factor: int = 64, tile_rows: int = TILE_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as ``floor(factor * x)``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores the smaller id comes first.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & is_whole())
    rows = whole.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), scaled_down("embedding", factor).alias("values"))
    n, asking = whole.agg(F.count("vec_id"), F.count_if(is_query)).first()
    tiles, blocks = max(1, -(-n // tile_rows)), max(1, -(-asking // block_rows))

    def deal(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    searched = rows.select(deal(tiles).alias("tile"), every(blocks).alias("block"), "vec_id", "values", F.lit(False).alias("asks"))
    asked = rows.where("asks").select(every(tiles).alias("tile"), deal(blocks).alias("block"), "vec_id", "values", "asks")

    def search(group: pa.Table) -> pa.Table:
        ids, values = group["vec_id"].to_numpy(), as_matrix(group["values"])
        asks = group["asks"].to_numpy()
        query_ids, queries = _one_per_id(ids[asks], values[asks])
        ids, values = _one_per_id(ids[~asks], values[~asks])
        number, vector, score = best_of_tile(queries, query_ids, values, ids, k)
        return pa.table({"query_id": query_ids[number], "vec_id": ids[vector], "score": score})

    best = searched.union(asked).groupBy("tile", "block").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    ranked = top_k_per_group(best, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
