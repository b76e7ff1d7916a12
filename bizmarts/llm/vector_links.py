"""Near-duplicate embeddings: products of int8 tiles with rigorous error bounds.

Vectors of one label are dealt into tiles of bounded size, and every pair of
tiles is one small group of rows, so a label with a third of all vectors is
spread like any other.  Within a pair of tiles the unit vectors are quantised to
int8.  Whole-number products give every cosine up to an error that follows from
each vector's own quantisation error.  Only pairs whose bounds enclose the
threshold are computed again in double precision.

Edge cases: a vector that is null, zero or holds a null or non-finite
component, or has no label, links with nothing; so do vectors of different
lengths.  Rows with the same id are one vector (the smallest row counts).  A row
with a null id has no links and is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.llm.components import connected_components
from bizmarts.sources.storage import checkpoint_root

THRESHOLD = 0.93
TILE_ROWS = 1500
#: Pairs that are computed again at a time.
BLOCK = 100_000


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors in double precision) have a cosine of at least ``threshold``."""
    parts = []
    for x in (a, b):
        step = np.abs(x).max(axis=1, keepdims=True) / 127
        whole = np.rint(x / step)
        parts.append((whole.astype(np.float32), step, np.linalg.norm(x - whole * step, axis=1)))
    (qa, sa, ea), (qb, sb, eb) = parts
    # Sums of int8 products stay below 2**24 for up to 1,000 components, so single precision holds them exactly.
    wide = np.float32 if a.shape[1] <= 1000 else np.float64
    rough = (qa.astype(wide) @ qb.astype(wide).T) * sa * sb.T
    error = ea[:, None] + eb[None, :] * (1 + ea[:, None]) + 1e-9
    sure = rough - error >= threshold
    i, j = np.nonzero((rough + error >= threshold) & ~sure)
    for k in range(0, len(i), BLOCK):
        at = slice(k, k + BLOCK)
        sure[i[at], j[at]] = np.einsum("ij,ij->i", a[i[at]], b[j[at]]) >= threshold
    return sure


def _compare_tiles(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        ids, upper = rows["vec_id"].to_numpy(), rows["upper"].to_numpy()
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            near = linked(vectors, vectors, threshold)
            np.fill_diagonal(near, False)
        else:
            near = np.zeros((len(ids), len(ids)), bool)
            near[np.ix_(~upper, upper)] = linked(vectors[~upper], vectors[upper], threshold)
            near |= near.T
        count = near.sum(axis=1)
        used = np.flatnonzero(count)
        near, ids, count = near[np.ix_(used, used)], ids[used], count[used]
        order = np.argsort(ids)
        near, ids, count = near[np.ix_(order, order)], ids[order], count[order]
        root = np.arange(len(ids))
        while len(ids):
            least = np.minimum(root, np.where(near, root[None, :], len(ids)).min(axis=1))
            if (least == root).all():
                break
            root = least[least]
        return pd.DataFrame({"vec_id": ids, "n_links": count, "near": ids[root]})

    return compare


def vector_groups(vectors: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest id that links lead to) and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; only vectors with equal labels are compared.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding")).checkpoint()
    tiles = usable.groupBy("label", "size").agg(F.ceil(F.count("vec_id") / tile_rows).cast("int").alias("tiles"))
    dealt = usable.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = met.select(
        "label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), (F.col("tile") > F.col("other")).alias("upper"), "vec_id", "embedding"
    )
    found = pairs.groupBy("label", "size", "low", "high").applyInPandas(_compare_tiles(threshold), "vec_id bigint, n_links bigint, near bigint").checkpoint()
    groups = connected_components(found.select("vec_id", "near"))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    out = vectors.select("vec_id").where("vec_id is not null").distinct().join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    nameless = vectors.where("vec_id is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.union(nameless).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all embeddings of equal label whose cosine is at least 0.93."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
