"""Shards of bounded size by extendible hashing.

A row's hash decides its shard.  The directory maps each prefix of hash bits to
a shard; a shard that exceeds the byte limit is split on one more bit, the
others stay as they are.  Only sums of bytes per prefix are shuffled, twelve
more bits at a time, and only for prefixes that are still too large; a directory
page is looked up for the rows below it.

Edge cases: a null text has 0 bytes, and a null id hashes like any value.  Rows
that are equal in every hashed column cannot be told apart by a hash; with a
single text over the limit they form a shard that stays too large and is marked
``fits = false``.  An empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.sources.storage import checkpoint_root

PAGE_BITS, HASH_BITS = 12, 60
SHARD_BYTES = 16 << 20


def _page(rows: DataFrame, top: int, limit: int) -> DataFrame:
    """Directory entries for the next PAGE_BITS hash bits of ``rows`` (hash, bytes): each ``entry`` with its
    ``shard``, the shortest longer prefix that fits the limit; null where none does."""
    deepest = top + PAGE_BITS
    sums = [F.sum("bytes").alias("bytes"), F.sum("n").alias("n")]
    entries = rows.withColumn("n", F.lit(1)).groupBy(F.shiftright("hash", HASH_BITS - deepest).alias("entry")).agg(*sums)
    depths = F.array(*[F.lit(d) for d in range(top + (top > 0), deepest + 1)])
    levels = entries.withColumn("depth", F.explode(depths)).withColumn("prefix", F.expr(f"shiftright(entry, {deepest} - depth)"))
    fits = F.col("bytes") <= limit
    ends = fits | (F.col("n") == 1) | (F.col("depth") == HASH_BITS)
    whole = levels.groupBy("depth", "prefix").agg(*sums)
    shard = F.when(ends, F.struct("depth", "prefix", F.col("bytes").alias("shard_bytes"), F.col("n").alias("shard_rows"), fits.alias("fits")))
    whole = whole.select("depth", "prefix", shard.alias("shard"))
    return levels.select("entry", "depth", "prefix").join(whole, ["depth", "prefix"]).groupBy("entry").agg(F.min("shard").alias("shard"))


def assign_shards(rows: DataFrame, keys: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (its hash prefix in binary digits), ``shard_bytes``, ``shard_rows`` and ``fits``.

    ``keys`` are hashed and ``size`` gives a row's bytes.  Columns of the new names are replaced.
    """
    checkpoint_root(rows.sparkSession)
    names = ["shard", "shard_bytes", "shard_rows", "fits"]
    hashed = rows.drop(*names).withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS))
    open_rows = hashed.select(F.col("_hash").alias("hash"), F.coalesce(size, F.lit(0)).cast("bigint").alias("bytes"))
    out, found, top = hashed, [], 0
    while top < HASH_BITS:
        page = _page(open_rows, top, limit).checkpoint()
        entry = F.shiftright("_hash", HASH_BITS - top - PAGE_BITS)
        side = page.where("shard is not null").toDF(f"_entry{top}", f"_shard{top}")
        # The first page has 2**PAGE_BITS entries at most.
        out = out.join(side if top else F.broadcast(side), entry == F.col(f"_entry{top}"), "left")
        found.append(F.col(f"_shard{top}"))
        crowded = page.where("shard is null").select(F.col("entry").alias("page"))
        if crowded.isEmpty():
            break
        top += PAGE_BITS
        open_rows = open_rows.join(crowded, F.shiftright("hash", HASH_BITS - top) == F.col("page"), "left_semi")
    best = F.coalesce(*found)
    bits = F.when(best["depth"] == 0, "").otherwise(F.lpad(F.bin(best["prefix"]), best["depth"], "0"))
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in names]
    return out.select(*kept, bits.alias("shard"), *[best[n].alias(n) for n in names[1:]])


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, by a hash of its id and text, in shards of at most 16 MB of text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, ["doc_id", "text"], F.octet_length("text")).drop("text")
