"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets form one class at once.  Each class has a
signature of 48 one-byte minimum hashes.  The forest has 16 trees; each is the
list of all signatures, read from another position on and sorted.  Neighbours
in a tree share a long prefix.  Where few signatures share the first three
bytes, all of them are compared; where many do, the order below sets the
depth, and each is compared with the nearest ones, which share the most.

Candidates are confirmed on their full shingle sets.  The forest only joins most
large groups of copies early: every class tries its most similar neighbour and
one common neighbour of its region.  All other links are found exactly: two sets
that are similar enough share one of their rarest shingles, so classes in
different components are joined by those.  Where a large group would make that
join large, classes outside it first try one of its members per shingle.  The
number of confirmed pairs so stays near the number of documents, whatever the
size of a group.

Edge cases: a document without words (null, empty or blank text) is linked with
nothing.  One with fewer words than a shingle has its whole word sequence as its
only shingle.  Rows with the same id count as one document each and may all be
kept; a row with a null id never names a component, and is kept only if nothing
else is in its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmarts.llm.columns import with_text_columns
from bizmarts.llm.components import connected_components
from bizmarts.llm.hashing import BLANKS, SET_BITS, Words, chunks, distinct_per_text, mix, shingles
from bizmarts.sources.storage import checkpoint_root, free_finished_shuffles

HASHES, TREES, DEPTH = 48, 16, 3
#: Signatures that agree in fewer places belong to sets with a similarity below 0.8 (by five standard deviations).
LEAST_AGREEING = 25
#: Fewer agreeing places rule out a link: less than one link in 10**10 has so few.
SURELY_AGREEING = 18
#: Rows of a sorted tree that each row is compared with.
NEAR = 8
#: Rows per shingle, on average, above which classes try single members of large groups before all pairs.
CROWD = 100
#: Bits of the fixed-size filter for documents whose sets are needed.
FILTER_BITS = 1 << 25
#: Bits of a shingle that its rank is kept by, and documents whose shingles are counted for the ranks.
RANK_BITS, RANKED_DOCS = 20, 20_000

SIGNATURE = T.StructType(
    [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()), T.StructField("signature", T.BinaryType())]
)


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text, their bounds, and a key that equal sets share."""
    values, of = shingles(Words(texts, BLANKS), width)
    sets, bounds = distinct_per_text(values, of, len(texts))
    sums = np.append(np.uint64(0), np.cumsum(mix(sets + np.uint64(1))))[bounds]
    return sets, bounds, (sums[1:] - sums[:-1]).view(np.int64)


def signatures(docs: DataFrame, text: str, width: int, keep: list[str]) -> DataFrame:
    """Per document: the size of its shingle set, a key of the set, and its signature (null without words)."""

    def make():
        factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        masks = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64))

        def sign(texts: pa.Array) -> list[pa.Array]:
            sets, bounds, keys = _sets(texts, width)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            least = np.zeros((len(texts), HASHES), np.uint8)
            for k in range(HASHES if len(full) else 0):
                lowest = np.minimum.reduceat((sets ^ masks[k]) * factors[k], bounds[full])
                least[full, k] = mix(lowest) & np.uint64(255)
            rows = [r.tobytes() if n else None for r, n in zip(least, size)]
            return [pa.array(size, pa.int64()), pa.array(keys), pa.array(rows, pa.binary())]

        return sign

    return with_text_columns(docs, text, make, SIGNATURE, keep)


def _sorted_trees(classes: DataFrame) -> DataFrame:
    """Every signature once per tree, read from the tree's own position on, in sorted order.

    Ranges are cut by the whole signature, so a crowded region spreads over many tasks.
    """
    step = HASHES // TREES
    turned = F.concat(F.expr(f"substring(signature, tree * {step} + 1, {HASHES})"), F.expr(f"substring(signature, 1, tree * {step})"))
    trees = classes.withColumn("tree", F.explode(F.array(*[F.lit(t).cast("tinyint") for t in range(TREES)])))
    rows = trees.select("tree", turned.alias("path"), "set_key")
    return rows.repartitionByRange("tree", "path").sortWithinPartitions("tree", "path")


def _neighbours(sorted_trees: DataFrame) -> DataFrame:
    """For each class its most similar neighbour in the trees, and the first of its region, if they agree in enough places."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        head, head_region = None, None
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            path = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, HASHES)
            tree = batch.column(0).to_numpy().astype(np.int64)
            key = batch.column(2).to_numpy()
            region = (tree << 24) | (path[:, 0].astype(np.int64) << 16) | (path[:, 1].astype(np.int64) << 8) | path[:, 2]
            new = len(held[0]) if held else 0
            if held:
                path, region, key = (np.concatenate(x) for x in zip(held, (path, region, key)))
            found = []
            for k in range(1, min(NEAR, len(key) - 1) + 1):
                at = np.flatnonzero(region[k:] == region[:-k])
                if not len(at):
                    break
                at = at[at + k >= new]
                agree = (path[at] == path[at + k]).sum(axis=1)
                close = agree >= LEAST_AGREEING
                found.append((key[at[close]], key[at[close] + k], agree[close]))
            begins = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
            first = np.repeat(begins, np.diff(np.append(begins, len(region))))
            heads, head_path = key[first], path[first]
            if head_region is not None:
                again = region == head_region
                heads, head_path = np.where(again, head[0], heads), np.where(again[:, None], head[1], head_path)
            at = np.arange(new, len(key))
            agree = (path[at] == head_path[at]).sum(axis=1)
            close = (agree >= LEAST_AGREEING) & (heads[at] != key[at])
            found.append((key[at[close]], heads[at[close]], np.full(close.sum(), -1)))
            head, head_region = (heads[-1], head_path[-1]), region[-1]
            a, b, agree = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(agree.astype(np.int32))], names=["a", "b", "agree"])
            held = tuple(x[-NEAR:] for x in (path, region, key))

    pairs = sorted_trees.mapInArrow(compare, "a bigint, b bigint, agree int")
    near = pairs.where("agree >= 0")
    both = near.union(near.select("b", "a", "agree")).union(pairs.where("agree < 0"))
    pairs = both.groupBy("a", F.expr("agree < 0").alias("head")).agg(F.max(F.struct("agree", F.expr("-b"), "b")).alias("best")).select("a", "best.b")
    return _ordered(pairs, "a", "b")


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Every pair once, its smaller key first."""
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (4 MB) that holds all keys and few others."""
    spot = F.pmod("k", F.lit(FILTER_BITS)) + 1
    parts = keys.toDF("k").groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        bitmap[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _confirmed(docs: DataFrame, text: str, width: int, percent: int, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity.  Only sets that a pair needs leave their task."""
    spark = docs.sparkSession
    needed = spark.sparkContext.broadcast(_filter_of(pairs.select(F.explode(F.array("a", "b")))))

    def make():
        wanted = np.unpackbits(needed.value, bitorder="little").astype(bool)

        def build(texts: pa.Array) -> list[pa.Array]:
            sets, bounds, keys = _sets(texts, width)
            use = wanted[keys & (FILTER_BITS - 1)] & (np.diff(bounds) > 0)
            sizes = np.where(use, np.diff(bounds), 0)
            values = sets[np.repeat(use, np.diff(bounds))].view(np.int64)
            items = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values), mask=pa.array(~use))
            return [pa.array(keys), items]

        return build

    fields = T.StructType([T.StructField("set_key", T.LongType()), T.StructField("items", T.ArrayType(T.LongType()))])
    sets = with_text_columns(docs, text, make, fields, keep=[]).where("items is not null").groupBy("set_key").agg(F.first("items").alias("items"))
    joined = pairs.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")
    shared = joined.select("a", "b", F.size(F.array_intersect("items_a", "items_b")).alias("both"), (F.size("items_a") + F.size("items_b")).alias("total"))
    return shared.where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b")


def _shingle_ranks(docs: DataFrame, text: str, width: int, n_docs: int) -> np.ndarray:
    """How common shingles are, from 0 to 255 by their last RANK_BITS bits.

    The ranks only order shingles, so that few sets share their first ones; any order finds the same
    links.  Counts of some documents are therefore enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << RANK_BITS, np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                n += np.bincount((_sets(texts, width)[0] & np.uint64(len(n) - 1)).astype(np.int64), minlength=len(n))
        spot = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(spot.astype(np.int32)), pa.array(n[spot])], names=["spot", "n"])

    some = docs.select(F.col(text).cast("string").alias("t")).sample(min(1.0, RANKED_DOCS / max(n_docs, 1)), seed=1)
    found = some.mapInArrow(count, "spot int, n bigint").groupBy("spot").agg(F.sum("n").alias("n")).toArrow()
    ranks = np.zeros(1 << RANK_BITS, np.uint8)
    ranks[found.column("spot").to_numpy()] = np.minimum(255, 8 * np.log2(found.column("n").to_numpy() + 1.0))
    return ranks


def _rarest_shingles(docs: DataFrame, text: str, width: int, percent: int, n_docs: int) -> DataFrame:
    """Per class: ``n`` (the size of its set) and its rarest shingles in order, one more than a similar set may lack."""
    shared = docs.sparkSession.sparkContext.broadcast(_shingle_ranks(docs, text, width, n_docs))

    def make():
        ranks = shared.value

        def build(texts: pa.Array) -> list[pa.Array]:
            sets, bounds, keys = _sets(texts, width)
            size = np.diff(bounds)
            of = np.repeat(np.arange(len(size), dtype=np.uint64), size)
            rank = ranks[sets & np.uint64(len(ranks) - 1)].astype(np.uint64)
            order = np.argsort((of << np.uint64(SET_BITS)) | (rank << np.uint64(SET_BITS - 8)) | (sets >> np.uint64(8)), kind="stable")
            taken = np.where(size > 0, size - (size * percent + 99) // 100 + 1, 0)
            first = np.arange(len(sets)) - np.repeat(bounds[:-1], size) < np.repeat(taken, size)
            items = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)), pa.int32()), pa.array(sets[order][first].view(np.int64)))
            return [pa.array(keys), pa.array(size, pa.int64()), items]

        return build

    fields = T.StructType([T.StructField("set_key", T.LongType()), T.StructField("n", T.LongType()), T.StructField("rarest", T.ArrayType(T.LongType()))])
    return with_text_columns(docs, text, make, fields, keep=[]).where("n > 0").groupBy("set_key").agg(F.first("n").alias("n"), F.first("rarest").alias("rarest"))


def _shared_only(rarest: DataFrame, groups: DataFrame) -> DataFrame:
    """``rarest`` with the places (``at``) and shingles that several components hold; most rare shingles are one's own.

    For this a shingle travels with its component alone, which takes few bytes.  Those of several components go into a
    filter of fixed size; what it lets through by chance finds no partner later.
    """
    placed = rarest.join(groups.select("set_key", "component"), "set_key", "left").select(F.coalesce("component", "set_key").alias("c"), F.explode("rarest").alias("k"))
    again = placed.groupBy("k").agg(F.min("c").alias("first"), F.max("c").alias("last")).where("first != last").select("k")
    wanted = rarest.sparkSession.sparkContext.broadcast(_filter_of(again))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            lists = batch.column(2)
            shingle, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            spot = shingle & (FILTER_BITS - 1)
            use = np.flatnonzero((bits[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1)
            of = np.repeat(np.arange(len(sizes)), sizes)[use]
            at = use - np.repeat(np.cumsum(sizes) - sizes, sizes)[use]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)), pa.array(at.astype(np.int32)), pa.array(shingle[use])],
                names=["set_key", "n", "at", "shingle"],
            )

    return rarest.select("set_key", "n", "rarest").mapInArrow(choose, "set_key bigint, n bigint, at int, shingle bigint")


def _rows_between(rarest: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``rarest`` (one per class and rare shingle) whose shingle several components hold.

    ``at`` is the shingle's place in its set, ``held`` the number of its rows, ``largest`` the component
    with most of them and ``hub`` a class of that component.  The rows are dealt out by shingle once,
    for both sums and the join, since every further shuffle of them takes as much disk again.
    """
    rows = rarest.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")).repartition("shingle")
    parts = rows.groupBy("shingle", "component").agg(F.count("at").alias("part"), F.min(F.struct("at", "n", "set_key")).alias("first"))
    most = F.max(F.struct("part", "component", "first")).alias("most")
    several = parts.groupBy("shingle").agg(most, F.sum("part").alias("held"), F.count("part").alias("components")).where("components > 1")
    return rows.join(several.select("shingle", "held", F.col("most.component").alias("largest"), F.col("most.first").alias("hub")), "shingle")


def _early(a: str, b: str, percent: int) -> Column:
    """Whether a shingle stands so early in both sets that, as their first common one, enough others can follow."""
    common = F.expr(f"(({a}.n + {b}.n) * {percent} + {99 + percent}) div {100 + percent}")
    return (F.col(f"{a}.at") + common <= F.col(f"{a}.n")) & (F.col(f"{b}.at") + common <= F.col(f"{b}.n"))


def _pairs_between(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes in different components that can reach the similarity.

    A shingle's rows in its largest component are joined only with those outside it.
    """
    a, b = rows.where("component != largest").alias("a"), rows.alias("b")
    once = F.expr("b.component = b.largest or a.set_key < b.set_key")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & once & _early("a", "b", percent))
    return _ordered(pairs, "a.set_key", "b.set_key")


def _promising(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose signatures leave a link possible.  Signatures are short, so most pairs never need their full sets."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= SURELY_AGREEING))

    signed = classes.select("set_key", "signature")
    both = pairs.join(signed.toDF("a", "of_a"), "a").join(signed.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(choose, "a bigint, b bigint")


def _remaining_links(docs: DataFrame, text: str, width: int, percent: int, n_docs: int, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` (set_key, component) merged by every link between different components."""
    rarest = _rarest_shingles(docs, text, width, percent, n_docs).checkpoint()
    free_finished_shuffles(docs.sparkSession)
    rarest = _shared_only(rarest, groups).checkpoint()
    free_finished_shuffles(docs.sparkSession)
    by_hubs = True
    while True:
        rows = _rows_between(rarest, groups).checkpoint()
        # Components only grow, so a shingle that one component holds stays with it and is never needed again.
        rarest = rows.select("set_key", "n", "at", "shingle")
        free_finished_shuffles(docs.sparkSession)
        outside = rows.where("component != largest")
        by_hubs = by_hubs and (outside.agg(F.avg("held")).first()[0] or 0) > CROWD
        pairs = _ordered(outside.alias("a").where(_early("a", "hub", percent)), "set_key", "hub.set_key") if by_hubs else _pairs_between(rows, percent)
        pairs = _promising(pairs, classes).checkpoint()
        free_finished_shuffles(docs.sparkSession)
        more = _confirmed(docs, text, width, percent, pairs).checkpoint()
        found = not more.isEmpty()
        if found:
            groups = connected_components(groups.select("set_key", "component").union(more)).withColumnRenamed("node", "set_key").checkpoint()
        free_finished_shuffles(docs.sparkSession)
        if not by_hubs:
            return groups
        by_hubs = found


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 2, percent: int = 80) -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Two documents are linked if their sets of distinct ``width``-word shingles
    have ``100 * common >= percent * all``.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, text, width, [doc_id]).withColumnRenamed(doc_id, "doc_id").checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    classes = classes.checkpoint()

    tried = _neighbours(_sorted_trees(classes)).checkpoint()
    free_finished_shuffles(docs.sparkSession)
    links = _confirmed(docs, text, width, percent, tried).checkpoint()
    free_finished_shuffles(docs.sparkSession)
    groups = connected_components(links).withColumnRenamed("node", "set_key").checkpoint()
    groups = _remaining_links(docs, text, width, percent, signed.count(), classes, groups)

    grouped = classes.join(groups, "set_key").select("set_key", "component", "first_id")
    names = grouped.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    single = classes.select("set_key", F.col("first_id").alias("own_id"))
    named = single.join(grouped.select("set_key", "component").join(names, "component"), "set_key", "left")
    named = named.select("set_key", F.coalesce("linked_id", "own_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select("doc_id", "n_shingles", own.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).withColumnRenamed("doc_id", doc_id)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose two-word shingle sets are at least 80 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
