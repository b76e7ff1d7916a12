"""Ranked lexical search: the best documents for each item, by the Best Position Algorithm.

Every term has a list of the documents that hold it, those where it weighs most
first.  For one item the lists of its terms are read from the top.  A document
met in one list is looked up in all the others at once, which gives its whole score
and marks its place in each list.  A list's best position is the end of its
unbroken run of marked places.  No document still unmet can weigh more in a list
than the entry after that run, so reading stops when these entries together stay
strictly below the k-th best score.

Documents are searched where they lie: a task goes through its own documents in
blocks of bounded size, starts each block with the k-th best score of those
before, and returns at most k documents per item.  Statistics of terms (how
many documents hold them) cover all documents.

Items are taken in groups of bounded size, whose terms every task can hold.

Edge cases: null and empty texts hold no terms and count for nothing.  Rows
without an id are left out, documents and items alike.  Rows with equal doc_id
rank as documents of their own.  Texts under one item_id are one item, repeated
texts once.  Items without any match have no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmarts.llm.columns import with_text_columns
from bizmarts.llm.hashing import NON_TERM, Words
from bizmarts.operators.ranking import top_k_per_group
from bizmarts.sources.storage import checkpoint_root

#: Bytes of item texts that are searched for at a time.
ITEM_BYTES = 8 << 20
#: Entries of term lists that a task holds at a time (one very long document may pass this).
BLOCK_ENTRIES = 2_000_000
#: Entries first read from each list; each further step reads twice as many.
FIRST_STEP = 32


@dataclass(frozen=True)
class Items:
    """Items as numbers of terms: item i has ``terms[bounds[i]:bounds[i + 1]]``, each ``times`` times."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


def read_items(rows: list) -> Items:
    """The terms of (item_id, text) rows; texts under one id belong together."""
    rows = sorted(rows, key=lambda r: r[0])
    words = Words(pa.array([r[1] for r in rows], pa.string()), NON_TERM)
    ids = sorted({r[0] for r in rows})
    place = {item: i for i, item in enumerate(ids)}
    item = np.array([place[r[0]] for r in rows], np.int64)[words.doc]
    vocabulary, term = np.unique(words.hashes(), return_inverse=True)
    keys, times = np.unique(item * max(1, len(vocabulary)) + term, return_counts=True)
    item, term = np.divmod(keys, max(1, len(vocabulary)))
    return Items(ids, vocabulary, term, times, np.searchsorted(item, np.arange(len(ids) + 1)))


ENTRIES = T.StructType(
    [
        T.StructField("n_terms", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())),
        T.StructField("times", T.ArrayType(T.IntegerType())),
    ]
)


def _count_terms(vocabulary: np.ndarray):
    """Number of all terms of a text, and the known ones among them with their counts."""

    def count(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, NON_TERM)
        hashes = words.hashes()
        term = np.searchsorted(vocabulary, hashes)
        known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
        size = max(1, len(vocabulary))
        keys, times = np.unique(words.doc[known] * size + term[known], return_counts=True)
        doc, term = np.divmod(keys, size)
        offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, times)]
        return [pa.array(np.diff(words.bounds).astype(np.int64)), *lists]

    return count


def _documents_per_term(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "documents"])

    return run


class TermLists:
    """The lists of a block of documents: ``doc`` and ``weight`` by term, greatest weight first."""

    def __init__(self, terms: np.ndarray, doc: np.ndarray, weight: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort([-weight, terms])
        self.doc, self.weight = doc[order], weight[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Entries come by document and term, so these keys ascend and serve to look up one document in one list.
        self._keys, self._n_terms = doc * n_terms + terms, n_terms
        self._place = np.empty(len(order), np.int64)
        self._place[order] = np.arange(len(order))
        self._marked = np.zeros(len(order), bool)
        self._met = np.zeros(n_docs, bool)

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each document is in each list, and its place there."""
        keys = docs[:, None] * self._n_terms + terms
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[at] == keys, self._place[at]

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``k`` best; those below ``least`` may be missing."""
        ends = self.starts[terms + 1]
        used = self.starts[terms] < ends
        terms, times, ends = terms[used], times[used], ends[used]
        best = self.starts[terms].copy()
        docs, scores, marked = [], [], []
        step = FIRST_STEP
        while (best < ends).any():
            if (self.weight[np.minimum(best, ends - 1)] * times)[best < ends].sum() < least:
                break
            new = np.unique(np.concatenate([self.doc[b : min(b + step, e)] for b, e in zip(best, ends)]))
            new = new[~self._met[new]]
            self._met[new] = True
            inside, place = self.look_up(terms, new)
            docs.append(new)
            scores.append((self.weight[place] * times * inside).sum(axis=1))
            marked.append(place[inside])
            self._marked[marked[-1]] = True
            for i, (b, e) in enumerate(zip(best, ends)):
                run = self._marked[b:e]
                best[i] = e if run.all() else b + run.argmin()
            known = np.concatenate(scores)
            if len(known) >= k:
                least = max(least, int(np.partition(known, len(known) - k)[len(known) - k]))
            step *= 2
        for places, met in zip(marked, docs):
            self._marked[places] = False
            self._met[met] = False
        if not docs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        good = scores >= max(least, 1)
        return docs[good], scores[good]


def _search(items: Items, term_weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Searches a task's documents for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()[1:] - batch.column(2).offsets[0].as_py()
            start = 0
            while start < batch.num_rows:
                before = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_ENTRIES, side="right")))
                rows = batch.slice(start, stop - start)
                start = stop
                ids = rows.column(0).to_numpy()
                length = 75 + (25 * rows.column(1).to_numpy() * n_docs) // n_terms
                terms, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                if not len(terms):
                    continue
                doc = np.repeat(np.arange(len(ids)), np.diff(rows.column(2).offsets.to_numpy()))
                weight = term_weight[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * length[doc]))
                lists = TermLists(terms, doc, weight, len(term_weight), len(ids))
                for i, (scores, docs) in enumerate(best):
                    own = slice(items.bounds[i], items.bounds[i + 1])
                    found, new = lists.search(items.terms[own], items.times[own], k, int(scores[-1]) if len(scores) == k else 1)
                    if len(found):
                        scores, docs = np.concatenate([scores, new]), np.concatenate([docs, ids[found]])
                        order = np.lexsort([docs, -scores])[:k]
                        best[i] = scores[order], docs[order]
        number = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        item = pa.array(items.ids).take(pa.array(number)) if len(number) else pa.array([], pa.array(items.ids).type)
        yield pa.RecordBatch.from_arrays(
            [item, *(pa.array(np.concatenate([b[c] for b in best])) for c in (1, 0))], names=["item_id", "doc_id", "score"]
        )

    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  A document scores by the rarity
    of the item's terms, by how often it holds them, and by its length.  Equal scores rank by ``doc_id``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    groups = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes)
    found = [_best_documents(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g), k) for g in range(groups)]
    schema = "item_id bigint, doc_id bigint, score bigint"
    best = reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)
    ranked = top_k_per_group(best, ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], k, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")


def _best_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """At most ``k`` candidates per task and item, the best of all among them."""
    group = read_items([tuple(r) for r in items.collect()])
    size = len(group.vocabulary)
    counted = with_text_columns(docs, "text", lambda: _count_terms(group.vocabulary), ENTRIES, keep=["doc_id"]).checkpoint()
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    per_term = np.zeros(size, np.int64)
    spread = counted.select("terms").mapInArrow(_documents_per_term(size), "term bigint, documents bigint")
    for r in spread.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        per_term[r.term] = r.documents
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * per_term + 1))).astype(np.int64)
    search = _search(group, weight, n_docs, max(1, n_terms), k)
    return counted.where(F.size("terms") > 0).mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
