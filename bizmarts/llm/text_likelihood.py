"""How likely whole texts are: a gated recurrent model over word counts of the whole corpus.

Words are counted over all training documents, and the recurrent model learns from
all of them: in every round each task trains the shared weights on its own
documents, and the results are averaged.  The most frequent words, which make up
half of the corpus (a thousand at least), are predicted by the recurrent model
one by one, the others as one class, within which a word's share of the corpus counts.
The counts of the 200,000 most frequent words go to every task; the rare ones that
remain are joined by their hash, once per document and word.

Every text is split into words twice: to count them, and to write them down as
numbers, from which the model then learns and scores.

Edge cases: a null or empty text consists of its end only.  Without training
documents every count is 0.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from math import ceil, isqrt, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmarts.llm.columns import crc32_of_id, with_text_columns
from bizmarts.llm.hashing import BLANKS, Words, chunks, mix
from bizmarts.llm.recurrent import END, RecurrentModel
from bizmarts.sources.storage import checkpoint_root

#: Words whose counts go to every task.
COMMON_WORDS = 200_000
#: Share of all words that the recurrent model predicts one by one, and its smallest number of classes.
LISTED_SHARE, LEAST_CLASSES = 0.5, 32
#: Rounds of training, words that a task trains on at a time, words of the first task, and words to see at least.
ROUNDS, STREAM, TASK_WORDS, LEAST_SEEN = 4, 1 << 20, 1 << 20, 1_000_000
#: Weights that are averaged together.
PART = 1 << 14
END_KEY = np.int64(0)
#: Bytes of word numbers that are scored together.
BLOCK_BYTES = 1 << 22


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, each text closed by END_KEY, and the bounds of each text."""
    keys, sizes = [], []
    for _, part in chunks(texts):
        words = Words(part, BLANKS)
        keys.append(np.insert(words.hashes().view(np.int64), words.bounds[1:], END_KEY))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(keys), np.append(0, np.cumsum(np.concatenate(sizes)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            words, n = np.unique(word_keys(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])


def _text_keys(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A key that texts with the same words in the same order share."""
    place = np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.add.reduceat(mix(keys.view(np.uint64) + mix(place.astype(np.uint64) + np.uint64(7))), bounds[:-1]).view(np.int64)


class Counts:
    """Corpus counts of the most frequent words, in order of their hash.

    ``words`` come by falling count.  The first of them that make up LISTED_SHARE of all
    ``total`` words get a number of their own, in ``size`` classes of ``size`` words.
    """

    def __init__(self, words: np.ndarray, n: np.ndarray, total: int):
        frequent = np.flatnonzero(words != END_KEY)
        needed = int(np.searchsorted(np.cumsum(n[frequent]), LISTED_SHARE * total)) + 1
        self.size = max(LEAST_CLASSES, isqrt(min(needed, len(frequent))) + 1)
        self.rest = self.size**2
        frequent = frequent[: self.rest - 1]
        listed = np.full(len(words), self.rest)
        listed[frequent] = np.arange(1, len(frequent) + 1)
        listed[words == END_KEY] = END
        order = np.argsort(words)
        self.words, self.n, self.number = words[order], n[order], listed[order]
        #: The smallest type that holds every number.
        self.number_type = np.min_scalar_type(self.rest)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count (-1 if the word isn't here) and the recurrent model's number of each word."""
        if not len(self.words):
            return np.full(len(keys), -1), np.where(keys == END_KEY, END, self.rest)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        here = self.words[at] == keys
        return np.where(here, self.n[at], -1), np.where(here, self.number[at], np.where(keys == END_KEY, END, self.rest))


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def _rare_words(keys: np.ndarray, bounds: np.ndarray, text_keys: np.ndarray, rare: np.ndarray) -> list[pa.Array]:
    """Per text, its distinct words where ``rare`` holds, and how often it has them; nothing for a repeated text."""
    once = np.zeros(len(text_keys), bool)
    once[np.unique(text_keys, return_index=True)[1]] = True
    lengths = np.diff(bounds)
    at = rare & np.repeat(once, lengths)
    text, keys = np.repeat(np.arange(len(text_keys)), lengths)[at], keys[at]
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)])
    times, sizes = np.diff(np.append(first, len(keys))), np.bincount(text[first], minlength=len(text_keys))
    return [_lists(keys[first], sizes, pa.int64()), _lists(times, sizes, pa.int32())]


def _frequent_words(counts: DataFrame, total: int) -> Counts:
    """The words above the lowest count that at most COMMON_WORDS words exceed.

    The count comes from a table of how many words have each count, so no task sorts the whole vocabulary.
    """
    sizes = counts.groupBy("n").agg(F.count("word").alias("words")).orderBy(F.desc("n")).limit(COMMON_WORDS + 1).collect()
    least, held = 0, 0
    for n, words in sizes:
        held += words
        if held > COMMON_WORDS:
            least = n
            break
    found = counts.where(F.col("n") > least).orderBy(F.desc("n"), "word").toArrow()
    return Counts(found.column("word").to_numpy(), found.column("n").to_numpy(), total)


NUMBERED = "n_tokens bigint, text_key bigint, common bigint, base double, outside double, numbers binary, rare array<bigint>, times array<int>"


def _numbered(docs: DataFrame, text: str, keep: list[str], shared: Broadcast, rest_size: int) -> DataFrame:
    """Every text as the recurrent model's word numbers, with the sums of its frequent words and its rare words apart."""

    def make():
        common = shared.value

        def number(texts: pa.Array) -> list:
            keys, bounds = word_keys(texts)
            n, number = common.find(keys)
            logs, text_keys = np.log10(np.maximum(n, 0) + 1.0), _text_keys(keys, bounds)
            add = lambda x: np.add.reduceat(x, bounds[:-1])
            flat = number.astype(common.number_type)
            numbers = pa.array([part.tobytes() for part in np.split(flat, bounds[1:-1])], pa.binary())
            outside = add(np.where(number == common.rest, logs - log10(rest_size), 0.0))
            return [np.diff(bounds), text_keys, add((n > 0).astype(np.int64)), add(logs), outside, numbers, *_rare_words(keys, bounds, text_keys, n < 0)]

        return number

    return with_text_columns(docs, text, make, T.StructType.fromDDL(NUMBERED), keep)


def _mean_weights(rows: pa.Table) -> pa.Table:
    """The mean of one part of the weights over all tasks, by the number of words that each has seen."""
    seen = rows.column("seen").to_numpy()
    values = np.stack([np.frombuffer(v, np.float32) for v in rows.column("weights").to_pylist()])
    mean = np.average(values, axis=0, weights=seen).astype(np.float32)
    return pa.table({"part": rows.column("part")[:1], "weights": pa.array([mean.tobytes()], pa.binary())})


def _train(learned: DataFrame, common: Broadcast, total: int) -> RecurrentModel:
    """The recurrent model after every text of ``learned`` (its ``numbers``, dealt by ``place``) was trained on; few texts are repeated.

    The number of tasks grows with the square root of the corpus, whatever the cluster:
    more words mean both more tasks to average and longer training in each.
    """
    spark = learned.sparkSession.sparkContext
    words = common.value
    model, kind = RecurrentModel(words.size), words.number_type
    counts = np.bincount(words.number, words.n, minlength=model.rest + 1)
    counts[model.rest] = total - counts[: model.rest].sum()
    model.start(counts)
    tasks = 1 + isqrt(total // TASK_WORDS)
    repeats = max(1, LEAST_SEEN // max(total, 1))
    for turn in range(ROUNDS):
        shared, rate = spark.broadcast(model), 0.01 * (1 - 0.9 * turn / ROUNDS)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine, held, waiting, seen = copy.deepcopy(shared.value), [], 0, 0
            for batch in batches:
                for text in batch.column(0):
                    held.append(np.frombuffer(text.as_buffer(), kind))
                    waiting += len(held[-1])
                    if waiting >= STREAM:
                        mine.train(np.concatenate(held), rate)
                        held, waiting, seen = [], 0, seen + waiting
            if held:
                seen += waiting
                for _ in range(repeats):
                    mine.train(np.concatenate(held), rate)
            if seen:
                flat = mine.weights()
                parts = [flat[i : i + PART].tobytes() for i in range(0, len(flat), PART)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts)), pa.array(parts, pa.binary())], names=["part", "seen", "weights"])

        own = learned.where(F.pmod("place", F.lit(ROUNDS)) == turn).repartition(tasks, "place").sortWithinPartitions("place").select("numbers")
        made = own.mapInArrow(train, "part int, seen bigint, weights binary").groupBy("part").applyInArrow(_mean_weights, "part int, weights binary")
        found = sorted(made.collect())
        if found:
            model.set_weights(np.frombuffer(b"".join(bytes(w) for _, w in found), np.float32))
    return model


def _scored(numbered: DataFrame, learned_model: Broadcast, kind: np.dtype) -> DataFrame:
    """``numbered`` with the recurrent model's log10 probability of each text (``model``) in place of its ``numbers``."""
    columns = [c for c in numbered.columns if c != "numbers"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(0), BLOCK_BYTES):
                logs = learned_model.value.score([np.frombuffer(t.as_buffer(), kind) for t in texts]) / np.log(10)
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns[1:], pa.array(logs)], names=[*columns, "model"])

    schema = T.StructType([*numbered.select(*columns).schema.fields, T.StructField("model", T.DoubleType())])
    return numbered.select("numbers", *columns).mapInArrow(score, schema)


def text_likelihoods(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10 probability
    by add-one smoothed word counts) and ``score`` (by the recurrent model), learned where ``learn`` holds."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), learn.alias("learn"))
    counts = docs.where("learn").select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = _frequent_words(counts, total)
    listed = common.number != common.rest
    # Of words outside the list: all tokens, all distinct words and one for unknown ones.
    rest_size = (total - int(common.n[listed].sum())) + (distinct - int(listed.sum())) + 1
    shared = spark.sparkContext.broadcast(common)

    numbered = _numbered(docs, "text", ["id", "learn"], shared, rest_size).checkpoint()
    rare = numbered.select("text_key", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("text_key", F.col("r.rare").alias("word"), "r.times")
    seen = (
        rare.repartition("word").distinct().join(counts, "word")
        .groupBy("text_key").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.sum("times").alias("known"))
    )
    model = _train(numbered.where("learn").select("numbers", F.xxhash64("id", "text_key").alias("place")), shared, total)
    scored = _scored(numbered.drop("learn", "rare", "times"), spark.sparkContext.broadcast(model), common.number_type)
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(seen, "text_key", "left").select(
        F.col("id").alias(doc_id),
        "n_tokens",
        (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        (F.col("model") + F.col("outside") + logs).alias("score"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them (by a checksum of the id)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = crc32_of_id("doc_id") % 7 == 2
    found = text_likelihoods(docs, ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *found.columns[1:])
