"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Runs of two and three letters (a word's edges count as a letter) are hashed
into a table.  Document frequencies cover all documents that may be learned from.
The weights are fitted to a bounded sample per language by the
follow-the-regularised-leader rule with an elastic-net penalty, which sets most
of them to exactly 0.  A temperature fitted on a part of the sample that the
weights have not seen makes the scores honest probabilities.

Edge cases: a text without any letter (null and empty ones too) is ``und`` with
score 0, and so is every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from bizmarts.llm.columns import crc32_of_id, with_text_columns
from bizmarts.llm.hashing import chunks
from bizmarts.sources.storage import checkpoint_root

BUCKETS = 1 << 16
#: Sample documents per language at most.
DOCS_PER_LANGUAGE = 400
UNKNOWN = "und"
#: Features are shares of a text's n-grams; this brings common ones near 1.
SCALE = 30.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per language, inverse document frequencies included
    bias: np.ndarray
    temperature: float


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of two and three letters, text by text, and their bounds per text."""
    lowered = [(t or "").lower() + " " for t in texts.to_pylist()]
    # Two more blanks at the end: the last text has runs too, also if it is empty.
    points = np.frombuffer((" ".join(["", *lowered]) + "  ").encode("utf-32-le"), np.uint32).copy()
    points[(points < 97) | ((points > 122) & (points < 0xC0)) | ((points >= 0x2000) & (points < 0x2070))] = 32
    starts = np.append(0, np.cumsum([len(t) + 1 for t in lowered]))
    a, b, c = points[:-2], points[1:-1], points[2:]
    pair = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)) >> np.uint32(16)
    three = (a * np.uint32(0xC2B2AE3D) + b * np.uint32(0x27D4EB2F) + c * np.uint32(0x165667B1)) >> np.uint32(16)
    blank = (a == 32) & (b == 32)
    runs = np.stack([np.where(blank, 0, pair), np.where(blank | (b == 32), 0, three)], axis=1).ravel()
    return runs.astype(np.int64), np.minimum(starts * 2, len(runs))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each bucket; the last row counts the texts."""
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for _, texts in chunks(batch.column(0)):
            runs, bounds = letter_runs(texts)
            keys = np.repeat(np.arange(len(texts)), np.diff(bounds)) * BUCKETS + runs[bounds[0] : bounds[-1]]
            keys.sort()
            total[:BUCKETS] += np.bincount(keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]] % BUCKETS, minlength=BUCKETS)
            total[BUCKETS] += len(texts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], names=["bucket", "n"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(
    sample: Iterable[tuple[str, str]], idf: np.ndarray, epochs: int = 4, alpha: float = 0.3, l1: float = 0.02, l2: float = 0.05
) -> LanguageModel | None:
    """Fit the weights to four fifths of a bounded sample of (text, lang) and the temperature to the rest."""
    rows, langs = [], []
    for text, lang in sample:
        runs, _ = letter_runs(pa.array([text]))
        ids, n = np.unique(runs, return_counts=True)
        rows.append((ids[ids > 0], (n / len(runs) * SCALE * idf[ids])[ids > 0]))
        langs.append(lang)
    if not rows:
        return None
    names = sorted(set(langs))
    target = np.array([names.index(lang) for lang in langs])
    order = np.random.default_rng(5).permutation(len(rows))
    test, train = order[: len(order) // 5], order[len(order) // 5 :]
    shape = (BUCKETS, len(names))
    z, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    bias = np.zeros(len(names))
    for epoch in range(epochs):
        for i in train:
            ids, x = rows[i]
            p = _softmax((x @ weights[ids] + bias)[None])[0]
            p[target[i]] -= 1
            bias -= 0.05 * p
            gradient = x[:, None] * p
            more = squares[ids] + gradient**2
            z[ids] += gradient - (np.sqrt(more) - np.sqrt(squares[ids])) / alpha * weights[ids]
            squares[ids] = more
            at = z[ids]
            weights[ids] = np.where(np.abs(at) <= l1, 0, (np.sign(at) * l1 - at) / ((1 + np.sqrt(more)) / alpha + l2))
    scores = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in (test if len(test) else train)])
    right = target[test if len(test) else train]
    grid = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in grid]
    return LanguageModel(names, (weights * idf[:, None] * SCALE).T.astype(np.float32), bias, float(grid[int(np.argmin(loss))]))


def train_languages(docs: DataFrame, learn: Column | None = None, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) where ``learn`` holds and the language is known.

    The sample reaches the Spark driver one partition at a time, and a text of any length is kept there as its n-gram counts.
    The model takes a few megabytes per language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known if learn is None else known.where(learn)
    counts = known.select("text").mapInArrow(_frequencies, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).toPandas().set_index("bucket").iloc[:, 0]
    total = np.zeros(BUCKETS + 1)
    total[counts.index] = counts
    idf = np.log((1 + total[BUCKETS]) / (1 + total[:BUCKETS])) + 0.1
    texts = known.where(F.col("doc_id").isNotNull() & (F.length("text") > 0))
    sizes = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    # The model itself has a row per language, so their counts fit anywhere that it does.
    # A hash of the id picks about four times the wanted documents, so that a frequent language is never sorted as a whole.
    likely = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("size") <= F.lit(4 * per_language << 30)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    chosen = texts.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(likely).select("doc_id", "lang", place.alias("place")).where(F.col("place") <= per_language)
    checkpoint_root(docs.sparkSession)
    sample = docs.select("doc_id", "text", "lang").join(chosen.select("doc_id", "lang").distinct(), ["doc_id", "lang"]).checkpoint()
    return fit(sample.orderBy("doc_id", "lang", "text").select("text", "lang").toLocalIterator(), idf)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def make():
        model = shared.value

        def identify(texts: pa.Array) -> list[list]:
            if model is None:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            runs, bounds = letter_runs(texts)
            sums = np.stack([np.add.reduceat(w[runs], bounds[:-1], dtype=np.float64) for w in model.weights], axis=1)
            p = _softmax((sums / np.diff(bounds)[:, None] + model.bias) / model.temperature)
            best = p.argmax(axis=1)
            lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()]
            return [[model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, p.max(axis=1), 0.0).tolist()]

        return identify

    return with_text_columns(docs, text, make, fields, keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them (by a checksum of the id)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc32_of_id("doc_id") % 3 == 1
    found = identify_languages(docs, train_languages(docs, ~held_out), keep=["doc_id"])
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
