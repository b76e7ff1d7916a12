"""Toxicity: a linear-chain conditional random field tags toxic terms.

Only whole documents carry labels, so the training tokens are labelled first: a
term counts as toxic inside a toxic document if its stem or form occurs in
toxic documents far more often than chance allows.  The field then learns
weights for each term's form, beginnings and endings and for moves between the
clean and the toxic state.  Forward-backward marginals give every term of a
text its probability; a document's score is its most toxic term's, and runs of
likely terms are returned as offending spans.

Edge cases: a null or empty text, or one without any letter or digit, scores 0
and has no spans; without usable labels every document scores 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmarts.llm.chain import marginals, step_weights
from bizmarts.llm.columns import crc32_of_id, with_text_columns
from bizmarts.llm.hashing import CHUNK_BYTES, NON_TERM, Words, distinct_per_text, mix, shingles
from bizmarts.sources.storage import checkpoint_root

#: Training documents at most.
MAX_TOXIC_DOCS, MAX_CLEAN_DOCS = 1000, 3000
THRESHOLD = 0.3
BEGINNINGS, ENDINGS = (3, 4, 5, 6, 7), (4,)
SLOTS = 1 << 21
#: Bytes of text that are scored at a time.
BLOCK_BYTES = CHUNK_BYTES // 4

RESULT = T.StructType(
    [
        T.StructField("toxicity", T.DoubleType()),
        T.StructField("toxic_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    ]
)


@dataclass
class ToxicityModel:
    """Weights of known term features, and the weights of moves between the two states."""

    features: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    start: float
    base: float
    #: The odds of all terms are multiplied by this, so that THRESHOLD separates toxic from clean texts best.
    odds: float

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The features in slots by their hash; where two meet, the weightier one stays."""
        order = np.argsort(np.abs(self.weights), kind="stable")
        tags, weights = np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.float32)
        at = self.features[order]
        slot = (at % np.uint64(SLOTS)).astype(np.int64)
        tags[slot], weights[slot] = (at >> np.uint64(32)).astype(np.uint32), self.weights[order]
        return tags, weights


def term_features(words: Words, at: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
    """Hashes of each term's form, beginnings and endings (0 where a term is too short); ``at`` picks terms."""
    starts, ends = words.starts[at], words.ends[at]
    found = [words.spans(starts, ends)]
    for k in BEGINNINGS:
        found.append(np.where(ends - starts > k, mix(words.spans(starts, np.minimum(starts + k, ends)) + np.uint64(k)), np.uint64(0)))
    for k in ENDINGS:
        found.append(np.where(ends - starts > k, mix(words.spans(np.maximum(ends - k, starts), ends) + np.uint64(100 + k)), np.uint64(0)))
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, train: Column, max_toxic: int, max_clean: int) -> DataFrame:
    """At most so many toxic and clean training texts of any length, chosen and ordered by a hash of their id."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(train)
    pick = lambda value, n: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, max_toxic).union(pick(0, max_clean))
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    return texts.join(F.broadcast(chosen), "doc_id").checkpoint().orderBy("toxic", F.xxhash64("doc_id"), "doc_id", "text").select("text", "toxic")


@dataclass
class SampleTerms:
    """The terms of labelled texts as numbers of distinct forms.  A text's features are kept once per form, not per term."""

    forms: np.ndarray  # the number of each term's form
    bounds: np.ndarray  # text i has the terms bounds[i]:bounds[i + 1]
    toxic: np.ndarray
    features: np.ndarray  # hashes of each form's features

    def blocks(self, texts: np.ndarray, size: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The chosen texts in groups of about ``size`` terms: each term's form, and its text's number."""
        lengths = np.diff(self.bounds)[texts]
        group = np.cumsum(lengths) // size
        for g in np.unique(group):
            some = texts[group == g]
            yield np.concatenate([self.forms[self.bounds[i] : self.bounds[i + 1]] for i in some]), np.repeat(some, np.diff(self.bounds)[some])


def read_sample(rows: Iterable[tuple[str, int]]) -> SampleTerms:
    """Number the terms of (text, toxic) rows, a few texts at a time.

    Copies with small changes mostly share their smallest run of five words; the first of them stands for all.
    """
    numbers: dict[int, int] = {}
    forms, lengths, toxic, features, seen = [], [], [], [], set()

    def take(texts: list[str], labels: list[int]) -> None:
        words = Words(pa.array(texts, pa.string()), NON_TERM)
        runs, of = shingles(words, 5)
        sets, bounds = distinct_per_text(runs, of, len(texts))
        hashes, first, form = np.unique(words.hashes(), return_index=True, return_inverse=True)
        before = len(numbers)
        number = np.array([numbers.setdefault(h, len(numbers)) for h in hashes.tolist()], np.int32)
        new = first[number >= before]
        if len(new):
            features.append(np.stack(term_features(words, new), axis=1))
        for i, label in enumerate(labels):
            smallest = int(sets[bounds[i]]) if bounds[i + 1] > bounds[i] else None
            if smallest is not None and smallest not in seen:
                seen.add(smallest)
                own = form[words.bounds[i] : words.bounds[i + 1]]
                forms.append(number[own])
                lengths.append(len(own))
                toxic.append(label)

    texts, labels, size = [], [], 0
    for text, label in rows:
        texts.append(text)
        labels.append(label)
        size += len(text)
        if size >= CHUNK_BYTES:
            take(texts, labels)
            texts, labels, size = [], [], 0
    if texts:
        take(texts, labels)
    none = np.zeros((0, 1 + len(BEGINNINGS) + len(ENDINGS)), np.uint64)
    return SampleTerms(np.concatenate([np.zeros(0, np.int32), *forms]), np.cumsum([0, *lengths]), np.array(toxic, np.int64), np.concatenate([none, *features]))


def _surplus(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Whether features are toxic documents' own: mostly there, and beyond chance over all features."""
    total, share = toxic + clean, n_toxic / max(1, n_toxic + n_clean)
    p = np.clip(toxic / np.maximum(total, 1), 1e-9, 1 - 1e-9)
    odds_against = total * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share)))
    return (p >= 0.8) & (odds_against > np.log(10.0 * max(1, len(total))))


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds that separate toxic from clean texts with the fewest errors, in the middle of the widest such gap.

    A missed toxic text counts as two errors.
    """
    order = np.argsort(scores)
    scores, toxic = scores[order], toxic[order]
    errors = np.concatenate([[0], 2 * np.cumsum(toxic == 1)]) + (toxic == 0).sum() - np.concatenate([[0], np.cumsum(toxic == 0)])
    gaps = np.diff(scores, prepend=scores[0] - 1, append=scores[-1] + 1)
    gaps[errors > errors[gaps > 0].min()] = 0
    at = int(gaps.argmax())
    return float(scores[at] - gaps[at] / 2) if at < len(scores) else float(scores[-1] + gaps[at] / 2)


def fit(rows: Iterable[tuple[str, int]], steps: int = 40) -> ToxicityModel | None:
    """Label the terms of a bounded sample of labelled texts and fit the field to them."""
    sample = read_sample(rows)
    toxic, every = sample.toxic, np.arange(len(sample.toxic))
    if not (toxic == 1).any() or not (toxic == 0).any():
        return None
    ids, column = np.unique(sample.features, return_inverse=True)
    column = column.reshape(sample.features.shape).astype(np.int32)
    # How many toxic and clean texts hold each feature.
    held = np.zeros((2, len(ids)), np.int64)
    for form, doc in sample.blocks(every):
        distinct = np.unique(doc * np.int64(len(column)) + form)
        doc, form = np.divmod(distinct, len(column))
        pairs = np.unique((doc[:, None] * np.int64(len(ids)) + column[form]).ravel())
        doc, feature = np.divmod(pairs, len(ids))
        for label in (0, 1):
            held[label] += np.bincount(feature[toxic[doc] == label], minlength=len(ids))
    none = ids == 0
    own = _surplus(held[1], held[0], int((toxic == 1).sum()), int((toxic == 0).sum())) & ~none
    telling = own[column].any(axis=1)
    told = np.array([t == 1 and bool(telling[sample.forms[a:b]].any()) for t, a, b in zip(toxic, sample.bounds, sample.bounds[1:])])
    if not told.any():
        return None
    # The counts above cover the whole sample; for the weights, as many clean as toxic texts do.
    use = np.flatnonzero(told | ((toxic == 0) & (np.cumsum(toxic == 0) <= max(300, told.sum()))))

    known = (held.sum(axis=0) >= 3) & ~none
    place = np.where(known, np.cumsum(known), 0)[column]
    size = int(known.sum()) + 1
    # params: feature weights (0: unknown), three moves, start, base
    params = np.zeros(size + 5)
    params[-1] = -6.0
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gradient, surprise = np.zeros_like(params), np.zeros(len(place))
        of_form = params[:size][place].sum(axis=1) + params[-1]
        for form, doc in sample.blocks(use):
            first = np.append(True, doc[1:] != doc[:-1])
            marked = (telling[form] & (toxic[doc] == 1)).astype(float)
            weights = step_weights(of_form[form], first, params[size : size + 3], params[size + 3])
            p, forward, backward = marginals(weights)
            error = p - marked
            surprise += np.bincount(form, weights=error, minlength=len(place))
            gradient[-1] += error.sum()
            gradient[size + 3] += error[first].sum()
            before = np.append(0.5, forward[:-1])
            joint = np.stack([(1 - before) * weights[0] * (1 - backward), (1 - before) * weights[1] * backward, before * weights[2] * (1 - backward), before * weights[3] * backward])
            joint = (joint / joint.sum(axis=0))[:, ~first]
            was, now = marked[:-1][~first[1:]], marked[1:][~first[1:]]
            gradient[size : size + 3] += [joint[1].sum() - ((1 - was) * now).sum(), joint[2].sum() - (was * (1 - now)).sum(), joint[3].sum() - (was * now).sum()]
        for k in range(place.shape[1]):
            gradient[:size] += np.bincount(place[:, k], weights=surprise, minlength=size)
        gradient[0] = 0
        gradient[:size] += 0.3 * params[:size]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        params -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    highest = np.full(len(toxic), 1e-9)
    of_form = params[:size][place].sum(axis=1) + params[-1]
    for form, doc in sample.blocks(every):
        p, _, _ = marginals(step_weights(of_form[form], np.append(True, doc[1:] != doc[:-1]), params[size : size + 3], params[size + 3]))
        np.maximum.at(highest, doc, p)
    highest = np.minimum(highest, 1 - 1e-9)
    odds = THRESHOLD / (1 - THRESHOLD) / np.exp(best_cut(np.log(highest / (1 - highest)), toxic))
    weights = params[1:size]
    heavy = np.abs(weights) > 0.02
    return ToxicityModel(ids[known][heavy], weights[heavy], params[size : size + 3], float(params[size + 3]), float(params[-1]), float(odds))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, train: Column | None = None, max_toxic: int = MAX_TOXIC_DOCS, max_clean: int = MAX_CLEAN_DOCS
) -> ToxicityModel | None:
    """Fit a model on a bounded sample of labelled documents; ``train`` says which ids may be used.

    The sample has at most ``max_toxic`` toxic and ``max_clean`` clean texts.  They reach the Spark driver one
    partition at a time and are kept there as one small number per term.
    """
    checkpoint_root(docs.sparkSession)
    return fit(labelled_sample(docs, labels, F.lit(True) if train is None else train, max_toxic, max_clean).toLocalIterator())


def _spans(text: str, begins: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Byte spans as character spans; spans with only blanks between them become one."""
    raw, found = text.encode(), []
    for a, b in zip(begins, ends):
        start = len(raw[:a].decode())
        end = start + len(raw[a:b].decode())
        if found and not text[found[-1]["end"] : start].strip():
            found[-1]["end"] = end
        else:
            found.append({"start": start, "end": end})
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (start and end in characters)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def make():
        model = shared.value
        if model is None:
            return lambda texts: [pa.array(np.zeros(len(texts))), pa.array([[]] * len(texts), type=_span_type())]
        tags, weights = model.table()

        def score(texts: pa.Array) -> list[pa.Array]:
            words = Words(texts, NON_TERM)
            total = np.full(len(words), model.base)
            for f in term_features(words):
                slot = (f % np.uint64(SLOTS)).astype(np.int64)
                total += np.where((tags[slot] == (f >> np.uint64(32))) & (f != 0), weights[slot], 0)
            first = np.zeros(len(words), bool)
            first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
            p, _, _ = marginals(step_weights(total, first, model.moves, model.start))
            p = p * model.odds / (p * model.odds + 1 - p)
            scores = np.zeros(len(texts))
            np.maximum.at(scores, words.doc, p)
            spans: list[list[dict]] = [[]] * len(texts)
            hits = np.flatnonzero(p >= THRESHOLD)
            for i, at in zip(*_grouped(words.doc[hits], hits)):
                begin = words.text_starts[i]
                spans[i] = _spans(texts[int(i)].as_py(), words.starts[at] - begin, words.ends[at] - begin)
            return [pa.array(scores), pa.array(spans, type=_span_type())]

        return score

    return with_text_columns(docs, text, make, RESULT, keep, BLOCK_BYTES)


def _span_type() -> pa.DataType:
    return pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    groups, at = np.unique(keys, return_index=True)
    return groups, np.split(values, at[1:]) if len(groups) else []


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from three quarters of the labelled ones.

    The held-out quarter (by a checksum of the id) is for measuring the model.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = crc32_of_id("doc_id") % 4 == 2
    model = train_toxicity(docs, labels, ~held_out)
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )
