"""Vector search, vector codes and ranked text search against plain versions.

All texts and vectors in these tests are made up, odd rows included.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizmarts.llm.ranked_search import TermLists, best_documents
from bizmarts.llm.vector_codes import exact_products, vector_codes
from bizmarts.llm.vector_search import nearest_vectors

VECTORS = "vec_id bigint, embedding array<double>, label int, score string"


def _vectors(n: int, width: int, seed: int, spread: float = 1.0) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i, [round(rng.gauss(0, spread), 1) for _ in range(width)], rng.choice([1, 2, None]), "x") for i in range(n)]
    rows[3] = (3, list(rows[2][1]), 1, "x")
    odd = [None, [], [1.0] * (width - 1) + [None], [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [0.5]]
    return rows + [(n + i, v, None, None) for i, v in enumerate(odd)]


def _whole(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("spread", [0.02, 1.0, 1e6])
def test_vector_search_matches_all_products(spark, spread):
    rows = _vectors(150, 6, 1, spread)
    ints = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows if _whole(v)}
    want = []
    for q in (i for i in ints if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    df = spark.createDataFrame([*rows, rows[0], (None, [1.0] * 6, 1, None)], VECTORS)
    found = nearest_vectors(df, F.col("vec_id") % 5 == 0, k=4, tile_rows=40, block_rows=8)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_vector_search_without_partners(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, None)], VECTORS)
    assert nearest_vectors(one, F.col("vec_id") % 5 == 0).count() == 0
    assert nearest_vectors(one.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_products_of_limbs_are_exact():
    rng = np.random.default_rng(5)
    for size in (3, 2**20, 2**30):
        a, b = (rng.integers(-size, size, (20, 7)) for _ in range(2))
        assert exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


@pytest.mark.parametrize("n,spread", [(120, 1.0), (120, 1e5), (5, 1.0)])
def test_vector_codes_match_plain_rounds(spark, n, spread):
    rows = _vectors(n, 7, 2, spread)
    kept = {i: ([math.floor(256 * x) for x in v] + [0] * 8)[:8] for i, v, *_ in rows if _whole(v)}
    label = {i: lab for i, _, lab, _ in rows}
    books = [[kept[i][4 * p : 4 * p + 4] for i in sorted(kept)[:10]] for p in range(2)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v[4 * p : 4 * p + 4], e)), k) for k, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(2):
            own = {i: nearest(p, v)[1] for i, v in kept.items()}
            for k in set(own.values()):
                parts = [kept[i][4 * p : 4 * p + 4] for i in own if own[i] == k]
                books[p][k] = [sum(c) // len(parts) for c in zip(*parts)]
    best = {i: [nearest(p, v) for p in range(2)] for i, v in kept.items()}
    error = {i: sum(d for d, _ in b) for i, b in best.items()}
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    found = vector_codes(spark.createDataFrame(rows, VECTORS).repartition(3), parts=2, entries=10)
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found.collect()} == {
        i: ("".join(f"{k:02x}" for _, k in b), error[i], sum(e for j, e in error.items() if label[j] == label[i]), digest) for i, b in best.items()
    }


def test_vector_codes_of_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, None)], VECTORS)
    assert vector_codes(empty).count() == 0


def _ranked(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // total if c else 0
            score = 0
            for w in terms(text):
                rarity = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in d for _, d in held) + 1)))
                score += rarity * (10**9 * c[w] // (1000 * c[w] + 12 * m)) if c[w] else 0
            if score:
                scores.append((-score, i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def test_ranked_search_matches_all_scores(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "x9"]
    texts = [" ".join(rng.choices(words, range(1, 64), k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " .,; ", "W1-w2_W1/w3", "w5 " * 50_000] + texts[:1] * 40
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [(50, "unheard"), (51, ""), (52, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    found = best_documents(docs.repartition(4), spark.createDataFrame([*items, items[0]], "item_id bigint, text string"), k=5, item_bytes=200)
    assert sorted(map(tuple, found.collect())) == _ranked(list(enumerate(texts)), items, 5)
    assert best_documents(docs.where("false"), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0
    assert best_documents(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_search_stops_before_the_end_of_long_lists():
    n = 5000
    doc = np.repeat(np.arange(n), 2)
    terms = np.tile([0, 1], n)
    weight = np.repeat(np.arange(n, 0, -1), 2)
    lists = TermLists(terms, doc, weight, 2, n)
    met = []
    lists.look_up = lambda t, d, plain=lists.look_up: met.extend(d) or plain(t, d)
    docs, scores = lists.search(np.array([0, 1]), np.array([1, 1]), 3, 1)
    assert sorted(zip(-scores, docs))[:3] == [(-2 * n, 0), (-2 * n + 2, 1), (-2 * n + 4, 2)]
    assert len(met) < 100
