"""Toxicity, languages, likelihoods and personal data on small texts built here.

All documents, credentials and personal data in these tests are made up.
"""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizmarts.llm import languages, text_likelihood, toxicity
from bizmarts.llm.chain import marginals, step_weights
from bizmarts.llm.personal_data import find_personal_data, mask_personal_data

ODD = ["", None, " \n", "!!", "word", "same text", "same text"]


def _texts(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, toxicity string")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdelmnorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(60)]
        if i % 6 == 0:
            for _ in range(3):
                text[rng.randrange(60)] = "zwarf" + rng.choice(["", "en", "ing", "ish"])
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_toxicity_finds_held_out_documents_and_spans(labelled):
    model = toxicity.train_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"), F.col("doc_id") < 400)
    rows = toxicity.score_toxicity(labelled, model).where("doc_id >= 400").collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in rows)
    assert all(r.text[s.start : s.end].startswith("zwarf") for r in rows for s in r.toxic_spans)


def test_toxicity_of_odd_texts(spark, labelled):
    docs = _texts(spark, ODD)
    for model in (None, toxicity.train_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))):
        rows = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
        assert len(rows) == len(ODD) and [r.toxicity for r in rows[:4]] == [0.0] * 4 and rows[5].toxicity == rows[6].toxicity
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_marginals_match_all_labelings():
    rng = np.random.default_rng(3)
    first = np.array([True, False, False, True, True, False])
    scores, moves, start = rng.normal(size=6), rng.normal(size=3), 0.4
    p, _, _ = marginals(step_weights(scores, first, moves, start))
    total, marked = 0.0, np.zeros(6)
    for states in itertools.product([0, 1], repeat=6):
        weight = sum(s * x for s, x in zip(states, scores))
        for i, now in enumerate(states):
            weight += start * now if first[i] else [0, *moves][2 * states[i - 1] + now]
        total += math.exp(weight)
        marked += np.array(states) * math.exp(weight)
    assert np.allclose(p, marked / total)


def test_toxicity_is_learned_from_long_texts(spark):
    """Made-up texts of 30,000 characters and more; the toxic ones hold one word that no other has."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdelmnorst") for _ in range(6)) for _ in range(3000)]
    rows = [(i, " ".join([*rng.choices(words, k=4500), *["grobzwarf"] * (i % 2), *rng.choices(words, k=50)]), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.select("doc_id", "toxic"), F.col("doc_id") < 90)
    assert all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in toxicity.score_toxicity(docs, model).where("doc_id >= 90").collect())


@pytest.mark.parametrize("last", ["", None, "!", "ab"])
def test_language_of_the_last_text(spark, last):
    model = languages.LanguageModel(["aa", "bb"], np.zeros((2, languages.BUCKETS), np.float32), np.array([1.0, 0.0]), 1.0)
    docs = spark.createDataFrame([(1, "one text"), (2, last)], "doc_id bigint, text string").coalesce(1)
    found = languages.identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "aa" if last == "ab" else "und"]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "opqrstuv"}
    make = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)], "doc_id bigint, text string, lang string")
    model = languages.train_languages(docs, F.col("doc_id") < 120)
    found = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[1000 + i].lang_pred for i in range(4)] == ["und"] * 4 and found[1000].lang_score == 0
    assert (model.weights == 0).mean() > 0.5
    assert languages.train_languages(docs, F.lit(False)) is None


def test_likelihoods_match_counts_and_beat_them(spark):
    rng = random.Random(6)
    # After "a" comes "b", after "b" comes "c": word counts alone cannot tell.
    texts = [" ".join(["a b c"] * rng.randint(5, 30) + [f"Rare{i}"]) for i in range(300)] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in text_likelihood.text_likelihoods(docs, F.col("doc_id") % 7 != 2).collect()}
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in words(t))
    total, size = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        r, w = rows[i], words(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (total + size + 1)) for x in w), rel_tol=1e-9)
    held = [rows[i] for i in range(300) if i % 7 == 2]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_likelihoods_learn_from_long_texts_too(spark):
    texts = [" ".join(["a b c"] * (4000 + i)) for i in range(12)] + [" ".join(["a b c"] * 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    held = text_likelihood.text_likelihoods(docs, F.col("doc_id") < 12).where("doc_id = 12").first()
    assert held.score > 0.6 * held.base_score


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(8)
    pieces = ["a.b@c.de", "x@y", "@", ".", "_", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 123-4567", " ", "é😀", "12", "-", "007.0.0.0255"]
    texts = ODD + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(400)] + ["1" * 20000, "a" * 20000 + "@x.y"]
    rows = find_personal_data(_texts(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        want = sorted((m.start(), i, m.end()) for i, (_, p, good) in enumerate(PATTERNS) for m in re.finditer(p, text or "") if good(m[0]))
        assert [(s.start, s.rank, s.end) for s in row.spans if s.rank < 4] == want, text


def test_checksums_and_context_decide(spark):
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789", "mail a@b.de now", None]
    masked = [r.text for r in mask_personal_data(_texts(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["[iban]", texts[1], "ssn [ssn]", texts[3], "mail [email] now", None]



def test_masking_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([("mail a@b.de", "mine", "too", "x.y")], ["text", "spans", "body", "row"])
    assert [tuple(r) for r in mask_personal_data(docs).collect()] == [("mail [email]", "mine", "too", "x.y")]
