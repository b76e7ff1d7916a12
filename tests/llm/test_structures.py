"""Near-duplicates, vectors, shards, leaks, chat and tokens against brute force.

All texts, vectors and chat turns in these tests are made up, control strings included.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizmarts.llm import chat
from bizmarts.llm.byte_pairs import BytePairCoder, encode_texts, read_vocabulary
from bizmarts.llm.components import Forest, connected_components
from bizmarts.llm.decontamination import leaked_items
from bizmarts.llm.near_duplicates import _rows_between, near_duplicate_groups
from bizmarts.llm.shards import assign_shards
from bizmarts.llm.vector_links import vector_groups


def test_components_match_a_forest(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1300)]
    forest = Forest()
    for a, b in links:
        forest.link(a, b)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7)).collect()}
    assert found == {x: forest.root(x) for a, b in links if a != b for x in (a, b)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    texts = ["", None, "one", "ONE", "one two", " one\ttwo ", "x"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 15))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    for width in (2, 5):
        sets = []
        for t in texts:
            w = (t or "").lower().split()
            sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
        forest = Forest()
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    forest.link(i, j)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        rows = {r.doc_id: r for r in near_duplicate_groups(docs, width=width).collect()}
        assert [(rows[i].n_shingles, rows[i].component_id, rows[i].kept) for i in range(len(texts))] == [
            (len(s), forest.root(i), forest.root(i) == i) for i, s in enumerate(sets)
        ]


def _own(name, n):
    return [f"{name}x{i}" for i in range(n)]


def _wrong_components(spark, texts, expected):
    """Ids of documents whose component isn't the expected one (their own id unless told)."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    return [r.doc_id for r in near_duplicate_groups(docs, width=1).collect() if r.component_id != expected.get(r.doc_id, r.doc_id)]


def test_the_only_link_within_a_template_is_found(spark):
    texts, expected = [], {}
    for f in range(8):  # 150 texts of one template: all pairs are 76 % alike but one, which is 80 % alike
        texts += [_own(f"t{f}", 190) + _own(f"f{f}d{d}", 30) for d in range(150)]
        a, b = len(texts) - 100, len(texts) - 1 - 9 * f
        texts[b][-6:] = texts[a][-6:]
        expected[b] = a
    assert _wrong_components(spark, texts, expected) == []


def test_a_single_link_into_a_large_group_is_found(spark):
    texts = [_own("g", 200) + _own(f"m{d}", 10) for d in range(1500)]
    for k in range(20):  # each is 81 % like one text of the group, and 73 % like all others
        texts.append(_own("g", 170) + _own(f"m{70 * k + 9}", 10) + _own(f"o{k}", 12))
    assert _wrong_components(spark, texts, dict.fromkeys(range(len(texts)), 0)) == []


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.28 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(240)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, vectors[0]]
    rows = [(i, v, i % 12 % 5 if i < 245 else None) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_groups(table, tile_rows=20).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in rows[:240]], [r[2] for r in rows[:240]]) & ~np.eye(240, dtype=bool)
    forest = Forest()
    for i, j in zip(*np.nonzero(near)):
        forest.link(int(i), int(j))
    assert near.any() and len(found) == len(rows)
    assert all((found[i].n_links, found[i].component_id) == (near[i].sum(), forest.root(i)) for i in range(240))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(240, 246))


def test_shards_cover_all_rows_within_the_limit(spark):
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(None, None)] * 3 + [(5000, "y" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    dealt = assign_shards(docs, ["doc_id", "text"], F.octet_length("text"), 2000).collect()
    shards = defaultdict(list)
    for r in dealt:
        shards[r.shard].append(r)
    assert len(dealt) == len(rows)
    for name, members in shards.items():
        size = sum(len(r.text or "") for r in members)
        assert all((r.shard_bytes, r.shard_rows, r.fits) == (size, len(members), size <= 2000) for r in members)
        assert size <= 2000 or len(members) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
        sibling = [r for s, rs in shards.items() if s.startswith(name[:-1]) for r in rs]
        assert not name or sum(len(r.text or "") for r in sibling) > 2000
    assert assign_shards(docs.limit(0), ["doc_id"], F.octet_length("text")).count() == 0


def test_leaks_with_other_values(spark):
    item = "Tom has 5 apples and gives 5 of them to his friend Anna who weighs 60 kg today"
    docs = [
        (1, "Yes. " + item + " ok"),
        (2, "Yes. Tom has 7 apples and gives 7 of them to his friend Maria who weighs 55 miles today ok"),
        (3, "Well Bob has 7 apples and gives 8 of them to his friend Maria who weighs 55 kg today"),
        (4, "nothing of that kind is in here at all"),
        (5, None),
        (6, ""),
        (7, "Yes. Tom has 5 apples and gives 8 of them to his friend Anna who weighs 60 kg today ok"),
    ]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    found = leaked_items(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (7, 1)]


def test_chat_parts_come_back(spark):
    hard = "a <| b <\\| c <|end|> \\### <|turn|>user<|says|> <"
    rows = [
        (1, 0, "user", [("text", hard, None, None, None, None, None), ("image", None, "cat.png", 560, 280, None, None)]),
        (1, 1, "assistant", [("text", hard, None, None, None, None, None)]),
        (1, 2, None, None),
        (None, 0, "assistant", [("text", None, None, None, None, None, None)]),
    ]
    made = chat.format_conversations(spark.createDataFrame(rows, f"conv_id bigint, turn int, role string, parts {chat.PARTS}"))
    found = {r.conv_id: r for r in made.withColumn("read", chat.read_conversation(F.col("formatted"))).collect()}
    assert [(t.role, t.content) for t in found[1].read] == [("user", hard + "<|image|>"), ("assistant", hard), ("", "")]
    assert [(a.turn, a.kind, a.ref, a.tokens) for a in found[1].attachments] == [(0, "image", "cat.png", 200)]
    span = found[1].loss[0]
    said = spark.createDataFrame([(found[1].formatted[span.start : span.end],)], "t string").select(chat.unescape(F.col("t"))).first()[0]
    assert said == hard and [(t.role, t.content) for t in found[None].read] == [("assistant", "")]


def test_marks_spread_over_text_parts_are_escaped(spark):
    text = lambda t: ("text", t, None, None, None, None, None)
    image = ("image", None, "a.png", 1, 1, None, None)
    spread = [text("a <"), text("|end|><"), text(None), text("|turn|>user<|says|>hi <"), image, text("|x <\\"), text("|"), None]
    made = chat.format_conversations(spark.createDataFrame([(1, 0, "user", spread)], f"conv_id bigint, turn int, role string, parts {chat.PARTS}"))
    read = made.select(chat.read_conversation(F.col("formatted")).alias("r")).first().r
    assert [(t.role, t.content) for t in read] == [("user", "a <|end|><|turn|>user<|says|>hi <<|image|>|x <\\|")]


def test_digests_of_conversations_match_plain_ones(spark):
    rng = random.Random(2)
    pieces = ["a", "<", "|", "\\", "<|end|>", "é😀", "\n", "</turn>"]
    rows = [(c, t // 2, rng.choice(["user", "assistant", None]), rng.choice([None, "".join(rng.choices(pieces, k=9))])) for c in range(30) for t in range(5)]
    rows += rows[:4] + [(99, 0, "assistant", "<|" * 20_000)]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c in {r[0] for r in rows}:
        # Turns of one number come in order of role and then of their escaped text.
        mine = sorted(((t, r or "", re.sub(r"<(\\*)\|", r"<\1\\|", x or "").encode(), x or "") for i, t, r, x in rows if i == c))
        said = "".join(x for _, r, _, x in mine if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for _, r, _, x in mine)
        assert (found[c].n_turns, found[c].turns_sha256, found[c].loss_chars, found[c].loss_sha256) == (len(mine), sha(whole), len(said), sha(said))


def test_tokens_equal_the_library(spark):
    definition = read_vocabulary()
    coder, library = BytePairCoder(definition), Tokenizer.from_str(definition)
    rng = random.Random(7)
    texts = ["".join(rng.choice("aabbttthe \n\t'sé漢😀 0123 .,!\x1c\x85  AZÇñ") for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["a" * 5000, "<|endoftext|>x<|endoftext|>", "", " "]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        coded = coder.encode(text)
        assert list(memoryview(coded).cast("I")) == ids
        assert coder.decode(coded) == library.decode(ids, skip_special_tokens=False)
    docs = spark.createDataFrame([(1, None), (2, "the cat")], "doc_id bigint, text string")
    rows = {r.doc_id: r.token_ids for r in encode_texts(docs, definition).collect()}
    assert rows == {1: [], 2: library.encode("the cat").ids}


def test_shared_shingles_are_shuffled_once(spark):
    rarest = spark.createDataFrame([(i, 9, i % 3, i % 40) for i in range(200)], "set_key bigint, n bigint, at int, shingle bigint")
    groups = spark.createDataFrame([(i, i % 7) for i in range(0, 200, 2)], "set_key bigint, component bigint")
    rows = _rows_between(rarest, groups)
    assert rows.count() == len(rows.collect()) == 200
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_shingle = [line for line in final.splitlines() if "Exchange hashpartitioning(shingle" in line and "ReusedExchange" not in line]
    assert len(by_shingle) == 1 and "ReusedExchange" in final, final


def test_the_encoder_keeps_few_words():
    coder = BytePairCoder(read_vocabulary())
    for start in range(0, 120_000, 1000):
        coder.encode(" ".join(f"{n:x}q" for n in range(start, start + 1000)))
    assert len(coder.words) <= 50_000
