"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The exact encoding of every prefix of a word ends in one token only.  A token
that matches the end of a prefix is that one if the encoding before it ends in a
token that would stay separate from it.  So one pass over the word, with all
matches from an Aho-Corasick automaton, stores the last token of each prefix, and
the way back along them gives the ids.  Its time grows with the word's length
only, also for words of many thousand characters.

Edge cases: a null text counts as empty and has no tokens.  A special token's
name in a text becomes that token.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bizmarts.llm.columns import with_text_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Words whose ids a worker keeps at hand; when there are more, it starts anew.  A worker that later does other
#: work still holds them, so they take a few megabytes only.
KEPT_WORDS = 50_000


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write bytes as letters: printable ones as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCoder:
    """Encodes and decodes texts with the vocabulary of a byte-level BPE file (its JSON as text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = _byte_of_letter()
        ids = model["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of |= {i: name.encode() for name, i in self.special.items()}
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["model"]["merges"]]
        #: Tokens are compared by when they come to be: single bytes at 0, merged ones from 1 on.
        self.made = dict.fromkeys(ids.values(), 0)
        self.parts, self.joined = {}, {}
        self.automaton = ahocorasick.Automaton()
        for when, (left, right) in enumerate(pairs, 1):
            whole = ids[left + right]
            self.made[whole], self.parts[whole] = when, (ids[left], ids[right])
            self.joined[ids[left], ids[right]] = when
        for i in ids.values():
            if self.made[i] or len(self.bytes_of[i]) == 1:
                self.automaton.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i])))
        self.automaton.make_automaton()
        self.raw_id = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of both tokens together gives the two tokens again.

        The merges at the border are undone from the latest back.  At no point
        may the pieces that meet there have a merge that was due earlier.
        """
        made, limit = self.made, len(self.made) + 2
        while True:
            if self.joined.get((a, b), limit) < limit:
                return False
            if not made[a] and not made[b]:
                return True
            if made[a] > made[b]:
                limit, a = made[a], self.parts[a][1]
            else:
                limit, b = made[b] + 1, self.parts[b][0]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word, four bytes each."""
        text = word.encode().decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        apart = self.apart
        for end, match in self.automaton.iter(text):
            token, size = match
            if last[end + 1] is None:
                if end + 1 == size:
                    last[end + 1] = match
                elif before := last[end + 1 - size]:
                    pair = (before[0], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(*pair)
                    if fits:
                        last[end + 1] = match
        ids, at = [], len(text)
        while at:
            token, size = last[at]
            ids.append(self.raw_id[token])
            at -= size
        return b"".join(reversed(ids))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if self.marks and any(name in text for name in self.special):
            return b"".join(self.raw_id[self.special[p]] if p in self.special else self._encode_plain(p) for p in self.marks.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        known, found = self.words, []
        for word in self.split.findall(text):
            ids = known.get(word)
            if ids is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                if len(self.apart) >= 4 * KEPT_WORDS:
                    self.apart.clear()
                ids = self.encode_word(word)
                if len(word) < 64:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(definition: str) -> BytePairCoder:
    """One coder per worker process, which keeps its words from task to task."""
    return BytePairCoder(definition)


def _with_codes(docs: DataFrame, definition: str, text: str, fields: T.StructType, result, keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        coder = _coder(shared.value)

        def code(texts: pa.Array) -> list[list]:
            rows = [result(coder, coder.encode(t or "")) for t in texts.to_pylist()]
            return [list(column) for column in zip(*rows)]

        return code

    return with_text_columns(docs, text, make, fields, keep)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in ``folder`` (default: the environment's TOKENIZER_DIR), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int); a column of that name is replaced."""
    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return _with_codes(docs, definition, text, fields, lambda coder, ids: (memoryview(ids).cast("I").tolist(),), keep)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    fields = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def digests(coder: BytePairCoder, ids: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return _with_codes(docs, read_vocabulary(), "text", fields, digests, ["doc_id"])
