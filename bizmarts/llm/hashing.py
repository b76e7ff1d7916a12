"""Word hashes of whole Arrow text columns, computed with array operations.

A text column arrives as one block of UTF-8 bytes.  A running sum of
``code(byte) * B**position`` over the block gives the hash of any byte span by
one subtraction and one multiplication with ``B**-start`` (``B`` is odd, so it
has an inverse modulo 2**64).  Whole words, their prefixes and runs of
neighbouring words are hashed without creating a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    """A 64-bit code per byte; A-Z share the codes of a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix((folded + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


BYTE_CODES = _byte_codes()

#: Words end at a blank and at the control characters tab to carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Terms are runs of ASCII letters and digits and of all non-ASCII characters.
NON_TERM = np.ones(256, dtype=bool)
NON_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i < n."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Words:
    """The words of a block of texts, in order.

    ``starts`` and ``ends`` are byte positions in the block, ``doc`` is the
    number of each word's text and ``bounds`` has, for text i, its words at
    ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(at[-1] - at[0])
        raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if size else np.zeros(0, np.uint8)
        self.raw = raw
        self.text_starts = at - at[0]
        inside = ~separators[raw]
        first = np.zeros(size + 1, dtype=bool)
        first[self.text_starts] = True
        begins, finishes = inside.copy(), inside.copy()
        if size:
            begins[1:] &= ~inside[:-1] | first[1:size]
            finishes[:-1] &= ~inside[1:] | first[1:size]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        up, self._down = powers(size + 1)
        self._sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[raw] * up[:size], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each byte span; equal spans have equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def hashes(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``size`` bytes each (a longer text stands alone),
    with the number of their first row."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(column):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, column.slice(start, stop - start)
        start = stop


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a text, and the text each belongs to.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    h = words.hashes()
    counts = np.diff(words.bounds)
    runs = np.zeros(max(0, len(h) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + h[k : k + len(runs)] + np.uint64(k + 1))
    inside = words.doc[: len(runs)] == words.doc[width - 1 :] if len(runs) else np.zeros(0, bool)
    found, doc = runs[inside], words.doc[: len(runs)][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] + h[words.bounds[short[has]] + k] + np.uint64(k + 1))
        found = np.concatenate([found, mix(whole + np.uint64(width + 1))])
        doc = np.concatenate([doc, short])
    return found, doc


#: Bits that are kept of a value in a text's set; the others hold the text's number while sorting.
SET_BITS = 44


def distinct_per_text(values: np.ndarray, doc: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values (their upper SET_BITS bits) of each text in order, and the bounds of each text's part."""
    low = np.uint64(64 - SET_BITS)
    keys = (doc.astype(np.uint64) << np.uint64(SET_BITS)) | (values >> low)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(n_texts + 1, dtype=np.uint64) << np.uint64(SET_BITS))
    return keys & np.uint64((1 << SET_BITS) - 1), bounds
