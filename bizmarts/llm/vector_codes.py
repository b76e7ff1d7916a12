"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors become whole numbers and all distances are exact.  The dot products that
distances need are matrix products in double precision: numbers are split into
limbs so short that no sum of products reaches 2**53, and the products of limbs
are put together again as 64-bit integers.

A codebook is learned in rounds.  Each task sums up the parts of its own rows per
entry; only these sums, whose number depends on the codebook's size alone, are
added up and reach the driver.

Edge cases: vectors that are null or hold null or non-finite components are left
out; repeated rows are coded like any other.  Rows without an id are coded but
never start a codebook.  Shorter vectors, and lengths that the parts don't
divide, are filled up with zeros.  With fewer vectors than entries a codebook has
as many entries as there are vectors.  Without any vector that has an id there
are no rows.
Distances must stay below 2**63.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.llm.vectors import as_matrix, is_whole, widest
from bizmarts.sources.storage import checkpoint_root

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Rows whose distances are held at a time.
BLOCK = 4096


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for 64-bit integers, by matrix products of limbs in double precision."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2

    def limbs(x: np.ndarray) -> list[np.ndarray]:
        # All limbs but the last are below 2**bits; the last keeps the sign.
        out = []
        while np.abs(x).max(initial=0) >= 1 << bits:
            out.append((x & ((1 << bits) - 1)).astype(np.float64))
            x = x >> bits
        return [*out, x.astype(np.float64)]

    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b)
    for i, left in enumerate(limbs(a)):
        for j, other in enumerate(right):
            if bits * (i + j) < 64:
                total += (left @ other.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(values: np.ndarray, books: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part: the number of the nearest entry (the first of equals) and its squared distance."""
    step = values.shape[1] // parts
    number = np.empty((len(values), parts), np.int64)
    distance = np.empty((len(values), parts), np.int64)
    for part in range(parts):
        x, entries = (m[:, part * step : (part + 1) * step] for m in (values, books))
        # Sums may pass 2**63 on the way: they wrap around, and the distance itself comes out right.
        all_distances = (x * x).sum(axis=1)[:, None] - 2 * exact_products(x, entries) + (entries * entries).sum(axis=1)
        number[:, part] = all_distances.argmin(axis=1)
        distance[:, part] = np.take_along_axis(all_distances, number[:, part, None], axis=1)[:, 0]
    return number, distance


def _whole_numbers(column: pa.Array, width: int, factor: int) -> np.ndarray:
    return np.floor(as_matrix(column, width).astype(np.float64) * factor).astype(np.int64)


def _sums_per_entry(books: np.ndarray, parts: int, factor: int):
    """Adds up a task's vectors: count and sum of each component of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros_like(books), np.zeros_like(books)
        column = np.arange(books.shape[1])
        step = books.shape[1] // parts
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                values = _whole_numbers(batch.column(0).slice(start, BLOCK), books.shape[1], factor)
                entry = np.repeat(nearest_entries(values, books, parts)[0], step, axis=1)
                np.add.at(count, (entry, column), 1)
                np.add.at(total, (entry, column), values)
        entry, column = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (entry, column, count[entry, column], total[entry, column])], names=["entry", "component", "n", "total"]
        )

    return run


def _codes(books: np.ndarray, parts: int, factor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                number, distance = nearest_entries(_whole_numbers(rows.column(2), books.shape[1], factor), books, parts)
                digits = 2 * max(1, -(-(len(books) - 1).bit_length() // 8))
                code = ["".join(f"{n:0{digits}x}" for n in row) for row in number.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(code, pa.string()), pa.array(distance.sum(axis=1))], names=["vec_id", "label", "code", "error"]
                )

    return run


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, factor: int = 256) -> np.ndarray:
    """The entries of all parts side by side: row e holds entry e of every part.

    The vectors with the smallest ids are the first entries.  Each round gives every part to its nearest
    entry and replaces entries by the mean of their parts, rounded down; entries without parts stay.
    """
    whole = vectors.where(is_whole()).select("vec_id", "embedding")
    width = -(-widest(whole) // parts) * parts
    first = whole.where("vec_id is not null").orderBy("vec_id", "embedding").limit(entries).collect()
    books = np.zeros((len(first), width), np.int64)
    for row, vector in zip(books, first):
        row[: len(vector.embedding)] = np.floor(np.array(vector.embedding, np.float64) * factor)
    for _ in range(rounds if books.size else 0):
        sums = whole.select("embedding").mapInArrow(_sums_per_entry(books, parts, factor), "entry bigint, component bigint, n bigint, total bigint")
        for r in sums.groupBy("entry", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            books[r.entry, r.component] = r.total // r.n
    return books


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, factor: int = 256) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (hex numbers of the nearest entries) and ``error`` (squared distance) per vector,
    the ``label_error`` summed over equal labels (null is one of them) and the digest of the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components count as ``floor(factor * x)``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    books = learn_codebooks(vectors, parts, entries, rounds, factor)
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}, code string, error bigint"
    if not len(books):
        empty = spark.createDataFrame([], kind)
        return empty.withColumns({"label_error": F.col("error"), "codebooks_sha256": F.lit("")})
    coded = vectors.where(is_whole()).select("vec_id", "label", "embedding").mapInArrow(_codes(books, parts, factor), kind).checkpoint()
    per_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    by_part = books.reshape(len(books), parts, books.shape[1] // parts).transpose(1, 0, 2)
    digest = hashlib.sha256(",".join(map(str, by_part.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same"))).drop("same").withColumn("codebooks_sha256", F.lit(digest))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code all embeddings in 16 parts with 64 entries each."""
    return vector_codes(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
