"""Adding columns computed from a text column in Arrow batches.

Rows pass through Python once, keep their other columns and need no join
afterwards, so rows without an id and repeated rows are as safe as any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bizmarts.llm.hashing import CHUNK_BYTES, chunks
from bizmarts.sources.storage import checkpoint_root

TextFunction = Callable[[pa.Array], Sequence[pa.Array]]


def crc32_of_id(column: str) -> Column:
    """CRC-32 of an id written as text: splits documents into fixed folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def with_text_columns(
    docs: DataFrame, text: str, make: Callable[[], TextFunction], fields: T.StructType, keep: Sequence[str] | None = None, block: int = CHUNK_BYTES
) -> DataFrame:
    """``docs`` with the columns ``fields`` that ``make()`` computes from the column ``text``.

    ``make`` runs once per task and returns a function from a slice of texts
    (about ``block`` bytes) to the new columns.  ``keep`` names the columns to return besides (default
    all).  A new column replaces an input column of the same name.
    """
    new = {f.name.lower() for f in fields.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    # A text that is returned as well goes to Python once.
    at = kept.index(text) if text in kept and docs.schema[text].dataType == T.StringType() else len(kept)
    apart = [F.col(f"`{text}`").cast("string").alias("t")] if at == len(kept) else []
    inner = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(kept)], *apart)
    schema = T.StructType([*inner.schema.fields[: len(kept)], *[T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields.fields)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        types = to_arrow_schema(T.StructType(fields.fields)).types
        for batch in batches:
            for start, texts in chunks(batch.column(at), block):
                made = [a if isinstance(a, pa.Array) and a.type == t else pa.array(a, type=t) for a, t in zip(function(texts), types)]
                carried = batch.slice(start, len(texts)).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays([*carried, *made], names=schema.names)
                del texts, made, carried
            del batch
        # The worker process stays for later tasks, and would keep what Arrow no longer uses.
        pa.default_memory_pool().release_unused()

    back = [F.col(f"k{i}").alias(c) for i, c in enumerate(kept)] + [F.col(f"n{i}").alias(f.name) for i, f in enumerate(fields.fields)]
    return inner.mapInArrow(run, schema).select(*back)


#: Ids up to this number are sent to every task; more are joined by a shuffle.
SENT_IDS = 500_000


def without_ids(docs: DataFrame, doc_id: str, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the only column of ``ids``."""
    checkpoint_root(docs.sparkSession)
    ids = ids.toDF(doc_id).distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, doc_id, "left_anti").select(*docs.columns)
