"""Vector columns: which rows can be used, and their numbers as one array per batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: str = "embedding") -> Column:
    """Whether the vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def scaled_down(vector: str, factor: int) -> Column:
    """Every component times ``factor``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(factor))))


def widest(vectors: DataFrame, vector: str = "embedding") -> int:
    """The greatest number of components of any vector; 0 without vectors."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per vector; vectors shorter than the widest (or than ``width``) are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
