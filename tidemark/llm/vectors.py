"""Embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, factor: int) -> DataFrame:
    """(vec_id, x) with every component c as ``floor(factor * c)``.

    Rows without ``vec_id`` or vector, and those with a null, infinite or NaN
    component, are left out. Components beyond the range of long stop at its ends.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * factor))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")))


def matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], pa.list_(pa.int64()))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.arange(width) < sizes[:, None]
    rows = np.zeros(filled.shape, np.int64)
    rows[filled] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows
