"""Helpers for validating embedding tables and converting their vectors to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size

from demandloom.llm.arrays import list_lengths
from demandloom.llm.frames import deduplicate_by_key


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Cast ``embedding`` to double precision and deduplicate by ``vec_id``."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return deduplicate_by_key(vectors, "vec_id", "embedding")


def is_finite(column: str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(column, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    count, max_dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, max_dimension or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dimension``."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < list_lengths(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
