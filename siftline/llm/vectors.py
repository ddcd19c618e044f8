"""Dense vectors, as columns and as matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from siftline.llm.arrays import list_sizes


def is_finite_vector(vector: Column) -> Column:
    """Tell whether a vector is present and has neither null nor NaN nor infinite components."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack non-zero vectors as rows of doubles, padded with zeros.

    Each row is scaled by a power of two, which changes no cosine, so that no square overflows.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < list_sizes(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale the rows to length 1, in single precision."""
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
