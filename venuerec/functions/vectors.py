"""Arithmetic on short array<double> columns, written out term by term so that Spark compiles it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_of_terms(template: str, size: int) -> Column:
    """Sum a SQL expression template over each index `{i}` in `range(size)`."""
    return F.expr(" + ".join(template.format(i=i) for i in range(size)))


def dot(left: str, right: str, size: int) -> Column:
    return sum_of_terms(f"{left}[{{i}}] * {right}[{{i}}]", size)


def l2_norm(vector: str, size: int) -> Column:
    return F.sqrt(dot(vector, vector, size))


def vector_to_columns(vector: str, size: int) -> list[Column]:
    """Expand a vector into one `<vector>_<i>` column per element, plus its L2 norm as `<vector>_length`.

    Using these columns instead of array elements keeps a join's generated code small enough for the JVM to compile.
    """
    elements = [F.expr(f"{vector}[{i}] AS {vector}_{i}") for i in range(size)]
    return [*elements, l2_norm(vector, size).alias(f"{vector}_length")]


def z_order(vector: str, size: int) -> Column:
    """Compute a locality-preserving Z-order index over the first five dimensions, clamped to [-1, 1].

    Bits are interleaved by reading each dimension's binary digits in a larger base, leaving gaps for the others.
    """
    num_dims = min(size, 5)
    max_bucket = 2 ** (62 // num_dims) - 1
    bucket_expr = (
        f"bigint((least(greatest({vector}[{{i}}], -1D), 1D) + 1) / 2 * {max_bucket})"
    )
    return sum_of_terms(
        f"shiftleft(bigint(conv(bin({bucket_expr}), {2**num_dims}, 10)), {{i}})",
        num_dims,
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
