"""Small NumPy and Arrow helpers for work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where consecutive runs of these sizes start, and then where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """List the members of many integer ranges: for each, the number of its range and itself."""
    offsets = sizes_to_offsets(sizes)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that exceed ``limit`` in size by no more than their last item."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Cut flat values into an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list; a null list is empty."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View bytes as an Arrow array of the ranges between 64-bit offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Return strings or binaries as a Python list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
