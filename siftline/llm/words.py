"""Vectorized word splitting into flat arrays, and Arrow UDF helpers for text columns."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from siftline.llm.arrays import (
    to_binary_array,
    to_python_list,
    sizes_to_offsets,
    slices_by_size,
)

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Bytes of text that a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 2 * 1024 * 1024
REMEMBERED_WORDS = 600_000

_SPACE = ord(" ")
_NGRAMS_PER_BATCH = 65_536


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``SLICE_BYTES``."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def map_text_slices(
    function: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply an Arrow function to size-bounded slices of the columns. The first must be text."""

    def apply_in_slices(*batch: pa.Array) -> pa.Array:
        results = [
            function(*(values[chunk] for values in batch))
            for chunk in text_slices(batch[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)(*columns)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively. Null texts have no words.

    Text ``t`` contains the words in ``[bounds[t], bounds[t + 1])``. In ``spaced``, word ``w``
    starts at ``offsets[w]`` and is followed by one space.
    """

    spaced: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split on spaces and the given ASCII separators. ``lower`` affects only A to Z."""
        uppercase = string.ascii_uppercase.encode() if lower else b""
        table = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + uppercase.lower()
        )
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        data = np.frombuffer(
            b" ".join([b"", *to_python_list(texts), b""]).translate(table), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            spaced=data[1:][in_word[1:] | in_word[:-1]].tobytes(),
            offsets=sizes_to_offsets(ends - starts + 1),
            bounds=np.searchsorted(
                starts, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield space-joined word n-grams with the given start indices and positive lengths."""
        starts = self.offsets[start_indices]
        ends = self.offsets[start_indices + lengths] - 1
        chunks = (
            slice(i, i + _NGRAMS_PER_BATCH)
            for i in range(0, len(starts), _NGRAMS_PER_BATCH)
        )
        spaced = self.spaced
        return chain.from_iterable(
            [
                spaced[start:end]
                for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]
            for chunk in chunks
        )

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = to_binary_array(self.spaced, self.offsets).dictionary_encode()
        return (
            to_python_list(pc.binary_slice(encoded.dictionary, 0, -1)),
            encoded.indices.to_numpy(),
        )

    def places_in(self, vocabulary: Iterable[bytes]) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is not found."""
        value_set = pa.array([word + b" " for word in vocabulary], pa.large_binary())
        return (
            pc.index_in(to_binary_array(self.spaced, self.offsets), value_set)
            .fill_null(-1)
            .to_numpy()
        )


class WordCache:
    """Caches a result per distinct word. Cleared once it exceeds ``REMEMBERED_WORDS`` entries."""

    def __init__(self, compute: Callable[[list], Iterable]):
        self._compute = compute
        self._known: dict = {}

    def __call__(self, distinct_words: list) -> list:
        cache = self._known
        if len(cache) > REMEMBERED_WORDS:
            cache.clear()
        cache_misses = [word for word in distinct_words if word not in cache]
        cache.update(zip(cache_misses, self._compute(cache_misses)))
        return list(map(cache.__getitem__, distinct_words))
