"""Tokenize texts with a ``tokenizers`` file and chunk the ids to fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from siftline.errors import require_at_least_one
from siftline.llm.arrays import (
    to_binary_array,
    to_python_list,
    expand_ranges,
    sizes_to_offsets,
)
from siftline.llm.words import WordCache, Words, text_slices

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TEXTS_PER_CALL = 256
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``max_tokens`` ids.

    Each output row has the ``doc_id``, a zero-based ``piece`` index, its token ``start`` and
    ``length`` within the document, and the ``ids`` as little-endian unsigned 32-bit integers. A
    null or empty text yields one piece containing only ``end_id``. Rows with null or duplicate ids
    are split independently, and other columns are ignored.
    """
    require_at_least_one(max_tokens=max_tokens)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, definition, max_tokens, end_id), PIECE_SCHEMA
    )


class _BatchEncoder:
    """Encodes batches of texts, caching results per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = b" One,  two\tthree's\r\n\n4 .\v5\fsix "
        ignores_whitespace = self._encode([probe])[0] == b"".join(
            self._encode(probe.split())
        )
        self._memo = WordCache(self._word_encoder()) if ignores_whitespace else None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of the texts within it."""
        if self._memo is None:
            raw_texts = to_python_list(texts.cast(pa.large_binary()).fill_null(b""))
            encoded = pa.array(self._encode(raw_texts), pa.large_binary())
            bounds = slice(None)
        else:
            words = Words.of(texts)
            distinct_words, word_ids = words.distinct()
            encoded = pa.array(self._memo(distinct_words), pa.large_binary()).take(
                word_ids
            )
            bounds = words.bounds
        offsets = (
            sizes_to_offsets(pc.binary_length(encoded).to_numpy())[bounds]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(encoded.buffers()[2], ID_TYPE, offsets[-1]), offsets

    def _word_encoder(self) -> Callable[[list[bytes]], list[bytes]]:
        """Build an encoder that passes plain words directly to the tokenizer's model when safe.

        Normalisation and pre-tokenization take two thirds of the time, but only remap the
        characters of such words. The fast path is used only if it matches the full tokenizer on a
        set of probe words.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return self._encode
        splits = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))
            for c in _LATIN_LETTERS
        )
        normalized_letters = ["".join(part for part, _ in split) for split in splits]
        translation_table = dict(zip(map(ord, _LATIN_LETTERS), normalized_letters))
        suffix_ids = dict(zip(("", ".", ","), self._encode([b"", b".", b","])))
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: bytes) -> bytes:
            if (match := _PLAIN_WORD.fullmatch(word.decode())) is None:
                return self._encode([word])[0]
            ids = [
                token.id for token in tokenize(match[1].translate(translation_table))
            ]
            return struct.pack(f"<{len(ids)}I", *ids) + suffix_ids[match[2]]

        probe_words = [
            f"{c}Te{c}{suffix}".encode()
            for c in _LATIN_LETTERS
            for suffix in suffix_ids
        ]
        is_safe = list(map(encode_word, probe_words)) == self._encode(probe_words)
        return (
            (lambda words: list(map(encode_word, words))) if is_safe else self._encode
        )

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batched(map(bytes.decode, texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _tokenize_and_chunk(
    definition: str, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = _BatchEncoder(definition)
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            ids, offsets = encode(batch["text"][text_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            counts = np.diff(offsets) + 1
            rows, piece_indices = expand_ranges(0, -(-counts // max_tokens))
            lengths = np.minimum(counts[rows] - piece_indices * max_tokens, max_tokens)
            pieces = to_binary_array(
                ids.tobytes(), sizes_to_offsets(lengths) * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][text_slice].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pieces.cast(pa.binary()),
                }
            )
