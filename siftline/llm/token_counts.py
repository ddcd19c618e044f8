"""Token counting for a unigram vocabulary, using Viterbi search without materializing tokens.

An Aho-Corasick automaton finds all vocabulary matches in a word in one pass. The search tracks only
the best score and that path's token count, so no backtracking is needed. Pieces never cross word
boundaries, so each task searches each distinct word once. No shuffle is required.
"""

import math
import re
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from siftline.llm.arrays import to_binary_array, to_python_list, sizes_to_offsets
from siftline.llm.words import WordCache, map_text_slices

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest score.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def token_count(text: Column, model_path: str) -> Column:
    """Count the tokens in a text's highest-scoring segmentation under a SentencePiece model.

    Scores are treated as unigram scores regardless of the model type, following the rules of
    SentencePiece's unigram encoder. Ties go to the path whose last piece starts earlier. With byte
    fallback, an unknown character counts as one token per byte; otherwise consecutive unknown
    characters count as one token. Null and empty texts have zero tokens.

    Scores are accumulated per word in double precision. SentencePiece accumulates them over the
    whole text in single precision, so rounding can make it choose a slightly worse path.
    Raises ``ValueError`` if the model has multi-word pieces or no piece for a space.
    """
    model = Path(model_path).read_bytes()
    pieces = _get_piece_scores(SentencePieceProcessor(model_proto=model))
    if " " not in pieces or any(re.search("[^ ] ", piece) for piece in pieces):
        raise ValueError(
            "the model must have a piece for a space, and no piece that spans words"
        )
    return map_text_slices(_TokenCounter(model), "bigint", text)


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` (the ``token_count`` of ``text``) for every row.

    Null and duplicate ids pass through, and other columns are ignored.
    """
    return documents.select(
        "doc_id", token_count(col("text"), model_path).alias("n_tokens")
    )


class Lattice:
    """Viterbi search over a vocabulary of scored pieces."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def count(self, word: str) -> int:
        """Return the number of tokens in a word's highest-scoring segmentation."""
        # Matches are ordered by end position, longest first, so ties go to the longest piece.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        # Index n holds the best path ending at character n; index -1 holds the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        in_unknown_run = [False] * (len(word) + 1)
        for end, (length, score, token_cost) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                token_counts[end] = token_counts[prev_end] + (
                    token_cost or not in_unknown_run[prev_end]
                )
                in_unknown_run[end] = not token_cost
        return token_counts[len(word) - 1]

    def _unknowns(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return matches for unknown characters. A token cost of 0 means one token per run."""
        return [
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for end, character in enumerate(word)
            if character not in self._characters
        ]


class _TokenCounter:
    """Counts tokens in batches of texts. Each task builds its own automaton."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _count_words(self) -> WordCache:
        has_byte_fallback = self._processor.is_byte(
            self._processor.piece_to_id("<0x00>")
        )
        lattice = Lattice(_get_piece_scores(self._processor), has_byte_fallback)
        return WordCache(lambda words: map(lattice.count, map(bytes.decode, words)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._processor.normalize(text).replace(WORD_START, " ").encode()
            for text in to_python_list(texts.fill_null(""))
        ]
        data = b"".join(normalized)
        text_offsets = sizes_to_offsets(np.array([*map(len, normalized)]))
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        counts = np.array(self._count_words(to_python_list(words.dictionary)), np.int64)
        cumulative_counts = sizes_to_offsets(counts[words.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])
        )


def _get_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Map each non-special piece to its score, replacing the space marker with a plain space."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    return {
        processor.id_to_piece(piece_id).replace(WORD_START, " "): processor.get_score(
            piece_id
        )
        for piece_id in range(processor.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
