"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue.
For any relative offset between two copies of a passage, both reach a cover position at the same
word within one period. It is therefore enough to hash short anchor n-grams at cover positions
(about a fifth of all positions) to find every repeated window. Repeated anchors are expanded to
the full windows around them, and only those candidate windows are compared.

Each task resolves duplicates within a batch first, so only the earliest occurrence in each batch
is compared across batches. This avoids skew when millions of documents share a passage. Locally
resolved duplicates are pruned before the shuffle to those needed to reconstruct the spans.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from siftline.errors import require_at_least_one
from siftline.llm.arrays import to_python_list, expand_ranges, list_sizes
from siftline.llm.corpus import DOCUMENT_KEY, document_key, join_annotations
from siftline.llm.words import WHITESPACE, Words, map_text_slices, text_slices

WINDOW_WORDS = 50

# Perfect difference sets, keyed by period. Each is a minimal cover for its period.
PERFECT_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_OCCURRENCE_SCHEMA = "doc_id bigint, text_crc32 bigint, position int, settled boolean"

# Row indices, word positions and digests (as 64-bit columns) of selected n-grams in a batch.
HashedNgrams = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor sampling scheme that detects every repeated sequence of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The largest period with anchors of at least a third of the window, to stay selective."""
        return max(
            period
            for period in PERFECT_COVERS
            if period <= math.ceil(2 * self.window / 3)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's text index and position, skipping texts shorter than the window."""
        residues = np.array(PERFECT_COVERS[self.period])
        num_positions = np.where(
            word_counts >= self.window, word_counts - self.anchor_words + 1, 0
        )
        periods, remainders = np.divmod(num_positions, self.period)
        text_indices, anchor_indices = expand_ranges(
            0, periods * len(residues) + np.searchsorted(residues, remainders)
        )
        periods, residue_indices = np.divmod(anchor_indices, len(residues))
        return text_indices, periods * self.period + residues[residue_indices]


def find_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_crc32`` and ``spans`` for documents with duplicate passages.

    Spans are sorted, disjoint ``(start, stop)`` ranges of zero-based word positions. They cover
    every window of ``window_words`` words that also appears in a document with a smaller id. Words
    are split on ASCII whitespace and matched exactly, using 128-bit digests of full windows.
    """
    require_at_least_one(window_words=window_words)
    cover = DifferenceCover(window_words)
    texts = documents.filter(col("doc_id").isNotNull()).select(*document_key(), "text")

    anchors = _find_ngram_occurrences(
        texts, partial(_hash_anchors, cover), cover.period, "digest"
    )
    in_multiple_docs = F.min("doc_id").over(_salted_digest_window("digest")) < F.max(
        "doc_id"
    ).over(_salted_digest_window("digest"))
    shared_anchors = anchors.withColumn(
        "shared", col("settled").isNotNull() | in_multiple_docs
    ).filter("shared")
    window_starts = _merge_occurrence_spans(
        shared_anchors, before=cover.period - 1, after=1
    )

    candidates = join_annotations(texts, window_starts).filter(col("spans").isNotNull())
    candidates = candidates.select(*DOCUMENT_KEY, "document.text", "spans")
    digest_columns = ("digest", "digest_rest")
    windows = _find_ngram_occurrences(
        candidates, partial(_hash_windows, cover), window_words, *digest_columns
    )
    has_earlier_match = col("doc_id") > F.min("doc_id").over(
        _salted_digest_window(*digest_columns)
    )
    duplicates = windows.withColumn(
        "repeated", col("settled") | has_earlier_match
    ).filter("repeated")
    return _merge_occurrence_spans(duplicates, before=0, after=window_words)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``. Matching uses the original texts.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``spans``,
    ``kept_text`` and the original row as the ``document`` struct. Retained text preserves its
    whitespace, and texts without duplicates, including null and empty ones, are unchanged. Matches
    within a text or between rows with the same id are ignored. Rows with a null id are never
    matched against other rows.
    """
    annotated = join_annotations(
        documents, find_repeated_spans(documents, window_words)
    )
    result_schema = "struct<n_words: bigint, n_removed: bigint, kept_text: string>"
    removal_result = map_text_slices(
        _remove_spans, result_schema, col("document.text"), col("spans")
    )
    spans = coalesce("spans", array()).alias("spans")
    return annotated.withColumn("cut", removal_result).select(
        "doc_id", "cut.n_words", "cut.n_removed", spans, "cut.kept_text", "document"
    )


def without_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Apply ``remove_repeated_passages`` to ``text``, preserving all input rows and columns.

    A fully removed text becomes an empty string. If present, ``n_chars`` is recomputed for
    modified texts.
    """
    document = col("document").withField("text", col("kept_text"))
    if "n_chars" in documents.columns:
        new_length = when(col("n_removed") > 0, length("kept_text"))
        document = document.withField(
            "n_chars", coalesce(new_length, "document.n_chars")
        )
    cleaned = remove_repeated_passages(documents, window_words)
    return cleaned.select(document.alias("document")).select("document.*")


def _salted_digest_window(*digest_columns: str) -> WindowSpec:
    """Partition by digest, salting locally resolved duplicates with ``doc_id`` to avoid skew."""
    return Window.partitionBy(*digest_columns, when(col("settled"), col("doc_id")))


def _merge_occurrence_spans(
    occurrences: DataFrame, before: int, after: int
) -> DataFrame:
    """Merge the ranges ``[position - before, position + after)`` within each document."""
    positions = col("positions")

    def is_span_boundary(step: int) -> Callable[[Column, Column], Column]:
        return lambda position, i: coalesce(
            F.abs(get(positions, i + step) - position) > before + after, lit(True)
        )

    spans = zip_with(
        F.filter(positions, is_span_boundary(-1)),
        F.filter(positions, is_span_boundary(1)),
        lambda first, last: struct(
            greatest(first - before, lit(0)).alias("start"),
            (last + after).alias("stop"),
        ),
    )
    return (
        occurrences.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("position")).alias("positions"))
        .select(*DOCUMENT_KEY, spans.alias("spans"))
    )


def _find_ngram_occurrences(
    texts: DataFrame,
    hash_ngrams: Callable[[pa.RecordBatch], HashedNgrams],
    span_words: int,
    *digest_columns: str,
) -> DataFrame:
    """Return hashed n-gram occurrences with their batch-local duplicate status.

    ``settled`` is true if the n-gram appears under a smaller id in the batch, false if its only
    matches have larger ids, and null if no other document in the batch contains it. Each occurrence
    represents ``span_words`` words. Locally resolved duplicates are pruned where neighbouring
    occurrences already cover their range.
    """

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = [
            (chunk.start, *hash_ngrams(batch[chunk]))
            for chunk in text_slices(batch["text"])
        ]
        rows = np.concatenate([row_offset + rows for row_offset, rows, _, _ in chunks])
        positions, digests = (
            np.concatenate([chunk[i] for chunk in chunks]) for i in (2, 3)
        )
        chunks.clear()
        doc_ids = batch["doc_id"].to_numpy()[rows]
        min_doc_ids, max_doc_ids = _doc_id_range_by_digest(digests, doc_ids)
        is_duplicate = doc_ids > min_doc_ids
        columns = {
            "doc_id": doc_ids,
            "text_crc32": batch["text_crc32"].take(rows),
            "position": positions.astype(np.int32),
            "settled": pa.array(is_duplicate, mask=min_doc_ids == max_doc_ids),
        }
        keep_mask = ~is_duplicate
        keep_mask[is_duplicate] = _run_boundary_mask(
            rows[is_duplicate], positions[is_duplicate] // span_words
        )
        return pa.record_batch(columns | dict(zip(digest_columns, digests.T))).filter(
            keep_mask
        )

    # A row's shuffle partition depends on its batch, so task retries must produce the same batches.
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY)
    schema = ", ".join(
        [_OCCURRENCE_SCHEMA, *(f"{name} bigint" for name in digest_columns)]
    )
    return sorted_texts.mapInArrow(lambda batches: map(process_batch, batches), schema)


def _doc_id_range_by_digest(
    digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(digests[:, 0])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.diff(digests[order], axis=0).any(axis=1)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    sorted_ids = doc_ids[order]
    starts = np.flatnonzero(is_group_start)
    return (
        np.minimum.reduceat(sorted_ids, starts)[group_ids],
        np.maximum.reduceat(sorted_ids, starts)[group_ids],
    )


def _run_boundary_mask(rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (buckets[1:] != buckets[:-1])
    return is_boundary[:-1] | is_boundary[1:]


def _hash_anchors(cover: DifferenceCover, batch: pa.RecordBatch) -> HashedNgrams:
    words = Words.of(batch["text"])
    rows, positions = cover.anchors(words.counts)
    ngrams = words.runs(words.bounds[rows] + positions, cover.anchor_words)
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, ngrams), np.uint64, len(rows))
    return rows, positions, digests.view(np.int64).reshape(-1, 1)


def _hash_windows(cover: DifferenceCover, batch: pa.RecordBatch) -> HashedNgrams:
    words = Words.of(batch["text"])
    rows = np.repeat(np.arange(len(batch)), list_sizes(batch["spans"]))
    starts, stops = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    stops = np.minimum(stops, words.counts[rows] - cover.window + 1)
    span_indices, positions = expand_ranges(starts, np.maximum(stops - starts, 0))
    ngrams = words.runs(words.bounds[rows[span_indices]] + positions, cover.window)
    digests = np.fromiter(map(xxhash.xxh3_128_digest, ngrams), "S16", len(span_indices))
    return rows[span_indices], positions, digests.view(np.int64).reshape(-1, 2)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    cleaned_texts = to_python_list(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(list_sizes(spans)):
        starts, stops = (field.to_numpy() for field in spans[row].values.flatten())
        cleaned_texts[row] = _remove_word_ranges(
            cleaned_texts[row].encode(), starts, stops
        ).decode()
        removed_counts[row] = (stops - starts).sum()
    columns = [
        Words.of(texts).counts,
        removed_counts,
        pa.array(cleaned_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])


def _remove_word_ranges(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove the given word ranges and their trailing whitespace."""
    is_space = np.isin(
        np.frombuffer(b" " + text, np.uint8), list(WHITESPACE), kind="table"
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    keep_starts = [0, *word_starts[stops].tolist()]
    keep_ends = [*word_starts[starts].tolist(), len(text)]
    cleaned = b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
    return cleaned.rstrip() if keep_starts[-1] == len(text) else cleaned
