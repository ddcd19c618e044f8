"""License notice detection using a positional inverted index.

The first pass computes the document frequency and IDF of each template word. The second pass finds
candidates for each template from its rarest mandatory word, then intersects them by relative
position with the postings of the other mandatory words, rarest first. The remaining candidates
contain every key phrase and are scored by the IDF of all template words at their expected
positions. Most texts lack the rare words and need no further work. No text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftline.llm.arrays import to_list_array
from siftline.llm.license_templates import TEMPLATES, LicenseTemplate
from siftline.llm.words import NON_ALPHANUMERIC, Words, text_slices

MIN_SCORE = 0.7

_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, matches array<struct<"
    "label: string, phrase: string, start: bigint, stop: bigint, score: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, ``n_words`` and license ``matches``.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. Each match contains
    the template's ``label`` and words (``phrase``), zero-based ``start`` and ``stop`` word offsets,
    and a ``score`` between ``min_score`` and 1. Words outside the key phrases may be substituted,
    which lowers the score by their weight, but not shifted. Matches may overlap and are sorted by
    start. Null or empty texts have no matches, null and duplicate ids pass through, and other
    columns are ignored.
    """
    index = TemplateIndex(templates)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    idf = compute_idf(texts, index.vocabulary)
    return texts.mapInArrow(partial(_scan_batches, index, idf, min_score), _SCAN_SCHEMA)


def compute_idf(documents: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Return each word's smoothed IDF over all documents. Each task emits one count per word."""
    counts = np.zeros(len(vocabulary) + 1)
    partial_counts = documents.select("text").mapInArrow(
        partial(_count_document_frequencies, vocabulary),
        "word bigint, documents bigint",
    )
    for word_id, count in partial_counts.groupBy("word").sum("documents").collect():
        counts[word_id] = count
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


class _IndexedTemplate(NamedTuple):
    label: str
    phrase: str
    words: np.ndarray
    mandatory: np.ndarray


class TemplateIndex:
    """Templates encoded as word ids in a shared vocabulary, with their mandatory positions."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        word_to_id: dict[bytes, int] = {}
        self.entries = []
        for label, notice in templates:
            segments = _tokenize(pa.array(re.split("[{}]", notice)))
            mandatory = np.flatnonzero(
                np.repeat(np.arange(len(segments.counts)) % 2, segments.counts)
            )
            if not len(mandatory):
                raise ValueError(f"a template for {label} has no key phrase in braces")
            word_ids = [
                word_to_id.setdefault(word, len(word_to_id))
                for word in segments.spaced.split()
            ]
            phrase = segments.spaced.rstrip().decode()
            self.entries.append(
                _IndexedTemplate(label, phrase, np.array(word_ids), mandatory)
            )
        self.vocabulary = list(word_to_id)

    def matches(
        self, words: Words, idf: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches per template as arrays of template id, text index, start, stop and score."""
        word_ids = words.places_in(self.vocabulary)
        positions = np.flatnonzero(word_ids >= 0)
        positions = positions[np.argsort(word_ids[positions], kind="stable")]
        postings = np.split(
            positions, np.searchsorted(word_ids[positions], np.arange(1, len(idf)))
        )
        for template_id, entry in enumerate(self.entries):
            weights = idf[entry.words]
            rarest, *others = entry.mandatory[
                np.argsort(-weights[entry.mandatory], kind="stable")
            ]
            starts = postings[entry.words[rarest]] - rarest
            for offset in others:
                if len(starts):
                    starts = starts[
                        np.isin(starts + offset, postings[entry.words[offset]])
                    ]
            if not len(starts):
                continue
            text_indices = np.searchsorted(words.bounds, starts + rarest, "right") - 1
            text_start = words.bounds[text_indices, None]
            text_stop = words.bounds[text_indices + 1, None]
            expected = starts[:, None] + np.arange(len(entry.words))
            clipped = np.clip(expected, text_start, text_stop - 1)
            is_match = (clipped == expected) & (word_ids[clipped] == entry.words)
            scores = 1 - ~is_match @ weights / weights.sum()
            spans = (
                clipped[:, 0] - text_start[:, 0],
                clipped[:, -1] + 1 - text_start[:, 0],
            )
            has_key_phrases = is_match[:, entry.mandatory].all(axis=1)
            candidates = (
                np.full(len(text_indices), template_id),
                text_indices,
                *spans,
                scores,
            )
            yield tuple(values[has_key_phrases] for values in candidates)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, NON_ALPHANUMERIC, lower=True)


def _count_document_frequencies(
    vocabulary: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with its total document count as the last row."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words = _tokenize(batch["text"][chunk])
            word_ids = words.places_in(vocabulary)
            positions = np.flatnonzero(word_ids >= 0)
            pairs = (
                np.searchsorted(words.bounds, positions, "right") * len(counts)
                + word_ids[positions]
            )
            counts += np.bincount(np.unique(pairs) % len(counts), minlength=len(counts))
        counts[-1] += len(batch)
    yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})


def _scan_batches(
    index: TemplateIndex,
    idf: np.ndarray,
    min_score: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([entry.label for entry in index.entries], pa.string())
    phrases = pa.array([entry.phrase for entry in index.entries], pa.string())
    empty_matches = (*np.empty((4, 0), np.int64), np.empty(0))
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words = _tokenize(batch["text"][chunk])
            match_arrays = zip(empty_matches, *index.matches(words, idf))
            template_ids, text_indices, starts, stops, scores = map(
                np.concatenate, match_arrays
            )
            order = np.lexsort((template_ids, starts, text_indices))
            order = order[scores[order] >= min_score]
            fields = [
                labels.take(template_ids),
                phrases.take(template_ids),
                starts,
                stops,
                scores,
            ]
            names = ["label", "phrase", "start", "stop", "score"]
            matches = pa.StructArray.from_arrays(fields, names).take(order)
            offsets = np.searchsorted(text_indices[order], np.arange(len(words.bounds)))
            columns = [
                batch["doc_id"][chunk],
                pa.array(words.counts),
                to_list_array(matches, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "matches"])
