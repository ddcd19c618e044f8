"""A small convolutional text classifier in NumPy.

Each word vector is the sum of hashed embeddings of the word and its stems (fixed-length prefixes).
No vocabulary is needed, and unseen word forms share features with known ones. Each embedding is
the element-wise minimum of two hashed rows, so a collision with a predictive word in only one row
adds no signal. Filters of several widths are convolved over the full text, followed by top-2 max
pooling and a logistic output unit. Keeping two activations per filter distinguishes a single
isolated match from multiple matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from siftline.llm.words import NON_ALPHANUMERIC, Words, text_slices

_STEM_BYTES = (4, 6)
_ROWS_PER_WORD = 2 * (1 + len(_STEM_BYTES))
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 16_384


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture settings, which determine the model size, and training hyperparameters."""

    table_rows: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 300
    texts_per_class_and_step: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.005
    initial_noise: float = 0.01
    label_noise: float = 0.05
    seed: int = 42


@dataclass
class TextCnn:
    """Model weights. The last embedding row is padding, and narrow filters are zero-padded."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def span(self) -> int:
        """The maximum filter width, in words."""
        return self.filters.shape[1] // self.table.shape[1]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the positive-class probability of each full text. Nulls are treated as empty."""
        words = _tokenize(texts)
        distinct_words, word_ids = words.distinct()
        rows = _hash_embedding_indices(distinct_words, len(self.table) - 1)
        vectors = np.vstack([self._embed(rows), self.table[-1:]])
        # Pad before each text so that no window crosses a text boundary.
        word_ids = np.insert(
            word_ids, np.repeat(words.bounds, self.span), len(distinct_words)
        )
        starts = words.bounds[:-1] + self.span * np.arange(len(texts))
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, self.span)[:-1]

        pooled = np.full((len(texts), 2, len(self.filters)), -np.inf, np.float32)
        for offset in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[offset : offset + _WINDOWS_PER_BATCH]
            activations = (
                self.filters @ vectors.take(batch, 0).reshape(len(batch), -1).T
            )
            first = starts.searchsorted(offset, "right") - 1
            stop = starts.searchsorted(offset + len(batch))
            peaks = _top2_max_pool(
                activations, np.maximum(starts[first:stop] - offset, 0)
            )
            pooled[first:stop] = -np.sort(
                -np.hstack([pooled[first:stop], peaks]), axis=1
            )[:, :2]
        return pa.array(self._head(pooled)[1])

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, label_noise: float
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss for texts encoded as embedding row indices.

        The loss assumes that a fraction ``label_noise`` of labels is wrong, which discourages
        overfitting to them. Returns the dense weight gradients, the embedding row indices and one
        gradient per index. Both rows of an embedding receive the same gradient.
        """
        padding = np.full((self.span, _ROWS_PER_WORD), len(self.table) - 1)
        peak_rows = []
        for text in texts:
            rows = np.concatenate([padding, text, padding[1:]])
            vectors = self._embed(rows)
            num_windows = len(rows) - self.span + 1
            windows = np.hstack(
                [vectors[shift : shift + num_windows] for shift in range(self.span)]
            )
            activations = self.filters @ windows.T
            max_indices = activations.argmax(axis=1)
            activations[np.arange(len(max_indices)), max_indices] = -np.inf
            peak_indices = np.stack([max_indices, activations.argmax(axis=1)])
            peak_rows.append(rows[peak_indices[..., None] + np.arange(self.span)])
        peak_rows = np.stack(peak_rows)
        peak_windows = self._embed(peak_rows).reshape(
            len(texts), 2, *self.filters.shape
        )

        hidden, scores = self._head((peak_windows * self.filters).sum(axis=-1))
        likelihoods = label_noise + (1 - 2 * label_noise) * np.where(
            labels, scores, 1 - scores
        )
        derivatives = (
            (1 - 2 * label_noise) * scores * (1 - scores) * np.where(labels, -1, 1)
        )
        logit_grads = derivatives / np.maximum(likelihoods, 1e-12) / len(labels)
        peak_grads = np.multiply.outer(logit_grads, self.output) * (hidden > 0)
        dense_grads = [
            np.einsum("tpf,tpfw->fw", peak_grads, peak_windows),
            peak_grads.sum(axis=(0, 1)),
            np.tensordot(logit_grads, hidden, 1),
            logit_grads.sum(keepdims=True),
        ]
        word_grads = (peak_grads[..., None] * self.filters).reshape(
            -1, self.table.shape[1]
        )
        return (
            dense_grads,
            peak_rows.ravel(),
            np.repeat(word_grads, _ROWS_PER_WORD, axis=0),
        )

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        embeddings = (self.table.take(column, 0) for column in np.moveaxis(rows, -1, 0))
        return sum(np.minimum(left, right) for left, right in batched(embeddings, 2))

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        logits = np.tensordot(hidden, self.output, 2) + self.output_bias
        return hidden, np.exp(-np.logaddexp(0, -logits))


def train(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, settings: NetworkSettings
) -> TextCnn:
    """Train a network on texts labelled 0 or 1, using class-balanced mini-batches.

    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = (
        np.arange(widths.max() * settings.dimensions)
        < widths[:, None] * settings.dimensions
    )
    model = TextCnn(
        table=np.zeros((settings.table_rows + 1, settings.dimensions), np.float32),
        filters=(rng.normal(0, 0.3, filter_mask.shape) * filter_mask).astype(
            np.float32
        ),
        filter_bias=np.full(len(widths), 0.1, np.float32),
        output=np.zeros((2, len(widths))),
        output_bias=np.zeros(1),
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.output_bias += np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    encoded = _EncodedTexts(texts, settings.table_rows)
    rng.standard_normal(dtype=np.float32, out=model.table[:-1])
    model.table *= settings.initial_noise
    # With purely random weights, max pooling would overfit to rare words. Initialise the first
    # dimension to each row's positive-class association, and half of the filters to detect it.
    model.table[:-1, 0] = _compute_positive_association(
        encoded, class_indices, settings.table_rows
    )
    model.filters[::2, 0], model.output[:, ::2] = 1.0, 0.3

    weights = [model.filters, model.filter_bias, model.output, model.output_bias]
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, settings.steps + 1):
        batch = np.ravel(
            [
                rng.choice(indices, settings.texts_per_class_and_step)
                for indices in class_indices
            ]
        )
        examples = [encoded[index] for index in batch]
        dense_grads, rows, row_grads = model.gradients(
            examples, labels[batch], settings.label_noise
        )
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - step / (settings.steps + 1))
        )
        dense_grads[0] *= filter_mask
        for weight, gradient, moment in zip(weights, dense_grads, moments):
            weight -= learning_rate * _compute_adam_update(gradient, moment, step)
        np.subtract.at(
            model.table, rows, (settings.embedding_rate * row_grads).astype(np.float32)
        )
        model.table[-1] = 0
    return model


def _top2_max_pool(activations: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Pool the segments beginning at ``starts`` into an array of shape (segments, 2, filters)."""
    maxima = np.maximum.reduceat(activations, starts, axis=1)
    sizes = np.diff(starts, append=activations.shape[1])
    max_indices = np.flatnonzero(activations == np.repeat(maxima, sizes, axis=1))
    filter_indices, window_indices = np.divmod(max_indices, activations.shape[1])
    segment_ids = filter_indices * len(starts) + starts.searchsorted(
        window_indices, "right"
    )
    # Mask only the first of any tied maxima, so that a repeated word counts twice.
    activations.flat[max_indices[np.diff(segment_ids, prepend=-1) > 0]] = -np.inf
    return np.stack(
        [maxima.T, np.maximum.reduceat(activations, starts, axis=1).T], axis=1
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, NON_ALPHANUMERIC, lower=True)


def _hash_embedding_indices(words: list[bytes], table_rows: int) -> np.ndarray:
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))]
    # Multiplicative hashing: read each stem as an integer and mix it with a large odd constant.
    prefixes = np.array(words, "S8").view("<u8")
    for size in _STEM_BYTES:
        stems = (prefixes % 256**size + (size << 56)) * _GOLDEN_RATIO
        hashes.append((stems ^ stems >> 32) * _GOLDEN_RATIO)
    return np.stack(hashes, axis=1).view(np.uint32) % table_rows


class _EncodedTexts:
    """Embedding row indices for the words of each text, dictionary-encoded per slice."""

    def __init__(self, texts: pa.Array, table_rows: int):
        self._texts = []
        for chunk in text_slices(texts):
            words = _tokenize(texts[chunk])
            distinct_words, word_ids = words.distinct()
            rows = _hash_embedding_indices(distinct_words, table_rows)
            self._texts += [
                (rows, word_ids[start:stop]) for start, stop in pairwise(words.bounds)
            ]

    def __getitem__(self, number: int) -> np.ndarray:
        rows, word_ids = self._texts[number]
        return rows.take(word_ids, 0)


def _compute_positive_association(
    encoded: _EncodedTexts, class_indices: list[np.ndarray], table_rows: int
) -> np.ndarray:
    """Score each embedding row's association with the positive class, from 0 to 1.

    Measures how far the Wilson lower bound of the row's positive rate exceeds the base rate.
    """
    counts = np.zeros((2, table_rows))
    for label, indices in enumerate(class_indices):
        for index in indices:
            counts[label, encoded[index].ravel()] += 1
    (negative, positive), total, z_score = counts, counts.sum(axis=0), 3.0
    margin = z_score * np.sqrt(
        positive * negative / np.maximum(total, 1) + z_score**2 / 4
    )
    wilson_bound = (positive + z_score**2 / 2 - margin) / (total + z_score**2)
    base_rate = (positive.sum() + 1) / (total.sum() + 2)
    # Saturate the score so that predictive words get similar values regardless of frequency.
    return np.clip(2 * (wilson_bound - base_rate) / (1 - base_rate), 0, 1)


def _compute_adam_update(
    gradient: np.ndarray, moments: np.ndarray, step: int
) -> np.ndarray:
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.001 * (np.square(gradient) - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    )
