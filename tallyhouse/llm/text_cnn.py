"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).

A word's embedding is the sum of the hashed embedding table rows for the word and its prefixes, so that unseen
inflections resemble seen ones. Filters of several widths are convolved over the embeddings, max-pooled over the text,
and fed to a logistic output layer. That layer also takes the text length as a feature, because longer texts have
higher maximum activations by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    hash_strings,
    concat_ranges,
    lengths_to_offsets,
    split_words,
)
from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Chunk size: activations are computed for this many positions at a time, regardless of text length.
_STRETCH = 8192
# Padding index. The first embedding row is always zero and pads the end of every text.
_PADDING = 0
# Word count at which the length feature is 0.5. It saturates so that filler text cannot mask a predictive word.
_HALF_LENGTH = 512
_FOLDS = 5


@dataclass(frozen=True)
class Architecture:
    table_rows: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_letters: tuple[int, ...] = (4, 6)


class HashedTexts(NamedTuple):
    """Embedding row indices for each position of concatenated texts, padded so that no window spans two texts."""

    rows: np.ndarray
    bounds: np.ndarray

    @property
    def lengthiness(self) -> np.ndarray:
        """Each text's length on a scale from 0 to 1."""
        lengths = np.diff(self.bounds)
        return lengths / (lengths + _HALF_LENGTH)

    def take(self, indices: np.ndarray) -> HashedTexts:
        lengths = np.diff(self.bounds)[indices]
        return HashedTexts(
            self.rows[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    @staticmethod
    def join(parts: list[HashedTexts]) -> HashedTexts:
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return HashedTexts(
            np.concatenate([part.rows for part in parts]), lengths_to_offsets(lengths)
        )


def hash_texts(texts: pa.Array, architecture: Architecture) -> HashedTexts:
    """Split texts into lowercase alphanumeric words, and hash each word and its prefixes to embedding rows."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    hashes = [hash_strings(words.vocabulary)]
    for stem_length in architecture.stem_letters:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        hashes.append(
            (hash_strings(stems.dictionary) + stem_length)[stems.indices.to_numpy()]
        )
    bounds = lengths_to_offsets(words.counts + max(architecture.widths))
    rows = np.full((bounds[-1], len(hashes)), _PADDING, np.int32)
    vocabulary_rows = (
        1 + np.column_stack(hashes) % (architecture.table_rows - 1)
    ).astype(np.int32)
    rows[concat_ranges(bounds[:-1], words.counts)] = vocabulary_rows[words.codes]
    return HashedTexts(rows, bounds)


class TextCnn:
    """CNN text classifier. All filters share one array of the maximum width, with unused taps masked to zero."""

    def __init__(self, architecture: Architecture, rng: np.random.Generator):
        self.shape = architecture
        widths = np.repeat(architecture.widths, architecture.filters_per_width)
        self.used_taps = (np.arange(max(widths))[:, None] < widths)[:, :, None]
        self.table = np.zeros(
            (architecture.table_rows, architecture.dimensions), np.float32
        )
        noise = rng.normal(0, 0.1, (max(widths), len(widths), architecture.dimensions))
        self.filters = (noise * self.used_taps).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.length_weight = np.zeros(1, np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: HashedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._probabilities(
            texts, self._features(self._windows(texts, self._peaks(texts))[1])
        )

    def _responses(self, texts: HashedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start offset and the filter activations for the windows that start in that chunk."""
        n_taps, n_filters, embedding_dim = self.filters.shape
        for start in range(0, len(texts.rows) - n_taps + 1, _STRETCH):
            rows = texts.rows[start : start + _STRETCH + n_taps - 1]
            embeddings = sum(self.table.take(column, axis=0) for column in rows.T)
            tap_outputs = (
                self.filters.reshape(-1, embedding_dim) @ embeddings.T
            ).reshape(n_taps, n_filters, -1)
            yield start, sum(
                tap_outputs[tap, :, tap : len(rows) - n_taps + 1 + tap]
                for tap in range(n_taps)
            )

    def _peaks(self, texts: HashedTexts) -> np.ndarray:
        """Return the max-pooling indices: the start of the highest-activation window for each text and filter."""
        bounds = texts.bounds.tolist()
        filter_indices = np.arange(len(self.weights))
        pool_indices = np.zeros((len(bounds) - 1, len(filter_indices)), np.int64)
        running_max = np.full(pool_indices.shape, -np.inf, np.float32)
        for start, activations in self._responses(texts):
            first, last = (
                np.searchsorted(
                    texts.bounds,
                    [start, start + activations.shape[1] - 1],
                    side="right",
                )
                - 1
            )
            for i in range(first, last + 1):
                offset = max(bounds[i] - start, 0)
                text_activations = activations[
                    :, offset : max(bounds[i + 1] - len(self.filters) + 1 - start, 0)
                ]
                if text_activations.size:
                    argmax = text_activations.argmax(axis=1)
                    chunk_max = text_activations[filter_indices, argmax]
                    pool_indices[i] = np.where(
                        chunk_max > running_max[i],
                        start + offset + argmax,
                        pool_indices[i],
                    )
                    np.maximum(running_max[i], chunk_max, out=running_max[i])
        return pool_indices

    def _windows(
        self, texts: HashedTexts, pool_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and embeddings of the pooled windows, indexed by text, tap and filter."""
        rows = texts.rows[
            pool_indices[:, None, :] + np.arange(len(self.filters))[:, None]
        ]
        return rows, self.table[rows].sum(axis=3)

    def _features(self, windows: np.ndarray) -> np.ndarray:
        return np.maximum(
            (windows * self.filters).sum(axis=(1, 3), dtype=np.float64)
            + self.filter_bias,
            0,
        )

    def _probabilities(self, texts: HashedTexts, features: np.ndarray) -> np.ndarray:
        logits = (
            (features * self.weights).sum(axis=1)
            + self.length_weight * texts.lengthiness
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss gradients: dense ones by parameter name, and embedding ones as rows and values."""
        rows, windows = self._windows(texts, self._peaks(texts))
        features = self._features(windows)
        logit_grads = (self._probabilities(texts, features) - labels) / len(labels)
        conv_grads = logit_grads[:, None] * self.weights * (features > 0)
        dense_grads = {
            "bias": logit_grads.sum(keepdims=True),
            "length_weight": (logit_grads * texts.lengthiness).sum(keepdims=True),
            "weights": logit_grads @ features,
            "filter_bias": conv_grads.sum(axis=0),
            "filters": np.einsum("nf,ntfd->tfd", conv_grads, windows) * self.used_taps,
        }
        row_grads = np.repeat(
            (conv_grads[:, None, :, None] * self.filters)[:, :, :, None],
            rows.shape[3],
            axis=3,
        )
        return dense_grads, rows[rows != _PADDING], row_grads[rows != _PADDING]


def train(
    texts: HashedTexts,
    labels: np.ndarray,
    architecture: Architecture,
    *,
    steps: int = 250,
    batch_size: int = 32,
    learning_rate: float = 0.04,
    embedding_learning_rate: float = 0.2,
    seed: int = 0,
) -> TextCnn:
    """Train all layers on mini-batches, using plain SGD for the embedding table and Adam for the other parameters.

    The minority class is oversampled to at least a quarter of a batch on average. Unless both classes are present,
    training is skipped and the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    model = TextCnn(architecture, rng)
    n_positive = labels.sum()
    model.bias[:] = np.log((n_positive + 1) / (len(labels) - n_positive + 1))
    if n_positive in (0, len(labels)):
        return model

    # Max pooling passes the gradient to one window in thousands, so randomly initialised filters would seldom see the
    # predictive words and would overfit to rare ones. Instead, each row starts with its label association score in one
    # dimension, and each filter starts by reading one. Different predictive words then activate different filters,
    # and their contributions add up.
    filter_indices = np.arange(len(model.weights))
    model.filters[
        :, filter_indices, filter_indices % architecture.dimensions
    ] += model.used_taps[:, :, 0]
    model.weights[:] = 1 / len(model.weights)

    # Scores computed from a text's own label would leak the target and make the model overconfident. To avoid this,
    # each batch is drawn from one fold and uses only out-of-fold scores.
    n_folds = int(np.clip(min(n_positive, len(labels) - n_positive), 2, _FOLDS))
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % n_folds
    doc_freqs = _document_frequencies(texts, labels, fold_ids, architecture.table_rows)
    out_of_fold_scores = [
        _label_associations(
            doc_freqs.sum(axis=0) - fold_freqs, labels.mean(), architecture
        )
        for fold_freqs in doc_freqs
    ]

    positive_rate = np.clip(labels.mean(), 0.25, 0.75)
    sample_weights = np.where(
        labels == 1,
        positive_rate / n_positive,
        (1 - positive_rate) / (len(labels) - n_positive),
    )
    moments = {}
    for step in range(1, steps + 1):
        fold_weights, (score_indices, scores) = (
            sample_weights * (fold_ids == step % n_folds),
            out_of_fold_scores[step % n_folds],
        )
        batch_indices = rng.choice(
            len(labels), size=batch_size, p=fold_weights / fold_weights.sum()
        )
        model.table[score_indices] += scores
        dense_grads, rows, row_grads = model.gradients(
            texts.take(batch_indices), labels[batch_indices]
        )
        model.table[score_indices] -= scores
        lr_decay = 1 - (step - 1) / steps
        np.subtract.at(
            model.table,
            rows,
            (lr_decay * embedding_learning_rate * row_grads).astype(np.float32),
        )
        for name, gradient in dense_grads.items():
            m, v = moments.get(name, (0, 0))
            moments[name] = m, v = (
                0.9 * m + 0.1 * gradient,
                0.99 * v + 0.01 * gradient**2,
            )
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            getattr(model, name)[...] -= lr_decay * learning_rate * direction
    score_indices, scores = _label_associations(
        doc_freqs.sum(axis=0), labels.mean(), architecture
    )
    model.table[score_indices] += scores
    return model


def _document_frequencies(
    texts: HashedTexts, labels: np.ndarray, fold_ids: np.ndarray, table_rows: int
) -> np.ndarray:
    """Count the texts that use each embedding row, indexed by fold, label and row."""
    doc_freqs = np.zeros((fold_ids.max() + 1, 2, table_rows), np.int32)
    for fold, label, start, stop in zip(
        fold_ids, labels, texts.bounds, texts.bounds[1:]
    ):
        doc_freqs[fold, int(label), texts.rows[start:stop].ravel()] += 1
    doc_freqs[:, :, _PADDING] = 0
    return doc_freqs


def _label_associations(
    doc_freqs: np.ndarray,
    base_rate: float,
    architecture: Architecture,
    z_score: float = 2.0,
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return a table index and score for each embedding row whose positive rate significantly exceeds ``base_rate``.

    Uses the lower bound of the Wilson score interval at ``z_score`` standard errors, which is low for rare words.
    """
    positive = doc_freqs[1]
    total = np.maximum(doc_freqs.sum(axis=0), 1)
    margin = z_score * np.sqrt(positive * (total - positive) / total + z_score**2 / 4)
    lower_bound = (positive + z_score**2 / 2 - margin) / (total + z_score**2)
    rows = np.flatnonzero(lower_bound > base_rate)
    return (rows, rows % architecture.dimensions), (
        (lower_bound[rows] - base_rate) / (1 - base_rate)
    ).astype(np.float32)
