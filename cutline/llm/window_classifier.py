"""Classify texts by their highest-scoring word window, using the network in ``recurrent``.

Each word's input is the sum of its feature embeddings: the word itself, its stems and its character
n-grams. Subword features let unseen or obfuscated spellings resemble known ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cutline.llm import recurrent
from cutline.llm.arrays import (
    get_string_buffers,
    split_ranges,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indexes,
    concat_ranges,
    run_starts,
    iter_row_slices,
    window_hashes,
)
from cutline.llm.words import Words, split_words, hash_words

_SEPARATORS = b' \t\n\v\f\r,.;:?"()[]{}'
_NGRAM_SIZES = (3, 5)
_STEM_LENGTHS = range(3, 10)
_WINDOW_BATCH_SIZE = 512
_BYTES_PER_BATCH = 1 << 20
_ITEMS_PER_BATCH = 1 << 15
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for windowing, network size and training."""

    window: int = 64
    stride: int = 48
    n_inputs: int = 8
    n_hidden: int = 8
    max_features: int = 1 << 17
    passes: int = 5
    steps_per_pass: int = 50
    batch_size: int = 64
    learning_rate: float = 0.02
    vector_rate: float = 3.0
    seed: int = 0


class _Features(NamedTuple):
    """The features of each distinct word, as hashes or embedding table indices."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, codes: np.ndarray) -> "_Features":
        counts = self.offsets[codes + 1] - self.offsets[codes]
        return _Features(
            self.values[concat_ranges(self.offsets[codes], counts)],
            lengths_to_offsets(counts),
        )

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        sums = np.empty((len(self.offsets) - 1, embeddings.shape[1]), embeddings.dtype)
        for rows in iter_row_slices(self.offsets, _ITEMS_PER_BATCH):
            start = self.offsets[rows.start]
            stop = self.offsets[rows.stop]
            batch_embeddings = embeddings.take(self.values[start:stop], axis=0)
            sums[rows] = np.add.reduceat(batch_embeddings, self.offsets[rows] - start)
        return sums


class WindowClassifier(NamedTuple):
    """A trained classifier. The last row of ``vectors`` is the zero vector for unknown features."""

    features: np.ndarray
    vectors: np.ndarray
    weights: recurrent.Weights
    settings: ClassifierSettings

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum positive probability over its windows, or 0 if it has none."""
        words = _split_words_in_batches(texts)
        rows, windows = _build_windows(words, self.settings)
        scores = np.zeros(len(texts))
        logits = self._logits(_lookup_feature_indices(words, self.features), windows)
        np.maximum.at(scores, rows, recurrent.sigmoid(logits))
        return scores

    def _logits(self, feature_indices: _Features, windows: np.ndarray) -> np.ndarray:
        inputs = feature_indices.sums(self.vectors)
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = recurrent.logits(
                self.weights, inputs.take(windows[batch].T, axis=0).mT
            )
        return logits


def train_classifier(
    texts: pa.Array, labels: np.ndarray, settings: ClassifierSettings
) -> WindowClassifier:
    """Train on document-level boolean labels using multiple-instance learning.

    Each pass selects every text's highest-scoring window and fits the network on those windows.
    If all texts with words belong to one class, the model predicts it for every text with words.
    """
    rng = np.random.default_rng(settings.seed)
    words = _split_words_in_batches(texts)
    features, feature_scores = _select_features(words, labels, settings.max_features)
    embeddings = np.zeros((len(features) + 1, settings.n_inputs), np.float32)
    embeddings[:-1, 0] = feature_scores
    weights = recurrent.init_weights(settings.n_inputs, settings.n_hidden, rng)
    model = WindowClassifier(features, embeddings, weights, settings)

    labels = labels[np.diff(words.offsets) > 0]
    if labels.all() or not labels.any():
        weights["bias"] += np.inf if labels.any() else -np.inf
        return model
    feature_indices, (rows, windows) = _lookup_feature_indices(
        words, features
    ), _build_windows(words, settings)
    optimiser = recurrent.Adam(weights, settings.learning_rate)
    balanced_probs = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    initial_scores = feature_indices.sums(embeddings)[windows, 0].max(axis=1)
    for pass_index in range(settings.passes):
        window_scores = (
            model._logits(feature_indices, windows) if pass_index else initial_scores
        )
        top_windows = windows[np.lexsort([-window_scores, rows])[run_starts(rows)]]
        for _ in range(settings.steps_per_pass):
            batch = rng.choice(len(labels), settings.batch_size, p=balanced_probs)
            _train_on_windows(
                model, optimiser, feature_indices, top_windows[batch], labels[batch]
            )
    weights["bias"] += np.log(labels.sum() / (~labels).sum())
    return model


def _train_on_windows(
    model: WindowClassifier,
    optimiser: recurrent.Adam,
    feature_indices: _Features,
    windows: np.ndarray,
    labels: np.ndarray,
) -> None:
    codes, inverse_indices = np.unique(windows.T, return_inverse=True)
    batch_features = feature_indices.of(codes)
    inputs = batch_features.sums(model.vectors)[inverse_indices].mT
    d_weights, d_inputs = recurrent.gradients(model.weights, inputs, labels)
    optimiser.step(d_weights)
    for column, d_column in zip(model.vectors.T, d_inputs.swapaxes(0, 1)):
        updates = -model.settings.vector_rate * np.bincount(
            inverse_indices.ravel(), d_column.ravel()
        )
        np.add.at(
            column,
            batch_features.values,
            updates.astype(column.dtype).repeat(np.diff(batch_features.offsets)),
        )
    model.vectors[-1] = 0


def _select_features(
    words: Words, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by document frequency and return them with their scores.

    A score reflects how far the lower confidence bound of a feature's positive rate exceeds the
    base rate, and initialises one embedding dimension. With random embeddings alone, a network
    trained on a few hundred long texts overfits before it finds the few predictive words.
    """
    features = np.empty(0, np.uint64)
    for hashes, _ in _iter_feature_batches(words):
        features = np.sort(np.concatenate([features, hashes]))
        features = features[run_starts(features)]
    feature_indices = _lookup_feature_indices(words, features)
    n_texts, n_positive = np.zeros((2, len(features)))
    for rows in iter_row_slices(words.offsets, _ITEMS_PER_BATCH):
        batch_offsets = words.offsets[rows.start : rows.stop + 1]
        batch_features = feature_indices.of(
            words.codes[batch_offsets[0] : batch_offsets[-1]]
        )
        packed_pairs = np.sort(
            offsets_to_row_indexes(
                batch_features.offsets[batch_offsets - batch_offsets[0]]
            )
            << 32
            | batch_features.values
        )
        packed_pairs = packed_pairs[run_starts(packed_pairs)]
        np.add.at(n_texts, packed_pairs & 0xFFFFFFFF, 1.0)
        np.add.at(
            n_positive, packed_pairs[labels[rows][packed_pairs >> 32]] & 0xFFFFFFFF, 1.0
        )
    selected = np.argsort(-n_texts, kind="stable")[:max_features]
    selected = selected[n_texts[selected] >= _MIN_DOC_FREQUENCY]
    n_texts = n_texts[selected]
    n_positive = n_positive[selected]
    base_rate = labels.sum() / (len(labels) + 1)
    # Lower bound of the Wilson score interval with z = 3.
    margin = 3 * np.sqrt(n_positive * (1 - n_positive / n_texts) + 9 / 4)
    lower_bound = (n_positive + 9 / 2 - margin) / (n_texts + 9)
    return (
        features[selected],
        np.maximum((lower_bound - base_rate) / (1 - base_rate), 0) ** 2 * 4,
    )


def _split_words_in_batches(texts: pa.Array) -> Words:
    """Split texts into words in batches, as splitting uses ten times the input size in memory."""
    batches = [
        texts[rows]
        for rows in iter_row_slices(get_string_buffers(texts)[1], _BYTES_PER_BATCH)
    ] or [texts]
    word_batches = [split_words(batch, _SEPARATORS, lower=True) for batch in batches]
    encoded_batches = [
        pa.DictionaryArray.from_arrays(words.codes, words.vocabulary)
        for words in word_batches
    ]
    combined = pa.chunked_array(encoded_batches).unify_dictionaries().combine_chunks()
    lengths = np.concatenate([np.diff(words.offsets) for words in word_batches])
    return Words(
        combined.dictionary, combined.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def _lookup_feature_indices(words: Words, features: np.ndarray) -> _Features:
    """Return each distinct word's indices in ``features`` (-1 if unknown), then a padding entry."""
    value_set = pa.array(features)
    indices = []
    counts = []
    for hashes, offsets in _iter_feature_batches(words):
        indices.append(pc.index_in(hashes, value_set).fill_null(-1).to_numpy())
        counts.append(np.diff(offsets))
    values = np.concatenate([*indices, [-1]], dtype=np.int32)
    indices.clear()
    pa.default_memory_pool().release_unused()
    return _Features(values, lengths_to_offsets(np.concatenate([*counts, [1]])))


def _iter_feature_batches(words: Words) -> Iterator[_Features]:
    for start in range(0, len(words.vocabulary), _ITEMS_PER_BATCH):
        yield _hash_features(words.vocabulary.slice(start, _ITEMS_PER_BATCH))


def _hash_features(vocabulary: pa.Array) -> _Features:
    """Hash each word, its byte n-grams (including word boundary markers) and its stems."""
    word_bytes, offsets = get_string_buffers(vocabulary)
    padded_bytes = np.insert(word_bytes, offsets.repeat(2)[1:-1], 0)
    starts = offsets[:-1] + 2 * np.arange(len(offsets) - 1)
    lengths = np.diff(offsets)
    feature_groups = [(np.ones_like(lengths), hash_words(vocabulary))]
    for size in _NGRAM_SIZES:
        counts = np.maximum(lengths + 3 - size, 0)
        feature_groups.append(
            (counts, window_hashes(padded_bytes, size)[concat_ranges(starts, counts)])
        )
    stem_hashes = np.ones(len(lengths), np.uint64)
    for size in range(1, _STEM_LENGTHS.stop):
        stem_hashes = mix_hashes(
            stem_hashes + padded_bytes.take(starts + size, mode="clip")
        )
        if size in _STEM_LENGTHS:
            feature_groups.append(
                ((lengths > size).astype(np.int64), stem_hashes[lengths > size])
            )
    offsets = lengths_to_offsets(sum(counts for counts, _ in feature_groups))
    hashes = np.empty(offsets[-1], np.uint64)
    write_offsets = offsets[:-1].copy()
    for counts, group_hashes in feature_groups:
        hashes[concat_ranges(write_offsets, counts)] = group_hashes
        write_offsets += counts
    return _Features(hashes, offsets)


def _build_windows(
    words: Words, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build sliding windows covering every word; return their row indices and padded word codes."""
    n_words = np.diff(words.offsets)
    overlap = settings.window - settings.stride
    rows, starts, _ = split_ranges(
        words.offsets[:-1], np.maximum(n_words - overlap, n_words > 0), settings.stride
    )
    positions = np.add.outer(starts, np.arange(settings.window), dtype=np.int32)
    codes = words.codes.take(positions, mode="clip")
    return rows, np.where(
        positions < words.offsets[rows + 1, None], codes, len(words.vocabulary)
    )
