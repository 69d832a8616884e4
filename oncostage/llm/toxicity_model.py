"""Feature extraction for the toxicity model, and training from document-level labels.

Each word and its character n-grams are hashed into buckets (slots), so no word is out of vocabulary.
Each bucket has a learned embedding and an evidence value: its log-likelihood ratio between toxic and
clean training texts. The network is trained on out-of-fold evidence to avoid target leakage, which
would make it overfit to rare words.

A document's score is the maximum of its window scores. Training therefore uses only the currently
highest-scoring window of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from oncostage.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE_CODE_POINT,
    NormalizedTexts,
    concat_ranges,
    ngram_hashes,
    sizes_to_offsets,
    overlapping_windows,
    run_bounds,
    slice_batches,
)
from oncostage.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

BATCH_BYTES = 2**20
NGRAM_SIZES = (3, 4, 5, 6)
HASH_BITS = 19

_NUM_HASH_BUCKETS = 2 << HASH_BITS
_NUM_EVIDENCE_FEATURES = 3
_NUM_FOLDS = 10
_SMOOTHING = 4.0
_WINDOWS_PER_PASS = 128


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture and training settings. `window` and `stride` are measured in words.

    `word_dropout` is the fraction of words per step that use only their n-gram features, to simulate unseen words.
    """

    window: int = 96
    stride: int = 72
    embedding: int = 4
    hidden: int = 16
    epochs: int = 4
    steps_per_epoch: int = 60
    batch: int = 64
    learning_rate: float = 0.01
    embedding_rate: float = 2.0
    word_dropout: float = 0.3
    seed: int = 0


class WindowBatch:
    """A batch of texts split into overlapping windows of word ids from a batch-local vocabulary.

    `words` has shape (steps, windows) and is padded with -1. `text` maps each window to its text index.
    Word i hashes to bucket `word_slots[i]`, and its n-gram buckets start at `gram_offsets[i]` in `gram_slots`.
    """

    def __init__(self, texts: pa.Array, settings: Hyperparameters) -> None:
        normalized = NormalizedTexts.of(texts, gap=1)
        starts, ends = normalized.words()
        word_ids, hashes = pd.factorize(_hash_words(normalized.codes, starts, ends))
        self.word_slots = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)

        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        self.gram_slots, self.gram_offsets = _gram_slots(
            normalized.codes, starts[occurrence_idx] - 1, ends[occurrence_idx] + 1
        )

        word_counts = np.bincount(normalized.text_at(starts), minlength=len(texts))
        self.text, window_starts = overlapping_windows(
            word_counts, settings.window, settings.stride
        )
        positions = window_starts + np.arange(settings.window)[:, None]
        flat_idx = np.where(
            positions < word_counts[self.text],
            sizes_to_offsets(word_counts)[self.text] + positions,
            -1,
        )
        self.words = np.append(word_ids, -1).astype(np.int32)[flat_idx]

    def slot_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return word document frequencies, summed per hash bucket, for the texts selected by `text_mask`."""
        vocab_size = len(self.word_slots)
        text_word_pairs = pd.unique(
            (self.text * vocab_size + self.words)[
                (self.words >= 0) & text_mask[self.text]
            ]
        )
        doc_freqs = np.bincount(
            text_word_pairs % max(vocab_size, 1), minlength=vocab_size
        )
        weights = np.concatenate(
            [doc_freqs, np.repeat(doc_freqs, np.diff(self.gram_offsets))]
        )
        return np.bincount(
            np.concatenate([self.word_slots, self.gram_slots]),
            weights,
            _NUM_HASH_BUCKETS,
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        return np.lexsort((-scores, self.text))[run_bounds(self.text)[:-1]]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model whose size depends only on its settings. Whole words use the first half of the hash buckets."""

    settings: Hyperparameters
    weights: Weights
    embeddings: np.ndarray
    evidence: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score (0 if it has no words) and its window count."""
        windows = WindowBatch(texts, self.settings)
        scores = np.zeros(len(texts))
        logits = self.window_logits(windows, self.word_features(windows, self.evidence))
        np.maximum.at(scores, windows.text, sigmoid(logits.astype(float)))
        return scores, np.bincount(windows.text, minlength=len(texts))

    def word_features(self, windows: WindowBatch, evidence: np.ndarray) -> np.ndarray:
        """Return one row per word: embedding, mean n-gram embedding, evidence, and max and mean n-gram evidence."""
        gram_starts = windows.gram_offsets[:-1]
        gram_counts = np.diff(windows.gram_offsets).astype(np.float32)
        gram_evidence = evidence.take(windows.gram_slots)
        return np.column_stack(
            [
                self.embeddings.take(windows.word_slots, axis=0),
                np.add.reduceat(
                    self.embeddings.take(windows.gram_slots, axis=0), gram_starts
                )
                / gram_counts[:, None],
                evidence.take(windows.word_slots),
                np.maximum.reduceat(gram_evidence, gram_starts),
                np.add.reduceat(gram_evidence, gram_starts) / gram_counts,
            ]
        )

    def window_logits(self, windows: WindowBatch, features: np.ndarray) -> np.ndarray:
        """Return the network's logit for each window."""
        logits = np.empty(len(windows.text), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            chunk = slice(start, start + _WINDOWS_PER_PASS)
            logits[chunk] = _run_forward_pass(
                self.weights, features, windows.words[:, chunk]
            ).logits
        return logits


def fit_model(sample: pa.Table, settings: Hyperparameters) -> ToxicityModel:
    """Train on `text` and boolean `toxic`. With only one class, every score is that label; with no examples, 0."""
    rng = np.random.default_rng(settings.seed)
    batches = list(_iter_fold_batches(sample, settings))
    evidence, *out_of_fold_evidence = _compute_fold_evidence(batches)
    weights = init_weights(
        2 * settings.embedding + _NUM_EVIDENCE_FEATURES, settings.hidden, rng
    )
    model = ToxicityModel(
        settings,
        weights,
        np.zeros((_NUM_HASH_BUCKETS, settings.embedding), np.float32),
        evidence,
    )
    labels = {
        label for _, windows, toxic in batches for label in toxic[windows.text].tolist()
    }
    if len(labels) < 2:
        weights["output_bias"][:] = np.inf if True in labels else -np.inf
        return model

    optimizer = Adam(weights)
    for epoch in range(settings.epochs):
        examples = _MostToxicWindows(
            model,
            [(*batch, out_of_fold_evidence[fold]) for fold, *batch in batches],
            epoch > 0,
        )
        for step in range(settings.steps_per_epoch):
            lr_scale = 1 - (epoch + step / settings.steps_per_epoch) / settings.epochs
            optimizer.step(examples.learn_from(rng), settings.learning_rate * lr_scale)
    return model


class _MostToxicWindows:
    """The highest-scoring window of each training text. Windows are ranked by evidence until the network is trained."""

    def __init__(
        self,
        model: ToxicityModel,
        batches: list[tuple[WindowBatch, np.ndarray, np.ndarray]],
        is_trained: bool,
    ):
        self._model = model
        batch_arrays, vocab_offset = [], 0
        for windows, toxic, evidence in batches:
            features = model.word_features(windows, evidence)
            if is_trained:
                top_windows = windows.worst(model.window_logits(windows, features))
            else:
                word_scores = (
                    features[:, -_NUM_EVIDENCE_FEATURES:].max(axis=1, initial=0) ** 4
                )
                top_windows = windows.worst(
                    (word_scores[windows.words] * (windows.words >= 0)).sum(axis=0)
                )
            word_ids = windows.words[:, top_windows].T
            unique_ids, local_ids = np.unique(
                np.maximum(word_ids, 0), return_inverse=True
            )
            gram_counts = np.diff(windows.gram_offsets)[unique_ids]
            slot_arrays = (
                windows.word_slots[unique_ids],
                windows.gram_slots[
                    concat_ranges(windows.gram_offsets[unique_ids], gram_counts)
                ],
                gram_counts,
            )
            word_ids = np.where(word_ids >= 0, local_ids + vocab_offset, -1)
            batch_arrays.append(
                (
                    word_ids,
                    toxic[windows.text[top_windows]],
                    features[unique_ids, -_NUM_EVIDENCE_FEATURES:],
                    *slot_arrays,
                )
            )
            vocab_offset += len(unique_ids)
        concatenated = map(np.concatenate, zip(*batch_arrays))
        (
            self._words,
            self._toxic,
            self._evidence,
            self._word_slots,
            self._gram_slots,
            self._gram_sizes,
        ) = concatenated
        self._gram_offsets = sizes_to_offsets(self._gram_sizes)

    def learn_from(self, rng: np.random.Generator) -> Weights:
        """Sample a class-balanced mini-batch, update its embeddings in place, and return the network's gradients."""
        settings = self._model.settings
        embeddings = self._model.embeddings
        windows_by_label = np.flatnonzero(~self._toxic), np.flatnonzero(self._toxic)
        batch_idx = np.concatenate(
            [rng.choice(windows, settings.batch // 2) for windows in windows_by_label]
        )
        word_ids = self._words[batch_idx].T
        unique_ids, local_ids = np.unique(np.maximum(word_ids, 0), return_inverse=True)
        gram_counts = self._gram_sizes[unique_ids]
        gram_slots = self._gram_slots[
            concat_ranges(self._gram_offsets[unique_ids], gram_counts)
        ]
        gram_embeddings = (
            np.add.reduceat(embeddings[gram_slots], sizes_to_offsets(gram_counts)[:-1])
            / gram_counts[:, None]
        )
        keep_mask = rng.random(len(unique_ids)) >= settings.word_dropout
        word_embeddings = embeddings[self._word_slots[unique_ids]] * keep_mask[:, None]
        evidence = self._evidence[unique_ids]
        evidence[:, 0] *= keep_mask

        features = np.column_stack([word_embeddings, gram_embeddings, evidence]).astype(
            np.float32
        )
        forward = _run_forward_pass(
            self._model.weights,
            features,
            np.where(word_ids >= 0, local_ids, -1),
            training=True,
        )
        d_weights, d_inputs = forward.gradients(
            (sigmoid(forward.logits) - self._toxic[batch_idx]) / len(batch_idx)
        )
        d_embeddings = [
            np.bincount(local_ids.ravel(), d_inputs[:, dim].ravel())
            for dim in range(2 * settings.embedding)
        ]
        word_updates, gram_updates = np.split(
            settings.embedding_rate * np.array(d_embeddings), 2
        )
        slots = np.concatenate([self._word_slots[unique_ids], gram_slots])
        for dim, update in enumerate(
            np.hstack(
                [
                    word_updates * keep_mask,
                    np.repeat(gram_updates / gram_counts, gram_counts, axis=1),
                ]
            )
        ):
            np.subtract.at(embeddings[:, dim], slots, update.astype(np.float32))
        return d_weights


def _run_forward_pass(
    weights: Weights, features: np.ndarray, word_ids: np.ndarray, training: bool = False
) -> ForwardPass:
    inputs = features.take(word_ids, axis=0)
    inputs[word_ids < 0] = 0
    return ForwardPass(
        weights, np.ascontiguousarray(inputs.mT), word_ids >= 0, training
    )


def _iter_fold_batches(
    sample: pa.Table, settings: Hyperparameters
) -> Iterator[tuple[int, WindowBatch, np.ndarray]]:
    for fold in range(_NUM_FOLDS):
        for batch in slice_batches(
            sample.take(np.arange(fold, len(sample), _NUM_FOLDS)).to_batches(),
            BATCH_BYTES,
        ):
            yield fold, WindowBatch(batch["text"], settings), batch["toxic"].to_numpy(
                zero_copy_only=False
            )


def _compute_fold_evidence(
    batches: list[tuple[int, WindowBatch, np.ndarray]],
) -> list[np.ndarray]:
    """Return the evidence over all folds, followed by the out-of-fold evidence for each fold."""

    def compute_fold_counts(fold: int) -> np.ndarray:
        counts = np.zeros((2, _NUM_HASH_BUCKETS), np.float32)
        for _, windows, toxic in (batch for batch in batches if batch[0] == fold):
            counts[0] += windows.slot_counts(~toxic)
            counts[1] += windows.slot_counts(toxic)
        return counts

    total = sum(map(compute_fold_counts, range(_NUM_FOLDS)))
    return [
        _evidence(total),
        *(_evidence(total - compute_fold_counts(fold)) for fold in range(_NUM_FOLDS)),
    ]


def _evidence(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's log odds of toxicity minus the overall log odds, smoothed towards zero for rare buckets."""
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log1p(counts / (_SMOOTHING * class_priors))
    return log_toxic - log_clean


def _hash_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its (character, position) pairs."""
    lengths = ends - starts
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    char_hashes = (codes[codes != SPACE_CODE_POINT] + (positions << 21)).view(
        np.uint64
    ) * GOLDEN_RATIO_64
    return np.add.reduceat(
        (char_hashes ^ char_hashes >> np.uint64(29)) * GOLDEN_RATIO_64,
        sizes_to_offsets(lengths)[:-1],
    )


def _gram_slots(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hash buckets for the ranges of `codes`, and each range's offset into them."""
    chars = codes[concat_ranges(starts, ends - starts)]
    hash_arrays = [ngram_hashes(chars, size) for size in NGRAM_SIZES]
    counts = np.maximum((ends - starts)[:, None] - NGRAM_SIZES + 1, 0)
    gram_starts = (
        sizes_to_offsets(ends - starts)[:-1, None]
        + sizes_to_offsets([len(array) for array in hash_arrays])[:-1]
    )
    hashes = np.concatenate(hash_arrays).take(
        concat_ranges(gram_starts.ravel(), counts.ravel())
    )
    return (hashes >> np.uint32(32 - HASH_BITS)).view(np.int32) + (
        1 << HASH_BITS
    ), sizes_to_offsets(counts.sum(axis=1))
