"""Score toxicity using a bidirectional GRU with attention pooling over character and word inputs.

Each word is represented by its learned embedding concatenated with its pooled character n-gram embeddings, which also
cover out-of-vocabulary words. A text is split into overlapping windows and takes the maximum window score, so toxic
content is not diluted in long documents. Labels are per document, and training follows the same rule: each step
trains on each document's highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm.arrays import lengths_to_offsets, concat_ranges, sum_rows
from tillmark.llm.gru import Adam, AttentiveGru, sigmoid
from tillmark.llm.labelled import (
    ConstantClassifier,
    LabelledSample,
    TextClassifier,
    classifier_score,
)
from tillmark.llm.words import Words, fold_case, split_words

_NGRAM_SIZE = 5
_STEM_SIZES = (4, 5, 6, 7)
_NGRAM_BITS = 20
_VECTOR_SIZE = 4
_MIN_DOCUMENTS = 3
# Smoothing halves a feature's excess toxicity when its counts would occur by chance with probability about exp(-this).
_PRIOR_SURPRISE = 6
_TOXICITY_PRIOR_SCALE = 8
_WINDOWS_PER_PASS = 384
_DOCUMENTS_PER_STEP = 32


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over texts. ``words`` holds unique-word indices by (time step, window), with -1 for padding."""

    words: np.ndarray
    bounds: np.ndarray
    word_rows: np.ndarray
    ngram_rows: np.ndarray
    ngram_counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sliding-window toxicity classifier.

    ``vocabulary`` holds sorted word hashes. Out-of-vocabulary words share the last row of ``word_vectors``.
    """

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    ngram_vectors: np.ndarray
    network: AttentiveGru
    window: int
    stride: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability across its windows. Texts with no words score 0."""
        windows = self._cut(texts)
        logits = self._window_logits(windows, self._embed(windows))
        logits[windows.words[0] < 0] = -np.inf
        return sigmoid(
            np.maximum.reduceat(logits, windows.bounds[:-1]).astype(np.float64)
        )

    def learn(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        optimizer: Adam,
        rate: float,
        guided: bool,
    ) -> None:
        """Run one training step on each text's highest-scoring window.

        Windows are ranked by network logit or, if ``guided``, by their highest word-level toxicity prior.
        """
        windows = self._cut(texts)
        embeddings = self._embed(windows)
        if guided:
            scores = (embeddings[:, 0] + embeddings[:, _VECTOR_SIZE])[
                windows.words
            ].max(axis=0)
        else:
            scores = self._window_logits(windows, embeddings)
        top_windows = windows.bounds[:-1] + [
            text_scores.argmax()
            for text_scores in np.split(scores, windows.bounds[1:-1])
        ]
        # Add negative examples that repeat one non-toxic word: they saturate the recurrent state but are not toxic.
        repeated_negatives = np.tile(
            windows.words[0, top_windows[labels == 0][::4]], (self.window, 1)
        )
        word_indices = np.hstack([windows.words[:, top_windows], repeated_negatives])
        labels = np.pad(labels, (0, repeated_negatives.shape[1]))
        mask = word_indices >= 0
        gradients, d_inputs = self.network.gradients(
            embeddings[word_indices], mask, labels
        )
        optimizer.step(gradients, rate)

        word_indices = word_indices[mask]
        updates = d_inputs[mask] * np.float32(rate * len(labels))
        counts = windows.ngram_counts[word_indices]
        ngram_rows = windows.ngram_rows[
            concat_ranges(
                lengths_to_offsets(windows.ngram_counts)[word_indices], counts
            )
        ]
        ngram_updates = (
            updates[:, _VECTOR_SIZE:] / np.sqrt(counts, dtype=np.float32)[:, None]
        )
        np.subtract.at(
            self.word_vectors,
            windows.word_rows[word_indices],
            updates[:, :_VECTOR_SIZE],
        )
        np.subtract.at(
            self.ngram_vectors, ngram_rows, np.repeat(ngram_updates, counts, axis=0)
        )

    def _cut(self, texts: pa.Array) -> _Windows:
        words, word_counts = split_words(fold_case(texts))
        unique_words, hashes, inverse_indices = words.without_closing_marks().distinct()
        window_counts = 1 + np.maximum(
            0, -(-(word_counts - self.window) // self.stride)
        )
        text_lengths = np.repeat(word_counts, window_counts)
        # Align the last window with the end of the text, so only texts shorter than a window need padding.
        positions = np.minimum(
            concat_ranges(0, window_counts) * self.stride,
            np.maximum(0, text_lengths - self.window),
        )
        positions = positions + np.arange(self.window)[:, None]
        positions = np.where(
            positions < text_lengths,
            positions + np.repeat(lengths_to_offsets(word_counts)[:-1], window_counts),
            -1,
        )
        word_rows = _lookup_vocabulary_indices(self.vocabulary, hashes)
        return _Windows(
            np.append(inverse_indices, -1)[positions],
            lengths_to_offsets(window_counts),
            word_rows,
            *_hash_char_ngrams(unique_words),
        )

    def _embed(self, windows: _Windows) -> np.ndarray:
        """Return the input embedding of each unique word, followed by a zero row for padding."""
        char_embeddings = sum_rows(
            self.ngram_vectors, windows.ngram_rows, windows.ngram_counts
        )
        char_embeddings /= np.sqrt(windows.ngram_counts, dtype=np.float32)[:, None]
        return np.pad(
            np.hstack([self.word_vectors[windows.word_rows], char_embeddings]),
            ((0, 1), (0, 0)),
        )

    def _window_logits(self, windows: _Windows, embeddings: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows.words, -(-windows.words.shape[1] // _WINDOWS_PER_PASS), axis=1
        )
        return np.concatenate(
            [
                self.network.logits(embeddings.take(batch, axis=0), batch >= 0)
                for batch in batches
            ]
        )


def fit_toxicity(
    sample: LabelledSample,
    *,
    window: int = 64,
    stride: int = 48,
    hidden: int = 12,
    steps: int = 240,
    rate: float = 0.02,
    seed: int = 0,
) -> TextClassifier:
    """Train a toxicity classifier on a bounded sample, using windows of ``window`` words every ``stride`` words.

    The first component of each embedding is initialized to a toxicity prior: how strongly that word or n-gram predicts
    a toxic document. The priors select the training windows for the first half of the steps, since an untrained network
    would select at random. Returns a constant classifier if the sample is missing either class.
    """
    if not 0 < stride <= window:
        raise ValueError(
            "stride must be from 1 to the window's length, so that windows cover the text"
        )
    if len(np.unique(sample.labels)) < 2:
        return ConstantClassifier.of(sample)
    rng = np.random.default_rng(seed)
    vocabulary, word_counts, ngram_counts = _count_documents(sample)
    word_vectors = _initial_vectors(word_counts)
    ngram_vectors = _initial_vectors(ngram_counts)
    word_vectors[-1] = 0
    network = AttentiveGru.random(2 * _VECTOR_SIZE, hidden, rng)
    model = ToxicityModel(
        vocabulary, word_vectors, ngram_vectors, network, window, stride
    )

    optimizer = Adam(network.parameters)
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    docs_per_class = min(_DOCUMENTS_PER_STEP // 2, *map(len, class_indices))
    for step in range(steps):
        batch = np.concatenate(
            [
                rng.choice(indices, docs_per_class, replace=False)
                for indices in class_indices
            ]
        )
        decayed_rate = rate * min(1, 2 - 2 * step / steps)
        model.learn(
            sample.texts.take(batch),
            sample.labels[batch],
            optimizer,
            decayed_rate,
            guided=2 * step < steps,
        )
    network.output_bias[:] += sample.prior_shift + np.log(
        len(class_indices[1]) / len(class_indices[0])
    )
    return model


def drop_toxic(
    docs: DataFrame, model: TextClassifier, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Each score depends only on the row's text."""
    return docs.filter(classifier_score(docs.sparkSession, model) < threshold)


def _hash_char_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets and their count per word. Prefixes of several lengths approximate the stem."""
    stem_buckets = np.column_stack(
        [words.prefixes(size).hashes() >> (64 - _NGRAM_BITS) for size in _STEM_SIZES]
    )
    positions = np.repeat(lengths_to_offsets(words.lengths)[:-1], len(_STEM_SIZES))
    buckets = np.insert(
        words.ngram_buckets(_NGRAM_SIZE, _NGRAM_BITS), positions, stem_buckets.ravel()
    )
    return buckets, words.lengths + len(_STEM_SIZES)


def _count_documents(
    sample: LabelledSample,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the per-label document frequencies of words and n-grams."""
    ngram_counts, hashes_by_label = np.zeros((2, 1 << _NGRAM_BITS), np.int32), ([], [])
    for row, label in enumerate(sample.labels):
        words, _ = split_words(fold_case(sample.texts[row : row + 1]))
        unique_words, hashes, _ = words.without_closing_marks().distinct()
        ngram_counts[label, _hash_char_ngrams(unique_words)[0]] += 1
        hashes_by_label[label].append(hashes)
    hashes_by_label = [np.sort(np.concatenate(hashes)) for hashes in hashes_by_label]
    unique_hashes, doc_counts = np.unique(
        np.concatenate(hashes_by_label), return_counts=True
    )
    vocabulary = unique_hashes[doc_counts >= _MIN_DOCUMENTS]
    word_counts = [
        np.bincount(
            _lookup_vocabulary_indices(vocabulary, hashes),
            minlength=len(vocabulary) + 1,
        )
        for hashes in hashes_by_label
    ]
    return vocabulary, np.array(word_counts), ngram_counts


def _initial_vectors(counts: np.ndarray) -> np.ndarray:
    """Initialize embeddings with a toxicity prior in the first component and zeros elsewhere.

    The prior is high only for features that occur in many documents, nearly all of them toxic.
    """
    doc_counts = counts.sum(axis=0)
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    pseudocount = _PRIOR_SURPRISE / -np.log(base_rate)
    excess_toxicity = (counts[1] - base_rate * doc_counts) / (
        (1 - base_rate) * (doc_counts + pseudocount)
    )
    embeddings = np.zeros((counts.shape[1], _VECTOR_SIZE), np.float32)
    embeddings[:, 0] = _TOXICITY_PRIOR_SCALE * np.maximum(excess_toxicity, 0) ** 4
    return embeddings


def _lookup_vocabulary_indices(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(vocabulary, hashes)
    return np.where(
        np.append(vocabulary, np.uint64(0))[indices] == hashes, indices, len(vocabulary)
    )
