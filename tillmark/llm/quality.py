"""Text quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is represented by the
average of its feature embeddings, from which a softmax layer predicts the label. The embeddings and the softmax layer
are trained jointly by stochastic gradient descent.
See Joulin et al. (2017), "Bag of Tricks for Efficient Text Classification".
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import lengths_to_offsets, splitmix64, sum_runs
from tillmark.llm.gru import sigmoid
from tillmark.llm.labelled import ConstantClassifier, LabelledSample, TextClassifier
from tillmark.llm.words import split_words

_NGRAM_SIZES = (3, 5)
_BUCKET_BITS = 19
_END_OF_TEXT_ID = 1
_MAX_STEP_SIZE = 1.0
_MAX_EPOCHS = 100


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch of texts. Case is preserved because it is a strong quality signal.

    Each word contributes three equally weighted components: the word itself, its bigram with the previous word, and
    the mean of its character n-grams. An end-of-text marker counts as one extra word, so that the average can
    distinguish short texts from long ones.
    """

    words_per_text: np.ndarray
    occurrences: np.ndarray
    pairs: np.ndarray
    words: np.ndarray
    ngrams: list[np.ndarray]
    ngrams_per_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words, counts = split_words(texts)
        unique_words, hashes, occurrences = words.distinct()
        prev_hashes = np.roll(hashes[occurrences], 1)
        prev_hashes[lengths_to_offsets(counts)[:-1][counts > 0]] = 0
        # Hashing the difference maps all immediate repeats to one bucket, so repetition generalizes across words.
        bigrams = _hash_to_bucket(splitmix64(hashes[occurrences] - prev_hashes))
        ngrams = [
            unique_words.ngram_buckets(size, _BUCKET_BITS) for size in _NGRAM_SIZES
        ]
        return cls(
            counts,
            occurrences,
            bigrams,
            _hash_to_bucket(hashes),
            ngrams,
            unique_words.lengths,
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the weighted average of ``bucket_values`` over the features of each text."""
        ngram_sums = sum_runs(
            sum(bucket_values[buckets] for buckets in self.ngrams), self.ngrams_per_word
        )
        word_values = bucket_values[self.words] + ngram_sums / (
            len(self.ngrams) * self.ngrams_per_word
        )
        sums = sum_runs(
            word_values[self.occurrences] + bucket_values[self.pairs],
            self.words_per_text,
        )
        return (sums / 3 + bucket_values[_END_OF_TEXT_ID]) / (self.words_per_text + 1)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of a single text and their weights in ``average``."""
        word_counts = np.bincount(self.occurrences, minlength=len(self.words))
        ngram_weights = np.repeat(
            word_counts / (len(self.ngrams) * self.ngrams_per_word),
            self.ngrams_per_word,
        )
        all_buckets = np.concatenate(
            [[_END_OF_TEXT_ID], self.words, self.pairs, *self.ngrams]
        )
        weights = np.concatenate(
            [
                [3],
                word_counts,
                np.ones(len(self.pairs)),
                *[ngram_weights] * len(self.ngrams),
            ]
        )
        buckets, indices = np.unique(all_buckets, return_inverse=True)
        return buckets.astype(np.int32), (
            np.bincount(indices, weights) / weights.sum()
        ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per hash bucket and a softmax output layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts without words use only the end-of-text marker."""
        return sigmoid(
            _Features.of(texts).average(self._log_odds) + self.bias[1] - self.bias[0]
        )

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Per-bucket log-odds. Averaging and the output layer are both linear, so one scalar per bucket suffices."""
        return (self.vectors @ (self.output[1] - self.output[0])).astype(np.float64)


def fit_quality(
    sample: LabelledSample,
    *,
    dimensions: int = 8,
    updates: int = 25_000,
    rate: float = 2.0,
    seed: int = 0,
) -> TextClassifier:
    """Train on a bounded sample, one document per update, with a learning rate that decays linearly to zero.

    Return a constant classifier if the sample does not contain both labels.
    """
    if len(np.unique(sample.labels)) < 2:
        return ConstantClassifier.of(sample)
    rng = np.random.default_rng(seed)
    num_docs = len(sample.labels)
    bags = [_Features.of(sample.texts[row : row + 1]).bag() for row in range(num_docs)]
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    updates = min(updates, _MAX_EPOCHS * num_docs)
    order = np.concatenate(
        [rng.permutation(num_docs) for _ in range(-(-updates // num_docs))]
    )[:updates]
    for step, row in enumerate(order):
        buckets, weights = bags[row]
        feature_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ feature_embeddings
        error = _softmax(output_weights @ doc_embedding)
        error[sample.labels[row]] -= 1
        # Short texts have large gradients, so clip the step size to bound the change in this text's logits.
        logit_sensitivity = (
            weights @ weights * np.sum(output_weights**2)
            + doc_embedding @ doc_embedding
        )
        error *= min(rate * (1 - step / updates), _MAX_STEP_SIZE / logit_sensitivity)
        embeddings[buckets] = feature_embeddings - np.outer(
            weights, error @ output_weights
        )
        output_weights -= np.outer(error, doc_embedding)
    return QualityModel(embeddings, output_weights, np.array([0, sample.prior_shift]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
