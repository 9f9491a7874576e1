"""A linear softmax over averaged subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Each word is represented by its character n-grams plus the word itself, all hashed to rows of an
embedding table. An unseen misspelling therefore shares most of its rows with the known word.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from bolsamart.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    row_sums,
    hash_sequences,
)
from bolsamart.llm.words import (
    NOT_ALPHANUMERIC,
    SPACE,
    Words,
    split_in_chunks,
    split_words,
)

NUM_BUCKETS = 2**21
NGRAM_LENGTHS = range(3, 7)
# Number of zero vectors added to every bag, so that a single n-gram cannot dominate a short text.
PADDING = 3000

_WORDS_PER_CHUNK = 20_000
# Each training stage selects an active set of buckets, then takes gradient steps on only those.
_STAGES, _STEPS_PER_STAGE = 8, 20
# Effect size (change in log odds per occurrence) at which a bucket's penalty is halved.
_EFFECT_THRESHOLD = 0.005
_EMBEDDING_RATE = PADDING / 30
_OUTPUT_RATE = 0.01
_BIAS_RATE = 0.1


def _hash_subwords(
    words: pa.Array, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened subword buckets and per-word offsets. Spaces mark the word boundaries."""
    data, offsets = get_bytes_and_offsets(words)
    delimited_text = str(np.insert(data, offsets, SPACE), errors="replace").lower()
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), "<u4")
    spaces = np.flatnonzero(code_points == SPACE)
    num_positions = len(code_points) - 1
    max_lengths = np.repeat(spaces[1:] + 1, np.diff(spaces)) - np.arange(num_positions)
    code_points = np.pad(code_points, (0, NGRAM_LENGTHS[-1]))

    buckets = np.zeros((num_positions, len(NGRAM_LENGTHS) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    hashes = np.zeros(num_positions, np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = hash_sequences(
            [hashes + code_points[length - 1 :][:num_positions]], num_positions
        )
        if length in NGRAM_LENGTHS:
            column = NGRAM_LENGTHS.index(length)
            buckets[:, column], is_valid[:, column] = (
                hashes % NUM_BUCKETS,
                max_lengths >= length,
            )
    buckets[spaces[:-1], -1], is_valid[spaces[:-1], -1] = (
        word_hashes % NUM_BUCKETS,
        True,
    )
    return buckets[is_valid], lengths_to_offsets(
        row_sums(is_valid.ravel(), spaces * buckets.shape[1])
    )


@dataclass(frozen=True)
class SubwordBags:
    """Bag-of-subwords features for a batch of texts.

    Attributes:
        parts: Bucket ids and offsets for the distinct `words`, in chunks of bounded size.
        sizes: Padded subword count of each text, used as the denominator of its average.
    """

    words: Words
    parts: list[tuple[np.ndarray, np.ndarray]]
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build the bags for `texts`, treating nulls as empty."""
        words = split_in_chunks(
            texts, lambda chunk: split_words(chunk, NOT_ALPHANUMERIC)
        )
        hashes = words.distinct_hashes()
        starts = range(0, len(words.distinct) + 1, _WORDS_PER_CHUNK)
        slices = (slice(start, start + _WORDS_PER_CHUNK) for start in starts)
        parts = [
            _hash_subwords(words.distinct[chunk], hashes[chunk]) for chunk in slices
        ]
        subword_counts = np.concatenate([np.diff(offsets) for _, offsets in parts])
        return cls(
            words, parts, row_sums(subword_counts[words.codes], words.bounds) + PADDING
        )

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket `values` over each text's bag."""
        word_sums = np.concatenate(
            [row_sums(values[ids], offsets) for ids, offsets in self.parts]
        )
        return row_sums(word_sums[self.words.codes], self.words.bounds) / self.sizes

    def gradient(self, average_grad: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate a gradient from the per-text averages to the per-bucket values."""
        occurrence_grad = np.repeat(average_grad / self.sizes, self.words.counts)
        word_grad = np.bincount(
            self.words.codes, occurrence_grad, len(self.words.distinct)
        )
        bucket_grad = np.zeros(num_buckets)
        for chunk_idx, (ids, offsets) in enumerate(self.parts):
            chunk_grad = word_grad[chunk_idx * _WORDS_PER_CHUNK :][:_WORDS_PER_CHUNK]
            np.add.at(bucket_grad, ids, np.repeat(chunk_grad, np.diff(offsets)))
        return bucket_grad

    def restricted(self, active_buckets: np.ndarray) -> SubwordBags:
        """Return the bags filtered to `active_buckets`, with those buckets reindexed from 0."""
        index_map = np.full(NUM_BUCKETS, -1, np.int32)
        index_map[active_buckets] = np.arange(len(active_buckets))
        reindexed = ((index_map[ids], offsets) for ids, offsets in self.parts)
        parts = [
            (ids[ids >= 0], lengths_to_offsets(row_sums(ids >= 0, word_offsets)))
            for ids, word_offsets in reindexed
        ]
        is_active = np.concatenate([np.diff(offsets) > 0 for _, offsets in parts])[
            self.words.codes
        ]
        codes = self.words.codes[is_active]
        offsets = lengths_to_offsets(row_sums(is_active, self.words.bounds))
        return SubwordBags(
            replace(self.words, codes=codes, bounds=offsets), parts, self.sizes
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, i.e. the two-class softmax for logits that differ by `margins`."""
    return np.exp(-np.logaddexp(0, -margins))


class _Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with one step size per row."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, params: np.ndarray, learning_rate: float) -> None:
        self._values, self._rate = params, learning_rate
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(
        self, gradient: np.ndarray, lr_scale: float, penalty: np.ndarray | float = 0.0
    ) -> None:
        """Take a gradient step, then apply group soft-thresholding to each row using `penalty`."""
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        squared_norm = np.square(gradient).sum(axis=-1, keepdims=True)
        self._square += (1 - self._SQUARE_DECAY) * (squared_norm - self._square)
        scale = np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._steps))
        step_size = lr_scale * self._rate / (scale + 1e-30)
        self._values -= step_size * self._mean / (1 - self._MEAN_DECAY**self._steps)
        norms = np.linalg.norm(self._values, axis=-1, keepdims=True) + 1e-30
        self._values *= np.maximum(1 - step_size * penalty / norms, 0)


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary text classifier over subword embeddings.

    Attributes:
        buckets: Sorted ids of the buckets stored in `embeddings`. All other embeddings are zero.
        output: The softmax weights, with a row per class.
        bias: The softmax bias per class.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        embedding_dim: int = 8,
        sparsity: float = 0.25,
    ) -> SubwordClassifier:
        """Jointly train the embeddings and the softmax layer on texts labeled 0 or 1.

        Subword features far outnumber the training examples, so a group lasso penalty keeps an
        embedding at zero unless its gradient exceeds `sparsity` times the level expected by chance.
        The penalty decays as an embedding's effect grows, to avoid shrinking informative features.
        """
        output = np.random.default_rng(0).normal(size=(2, embedding_dim)) / np.sqrt(
            2 * embedding_dim
        )
        bias = np.log(np.bincount(labels, minlength=2) + 1.0)
        model = cls(np.empty(0, np.int64), np.empty((0, embedding_dim)), output, bias)
        if len(set(labels.tolist())) < 2:
            return model
        bags = SubwordBags.of(texts)
        subword_weight = np.mean(1 / bags.sizes)
        mean_counts = (
            bags.gradient(np.full(len(labels), 1 / len(labels)), NUM_BUCKETS)
            / subword_weight
        )
        penalties = (
            sparsity
            * subword_weight
            * (1 + np.sqrt(mean_counts))
            / np.sqrt(len(labels))
        )
        for stage in range(_STAGES):
            gradient = bags.gradient(
                (model._of_bags(bags) - labels) / len(labels), NUM_BUCKETS
            )
            buckets = np.union1d(
                model.buckets, np.flatnonzero(np.abs(gradient) > penalties)
            )
            embeddings = np.zeros((len(buckets), embedding_dim))
            embeddings[np.searchsorted(buckets, model.buckets)] = model.embeddings
            model = replace(model, buckets=buckets, embeddings=embeddings)
            effects = np.abs(model._margins()) * subword_weight
            adaptive_penalties = penalties[buckets] / (1 + effects / _EFFECT_THRESHOLD)
            model._descend(
                bags.restricted(buckets),
                labels,
                adaptive_penalties,
                1 - stage / _STAGES,
            )
            is_nonzero = embeddings.any(axis=1)
            model = replace(
                model, buckets=buckets[is_nonzero], embeddings=embeddings[is_nonzero]
            )
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of class 1 for each text."""
        return self._of_bags(SubwordBags.of(texts))

    def _margins(self) -> np.ndarray:
        """Return each bucket's logit margin.

        Averaging commutes with the output layer, so only this scalar needs to be averaged.
        """
        return self.embeddings @ (self.output[1] - self.output[0])

    def _of_bags(self, bags: SubwordBags) -> np.ndarray:
        margins = np.zeros(NUM_BUCKETS, np.float32)
        margins[self.buckets] = self._margins()
        return _sigmoid(bags.averages(margins) + self.bias[1] - self.bias[0])

    def _descend(
        self,
        bags: SubwordBags,
        labels: np.ndarray,
        penalties: np.ndarray,
        initial_lr_scale: float,
    ) -> None:
        """Minimize cross-entropy in place. `bags` must be restricted to this model's buckets."""
        embedding_optimizer = _Adam(self.embeddings, _EMBEDDING_RATE)
        output_optimizer = _Adam(self.output, _OUTPUT_RATE)
        bias_optimizer = _Adam(self.bias, _BIAS_RATE)
        signs = np.array([-1.0, 1.0])
        for lr_scale in np.linspace(
            initial_lr_scale, initial_lr_scale / 4, _STEPS_PER_STAGE
        ):
            direction = signs @ self.output
            predictions = _sigmoid(bags.averages(self._margins()) + signs @ self.bias)
            errors = (predictions - labels) / len(labels)
            bucket_grad = bags.gradient(errors, len(self.buckets))
            output_optimizer.step(
                np.outer(signs, bucket_grad @ self.embeddings), lr_scale
            )
            bias_optimizer.step(signs * errors.sum(), lr_scale)
            shrinkage = penalties[:, None] * np.linalg.norm(direction)
            embedding_optimizer.step(
                np.outer(bucket_grad, direction), lr_scale, shrinkage
            )
