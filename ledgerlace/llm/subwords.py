"""Binary text classifier: averaged character n-gram embeddings and a linear softmax (Joulin et al., 2017).

Each word is represented as a bag of n-grams, so an out-of-vocabulary word, such as a misspelling,
still gets the embeddings of the n-grams it shares with known words.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlace.llm.batches import unflatten_bytes, flatten_bytes, iter_slices
from ledgerlace.llm.words import split_words

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 22
N_BUCKETS = 1 << BUCKET_BITS
# Shorter texts are zero-padded to this many n-grams so that no single n-gram dominates the prediction.
MIN_GRAMS = 1_000

# The 64-bit golden ratio constant commonly used for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maps non-alphanumeric ASCII characters to spaces.
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class NgramBags:
    """The n-grams of a slice of texts, hashed into buckets and stored once per distinct word."""

    def __init__(self, texts: pa.BinaryArray):
        data, offsets = flatten_bytes(texts)
        words = split_words(
            pc.utf8_lower(
                unflatten_bytes(_SEPARATOR_TO_SPACE[data], offsets).view(pa.string())
            )
        )
        self.n_texts = len(texts)
        self._rows = words.rows.astype(np.int32)
        self._words = words.numbers
        self._buckets, self._sizes = _hash_ngrams(words.distinct)
        self._share = 1 / np.maximum(MIN_GRAMS, self._sum_by_text(self._sizes))

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's n-grams, including zero padding."""
        starts = np.cumsum(self._sizes) - self._sizes
        return self._share * self._sum_by_text(
            np.add.reduceat(bucket_values[self._buckets], starts)
        )

    def spread(
        self, text_values: np.ndarray, bucket_totals: np.ndarray, power: int = 1
    ) -> None:
        """Scatter-add ``text_values`` into ``bucket_totals`` in place, once per n-gram occurrence.

        Each value is divided by its text's padded n-gram count raised to ``power``.
        """
        word_totals = np.bincount(
            self._words,
            (text_values * self._share**power)[self._rows],
            len(self._sizes),
        )
        np.add.at(
            bucket_totals,
            self._buckets,
            np.repeat(word_totals.astype(bucket_totals.dtype), self._sizes),
        )

    def shares(
        self, bucket_to_column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, column, relative n-gram frequency)`` arrays, skipping buckets mapped to -1."""
        selected_ngrams = np.flatnonzero(bucket_to_column[self._buckets] >= 0)
        word_indices = np.searchsorted(np.cumsum(self._sizes), selected_ngrams, "right")
        ngrams_per_word = np.bincount(word_indices, minlength=len(self._sizes))
        ngram_counts = ngrams_per_word[self._words]
        offsets = (np.cumsum(ngrams_per_word) - ngrams_per_word)[self._words] - (
            np.cumsum(ngram_counts) - ngram_counts
        )
        ngram_indices = np.repeat(offsets, ngram_counts) + np.arange(ngram_counts.sum())
        row_starts = np.repeat(self._rows.astype(np.int64) * N_BUCKETS, ngram_counts)
        flat_indices, frequencies = np.unique(
            row_starts
            + bucket_to_column[self._buckets[selected_ngrams]][ngram_indices],
            return_counts=True,
        )
        rows, columns = np.divmod(flat_indices, N_BUCKETS)
        return rows, columns, frequencies * self._share[rows]

    def _sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, word_values[self._words], self.n_texts)


def _hash_ngrams(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and per-word n-gram counts, padding each word with a space on both sides."""
    joined_words = b" ".join([b"", *words.to_pylist(), b""]).decode()
    code_points = np.frombuffer(
        (joined_words + " " * LONGEST_GRAM).encode("utf-32-le"), np.uint32
    )
    word_indices = np.cumsum(code_points == 32, dtype=np.int32) - 1
    n_starts = len(joined_words) - 1
    buckets = np.full((n_starts, LONGEST_GRAM - SHORTEST_GRAM + 1), -1, np.int32)
    hashes = np.zeros(n_starts, np.uint64)
    for length in range(1, LONGEST_GRAM + 1):
        hashes = (hashes + code_points[length - 1 :][:n_starts]) * _HASH_MULTIPLIER
        if length >= SHORTEST_GRAM:
            is_within_word = (
                word_indices[:n_starts] == word_indices[length - 2 :][:n_starts]
            )
            column = buckets[:, length - SHORTEST_GRAM]
            np.copyto(column, hashes >> 64 - BUCKET_BITS, "unsafe", is_within_word)
    padded_lengths = pc.utf8_length(words.view(pa.string())).to_numpy() + 2
    ngram_counts = sum(
        np.maximum(0, padded_lengths - length + 1)
        for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1)
    )
    return buckets[buckets >= 0], ngram_counts


class SubwordModel(NamedTuple):
    """The ``embeddings`` of the active ``buckets`` (all others are zero) and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """Return each bucket's contribution to the logit margin of class 1 over class 0.

        The layer is linear, so it can be applied before averaging.
        """
        margins = np.zeros(N_BUCKETS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def probabilities(self, bags: NgramBags, bucket_margins: np.ndarray) -> np.ndarray:
        """Return the softmax probability of class 1 for each text."""
        return _sigmoid(bags.average(bucket_margins) + self.bias[1] - self.bias[0])


class TrainingConfig(NamedTuple):
    """Hyperparameters for training a :class:`SubwordModel`.

    A group-lasso ``penalty`` keeps an n-gram's embedding at zero unless several texts support it.
    Each of the ``passes`` therefore adds only the ``new_buckets`` with the largest gradients to the
    active set, then runs ``steps`` Adam updates on the active embeddings and the softmax layer jointly.
    The penalty is scaled by the square root of the number of texts. Its ``ridge`` term distributes a
    word's weight across all its n-grams.

    A misspelled word retains only some of its known n-grams. For robustness to this, every step
    reduces each text's mean embedding by a random fraction of up to ``fading``.
    """

    dimensions: int = 8
    penalty: float = 0.0015
    ridge: float = 0.01
    fading: float = 0.6
    passes: int = 5
    new_buckets: int = 500
    steps: int = 150
    learning_rate: float = 0.3


def fit_subword_model(
    texts: pa.BinaryArray, labels: np.ndarray, config: TrainingConfig
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer to 0/1 ``labels``. Training is deterministic."""
    row_slices = list(iter_slices(texts))
    bags = [NgramBags(texts[row_slice]) for row_slice in row_slices]
    weights = np.random.default_rng(0).normal(size=(config.dimensions, 2))
    log_prior = np.log([len(labels) - labels.sum() + 1, labels.sum() + 0.5])
    model = SubwordModel(
        np.zeros(0, int),
        np.zeros((0, config.dimensions)),
        _normalize_weights(weights),
        log_prior,
    )
    if len(np.unique(labels)) < 2:
        return model

    config = config._replace(penalty=config.penalty * np.sqrt(len(labels)))
    # Scale each n-gram feature by its L2 norm so that rare and common n-grams learn at similar rates.
    # Smoothing by one extra occurrence penalizes memorizing a long text through words unique to it.
    feature_norms = np.sqrt(
        _spread(bags, (np.ones(bag.n_texts) for bag in bags), power=2) + MIN_GRAMS**-2
    )
    for _ in range(config.passes):
        margins = model.bucket_margins()
        errors = (
            model.probabilities(bag, margins) - labels[row_slice]
            for bag, row_slice in zip(bags, row_slices)
        )
        gradient_magnitudes = np.abs(_spread(bags, errors)) / feature_norms
        gradient_magnitudes[model.buckets] = 0
        candidates = np.flatnonzero(gradient_magnitudes > config.penalty)
        selected_buckets = candidates[
            np.argsort(-gradient_magnitudes[candidates], kind="stable")[
                : config.new_buckets
            ]
        ]
        model = model._replace(
            buckets=np.concatenate([model.buckets, selected_buckets]),
            embeddings=np.pad(model.embeddings, [(0, len(selected_buckets)), (0, 0)]),
        )
        model = _optimize_model(
            model,
            _build_feature_matrix(bags, row_slices, model.buckets),
            labels,
            feature_norms[model.buckets],
            config,
        )
    return model


def _spread(
    bags: Sequence[NgramBags], values_per_bag: Iterable[np.ndarray], power: int = 1
) -> np.ndarray:
    bucket_totals = np.zeros(N_BUCKETS, np.float32)
    for bag, text_values in zip(bags, values_per_bag):
        bag.spread(text_values, bucket_totals, power)
    return bucket_totals


def _build_feature_matrix(
    bags: Sequence[NgramBags], row_slices: Sequence[slice], buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix with one row per text and one column per entry of ``buckets``."""
    bucket_to_column = np.full(N_BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    rows, columns, values = zip(*(bag.shares(bucket_to_column) for bag in bags))
    rows = [
        local_rows + row_slice.start for local_rows, row_slice in zip(rows, row_slices)
    ]
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


def _optimize_model(
    model: SubwordModel,
    feature_matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    feature_norms: np.ndarray,
    config: TrainingConfig,
) -> SubwordModel:
    """Minimize regularized cross-entropy with Adam, then prune near-zero embeddings."""
    rows, columns, values = feature_matrix
    values = values / feature_norms[columns]
    embeddings = model.embeddings * feature_norms[:, None]
    weights = model.weights.copy()
    bias = model.bias.copy()
    optimizers = (
        _AdamOptimizer(embeddings, 1.0),
        _AdamOptimizer(weights, 0.02),
        _AdamOptimizer(bias, 0.2),
    )
    rng = np.random.default_rng(0)
    for step in range(config.steps):
        weight_diff = weights[:, 1] - weights[:, 0]
        margins = np.bincount(
            rows, values * (embeddings @ weight_diff)[columns], len(labels)
        )
        noise_factors = 1 - config.fading * rng.random(len(labels))
        errors = _sigmoid(noise_factors * margins + bias[1] - bias[0]) - labels
        bucket_gradients = np.bincount(
            columns, values * (noise_factors * errors)[rows], len(embeddings)
        )
        embedding_norms = np.sqrt((embeddings**2).sum(axis=1, keepdims=True) + 0.01)
        gradients = (
            np.outer(bucket_gradients, weight_diff)
            + config.penalty
            * (embeddings / embedding_norms + config.ridge * embeddings),
            np.outer(embeddings.T @ bucket_gradients, [-1, 1]),
            errors.sum() * np.array([-1, 1]),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, config.learning_rate * (1 - step / config.steps))
        weights[:] = _normalize_weights(weights)
    is_active = np.linalg.norm(embeddings, axis=1) > 0.1
    return SubwordModel(
        model.buckets[is_active],
        (embeddings / feature_norms[:, None])[is_active],
        weights,
        bias,
    )


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) that updates one parameter array in place."""

    def __init__(self, params: np.ndarray, lr_multiplier: float):
        self._values, self._pace = params, lr_multiplier
        self._mean = self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.95 * self._square + 0.05 * gradient**2
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.95**self._steps)
        self._values -= (
            self._pace * learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    """Scale the softmax weights to a unit-norm class difference so they cannot offset the embedding penalty."""
    return weights / np.linalg.norm(weights[:, 1] - weights[:, 0])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
