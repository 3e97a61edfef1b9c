"""NumPy routines that run inside the toxicity classifier's tasks: term hashing and per-shard model fitting."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BUCKET_BITS = 22
_STEM_LENGTH = 5
# Odd 64-bit multipliers: the base of the polynomial word hash, and the mixing constant applied afterwards.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9
_MAX_BMP_CODE_POINT = 0xFFFF
_WINDOW_CHARS = 2**17
_UP_TO_LAST_SEPARATOR = re.compile(r".*[\W_]", re.DOTALL)
# An estimated prior above this means the terms do not separate the positives from the corpus.
_MAX_PLAUSIBLE_PRIOR = 0.5
# Underestimating the prior misclassifies unlabelled positives, so this relative margin and a standard error are added.
_PRIOR_MARGIN = 0.05
_RANKING_STEPS = 100
# Regularization strengths, relative to one positive example's contribution to the risk.
_L1, _L2 = 0.1, 0.01
_LEARNING_RATE = 0.2
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.999


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def only(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by ``row_mask``, reindexed from zero."""
        mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        return SparseRows(
            int(row_mask.sum()),
            new_indices[self.rows[mask]],
            self.columns[mask],
            self.values[mask],
        )

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


class TermHasher:
    """Hashing vectorizer for batches of texts. Terms are lowercased words and their five-character prefixes."""

    def __init__(self):
        self._in_word = np.array(
            [chr(code_point).isalnum() for code_point in range(_MAX_BMP_CODE_POINT + 1)]
        )
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def count(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the term frequencies by text and hash bucket, and the word count of each text.

        Long texts are hashed one window at a time to bound the size of the working arrays.
        """
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        n_words = np.zeros(len(texts), np.int64)
        for rows, chunks in _iter_text_windows(texts):
            new_keys, chunk_word_counts = self._cells(rows, chunks)
            np.add.at(n_words, rows, chunk_word_counts)
            if len(keys):
                keys, inverse = np.unique(
                    np.append(keys, new_keys), return_inverse=True
                )
                counts = np.bincount(
                    inverse, np.append(counts, np.ones(len(new_keys)))
                ).astype(np.int64)
            else:
                keys, counts = np.unique(new_keys, return_counts=True)
        return (
            SparseRows(
                len(texts), keys >> BUCKET_BITS, keys & (2**BUCKET_BITS - 1), counts
            ),
            n_words,
        )

    def _cells(
        self, rows: list[int], chunks: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a packed (row, bucket) key for each term occurrence, and the word count of each chunk."""
        code_points = np.frombuffer(
            f" {' '.join(chunks)} ".encode("utf-32-le"), np.uint32
        )
        boundaries = np.flatnonzero(
            np.diff(self._in_word.take(code_points, mode="clip"))
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        n_words = np.diff(
            np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in chunks]))
        )
        rows = np.repeat(rows, n_words)

        long_words = np.flatnonzero(ends - starts > _STEM_LENGTH)
        rows = np.append(rows, rows[long_words])
        ends = np.append(ends, starts[long_words] + _STEM_LENGTH)
        buckets = self._buckets(
            code_points, np.append(starts, starts[long_words]), ends
        )
        return rows << BUCKET_BITS | buckets, n_words

    def _buckets(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each code point range (start, end] to a bucket, using differences of polynomial prefix sums."""
        if len(code_points) > len(self._powers):
            self._powers = np.cumprod(np.full(len(code_points), _BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(len(code_points), pow(_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = code_points * self._powers[: len(code_points)]
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[
            starts
        ]
        return (((hashes ^ (hashes >> 32)) * _MIXER) >> (64 - BUCKET_BITS)).view(
            np.int64
        )


def _iter_text_windows(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Yield batches of row indices and lowercased chunks, split at word boundaries unless one word fills a chunk."""
    rows, chunks, n_chars = [], [], 0
    for row, text in enumerate(texts.fill_null("").to_pylist()):
        start = 0
        while start < len(text):
            end = start + _WINDOW_CHARS
            if end < len(text) and (
                boundary_match := _UP_TO_LAST_SEPARATOR.match(text, start, end)
            ):
                end = boundary_match.end()
            rows.append(row)
            chunks.append(text[start:end].lower())
            start, n_chars = end, n_chars + len(chunks[-1])
            if n_chars >= 2 * _WINDOW_CHARS:
                yield rows, chunks
                rows, chunks, n_chars = [], [], 0
    if rows:
        yield rows, chunks


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient for minimizing the non-negative PU risk, with respect to each example's margin.

    The negative-class risk is estimated as the risk on unlabelled examples minus ``prior`` times that on
    positives. An estimate below zero indicates overfitting, so it is increased by gradient ascent instead of
    being minimized (Kiryo, Niu, du Plessis and Sugiyama, 2017). Uses logistic loss.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    probabilities = sigmoid(margins)
    if np.sum(negative_weights * np.logaddexp(0, margins)) < 0:
        return -negative_weights * probabilities
    return negative_weights * probabilities + positive_weights * (probabilities - 1)


def fit_weights(
    examples: SparseRows,
    is_positive: np.ndarray,
    n_terms: int,
    prior: float,
    n_steps: int,
) -> np.ndarray:
    """Fit with Adam and learning rate decay, and return the non-negative term weights followed by the intercept.

    The intercept is capped at the prior log-odds: a text with none of the terms cannot be more likely positive than average.
    """
    prior_log_odds = math.log(prior / (1 - prior))
    weights = np.append(np.zeros(n_terms), prior_log_odds)
    momentum = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    penalty = prior / is_positive.sum()
    for step in range(1, n_steps + 1):
        margin_grads = compute_risk_gradients(
            examples.times(weights) + weights[-1], is_positive, prior
        )
        gradient = np.append(
            examples.column_sums(margin_grads, n_terms)
            + penalty * (_L1 + _L2 * weights[:-1]),
            margin_grads.sum(),
        )
        momentum += (1 - _MOMENTUM) * (gradient - momentum)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        direction = (
            momentum
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / (n_steps + 1)) * direction
        weights[:-1].clip(min=0, out=weights[:-1])
        weights[-1] = min(weights[-1], prior_log_odds)
    return weights


def estimate_prior(
    examples: SparseRows, is_positive: np.ndarray, n_terms: int, min_prior: float
) -> float:
    """Estimate the positive fraction of the unlabelled examples, at least ``min_prior``, without negative labels.

    Almost no negatives score above a high enough threshold, so the fraction of unlabelled examples above it is
    the prior times the fraction of positives above it (Garg, Wu, Smola, Balakrishnan and Lipton, 2021). Each
    half of the positives is scored by a model trained on the other half, to avoid inflated scores. Falls back
    to ``min_prior`` if the positives cannot be separated from the unlabelled examples.
    """
    positives = np.flatnonzero(is_positive)
    fold_fractions = []
    if len(positives) < 2:
        return min_prior
    for held_out in (positives[::2], positives[1::2]):
        train_mask = ~np.isin(np.arange(examples.n_rows), held_out)
        train_set = _select_top_terms(
            examples.only(train_mask), is_positive[train_mask], n_terms
        )
        margins = examples.times(
            fit_weights(
                train_set, is_positive[train_mask], n_terms, min_prior, _RANKING_STEPS
            )
        )
        unlabelled = np.sort(margins[~is_positive])
        fold_fractions.append(
            1
            - np.searchsorted(unlabelled, margins[held_out][margins[held_out] > 0])
            / len(unlabelled)
        )
    # Negatives above a threshold only bias its estimate upward, so take the minimum. Skip thresholds that few
    # positives reach, because their noisy estimates could be the lowest by chance.
    unlabelled_fractions = np.sort(np.concatenate(fold_fractions))
    estimates = (
        unlabelled_fractions
        * len(positives)
        / np.arange(1, len(unlabelled_fractions) + 1)
    )
    prior = estimates[len(estimates) // 2 :].min(initial=1.0) * (
        1 + _PRIOR_MARGIN + 1 / math.sqrt(len(positives))
    )
    return max(min_prior, prior) if prior < _MAX_PLAUSIBLE_PRIOR else min_prior


def _select_top_terms(
    examples: SparseRows, is_positive: np.ndarray, n_terms: int
) -> SparseRows:
    """Restrict the examples to the most discriminative terms that together make up half of the total term score.

    The vocabulary was selected using all positives. Rare terms that a few of them share by chance would
    therefore leak labels and rank even held-out positives above unlabelled ones.
    """
    binarized = examples._replace(values=np.ones(len(examples.values)))
    positive_freq, unlabelled_freq = (
        binarized.column_sums(mask / mask.sum(), n_terms)
        for mask in (is_positive, ~is_positive)
    )
    smoothing = 1 / is_positive.sum()
    scores = (
        positive_freq
        * np.log((positive_freq + smoothing) / (unlabelled_freq + smoothing))
    ).clip(min=0)
    order = np.argsort(scores, kind="stable")
    is_selected = np.isin(
        examples.columns, order[np.cumsum(scores[order]) > scores.sum() / 2]
    )
    return SparseRows(examples.n_rows, *(array[is_selected] for array in examples[1:]))
