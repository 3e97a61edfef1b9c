"""Exact top-k inner product search, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Each vector is summarized by its per-segment means and standard deviations, scaled by the square root of
the segment size. A summary has the same norm as its vector, and the distance between two summaries is a
lower bound on the distance between their vectors, so their inner product is an upper bound on the true
one. Candidates are pruned with coarse and then finer summaries, and only the remainder is scored exactly.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.vectors import (
    TILE_VALUES,
    rank_neighbors,
    filter_finite_vectors,
    smallest_k_indices,
    search_in_tiles,
)

# Just below 2^63: if the product of two norms is smaller, no partial sum of the inner product overflows.
_MAX_SAFE_PRODUCT = 9e18
# Placeholder for scores that overflow 64 bits, deferring the error until one is known to be in the top k.
_OVERFLOW_SENTINEL = 2**63 - 1
# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
# Tolerance relative to the product of the two norms, well above the rounding error of a bound.
_ROUNDING_MARGIN = 1e-9
# Number of top candidates per requested result that are scored early to raise the pruning threshold.
_SEED_CANDIDATES = 8


def quantize(df: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` of the finite vectors, mapping each component x to floor(scale * x).

    The integer values are stored as doubles, which represent them exactly at any magnitude.
    """

    def quantize_value(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(
            F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return filter_finite_vectors(df).withColumn(
        "embedding", F.transform("embedding", quantize_value)
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    segment_sizes: Sequence[int] = (16, 4, 2),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's exact top-k inner products as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs need ``vec_id`` and an integer-valued ``embedding``; see ``quantize``. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, and vectors that are null, empty
    or contain a null, are skipped; zero and very large vectors are included. The search fails only if a
    returned score overflows 64 bits. Only vectors of the same dimension are compared, and duplicate ids
    count once. Other columns are ignored, and empty input yields no rows.
    """

    def search(
        matrix: np.ndarray, query_batch: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        compute_scores = _make_exact_scorer(matrix)
        for query, candidates in zip(
            query_batch,
            prune_candidates(matrix, query_batch, k + 1, segment_sizes),
            strict=True,
        ):
            scores = compute_scores(candidates, query)
            top_indices = smallest_k_indices(-scores, k + 1)
            yield candidates[top_indices], scores[top_indices]

    neighbors = search_in_tiles(
        filter_finite_vectors(vectors),
        filter_finite_vectors(queries),
        search,
        "long",
        tile_values,
    )
    error_message = F.format_string(
        "The inner product of %d and %d does not fit 64 bits.", "query_id", "vec_id"
    )
    checked_score = F.when(
        F.abs("score") < _OVERFLOW_SENTINEL, F.col("score")
    ).otherwise(F.raise_error(error_message))
    return rank_neighbors(neighbors, F.desc("score"), k).withColumn(
        "score", checked_score
    )


def _make_exact_scorer(
    matrix: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that scores rows against a query, using int64 where safe and arbitrary precision otherwise."""

    def to_int64_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(vectors.astype(np.float64, copy=False), axis=1).clip(
            min=1
        )
        return (
            np.where(norms[:, None] < _MAX_SAFE_PRODUCT, vectors, 0).astype(np.int64),
            norms,
        )

    int_matrix, norms = to_int64_with_norms(matrix)

    def compute_scores(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
        (int_query,), (query_norm,) = to_int64_with_norms(query[None])
        scores = int_matrix[candidates] @ int_query
        for idx in np.flatnonzero(norms[candidates] * query_norm >= _MAX_SAFE_PRODUCT):
            exact_score = sum(
                int(x) * int(y)
                for x, y in zip(matrix[candidates[idx]], query, strict=True)
            )
            scores[idx] = max(-_OVERFLOW_SENTINEL, min(exact_score, _OVERFLOW_SENTINEL))
        return scores

    return compute_scores


def compute_segment_stats(matrix: np.ndarray, segment_size: int) -> np.ndarray:
    """Return each row's scaled segment means, followed by its scaled segment standard deviations."""
    starts = np.arange(0, matrix.shape[1], segment_size)
    sizes = np.diff(starts, append=matrix.shape[1])
    means = np.add.reduceat(matrix, starts, axis=1) / sizes
    sum_sq_deviations = np.add.reduceat(
        np.square(matrix - np.repeat(means, sizes, axis=1)), starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_deviations)])


def prune_candidates(
    matrix: np.ndarray, query_batch: np.ndarray, k: int, segment_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each query, yield the ascending indices of rows whose upper bounds could reach its top k, including ties."""
    matrix, query_batch = matrix.astype(np.float64, copy=False), query_batch.astype(
        np.float64, copy=False
    )
    levels = [
        (compute_segment_stats(matrix, size), compute_segment_stats(query_batch, size))
        for size in segment_sizes
    ]
    margins = (
        _ROUNDING_MARGIN
        * np.linalg.norm(query_batch, axis=1)
        * np.linalg.norm(matrix, axis=1).max()
    )
    for idx, query in enumerate(query_batch):
        candidates = np.arange(len(matrix))
        threshold = -np.inf
        for stats, query_stats in levels:
            if len(candidates) <= _SEED_CANDIDATES * k:
                break
            # While most rows remain, gathering them costs more than computing bounds for all rows.
            is_selective = 4 * len(candidates) < len(matrix)
            bounds = (
                stats[candidates] @ query_stats[idx]
                if is_selective
                else (stats @ query_stats[idx])[candidates]
            )
            seed_candidates = candidates[
                np.argpartition(bounds, -_SEED_CANDIDATES * k)[-_SEED_CANDIDATES * k :]
            ]
            threshold = max(
                threshold, np.partition(matrix[seed_candidates] @ query, -k)[-k]
            )
            candidates = candidates[bounds >= threshold - margins[idx]]
        yield candidates
