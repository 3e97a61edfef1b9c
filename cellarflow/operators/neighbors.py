"""Approximate nearest neighbor search over sparse, non-negative vectors, linear in the vector count.

Similar vectors share high-weight features. Each vector gets one block assignment for each of its
top features. The assignments are sorted by that feature, then by the vector's other top features,
and split into equal-sized blocks. Exact cosine similarity is computed within each block. A common
feature or many duplicate vectors only produce more blocks, so they do not cause skew.

Quality is evaluated against the exact neighbors of a few probe vectors. If it is below target, the
search is retried with more assignments per vector and then with larger blocks, and raises if no
setting meets the target. On large inputs, each search width is first evaluated on just the blocks
that contain probes, so the full set of vectors is shuffled only for a width that passes.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarflow import kernels
from cellarflow.functions.stars import round_score
from cellarflow.operators.ranking import number_rows, top_per_group
from cellarflow.session import choose_task_count
from cellarflow.workspace import Scratch, materialize_and_free_shuffles

logger = logging.getLogger(__name__)

# Search widths as (assignments per vector, block size multiplier), in the order they are tried.
_WIDTHS = ((4, 1), (8, 1), (16, 1), (32, 2), (64, 4), (128, 8), (256, 16))
_BLOCK_ASSIGNMENTS_PER_TASK = 50_000
_SORT_FEATURES = 3
_N_PROBES = 200
# Run a trial search first if the probes' blocks hold at most this fraction of all assignments.
_TRIAL_FRACTION = 0.25
# Packed terms are delta-encoded feature indices, one byte per occurrence. This escape byte
# advances the index without emitting an occurrence.
_SKIP = 255


def find_nearest_neighbors(
    vectors: DataFrame,
    k: int,
    min_quality: float = 0.92,
    min_coverage: float = 0.98,
    block_size: int = 256,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Return up to k neighbors with positive cosine similarity per unit vector (``id``, ``indices``, ``values``).

    ``min_quality`` is the required sum of returned similarities as a fraction of the exact top-k sum.
    ``min_coverage`` is the required fraction of vectors with results among those that have any neighbor.

    Pass ``weights`` if the values are integer ``counts`` (an extra column) times per-feature weights,
    L2-normalized. With ascending indices, vectors are then shuffled at just over one byte per occurrence.
    """
    with Scratch(vectors.sparkSession) as scratch:
        vectors = scratch.materialize(vectors).filter(F.size("indices") > 0)
        payload = vectors if weights is None else scratch.stage(_packed(vectors))
        vectors, weights = vectors.select("id", "indices", "values"), (
            None if weights is None else np.array(weights)
        )
        probes = vectors.orderBy(F.xxhash64("id"), "id").limit(_N_PROBES).toArrow()
        is_probe = F.col("id").isin(probes["id"].to_pylist())
        n_vectors = vectors.count()
        exact_sum, n_expected = _summarize_neighbor_lists(
            _find_exact_neighbors(vectors, probes, k, block_size)
        )
        for n_assignments, multiplier in _WIDTHS:
            n_tasks = choose_task_count(
                vectors.sparkSession,
                n_vectors * n_assignments / _BLOCK_ASSIGNMENTS_PER_TASK,
            )
            blocks = _blocks(vectors, n_assignments, block_size * multiplier)
            scopes = [blocks]
            if _N_PROBES * block_size * multiplier <= _TRIAL_FRACTION * n_vectors:
                scopes.insert(
                    0,
                    blocks.join(
                        F.broadcast(blocks.filter(is_probe).drop("id")),
                        "block",
                        "left_semi",
                    ),
                )
            for scope in scopes:
                neighbors = materialize_and_free_shuffles(
                    _search_blocks(payload, scope, weights, k, n_tasks)
                )
                approx_sum, n_covered = _summarize_neighbor_lists(
                    neighbors.filter(is_probe)
                )
                summary = f"{n_covered} of {n_expected} probes have a list, with a cosine sum of {approx_sum:g}"
                summary += f" of {exact_sum:g}."
                logger.info(summary)
                if (
                    approx_sum < min_quality * exact_sum
                    or n_covered < min_coverage * n_expected
                ):
                    break
            else:
                return neighbors.select("id", "rank_no", "neighbor_id", "cosine")
    raise RuntimeError(f"Even the widest search falls short: {summary}")


def _packed(vectors: DataFrame) -> DataFrame:
    """Return each vector's ``id`` and its feature occurrences, delta-encoded in the binary ``terms`` column."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = kernels.flatten_lists(batch["indices"])
            sizes = kernels.list_lengths(batch["indices"])
            deltas, ends = np.diff(indices, prepend=0), np.cumsum(sizes)
            deltas[ends - sizes] = indices[ends - sizes]
            n_skips, remainders = np.divmod(deltas, _SKIP)
            offsets = np.append(
                0, np.cumsum(n_skips + kernels.flatten_lists(batch["counts"]))
            )
            encoded = np.zeros(offsets[-1], np.uint8)
            encoded[kernels.concat_ranges(offsets[:-1], n_skips)] = _SKIP
            encoded[offsets[:-1] + n_skips] = remainders
            terms = [part.tobytes() for part in np.split(encoded, offsets[ends[:-1]])]
            yield pa.record_batch({"id": batch["id"], "terms": terms})

    schema = StructType([vectors.schema["id"]]).add("terms", "binary")
    return vectors.select("id", "indices", "counts").mapInArrow(pack_batches, schema)


def _unpack_to_dense(block: pa.Table, weights: np.ndarray) -> np.ndarray:
    """Decode a block's packed vectors into the matrix that ``_to_dense`` returns for unpacked vectors."""
    terms = block["terms"].to_pylist()
    encoded = np.frombuffer(b"".join(terms), np.uint8)
    sizes = np.array([len(packed) for packed in terms])
    rows = np.repeat(np.arange(len(block)), sizes)
    decoded = np.cumsum(encoded, dtype=np.int64)
    decoded -= np.append(0, decoded)[np.cumsum(sizes) - sizes][rows]
    flat_indices, counts = np.unique(
        (rows * len(weights) + decoded)[encoded != _SKIP], return_counts=True
    )
    rows, indices = np.divmod(flat_indices, len(weights))
    features, columns = np.unique(indices, return_inverse=True)
    values = counts * weights[indices]
    matrix = np.zeros((len(block), len(features)))
    matrix[rows, columns] = values / np.sqrt(np.bincount(rows, values * values))[rows]
    return matrix


def _blocks(vectors: DataFrame, n_assignments: int, block_size: int) -> DataFrame:
    """Assign each ``id`` to a ``block`` for each of its ``n_assignments`` highest-weight features."""
    sort_keys = F.zip_with(
        "indices",
        "values",
        lambda index, value: F.struct(-value, index.alias("feature")),
    )
    assignments = vectors.select(
        "id",
        F.slice(F.sort_array(sort_keys), 1, n_assignments)["feature"].alias("heaviest"),
    )
    assignments = assignments.withColumn("feature", F.explode_outer("heaviest")).select(
        "id",
        "feature",
        F.slice(F.array_remove("heaviest", F.col("feature")), 1, _SORT_FEATURES).alias(
            "others"
        ),
    )
    return number_rows(
        assignments, ["feature", "others", "id"], "place", start=0
    ).select("id", F.floor(F.col("place") / block_size).alias("block"))


def _search_blocks(
    vectors: DataFrame,
    blocks: DataFrame,
    weights: np.ndarray | None,
    k: int,
    n_tasks: int,
) -> DataFrame:
    """Find each vector's top k neighbors within its blocks. If ``weights`` is given, the vectors must be packed."""
    memberships = blocks.groupBy("id").agg(F.collect_set("block").alias("blocks"))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        matrix = (
            _to_dense(block)[1] if weights is None else _unpack_to_dense(block, weights)
        )
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, 0)
        return _select_top_k_pairs(block["id"], block["id"], cosines, k)

    candidates = (
        vectors.join(memberships, "id")
        .select(*vectors.columns, F.explode("blocks").alias("block"))
        .repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(search_block, _build_pair_schema(vectors))
        .repartition(n_tasks, "id")
        .groupBy("id", "neighbor_id")
        .agg(F.least(F.max("cosine"), F.lit(1.0)).alias("cosine"))
    )
    return _rank_neighbors(candidates, k)


def _find_exact_neighbors(
    vectors: DataFrame, probes: pa.Table, k: int, block_size: int
) -> DataFrame:
    """Find the exact neighbors of the probes by brute force, in a single scan of all vectors."""

    def score_against_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_features, probe_matrix = _to_dense(probes)
        for batch in batches:
            scores = []
            for start in range(0, len(batch), block_size):
                features, matrix = _to_dense(batch.slice(start, block_size))
                _, probe_cols, cols = np.intersect1d(
                    probe_features, features, assume_unique=True, return_indices=True
                )
                scores.append(probe_matrix[:, probe_cols] @ matrix[:, cols].T)
            yield from _select_top_k_pairs(
                probes["id"], batch["id"], np.hstack(scores), k + 1
            ).to_batches()

    return _rank_neighbors(
        vectors.mapInArrow(score_against_probes, _build_pair_schema(vectors)).filter(
            "id <> neighbor_id"
        ),
        k,
    )


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pairs, ["id"], [round_score(F.col("cosine")).desc(), "neighbor_id"], k
    )


def _summarize_neighbor_lists(neighbors: DataFrame) -> tuple[float, int]:
    """Return the sum of cosine similarities and the number of vectors with at least one neighbor."""
    return neighbors.agg(
        F.coalesce(F.sum("cosine"), F.lit(0.0)), F.count_if(F.col("rank_no") == 1)
    ).first()


def _build_pair_schema(vectors: DataFrame) -> StructType:
    id_type = vectors.schema["id"].dataType
    return (
        StructType()
        .add("id", id_type)
        .add("neighbor_id", id_type)
        .add("cosine", "double")
    )


def _to_dense(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices present in a block and its vectors as a dense matrix over those features."""
    features, columns = np.unique(
        kernels.flatten_lists(block["indices"]), return_inverse=True
    )
    matrix = np.zeros((len(block), len(features)))
    matrix[
        np.repeat(np.arange(len(block)), kernels.list_lengths(block["indices"])),
        columns,
    ] = kernels.flatten_lists(block["values"])
    return features, matrix


def _select_top_k_pairs(
    row_ids: pa.Array, column_ids: pa.Array, cosines: np.ndarray, k: int
) -> pa.Table:
    rows, columns, values = kernels.top_k_per_row(cosines, k, floor=0.0)
    return pa.table(
        {
            "id": row_ids.take(rows),
            "neighbor_id": column_ids.take(columns),
            "cosine": values,
        }
    )
