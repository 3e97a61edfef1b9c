"""Approximate Euclidean nearest neighbor search with multi-probe p-stable LSH.

Each hash quantizes a Gaussian projection into slots (Datar, Immorlica, Indyk and Mirrokni, 2004), and a
bucket combines one slot from each hash in a table. A neighbor outside the query's bucket is most likely
just across the nearest slot boundaries, so those buckets are also probed, most likely first
(Lv, Josephson, Wang, Charikar and Li, 2007). Candidates from all tables are reranked by exact distance.

Each vector is hashed once and shuffled once. Sharding by id acts as a salt that spreads hot buckets
across all shards. Probes are joined to a bucket-to-shard directory, so each query is routed only to
shards with a matching bucket. Candidates are merged and ranked within each shard, which avoids
shuffling the full set of query-candidate pairs.
"""

import heapq
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.llm.vectors import (
    TILE_VALUES,
    as_matrix,
    rank_neighbors,
    filter_finite_vectors,
    smallest_k_indices,
    deduplicate_by_id,
    search_in_tiles,
    compute_shard_count,
)
from cellarflow.operators.joins import lookup_join
from cellarflow.session import choose_task_count
from cellarflow.workspace import stage

logger = logging.getLogger(__name__)

_WIDTH_GROWTH_FACTOR = 1.1
_ROWS_PER_BATCH = 2048
_MAX_SLOT = 2.0**62


@dataclass(frozen=True)
class LSHConfig:
    """LSH index parameters: the number of tables, hashes per table, and total probes per query."""

    n_tables: int = 16
    n_hashes: int = 14
    n_probes: int = 1024
    seed: int = 0

    def border_sets(self) -> np.ndarray:
        """Return the perturbation sets as 0/1 columns, with one row per slot boundary from nearest to farthest.

        Sets are generated in order of expected squared distance, up to twice the number of probes per table.
        """
        n_boundaries = 2 * self.n_hashes
        perturbation_sets, heap = [()], [(0, (0,))]
        while heap and len(perturbation_sets) < 2 * self.n_probes / self.n_tables:
            _, boundaries = heapq.heappop(heap)
            if not any(
                n_boundaries - 1 - boundary in boundaries for boundary in boundaries
            ):
                perturbation_sets.append(boundaries)
            if (next_boundary := boundaries[-1] + 1) < n_boundaries:
                for successor in (
                    (*boundaries[:-1], next_boundary),
                    (*boundaries, next_boundary),
                ):
                    heapq.heappush(
                        heap,
                        (
                            sum(
                                (boundary + 1) * (boundary + 2)
                                for boundary in successor
                            ),
                            successor,
                        ),
                    )
        return np.array(
            [
                [boundary in boundaries for boundaries in perturbation_sets]
                for boundary in range(n_boundaries)
            ],
            np.int64,
        )


class HashTables:
    """LSH functions for vectors of a given dimension. A bucket key is a random linear combination of its slots."""

    def __init__(self, config: LSHConfig, dimension: int, width: float):
        rng = np.random.default_rng(config.seed)
        shape = (config.n_tables, config.n_hashes)
        self._n_probes = config.n_probes
        self._border_sets = config.border_sets()
        self._directions = rng.standard_normal((dimension, np.prod(shape))) / width
        self._shifts = rng.random(shape)
        self._slot_keys = rng.integers(-(2**63), 2**63, shape)
        self._table_keys = rng.integers(-(2**63), 2**63, config.n_tables)

    def locate(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table and its fractional offset (0 to 1) within each slot."""
        projections = (matrix @ self._directions).reshape(
            -1, *self._shifts.shape
        ) + self._shifts
        slots = np.floor(projections)
        keys = (
            slots.clip(-_MAX_SLOT, _MAX_SLOT).astype(np.int64) * self._slot_keys
        ).sum(axis=2)
        return keys + self._table_keys, projections - slots

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the buckets to probe across all tables, by ascending squared distance to the boundaries crossed."""
        (keys,), (offsets,) = self.locate(query[None])
        boundary_distances = np.hstack([offsets, 1 - offsets])
        key_deltas = np.hstack([-self._slot_keys, self._slot_keys])
        boundary_order = np.argsort(boundary_distances, axis=1)
        perturbation_sets = self._border_sets
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ perturbation_sets
        )
        buckets = (
            keys[:, None]
            + np.take_along_axis(key_deltas, boundary_order, axis=1) @ perturbation_sets
        )
        return buckets.ravel()[np.argsort(costs, axis=None)[: self._n_probes]]


class Shard:
    """An in-memory shard of equal-dimension vectors, indexed by their precomputed ``buckets``."""

    def __init__(self, rows: pa.Table):
        rows = rows.take(deduplicate_by_id(rows))
        self.ids = rows["vec_id"].to_numpy()
        self.matrix = kernels.matrix(rows["embedding"])
        buckets = kernels.matrix(rows["buckets"])
        order = np.argsort(buckets, axis=None)
        self._buckets = buckets.ravel()[order]
        self._members = order // buckets.shape[1]

    def candidates(self, buckets: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in any of the given buckets."""
        starts, ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        return np.flatnonzero(
            np.bincount(self._members[kernels.concat_ranges(starts, ends - starts)])
        )


def approximate_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    n_trials: int = 200,
    config: LSHConfig = LSHConfig(),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's approximate k nearest neighbors as (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``score`` is the Euclidean distance. Both inputs need ``vec_id`` and ``embedding``, and every valid
    vector is indexed. The slot width is tuned to the smallest that reaches the target ``recall`` on up to
    ``n_trials`` sampled queries, with ground truth from one brute-force scan. A query whose buckets
    contain fewer than k other rows across all shards falls back to exact search.

    Self-matches are excluded by id, and ties go to the smaller id. Rows with a null id are dropped, as are
    vectors that are null, zero or contain a null or non-finite value. Only vectors of equal dimension are
    compared, and ids are deduplicated. Other columns are ignored; empty input returns no rows.
    """
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    vectors = filter_finite_vectors(vectors).filter(is_nonzero)
    queries = filter_finite_vectors(queries).filter(is_nonzero)
    width = _tune_bucket_width(
        _compute_ground_truth(vectors, queries, k, n_trials), config, recall
    )

    def make_tables(dimension: int) -> HashTables:
        return HashTables(config, dimension, width)

    def search_exact(
        matrix: np.ndarray, query_block: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _find_k_nearest(matrix, np.arange(len(matrix)), query, k + 1)
            for query in query_block.astype(np.float64)
        )

    n_shards = compute_shard_count(vectors, tile_values)
    n_tasks = choose_task_count(vectors.sparkSession, 4 * n_shards)
    shard_id = F.size("embedding").cast("long") * n_shards + F.pmod(
        F.xxhash64("vec_id"), F.lit(n_shards)
    )
    hashed_vectors = _with_buckets(
        vectors, make_tables, lambda tables, matrix: tables.locate(matrix)[0]
    )
    index = stage(hashed_vectors.withColumn("shard", shard_id))
    queries = stage(
        queries.repartition(n_tasks, "vec_id")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    hashed_queries = _with_buckets(
        queries,
        make_tables,
        lambda tables, matrix: np.stack(list(map(tables.probes, matrix))),
    )
    probes = stage(
        hashed_queries.select("vec_id", F.explode("buckets").alias("bucket"))
    )

    routed_queries = _route_queries(probes, index).join(queries, "vec_id")
    lsh_neighbors = stage(
        rank_neighbors(
            _rerank(index, routed_queries, make_tables, k + 1, n_tasks),
            F.asc("score"),
            k,
        )
    )
    complete_query_ids = lsh_neighbors.filter(F.col("rank") == k).select("query_id")
    fallback_queries = stage(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return lsh_neighbors
    exact_neighbors = rank_neighbors(
        search_in_tiles(vectors, fallback_queries, search_exact, "double", tile_values),
        F.asc("score"),
        k,
    )
    return lsh_neighbors.join(complete_query_ids, "query_id", "left_semi").unionByName(
        exact_neighbors
    )


def _with_buckets(
    df: DataFrame,
    make_tables: Callable[[int], HashTables],
    compute_buckets: Callable[[HashTables, np.ndarray], np.ndarray],
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_tables = cache(make_tables)
        for chunk in (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            dimensions = kernels.list_lengths(chunk["embedding"])
            for dimension in set(dimensions.tolist()):
                rows = chunk.filter(dimensions == dimension)
                keys = compute_buckets(
                    get_tables(dimension),
                    kernels.matrix(rows["embedding"]).astype(np.float64),
                )
                yield rows.append_column(
                    "buckets",
                    kernels.to_list_array(keys, np.full(len(keys), keys.shape[1])),
                )

    return df.mapInArrow(add_buckets, f"{df.schema.toDDL()}, buckets array<long>")


def _route_queries(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each query with every ``shard`` that has rows in one of its probed buckets.

    The directory stores each bucket's shards as a bitmap of 64-bit words, so hits are merged before exploding.
    """
    shard_bits = index.selectExpr(
        "explode(buckets) AS bucket",
        "shard div 64 AS word",
        "1L << int(shard % 64) AS bits",
    )
    merged_bits = F.bit_or("bits").alias("bits")
    directory = stage(shard_bits.groupBy("bucket", "word").agg(merged_bits))
    hits = lookup_join(probes, directory, "bucket", spread_by="vec_id", how="inner")
    shards_expr = "filter(sequence(64 * word, 64 * word + 63), (shard, place) -> getbit(bits, place) = 1)"
    return (
        hits.groupBy("vec_id", "word")
        .agg(merged_bits)
        .selectExpr("vec_id", f"explode({shards_expr}) AS shard")
    )


def _rerank(
    index: DataFrame,
    routed_queries: DataFrame,
    make_tables: Callable[[int], HashTables],
    k: int,
    n_tasks: int,
) -> DataFrame:
    """Return the k nearest candidates per query and shard. Each task loads one shard at a time and streams its queries."""

    def split_by_sort_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            sort_keys = batch["turn"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(sort_keys)) + 1, len(sort_keys)]
            ):
                yield sort_keys[start], batch.slice(start, end - start)

    def search_shard(
        shard: Shard, tables: HashTables, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        # Recompute the probes instead of shuffling them, since they are much larger than the query vector.
        query_matrix = kernels.matrix(batch["embedding"]).astype(np.float64)
        results = [
            _find_k_nearest(
                shard.matrix, shard.candidates(tables.probes(query)), query, k
            )
            for query in query_matrix
        ]
        row_indices, distances = map(np.concatenate, zip(*results, strict=True))
        query_ids = np.repeat(
            batch["vec_id"].to_numpy(), [len(neighbors) for neighbors, _ in results]
        )
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": shard.ids[row_indices],
                "score": distances,
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, get_tables = None, cache(make_tables)
        for sort_key, group in groupby(split_by_sort_key(batches), itemgetter(0)):
            if sort_key % 2 == 0:
                shard = Shard(pa.Table.from_batches(batch for _, batch in group))
            else:
                yield from (
                    search_shard(shard, get_tables(shard.matrix.shape[1]), batch)
                    for _, batch in group
                )

    keyed_index = index.withColumn("turn", 2 * F.col("shard"))
    combined = keyed_index.unionByName(
        routed_queries.withColumn("turn", 2 * F.col("shard") + 1),
        allowMissingColumns=True,
    )
    partitioned = combined.repartition(n_tasks, "shard").sortWithinPartitions("turn")
    return partitioned.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )


def _find_k_nearest(
    matrix: np.ndarray, candidates: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    differences = matrix[candidates] - query
    distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
    top_k = smallest_k_indices(distances, k)
    return candidates[top_k], distances[top_k]


def _compute_ground_truth(
    vectors: DataFrame, queries: DataFrame, k: int, sample_size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sample up to ``sample_size`` queries and pair each with the vectors of its exact k nearest neighbors."""
    sample = queries.orderBy(F.xxhash64("vec_id"), F.desc("embedding")).take(
        sample_size
    )
    queries_by_id = {row.vec_id: np.array(row.embedding, np.float64) for row in sample}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
            matrices = {
                dimension: as_matrix(batch.filter(dimensions == dimension))
                for dimension in set(dimensions)
            }
            results = []
            for query_id, query in queries_by_id.items():
                if len(query) in matrices:
                    ids, matrix = matrices[len(query)]
                    row_indices, distances = _find_k_nearest(
                        matrix, np.arange(len(ids)), query, k + 1
                    )
                    results += zip(
                        [query_id] * len(row_indices),
                        ids[row_indices],
                        distances,
                        matrix[row_indices].astype(np.float64),
                    )
            if results:
                yield pa.record_batch(
                    list(map(pa.array, zip(*results))),
                    ["query_id", "vec_id", "score", "embedding"],
                )

    candidates = vectors.mapInArrow(
        scan_partition,
        "query_id long, vec_id long, score double, embedding array<double>",
    )
    neighbor_lists = (
        rank_neighbors(candidates, F.asc("score"), k)
        .groupBy("query_id")
        .agg(F.collect_list("embedding"))
    )
    return [
        (queries_by_id[query_id], np.array(neighbors))
        for query_id, neighbors in neighbor_lists.collect()
    ]


def _tune_bucket_width(
    ground_truth: list[tuple[np.ndarray, np.ndarray]], config: LSHConfig, recall: float
) -> float:
    """Increase the slot width from the median nonzero neighbor distance until the target recall is reached.

    The loop terminates because recall is 1 once all vectors share a slot.
    """
    distances = np.concatenate(
        [
            [],
            *(
                np.linalg.norm(neighbors - query, axis=1)
                for query, neighbors in ground_truth
            ),
        ]
    )
    if not distances.any():
        return 1.0
    width, dimensions = float(np.median(distances[distances > 0])), {
        len(query) for query, _ in ground_truth
    }
    while True:
        tables = {
            dimension: HashTables(config, dimension, width) for dimension in dimensions
        }
        n_found = 0
        for query, neighbors in ground_truth:
            probed_buckets = set(tables[len(query)].probes(query).tolist())
            n_found += sum(
                not probed_buckets.isdisjoint(keys)
                for keys in tables[len(query)].locate(neighbors)[0].tolist()
            )
        if n_found >= min(recall, 1) * len(distances):
            logger.info(
                "Slots of width %.3g find %d of %d true neighbors.",
                width,
                n_found,
                len(distances),
            )
            return width
        width *= _WIDTH_GROWTH_FACTOR
