"""Shared vector search utilities: filtering valid vectors and cogrouping them with queries in bounded tiles."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.operators.ranking import top_per_group
from cellarflow.session import choose_task_count

# Takes a shard's vectors and a block of queries, and yields each query's candidate row indices and scores.
TileSearch = Callable[[np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

TILE_VALUES = 2**22
_MIN_VALUES_PER_SHARD = 2**18


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a non-empty vector of finite, non-null values."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_valid = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def as_matrix(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and embedding matrix of the rows selected by ``deduplicate_by_id``."""
    rows = deduplicate_by_id(table)
    return table["vec_id"].to_numpy()[rows], kernels.matrix(table["embedding"])[rows]


def deduplicate_by_id(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return one row index per id, in ascending id order.

    All vectors must have the same dimension. For duplicate ids, the lexicographically smallest vector is kept.
    """
    ids = table["vec_id"].to_numpy()
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = (
        np.lexsort(kernels.matrix(table["embedding"]).T[::-1])
        if has_duplicates
        else np.arange(len(ids))
    )
    return order[np.unique(ids[order], return_index=True)[1]]


def compute_shard_count(vectors: DataFrame, tile_values: int) -> int:
    """Return a shard count that limits each shard to about ``tile_values`` values and keeps the cores busy."""
    size = _count_values(vectors)
    return math.ceil(
        max(
            size / tile_values,
            min(size / _MIN_VALUES_PER_SHARD, choose_task_count(vectors.sparkSession)),
        )
    )


def _count_values(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k smallest values, smallest first, breaking ties by lower index."""
    if len(values) <= k:
        return np.argsort(values, kind="stable")
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]


def search_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    score_type: str,
    tile_values: int,
) -> DataFrame:
    """Search every vector shard with every query block of the same dimension; return (query_id, vec_id, score).

    Shards and blocks are hash-partitioned by id, so identical vectors cause no skew, and each holds at most
    about ``tile_values`` values. Nothing is broadcast, so the query set can scale with the table.
    """
    spark = vectors.sparkSession
    n_shards = compute_shard_count(vectors, tile_values)
    n_blocks = math.ceil(_count_values(queries) / tile_values)

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        keys = {"dimension": F.size("embedding"), "shard": shard, "block": block}
        keyed = df.select("*", *(key.alias(name) for name, key in keys.items()))
        return keyed.repartition(
            choose_task_count(spark, 4 * n_shards * n_blocks), *keys
        ).groupBy(*keys)

    def hash_to_bucket(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def replicate_to_buckets(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({})
        (ids, matrix), (query_ids, query_matrix) = as_matrix(shard), as_matrix(block)
        rows, scores = zip(*search(matrix, query_matrix), strict=True)
        hit_query_ids = np.repeat(query_ids, [len(hits) for hits in rows])
        return pa.table(
            {
                "query_id": hit_query_ids,
                "vec_id": ids[np.concatenate(rows)],
                "score": np.concatenate(scores),
            }
        )

    shards = group_by_tile(
        vectors, hash_to_bucket(n_shards), replicate_to_buckets(n_blocks)
    )
    blocks = group_by_tile(
        queries, replicate_to_buckets(n_shards), hash_to_bucket(n_blocks)
    )
    return shards.cogroup(blocks).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def rank_neighbors(candidates: DataFrame, order: Column, k: int) -> DataFrame:
    """Return each query's top k neighbors with their ``rank``, excluding self-matches. Ties go to the smaller id."""
    ranked = top_per_group(
        candidates.filter("query_id <> vec_id"), ["query_id"], [order, "vec_id"], k
    )
    return ranked.select(
        "query_id", F.col("rank_no").alias("rank"), *candidates.drop("query_id").columns
    )
