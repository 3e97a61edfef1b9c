"""Compute dot products of user and wine factors for given pairs, without joining vectors onto every pair.

Distinct pairs are hash-partitioned into blocks by user, with hot users salted across several. Each vector
is shuffled once to each block that needs it, and one score is returned per pair. When there are many blocks,
they are processed in a few waves, so only one wave's replicated vectors are on disk at a time.

A user's blocks can be derived from their id. Unless the model has more users than there are pairs, user
vectors are therefore routed directly to their blocks, avoiding a join that would shuffle them all in every wave.
"""

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.operators.joins import HotKeys
from cellarflow.session import choose_task_count
from cellarflow.workspace import Scratch

_PAIRS_PER_BLOCK = 50_000
_BLOCKS_PER_CORE_AND_WAVE = 4
_MAX_WAVES = 4


def compute_affinities(
    pairs: DataFrame,
    factors_by_side: Mapping[str, DataFrame],
    block_size: int = _PAIRS_PER_BLOCK,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the ``affinity`` of each distinct (``user_id``, ``item_id``) that has both user and item factors.

    If ``scratch`` is given, the result is valid only until that scratch space is cleaned up.
    """
    spark = pairs.sparkSession
    scratch = scratch or Scratch(spark)
    distinct_pairs = scratch.stage(
        pairs.select("user_id", "item_id").dropna().distinct()
    )
    n_pairs = distinct_pairs.count()
    hot_users = HotKeys(distinct_pairs, "user_id")
    n_blocks = max(math.ceil(n_pairs / block_size), 1)
    skip_user_join = factors_by_side["user"].count() <= n_pairs
    n_waves = min(
        math.ceil(
            n_blocks / spark.sparkContext.defaultParallelism / _BLOCKS_PER_CORE_AND_WAVE
        ),
        _MAX_WAVES,
    )
    block = F.pmod(F.xxhash64("user_id", "salt"), F.lit(n_blocks)).alias("block")
    blocked_pairs = hot_users.scatter(distinct_pairs, "item_id", "salt").select(
        *distinct_pairs.columns, block
    )

    def route_user_factors(in_wave: Column) -> DataFrame:
        replicated = hot_users.replicate(
            factors_by_side["user"].select(
                F.col("entity_id").alias("user_id"), "factors"
            ),
            "salt",
        )
        routed = replicated.select(F.lit("user"), "user_id", block, "factors").filter(
            in_wave
        )
        return routed.toDF("side", "entity_id", "destination", "factors")

    def join_factors(wave_pairs: DataFrame, side: str) -> DataFrame:
        routes = wave_pairs.select(
            F.col(f"{side}_id").alias("entity_id"), F.col("block").alias("destination")
        ).distinct()
        return (
            factors_by_side[side]
            .join(routes, "entity_id")
            .select(F.lit(side).alias("side"), *routes.columns, "factors")
        )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(choose_task_count(spark, n_blocks), key).groupBy(key)

    def compute_wave(wave: int) -> DataFrame:
        in_wave = F.col("block") % n_waves == wave
        wave_pairs = blocked_pairs.filter(in_wave)
        vectors = (
            route_user_factors(in_wave)
            if skip_user_join
            else join_factors(wave_pairs, "user")
        ).union(join_factors(wave_pairs, "item"))
        tiles = repartition_and_group(
            wave_pairs.toDF(*wave_pairs.columns), "block"
        ).cogroup(repartition_and_group(vectors, "destination"))
        return scratch.materialize(
            tiles.applyInArrow(
                _compute_dot_products, "user_id string, item_id string, affinity double"
            )
        )

    return reduce(DataFrame.union, map(compute_wave, range(n_waves)))


def _compute_dot_products(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    users, items = (
        vectors.filter(vectors["side"].to_numpy() == side) for side in ("user", "item")
    )
    if not len(users) or not len(items):
        return pa.table({})
    user_rows = kernels.find_indices(pairs["user_id"], users["entity_id"])
    item_rows = kernels.find_indices(pairs["item_id"], items["entity_id"])
    matched = (user_rows >= 0) & (item_rows >= 0)
    factors = (
        kernels.matrix(users["factors"])[user_rows[matched]],
        kernels.matrix(items["factors"])[item_rows[matched]],
    )
    dot_products = np.einsum("ij,ij->i", *factors, dtype=np.float64)
    return (
        pairs.select(["user_id", "item_id"])
        .filter(matched)
        .append_column("affinity", pa.array(dot_products))
    )
