"""Damped user and wine biases, fitted by two-stage aggregation.

The pairs are partitioned into blocks by user and cached; very active users are split across several blocks.
Every id is also assigned to a reducer. In each half-iteration, every block sends one partial aggregate per id
to the reducers, which sum them and return the biases in the same order, so the replies need no ids. If no user
is split, the blocks compute the intermediate user biases locally.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.models.alternating import OTHER_SIDE
from cellarflow.session import make_balanced_partition_key, choose_task_count
from cellarflow.workspace import Scratch, materialize_and_free_shuffles

DAMPING = {"item": 10, "user": 15}

_SLICES_PER_BLOCK = 2
# A pair references its user and wine by their indices into the block's partial aggregates.
_PAIR = np.dtype([("user", "i4"), ("item", "i4"), ("weight", "i8")])
# An id's sums within one block. Numeric ids are delta-encoded: ``step`` is the difference from the previous id.
_PARTIAL_AGGREGATE = np.dtype([("step", "i8"), ("weight", "i8"), ("error", "f8")])
_BLOCK_SCHEMA = "block int, pairs binary, user binary, item binary"
_MESSAGE_SCHEMA = "block int, sender int, parcel binary"


def fit_damped_biases(
    pairs: DataFrame,
    n_pairs: int,
    max_partners: Mapping[str, int],
    n_iterations: int,
    slice_size: int,
) -> dict[str, DataFrame]:
    """Starting from 0, alternately set all wine biases and then all user biases to their damped mean residual.

    ``pairs`` is a stored table as for ``BlockedPairs``. Returns each side's ``number`` and ``bias``.
    """
    spark = pairs.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = n_cores * (1 + n_pairs // (_SLICES_PER_BLOCK * slice_size * n_cores))
    n_tasks = choose_task_count(spark, n_blocks)
    to_partition_key = make_balanced_partition_key(spark, n_blocks, n_tasks)

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.withColumn("key", to_partition_key(F.col("block"))).repartition(
            n_tasks, "key"
        )

    def aggregate_blocks(side: str, solved_side: str | None) -> DataFrame:
        def aggregate_block(block: pa.Table, bias_updates: pa.Table | None) -> pa.Table:
            return _compute_partial_aggregates(
                block, side, solved_side, bias_updates, n_blocks
            )

        if solved_side is None:
            return blocks.groupBy("key").applyInArrow(
                lambda block: aggregate_block(block, None), _MESSAGE_SCHEMA
            )
        reducer_groups = repartition_by_block(partials[solved_side]).groupBy("key")
        bias_updates = reducer_groups.applyInArrow(
            lambda messages: _compute_bias_updates(messages, solved_side),
            _MESSAGE_SCHEMA,
        )
        return (
            blocks.groupBy("key")
            .cogroup(repartition_by_block(bias_updates).groupBy("key"))
            .applyInArrow(aggregate_block, _MESSAGE_SCHEMA)
        )

    def compute_biases(side: str) -> DataFrame:
        reducer_groups = repartition_by_block(partials[side]).groupBy("key")
        return reducer_groups.applyInArrow(
            lambda messages: pa.table(_solve(messages, side)[0]),
            "number long, bias double",
        )

    salt = F.pmod(F.xxhash64("item"), F.ceil(F.col("user_partners") / slice_size))
    block = F.pmod(F.xxhash64("user", salt), F.lit(n_blocks)).cast("int").alias("block")
    pairs_by_block = repartition_by_block(
        pairs.select(block, "user", "item", "weight", "target")
    ).groupBy("key")
    blocks = repartition_by_block(
        pairs_by_block.applyInArrow(lambda rows: _pack(rows, n_blocks), _BLOCK_SCHEMA)
    )
    blocks = blocks.sortWithinPartitions("key").persist()
    partials, solved_side, side_scratch = (
        {},
        None,
        {side: Scratch(spark) for side in OTHER_SIDE},
    )
    try:
        for remaining_steps in reversed(range(2 * n_iterations)):
            side = "item" if remaining_steps % 2 else "user"
            if (
                side == "user"
                and remaining_steps
                and max_partners["user"] <= slice_size
            ):
                continue
            prev_scratch, side_scratch[side] = side_scratch[side], Scratch(spark)
            partials[side], solved_side = (
                side_scratch[side].materialize(aggregate_blocks(side, solved_side)),
                side,
            )
            prev_scratch.clear()
        return {
            side: materialize_and_free_shuffles(compute_biases(side))
            for side in OTHER_SIDE
        }
    finally:
        blocks.unpersist()
        for scratch in side_scratch.values():
            scratch.clear()


def _pack(rows: pa.Table, n_reducers: int) -> pa.Table:
    """Serialize a block into one row: its pairs and each side's zero-bias partial aggregates, ordered by reducer."""
    pairs, payloads = np.empty(len(rows), _PAIR), {}
    pairs["weight"] = rows["weight"].to_numpy()
    for side in OTHER_SIDE:
        ids, entity_indices = np.unique(rows[side].to_numpy(), return_inverse=True)
        order = np.argsort(ids % n_reducers, kind="stable")
        pairs[side] = np.argsort(order)[entity_indices]
        sums = (
            np.bincount(pairs[side], pairs["weight"] * factor)
            for factor in (1, rows["target"].to_numpy())
        )
        payloads[side] = [
            kernels.serialize_records(
                np.rec.fromarrays(
                    [np.diff(ids[order], prepend=0), *sums], _PARTIAL_AGGREGATE
                )
            )
        ]
    return pa.table(
        {"block": rows["block"][:1], "pairs": [pairs.tobytes()], **payloads}
    )


def _compute_partial_aggregates(
    block: pa.Table,
    side: str,
    solved_side: str | None,
    bias_updates: pa.Table | None,
    n_reducers: int,
) -> pa.Table:
    """Compute one side's partial aggregates for each reducer, given the latest ``bias_updates`` for ``solved_side``."""
    pairs = np.frombuffer(block["pairs"][0].as_buffer(), _PAIR)

    def sum_residuals(
        target_side: str, partner_biases: np.ndarray | None
    ) -> np.ndarray:
        partials, _ = kernels.deserialize_records(
            block[target_side], _PARTIAL_AGGREGATE
        )
        if partner_biases is not None:
            partials["error"] -= np.bincount(
                pairs[target_side],
                pairs["weight"] * partner_biases[pairs[OTHER_SIDE[target_side]]],
            )
        return partials

    biases = (
        np.frombuffer(b"".join(bias_updates.sort_by("sender")["parcel"].to_pylist()))
        if solved_side
        else None
    )
    if solved_side == side:
        user_sums = sum_residuals("user", biases)
        biases = user_sums["error"] / (user_sums["weight"] + DAMPING["user"])
    partials = sum_residuals(side, biases)
    ids = np.cumsum(partials["step"])
    reducers, offsets = np.unique(ids % n_reducers, return_index=True)
    partials["step"][offsets] = ids[offsets]
    return _build_messages(
        reducers,
        block["block"][0],
        [kernels.serialize_records(chunk) for chunk in np.split(partials, offsets[1:])],
    )


def _solve(
    messages: pa.Table, side: str
) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Return one reducer's ``number`` and ``bias`` arrays, and the indices of each message's ids in them."""
    partials, sizes = kernels.deserialize_records(
        messages["parcel"], _PARTIAL_AGGREGATE
    )
    split_points = np.cumsum(sizes)[:-1]
    decoded_ids = np.concatenate(
        [np.cumsum(deltas) for deltas in np.split(partials["step"], split_points)]
    )
    ids, entity_indices = np.unique(decoded_ids, return_inverse=True)
    biases = np.bincount(entity_indices, partials["error"]) / (
        np.bincount(entity_indices, partials["weight"]) + DAMPING[side]
    )
    return {"number": ids, "bias": biases}, np.split(entity_indices, split_points)


def _compute_bias_updates(messages: pa.Table, side: str) -> pa.Table:
    messages = messages.sort_by("sender")
    solved, indices_per_message = _solve(messages, side)
    payloads = [solved["bias"][indices].tobytes() for indices in indices_per_message]
    return _build_messages(
        messages["sender"].to_numpy(), messages["block"][0], payloads
    )


def _build_messages(
    dest_blocks: np.ndarray, sender: pa.Scalar, payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "block": dest_blocks.astype(np.int32),
            "sender": pa.repeat(sender, len(dest_blocks)),
            "parcel": payloads,
        }
    )
