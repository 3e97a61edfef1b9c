"""Block-partitioned alternating least squares (ALS) for a rating matrix too large for a single task.

Every (user, wine) pair belongs to one user block and one wine block. The blocks are packed and cached
once and are not shuffled again. To solve a side, the other side's solutions are sent once to each
block that needs them, and each block solves its own regressions. Each solution stores its list of
destination blocks, so the iterations need no joins.

The replicated solutions are many times the size of the model, so the blocks are solved in waves. A wave needs
about as much space as the model, or has one block per core if that is more. Each wave frees its replicas before
the next begins, and a side's solutions are freed once they are superseded.

MLlib's ALS has no bias terms, and it keeps all ratings of a wine in one task, which fails when the data
is heavily skewed toward one wine. Here an id with many partners is split into slices across different
blocks. Spark sums their normal equations, so the solution is the same as without slicing.
"""

import itertools
import math
from collections.abc import Collection, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.models.ridge import Penalty, RegressionBlock, solve_normal_equations
from cellarflow.session import make_balanced_partition_key, choose_task_count
from cellarflow.workspace import Scratch

OTHER_SIDE = {"user": "item", "item": "user"}

_SLICES_PER_BLOCK = 4
_ROWS_PER_BLOCK = 8
_ROUTES_PER_BATCH = 65_536
# Sentinel block for ids whose solution is held fixed.
_NO_BLOCK = -1
_SOLUTION_SCHEMA = "number long, solution array<float>, error double, penalty double, needed_by array<int>"
_SOLVED_SCHEMA = f"{_SOLUTION_SCHEMA}, terms array<double>"
# Spark only shuffles a message's solutions, so they are sent as raw float32 bytes to avoid per-element conversion.
_MESSAGE_SCHEMA = "block int, numbers array<long>, solutions binary"


class BlockedPairs:
    """Distinct pairs, cached in blocks of about ``block_size`` for each side until ``release`` is called.

    Each pair has a ``weight``, a ``target`` and a ``user_hash``. For each side it has a numeric id (``user``),
    that id's partner count (``user_partners``) and whether the id is trainable (``user_is_free``).
    Lost blocks are recomputed from lineage, so ``pairs`` should be a stored table.
    """

    def __init__(
        self,
        pairs: DataFrame,
        n_pairs: int,
        n_ids: int,
        max_partners: Mapping[str, int],
        block_size: int,
    ):
        spark = pairs.sparkSession
        slice_size = math.ceil(block_size / _SLICES_PER_BLOCK)
        n_cores = spark.sparkContext.defaultParallelism
        blocks_per_core = 1 + n_pairs // (block_size * n_cores)
        # Each pair needs at most one replicated solution, and the model has one solution per id.
        n_waves = 1 + n_pairs // max(n_ids, 1)
        self._wave_size = n_cores * math.ceil(blocks_per_core / n_waves)
        wave_starts = range(0, n_cores * blocks_per_core, self._wave_size)
        self._waves = [range(start, start + self._wave_size) for start in wave_starts]
        self._n_tasks = choose_task_count(spark, self._wave_size)
        self._key_in_wave = make_balanced_partition_key(
            spark, self._wave_size, self._n_tasks
        )
        self._sliced_sides = {
            side for side in OTHER_SIDE if max_partners[side] > slice_size
        }

        layout_cols, n_blocks = [], self._waves[-1].stop
        for side, other_side in OTHER_SIDE.items():
            n_slices = F.ceil(F.col(f"{side}_partners") / slice_size)
            bucket = F.pmod(
                F.xxhash64(side, F.pmod(F.xxhash64(other_side), n_slices)),
                F.lit(n_blocks),
            ).cast("int")
            block = F.when(F.col(f"{side}_is_free"), bucket).otherwise(_NO_BLOCK)
            layout_cols += [
                side,
                block.alias(f"{side}_block"),
                (n_slices > 1).alias(f"{side}_is_sliced"),
            ]
        self._placed = pairs.select(*layout_cols, "weight", "target", "user_hash")
        self._packed = {
            (side, wave): self._pack(side, wave).persist()
            for side in OTHER_SIDE
            for wave in self._waves
        }

    def release(self) -> None:
        """Unpersist the cached blocks."""
        for packed in self._packed.values():
            packed.unpersist()

    def alternate(
        self,
        penalties: Mapping[str, Penalty],
        init_vectors: np.ndarray,
        tolerance: float,
        iteration_limits: Collection[int],
        output_scratch: Scratch,
        warm_start: Mapping[str, DataFrame] | None = None,
    ) -> Iterator[tuple[int, dict[str, DataFrame]]]:
        """Run ALS, solving all trainable wines and then all trainable users in each iteration.

        For each of the ``iteration_limits``, yield the iteration count and both (``number``, ``solution``) tables,
        each owned by its side's part of ``output_scratch``. Stop early once the relative change in the regularized
        loss is at most ``tolerance``. Ids are initialized from their ``warm_start`` solution, which fixed ids must
        have and keep. Other users are initialized from the row of ``init_vectors`` selected by their hash.
        """
        spark = self._placed.sparkSession
        fixed_scratch = Scratch(spark)
        side_scratch = {side: Scratch(spark) for side in OTHER_SIDE}
        init_vectors_bc = spark.sparkContext.broadcast(init_vectors)
        try:
            fixed = {
                side: fixed_scratch.materialize(
                    self._route(side, warm_start[side], is_free=False)
                )
                for side in warm_start or ()
            }
            routed = (
                side_scratch["user"].materialize(
                    self._route("user", warm_start["user"], is_free=True)
                )
                if warm_start
                else None
            )
            prev_objective = None
            for n_iterations in range(1, max(iteration_limits) + 1):
                solutions, objective = {}, 0.0
                # Both sides report the error over all pairs, so count it only for the side solved last.
                for side, loss in ("item", F.col("penalty")), (
                    "user",
                    F.col("error") + F.col("penalty"),
                ):
                    side_scratch[side].clear()
                    partner_solutions = (
                        routed.union(fixed[OTHER_SIDE[side]]) if fixed else routed
                    )
                    routed, side_loss = self._solve_side(
                        side,
                        penalties[side],
                        partner_solutions,
                        init_vectors_bc,
                        loss,
                        side_scratch[side],
                    )
                    solutions[side] = routed.drop("needed_by")
                    objective += side_loss
                has_converged = (
                    prev_objective is not None
                    and abs(prev_objective - objective) <= tolerance * prev_objective
                )
                for limit in iteration_limits:
                    if limit == n_iterations or (
                        has_converged and limit > n_iterations
                    ):
                        for side, scratch in side_scratch.items():
                            scratch.hand_over(output_scratch.part(side))
                        yield n_iterations, solutions
                if has_converged:
                    return
                prev_objective = objective
        finally:
            for scratch in fixed_scratch, *side_scratch.values():
                scratch.clear()

    def _solve_side(
        self,
        side: str,
        penalty: Penalty,
        partner_solutions: DataFrame | None,
        init_vectors_bc: Broadcast,
        loss: Column,
        scratch: Scratch,
    ) -> tuple[DataFrame, float]:
        """Solve one side and return its solutions with their destination blocks, and the total ``loss``."""
        unsliced_loss = F.sum(F.when(F.isnull("terms"), loss))
        wave_dfs = (
            self._solve(side, wave, penalty, partner_solutions, init_vectors_bc)
            for wave in self._waves
        )
        wave_results, losses = zip(
            *(scratch.materialize_and_measure(df, unsliced_loss) for df in wave_dfs),
            strict=True,
        )
        solved = reduce(DataFrame.union, wave_results)
        if side in self._sliced_sides:
            solved, sliced_loss = _merge_slices(solved, penalty, loss, scratch)
            losses += (sliced_loss,)
        return solved.select("number", "solution", "needed_by"), sum(
            filter(None, losses)
        )

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition the blocks of one wave evenly across tasks."""
        keyed = df.withColumn(
            "block", self._key_in_wave(F.col("block") % self._wave_size)
        )
        return keyed.repartition(self._n_tasks, "block")

    def _pack(self, side: str, wave: range) -> DataFrame:
        """Pack one side's pairs into array columns, thousands per row, so iterations read arrays instead of rows."""
        other_side = OTHER_SIDE[side]
        column_mapping = {
            f"{side}_block": "block",
            side: "number",
            other_side: "partner",
            f"{side}_is_sliced": "is_sliced",
            f"{other_side}_block": "partner_block",
        }
        pairs = self._placed.select(
            *column_mapping, "weight", "target", "user_hash"
        ).withColumnsRenamed(column_mapping)
        fields = pairs.drop("block").columns
        return (
            self._dealt_out(pairs.filter(F.col("block").between(wave[0], wave[-1])))
            .groupBy("block", F.col("number") % _ROWS_PER_BLOCK)
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("pairs"))
            .select("block", *(F.col("pairs")[name].alias(name) for name in fields))
            .sortWithinPartitions("block")
        )

    def _route(self, side: str, solutions: DataFrame, is_free: bool) -> DataFrame:
        """Return the solutions of one side's trainable (``is_free``) or fixed ids with their destination blocks."""
        own_block = F.col(f"{side}_block")
        partner_block = F.col(f"{OTHER_SIDE[side]}_block")
        routes = (
            self._placed.filter(
                ((own_block != _NO_BLOCK) == is_free) & (partner_block != _NO_BLOCK)
            )
            .groupBy(F.col(side).alias("number"))
            .agg(F.collect_set(partner_block).alias("needed_by"))
        )
        return solutions.join(routes, "number")

    def _solve(
        self,
        side: str,
        wave: range,
        penalty: Penalty,
        partner_solutions: DataFrame | None,
        init_vectors_bc: Broadcast,
    ) -> DataFrame:
        def solve_from_init_vectors(packed: pa.Table) -> pa.Table:
            return _solve_block(
                packed,
                init_vectors_bc.value,
                kernels.flatten_lists(packed["user_hash"]) % len(init_vectors_bc.value),
                penalty,
            )

        def solve_from_messages(packed: pa.Table, block_messages: pa.Table) -> pa.Table:
            return _solve_block(
                packed,
                *_unpack_solutions(block_messages, packed, init_vectors_bc.value),
                penalty,
            )

        blocks = self._packed[side, wave].groupBy("block")
        if partner_solutions is None:
            return blocks.applyInArrow(solve_from_init_vectors, _SOLVED_SCHEMA)
        messages = partner_solutions.mapInArrow(
            lambda batches: _route_batches(batches, wave), _MESSAGE_SCHEMA
        )
        messages_by_block = self._dealt_out(messages).groupBy("block")
        return blocks.cogroup(messages_by_block).applyInArrow(
            solve_from_messages, _SOLVED_SCHEMA
        )


def _solve_block(
    packed: pa.Table,
    partner_solutions: np.ndarray,
    partner_indices: np.ndarray,
    penalty: Penalty,
) -> pa.Table:
    """Return one solution row per id, with its partners' blocks. Sliced ids also get this block's partial ``terms``."""
    pairs = {
        name: kernels.flatten_lists(packed[name])
        for name in packed.column_names
        if name != "block"
    }
    block = RegressionBlock(pairs, partner_solutions, partner_indices)
    solutions, errors = block.solve(penalty)
    terms = [None] * len(solutions)
    for entity_index in np.unique(block.owners[pairs["is_sliced"]]):
        terms[entity_index] = block.terms(entity_index)
    # Each route encodes the entity index in its upper 32 bits and the partner's block in its lower 32 bits.
    routes = np.sort(
        (block.owners << 32 | pairs["partner_block"])[
            pairs["partner_block"] != _NO_BLOCK
        ]
    )
    routes = routes[np.diff(routes, prepend=-1) > 0]
    n_routes = np.bincount(routes >> 32, minlength=len(solutions))
    return pa.table(
        {
            "number": block.numbers,
            "solution": kernels.to_list_array(
                solutions, np.full(len(solutions), solutions.shape[1])
            ),
            "error": errors,
            "penalty": penalty.charge(block.n_ratings, solutions),
            "needed_by": kernels.to_list_array(routes.astype(np.int32), n_routes),
            "terms": pa.array(terms, pa.list_(pa.float64())),
        }
    )


def _merge_slices(
    solved: DataFrame, penalty: Penalty, loss: Column, scratch: Scratch
) -> tuple[DataFrame, float | None]:
    """Solve each sliced id's summed normal equations. Return one solution per id and the sliced ids' total ``loss``.

    The routes are aggregated together with the terms. Joining them back would square Spark's size estimate
    in every iteration, since checkpoints inherit it, until the estimate is too large to compute.
    """

    def solve_entity(group: pa.Table) -> pa.Table:
        solution, error, reg_loss = solve_normal_equations(
            group.sort_by("place")["term"].drop_null().to_numpy(), penalty
        )
        result_cols = {
            "solution": [solution.astype(np.float32)],
            "error": [error],
            "penalty": [reg_loss],
        }
        blocks = group["block"].drop_null().to_numpy()
        needed_by = kernels.to_list_array(blocks, np.array([len(blocks)]))
        return pa.table(
            {"number": group["number"][:1], **result_cols, "needed_by": needed_by}
        )

    slices = solved.filter(F.isnotnull("terms"))
    unsliced = solved.filter(F.isnull("terms")).drop("terms")
    merged = (
        slices.select("number", F.posexplode("terms").alias("place", "term"))
        .unionByName(
            slices.select("number", F.explode("needed_by").alias("block")),
            allowMissingColumns=True,
        )
        .groupBy("number", "place", "block")
        .agg(F.sum("term").alias("term"))
        .groupBy("number")
        .applyInArrow(solve_entity, _SOLUTION_SCHEMA)
    )
    materialized, sliced_loss = scratch.materialize_and_measure(merged, F.sum(loss))
    return unsliced.unionByName(materialized), sliced_loss


def _route_batches(
    batches: Iterator[pa.RecordBatch], wave: range
) -> Iterator[pa.RecordBatch]:
    """Route batches in chunks with a limited number of routes, since a popular wine fans out to very many blocks."""
    for batch in batches:
        _, chunk_starts = np.unique(
            np.cumsum(kernels.list_lengths(batch["needed_by"])) // _ROUTES_PER_BATCH,
            return_index=True,
        )
        for start, end in itertools.pairwise([*chunk_starts, len(batch)]):
            yield _route_solutions(batch[start:end], wave)


def _route_solutions(batch: pa.RecordBatch, wave: range) -> pa.RecordBatch:
    """Build one message for each block in the wave that needs any of the batch's solutions."""
    dest_blocks = kernels.flatten_lists(batch["needed_by"])
    row_indices = np.repeat(
        np.arange(len(batch)), kernels.list_lengths(batch["needed_by"])
    )
    in_wave = (dest_blocks >= wave.start) & (dest_blocks < wave.stop)
    row_indices = row_indices[in_wave][np.argsort(dest_blocks[in_wave], kind="stable")]
    blocks, sizes = np.unique(dest_blocks[in_wave], return_counts=True)
    *payloads, _ = np.split(
        kernels.matrix(batch["solution"])[row_indices], np.cumsum(sizes)
    )
    return pa.record_batch(
        {
            "block": blocks,
            "numbers": kernels.to_list_array(
                batch["number"].to_numpy()[row_indices], sizes
            ),
            "solutions": pa.array(
                [payload.tobytes() for payload in payloads], pa.binary()
            ),
        }
    )


def _unpack_solutions(
    messages: pa.Table, packed: pa.Table, init_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the solution matrix and each pair's partner index into it. Unsolved users get an initial vector."""
    buffer = b"".join(
        [
            init_vectors.tobytes(),
            *(payload.as_buffer() for payload in messages["solutions"]),
        ]
    )
    indices = kernels.find_indices(
        kernels.flatten_lists(packed["partner"]),
        pa.array(kernels.flatten_lists(messages["numbers"])),
    )
    indices = np.where(
        indices < 0,
        kernels.flatten_lists(packed["user_hash"]) % len(init_vectors),
        len(init_vectors) + indices,
    )
    return np.frombuffer(buffer, np.float32).reshape(-1, init_vectors.shape[1]), indices
