"""Exact item-item cosine similarity between wines, based on co-ratings.

This is the sparse product of the rating matrix with its transpose. Wines are partitioned into blocks,
and consecutive blocks form groups. Each task multiplies a *tile* (one block against one group's wines
from that block onward) and returns only the top k per wine. The shuffle therefore carries compactly
serialized baskets (each user's ratings) instead of wine pairs. Small baskets need only one group, in
which case each payload entry represents at least one pair in a basket, regardless of the number of
users. Skew from hot ids is handled in three ways:

* Wines with identical rating vectors (the same ``twins`` hash) are deduplicated. This covers most wines
  in a few huge baskets. Only the first k + 1 duplicates can be another wine's neighbor, so only those
  are multiplied, and the rest reuse the last one's neighbor list.
* A very active user is the ``owner`` of the wines that have no more active rater, and pairs of those
  wines are skipped in that user's basket. A valid pair needs two common raters, so another rater always
  generates it, and the owner's contribution is added there. The largest such basket therefore needs
  no multiplications.
* Very popular wines get a dedicated block. Its tiles are sliced by user and return partial sums,
  so only pairs involving those wines are ever shuffled.
"""

import itertools
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow import kernels
from cellarflow.functions.stars import DECIMALS, round_score
from cellarflow.operators.joins import lookup_join
from cellarflow.operators.ranking import number_rows, top_per_group
from cellarflow.operators.ratings import filter_usable_ratings
from cellarflow.session import choose_task_count
from cellarflow.workspace import Scratch, materialize_and_free_shuffles, stage

MIN_COMMON_RATERS = 2

_PRODUCT_BATCH_SIZE = 2**18
_PAYLOAD_BATCH_SIZE = 32
# Copies for additional groups are routed individually, each costing about this many copies in a contiguous run.
_GROUP_COST = 4
# A tile is sliced when its rating count exceeds the target size by this factor.
_TILE_SKEW_FACTOR = 4
_CELL_SCHEMA = "wine long, neighbor long, found double, n_found long, skipped double"
# Values are shuffled unnormalized, with their wine's squared norm (``square``), because raw ratings compress well.
_ENTRY_DTYPE = np.dtype(
    [(name, "i8") for name in ("user", "wine", "owner")]
    + [(name, "f8") for name in ("value", "owner_value", "square")]
    + [("is_hot", "?")]
)
_NO_OWNER = -1

_Cells = dict[str, np.ndarray]


class _BlockGrid(NamedTuple):
    """Partitioning of wines into blocks and groups. Block 0 holds hot wines, and blocks 1 to ``n_blocks`` the rest."""

    n_blocks: int
    n_groups: int

    def blocks(self, entries: np.ndarray) -> np.ndarray:
        return np.where(entries["is_hot"], 0, 1 + entries["wine"] % self.n_blocks)

    def groups(self, blocks: np.ndarray) -> np.ndarray:
        return blocks * self.n_groups // (self.n_blocks + 1)


def co_rated_neighbors(
    ratings: DataFrame, k: int = 10, tile_size: int = 500_000
) -> DataFrame:
    """Return each wine's top k neighbors by cosine similarity of mean ratings, requiring at least two common raters.

    ``tile_size`` is the target number of ratings for a task to multiply at once.
    """
    with Scratch(ratings.sparkSession) as scratch:
        return _compute_neighbors(ratings, k, tile_size, scratch)


def _compute_neighbors(
    ratings: DataFrame, k: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    mean_ratings = scratch.materialize(
        filter_usable_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(F.avg("rating").alias("value"))
    )
    users = mean_ratings.groupBy("user_id").agg(F.count("*").alias("n_wines"))
    users = scratch.stage(users.withColumn("user", F.monotonically_increasing_id()))
    mean_ratings = lookup_join(
        mean_ratings, users, "user_id", spread_by="item_id", how="inner"
    )
    mean_ratings = scratch.materialize(mean_ratings.drop("user_id"))

    vector_hashes = F.bit_xor(F.xxhash64("user", "value")), F.bit_xor(
        F.xxhash64("value", "user")
    )
    wines = mean_ratings.groupBy("item_id").agg(
        F.concat_ws(":", *vector_hashes).alias("twins"),
        F.count("*").alias("n_raters"),
        F.sum(F.col("value") * F.col("value")).alias("square"),
        F.max(F.struct("n_wines", "user", "value")).alias("busiest"),
    )
    has_owner = F.col("busiest.n_wines") > math.isqrt(tile_size)
    wines = wines.filter(F.col("n_raters") >= MIN_COMMON_RATERS).select(
        "item_id",
        "twins",
        "square",
        (F.col("n_raters") > tile_size).alias("is_hot"),
        F.when(has_owner, F.col("busiest.user")).otherwise(_NO_OWNER).alias("owner"),
        F.when(has_owner, F.col("busiest.value")).otherwise(0.0).alias("owner_value"),
    )
    wines = stage(number_rows(wines, ["item_id"], "wine"))
    representatives = stage(top_per_group(wines, ["twins"], ["wine"], k + 1))
    wine_lookup = representatives.drop("twins", "rank_no")
    entries = lookup_join(
        mean_ratings.filter(F.col("n_wines") > 1),
        wine_lookup,
        "item_id",
        spread_by="user",
        how="inner",
    )

    cells = _multiply_tiles(
        entries, _choose_grid(users, tile_size), tile_size, k, scratch
    )
    pairs = cells.groupBy("wine", "neighbor").agg(
        (F.sum("found") + F.max("skipped")).alias("cosine"),
        (F.sum("n_found") + (F.max("skipped") > 0).cast("long")).alias("n_common"),
    )
    symmetric_pairs = F.array(
        F.struct("wine", "neighbor"),
        F.expr("struct(neighbor AS wine, wine AS neighbor)"),
    )
    pairs = pairs.filter(F.col("n_common") >= MIN_COMMON_RATERS).select(
        F.inline(symmetric_pairs), "cosine", "n_common"
    )
    top_neighbors = materialize_and_free_shuffles(
        top_per_group(
            pairs, ["wine"], [round_score(F.col("cosine")).desc(), "neighbor"], k
        )
    )
    neighbor_ids = representatives.selectExpr(
        "wine AS neighbor", "item_id AS neighbor_id"
    )
    neighbor_lists = lookup_join(
        top_neighbors, neighbor_ids, "neighbor", spread_by="wine"
    )
    item_neighbors = lookup_join(
        _map_to_representatives(wines, representatives, k),
        neighbor_lists,
        "wine",
        spread_by="item_id",
        how="inner",
    )
    return item_neighbors.select(
        "item_id", "rank_no", "neighbor_id", "cosine", "n_common"
    )


def _map_to_representatives(
    wines: DataFrame, representatives: DataFrame, k: int
) -> DataFrame:
    """Map each ``item_id`` to the ``wine`` whose neighbor list it uses: itself or its last retained duplicate."""
    last_representatives = representatives.filter(F.col("rank_no") > k).selectExpr(
        "twins", "wine AS last_twin"
    )
    joined = lookup_join(wines, last_representatives, "twins", spread_by="wine")
    return joined.select("item_id", F.least("wine", "last_twin").alias("wine"))


def _choose_grid(users: DataFrame, tile_size: int) -> _BlockGrid:
    """Choose the grid with the lowest shuffle cost that uses all cores and keeps the average tile within ``tile_size``."""
    candidates = [math.ceil(1.5**exponent) for exponent in range(48)]
    copy_counts = users.agg(
        *(
            F.sum(F.col("n_wines") * F.least("n_wines", F.lit(float(n))))
            for n in candidates
        )
    ).first()
    copy_counts, costs = [n_copies or 0 for n_copies in copy_counts], {}
    for n_blocks, n_copies in zip(candidates, copy_counts, strict=True):
        n_groups = max(math.ceil(n_copies / (n_blocks * tile_size)) - 1, 1)
        if n_blocks >= max(
            n_groups, users.sparkSession.sparkContext.defaultParallelism
        ):
            costs[_BlockGrid(n_blocks, n_groups)] = n_copies + _GROUP_COST * np.interp(
                n_groups, candidates, copy_counts
            )
    return min(costs, key=costs.get)


def _build_basket_segments(
    entries: DataFrame, grid: _BlockGrid, scratch: Scratch
) -> DataFrame:
    """Return one row per user and group, with its ``entries`` and all blocks in the user's basket (``touched``)."""
    block = F.when(F.col("is_hot"), 0).otherwise(1 + F.col("wine") % grid.n_blocks)
    grouped = entries.withColumn(
        "group", F.floor(block * grid.n_groups / (grid.n_blocks + 1))
    )
    segments = scratch.materialize(
        grouped.repartition(
            choose_task_count(entries.sparkSession, grid.n_blocks), "user", "group"
        )
        .groupBy("user", "group")
        .agg(
            F.collect_list(F.struct(*_ENTRY_DTYPE.names)).alias("entries"),
            F.collect_set(block).alias("touched"),
        )
    )
    if grid.n_groups == 1:
        return segments
    basket_blocks = scratch.stage(
        segments.groupBy("user").agg(
            F.flatten(F.collect_list("touched")).alias("touched")
        )
    )
    joined = lookup_join(
        segments.drop("touched"), basket_blocks, "user", spread_by="group", how="inner"
    )
    return scratch.materialize(
        joined.repartition(
            choose_task_count(entries.sparkSession, grid.n_blocks), "user", "group"
        )
    )


def _multiply_tiles(
    entries: DataFrame, grid: _BlockGrid, tile_size: int, k: int, scratch: Scratch
) -> DataFrame:
    """Shuffle baskets to the tiles covering their wine pairs and multiply each tile. Pairs are emitted in one order only."""

    def count_tile_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, tiles, _, run_lengths = _route_to_tiles(batch, grid)
            tiles, tile_indices = np.unique(tiles, return_inverse=True)
            yield pa.record_batch(
                {
                    "tile": tiles,
                    "n": np.bincount(tile_indices, run_lengths).astype(np.int64),
                }
            )

    def multiply_tile(
        keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile_entries, _ = kernels.deserialize_records(
            pa.Table.from_batches(batches)["parcel"], _ENTRY_DTYPE
        )
        tile = keys[0].as_py()
        if tile in slice_counts:
            yield from map(
                pa.record_batch,
                _compute_tile_products(tile_entries, tile, grid, fewest_raters=1),
            )
        else:
            yield from map(
                pa.record_batch,
                _reduce_top_k_cells(
                    _compute_tile_products(tile_entries, tile, grid, MIN_COMMON_RATERS),
                    k,
                ),
            )

    segments = _build_basket_segments(entries, grid, scratch)
    tile_stats = segments.mapInArrow(count_tile_entries, "tile long, n long").groupBy(
        "tile"
    )
    tile_stats = tile_stats.agg(
        F.ceil(F.sum("n") / (_TILE_SKEW_FACTOR * tile_size)).alias("n_slices")
    )
    slice_counts = dict(tile_stats.filter(F.col("n_slices") > 1).collect())
    return (
        segments.mapInArrow(
            lambda batches: _build_tile_payloads(batches, grid, slice_counts),
            "tile long, slice long, parcel binary",
        )
        .repartition(
            choose_task_count(
                entries.sparkSession, _TILE_SKEW_FACTOR * grid.n_blocks * grid.n_groups
            ),
            "tile",
            "slice",
        )
        .groupBy("tile", "slice")
        .applyInArrow(multiply_tile, _CELL_SCHEMA)
    )


def _route_to_tiles(
    segments: pa.RecordBatch, grid: _BlockGrid
) -> tuple[np.ndarray, ...]:
    """Return the flattened entries, plus the destination tile, start offset and length of each run to send."""
    flat_entries = pc.list_flatten(segments["entries"])
    segment_sizes = kernels.list_lengths(segments["entries"])
    entries = np.empty(len(flat_entries), _ENTRY_DTYPE)
    for name in _ENTRY_DTYPE.names:
        entries[name] = flat_entries.field(name).to_numpy(zero_copy_only=False)
    sort_keys = np.repeat(np.arange(len(segments)), segment_sizes) * (
        grid.n_blocks + 1
    ) + grid.blocks(entries)
    order = np.argsort(sort_keys)
    ends = np.cumsum(segment_sizes)
    entries = entries.take(order)
    sort_keys = sort_keys[order]
    blocks = grid.blocks(entries)
    groups = grid.groups(blocks[ends - 1])

    # For each block in the basket, send the segment's entries from that block onward.
    segment_indices = np.repeat(
        np.arange(len(segments)), kernels.list_lengths(segments["touched"])
    )
    basket_blocks = kernels.flatten_lists(segments["touched"])
    starts = np.searchsorted(
        sort_keys, segment_indices * (grid.n_blocks + 1) + basket_blocks
    )
    column_runs = (
        basket_blocks * grid.n_groups + groups[segment_indices],
        starts,
        ends[segment_indices] - starts,
    )

    # Also send each entry to the tiles that pair its block with the basket's later groups.
    segment_group_keys = (segment_indices * grid.n_groups + grid.groups(basket_blocks))[
        grid.groups(basket_blocks) > groups[segment_indices]
    ]
    segment_indices, later_groups = np.divmod(
        np.unique(segment_group_keys), grid.n_groups
    )
    entry_indices = kernels.concat_ranges(
        (ends - segment_sizes)[segment_indices], segment_sizes[segment_indices]
    )
    row_runs = (
        blocks[entry_indices] * grid.n_groups
        + np.repeat(later_groups, segment_sizes[segment_indices]),
        entry_indices,
        np.ones_like(entry_indices),
    )

    runs = np.hstack([column_runs, row_runs])
    return entries, *runs[:, runs[2] > 0]


def _build_tile_payloads(
    batches: Iterator[pa.RecordBatch], grid: _BlockGrid, slice_counts: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of segments into one payload per tile, or one per slice for tiles in ``slice_counts``."""

    def serialize_batch(segments: pa.RecordBatch) -> Iterator[dict]:
        entries, tiles, starts, run_lengths = _route_to_tiles(segments, grid)
        unique_tiles, tile_indices = np.unique(tiles, return_inverse=True)
        slices = (
            entries["user"][starts]
            % np.array([slice_counts.get(tile, 1) for tile in unique_tiles.tolist()])[
                tile_indices
            ]
        )
        partition_keys = tile_indices << 32 | slices
        order = np.argsort(partition_keys, kind="stable")
        for runs in np.split(order, _find_run_starts(partition_keys[order])[1:]):
            payload = kernels.serialize_records(
                entries.take(kernels.concat_ranges(starts[runs], run_lengths[runs]))
            )
            yield {"tile": tiles[runs[0]], "slice": slices[runs[0]], "parcel": payload}

    payloads = itertools.chain.from_iterable(map(serialize_batch, batches))
    while payload_batch := list(itertools.islice(payloads, _PAYLOAD_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(payload_batch)


def _compute_tile_products(
    entries: np.ndarray, tile: int, grid: _BlockGrid, fewest_raters: int
) -> Iterator[_Cells]:
    """Yield a tile's similarity cells that have at least ``fewest_raters`` common raters, in batches of wines."""
    (block, group), blocks = divmod(tile, grid.n_groups), grid.blocks(entries)
    is_owner = entries["owner"] == entries["user"]
    rows, columns = np.flatnonzero(blocks == block), np.flatnonzero(
        grid.groups(blocks) == group
    )
    rows = rows[np.argsort(entries["wine"][rows], kind="stable")]
    # Within each user's columns, wines the user does not own sort first. Owned wines are paired only with those.
    sort_keys = 2 * entries["user"] + is_owner
    columns = columns[np.argsort(sort_keys[columns], kind="stable")]
    column_starts, column_ends = (
        np.searchsorted(sort_keys[columns], 2 * entries["user"][rows] + offset)
        for offset in (0, 2 - is_owner[rows])
    )
    pair_counts = column_ends - column_starts
    wines = entries["wine"].copy()

    wine_starts = _find_run_starts(wines[rows])
    row_keys = np.searchsorted(wine_starts, np.arange(len(rows)), "right") * (
        wines.max() + 1
    )
    batch_starts = wine_starts[
        _find_run_starts(
            (np.cumsum(pair_counts) - pair_counts)[wine_starts] // _PRODUCT_BATCH_SIZE
        )
    ]
    for start, end in itertools.pairwise([*batch_starts, len(rows)]):
        left_indices = np.repeat(np.arange(start, end), pair_counts[start:end])
        right_indices = columns[
            kernels.concat_ranges(column_starts[start:end], pair_counts[start:end])
        ]
        cell_keys = row_keys[left_indices] + wines[right_indices]
        order = np.argsort(cell_keys)
        left_indices = rows[left_indices[order]]
        right_indices = right_indices[order]
        cell_starts = _find_run_starts(cell_keys[order])
        cell_rows = left_indices[cell_starts]
        cell_columns = right_indices[cell_starts]
        rater_counts = np.diff(cell_starts, append=len(order))
        owners = entries["owner"][cell_rows]
        has_same_owner = (owners != _NO_OWNER) & (
            owners == entries["owner"][cell_columns]
        )
        valid_cells = np.flatnonzero(rater_counts + has_same_owner >= fewest_raters)
        valid_cells = valid_cells[
            (blocks[cell_columns[valid_cells]] > block)
            | (wines[cell_columns[valid_cells]] > wines[cell_rows[valid_cells]])
        ]
        left = entries.take(cell_rows[valid_cells])
        right = entries.take(cell_columns[valid_cells])
        norm_products = np.sqrt(left["square"] * right["square"])
        yield {
            "wine": left["wine"],
            "neighbor": right["wine"],
            "found": np.add.reduceat(
                entries["value"][left_indices] * entries["value"][right_indices],
                cell_starts,
            )[valid_cells]
            / norm_products,
            "n_found": rater_counts[valid_cells],
            "skipped": has_same_owner[valid_cells]
            * left["owner_value"]
            * right["owner_value"]
            / norm_products,
        }


def _reduce_top_k_cells(batches: Iterator[_Cells], k: int) -> Iterator[_Cells]:
    """Reduce a tile's cells to the top k per wine, pruning the buffer whenever it doubles in size."""
    buffer = []
    n_buffered = 0
    capacity = _PRODUCT_BATCH_SIZE
    for cells in batches:
        buffer.append(cells)
        n_buffered += len(cells["wine"])
        if n_buffered > capacity:
            buffer = [_select_top_k_cells(buffer, k)]
            n_buffered = len(buffer[0]["wine"])
            capacity = max(capacity, 2 * n_buffered)
    if buffer:
        yield _select_top_k_cells(buffer, k)


def _select_top_k_cells(batches: list[_Cells], k: int) -> _Cells:
    """Return the cells in the top k for either of their wines, using the same ordering as the final ranking."""
    cells = {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }
    cosines = (cells["found"] + cells["skipped"]).round(DECIMALS)
    is_top_k = np.zeros(len(cosines), bool)
    for wines, neighbors in itertools.permutations((cells["wine"], cells["neighbor"])):
        order = np.lexsort((neighbors, -cosines, wines))
        starts = _find_run_starts(wines[order])
        is_top_k[
            order[
                kernels.concat_ranges(
                    starts, np.diff(starts, append=len(wines)).clip(max=k)
                )
            ]
        ] = True
    return {name: values[is_top_k] for name, values in cells.items()}


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))
