"""Group conversation turns into rows of bounded length.

A typical conversation becomes one row, with a single shuffle of its text. Longer conversations are
identified by turn count, numbered with a range-partitioned sort, and chunked by position, so neither a
very long conversation nor many duplicate turn numbers can skew a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.operators.joins import HotKeys, lookup_join
from cellarflow.operators.ranking import number_rows
from cellarflow.workspace import stage

CHUNK_SIZE = 1024


def split_by_length(
    turns: DataFrame, chunk_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations of at most ``chunk_size`` turns and longer ones (None if there are none)."""
    long_ids = stage(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > chunk_size)
        .select("conv_id")
    )
    if long_ids.isEmpty():
        return turns, None
    hashed = turns.withColumn("row_hash", F.xxhash64(*turns.columns))
    hot_keys = HotKeys(turns, "conv_id")
    short, long = (
        lookup_join(hashed, long_ids, "conv_id", "row_hash", how, hot_keys)
        for how in ("left_anti", "left_semi")
    )
    return short.drop("row_hash"), long.drop("row_hash")


def assign_turn_positions(
    turns: DataFrame, order_by: Sequence[Column | str], chunk_size: int
) -> DataFrame:
    """Add each turn's zero-based ``position`` and ``part`` within its conversation, and the chunk count ``n_parts``."""
    # Materialized row ids break ties, so the sort can split identical rows across partitions deterministically on retry.
    with_row_ids = stage(turns.withColumn("row", F.monotonically_increasing_id()))
    numbered = number_rows(with_row_ids, ["conv_id", *order_by, "row"], "position")
    conv_stats = numbered.groupBy("conv_id").agg(
        F.min("position").alias("first"),
        F.expr(f"(count(*) - 1) div {chunk_size} + 1").alias("n_parts"),
    )
    return (
        lookup_join(
            numbered, stage(conv_stats), "conv_id", spread_by="position", how="inner"
        )
        .select(
            *turns.columns,
            (F.col("position") - F.col("first")).alias("position"),
            "n_parts",
        )
        .withColumn("part", F.expr(f"position div {chunk_size}"))
    )
