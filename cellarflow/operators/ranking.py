"""Top-k lists, row numbers and running totals that never sort a large group in one task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellarflow.workspace import materialize, create_local_table

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row counter in this many low bits and the partition ID above them.
_ROW_COUNTER_BITS = 33


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top k rows with their ``rank_no``. Each task keeps only k rows, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top k rows of each group with their ``rank_no``.

    Spark applies the limit in every map task (for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are reduced before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def number_rows(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    start: int = 1,
    within: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in a total order. The output partitions follow the same order.

    The input is range-partitioned and sorted, then each partition's local row numbers are offset by
    the row count of the preceding partitions. ``within`` names a non-null, low-cardinality column;
    numbering restarts for each of its values.
    """
    group_by = [within] if within else []
    sorted_df = materialize(
        df.orderBy(*group_by, *order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_place", _ROW_COUNTER_BITS))
    partition_stats = sorted_df.groupBy("_part", *group_by).agg(
        F.min("_place").alias("_shift"), F.count("*").alias("_size")
    )

    rows_seen, offsets = Counter(), []
    for partition_id, *group_key, first_row_id, n_rows in sorted(
        partition_stats.collect()
    ):
        offsets.append(
            (
                partition_id,
                *group_key,
                start + rows_seen[tuple(group_key)] - first_row_id,
            )
        )
        rows_seen[tuple(group_key)] += n_rows

    offsets_df = create_local_table(
        df.sparkSession, offsets, partition_stats.drop("_size").schema
    )
    joined = sorted_df.join(F.broadcast(offsets_df), ["_part", *group_by])
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    amount: Column,
    output_col: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    For potentially large groups, pass a ``chunk`` number that is non-decreasing in the sort order.
    Each chunk is then summed separately, and only the chunk totals are combined across the group.
    """

    def cumulative_window(partition_by: Sequence[str], ordering: Order) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if chunk is None:
        return df.withColumn(
            output_col, F.sum(amount).over(cumulative_window(group_by, order_by))
        )
    keys = [*group_by, "_chunk"]
    chunked = df.withColumn("_chunk", chunk)
    totals = chunked.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    preceding_total = F.sum("_total").over(
        cumulative_window(group_by, ["_chunk"])
    ) - F.col("_total")
    joined = chunked.join(totals.select(*keys, preceding_total.alias("_before")), keys)
    return joined.select(
        *df.columns,
        (
            F.col("_before") + F.sum(amount).over(cumulative_window(keys, order_by))
        ).alias(output_col)
    )
