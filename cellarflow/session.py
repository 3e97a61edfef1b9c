"""Spark session defaults, and helpers for partitioning and parallelism."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries and iterative training repeat their plans; a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming deduplication keeps every event ID in state, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With at least this many keys per task, plain hash partitioning is sufficiently balanced.
_MANY_KEYS_PER_TASK = 16


def build_session(
    app_name: str = "cellarflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def choose_task_count(spark: SparkSession, n_chunks: float = math.inf) -> int:
    """Choose the task count for a stage whose cost is not proportional to its input size.

    Uses one task per chunk of work, capped at the shuffle partition count, but at least one task per core.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(min(n_chunks, shuffle_partitions)),
        spark.sparkContext.defaultParallelism,
    )


def make_balanced_partition_key(
    spark: SparkSession, n_chunks: int, n_tasks: int
) -> Callable[[Column], Column]:
    """Return a function that maps the IDs of equal-sized chunks to keys that ``repartition`` distributes evenly.

    Cogroup requires hash partitioning, and hashing a few consecutive IDs leaves a third of the tasks idle.
    """
    if n_chunks >= _MANY_KEYS_PER_TASK * n_tasks:
        return lambda chunk_id: chunk_id.cast("int")
    candidate_keys = spark.range(
        2 * _MANY_KEYS_PER_TASK * n_tasks, numPartitions=1
    ).select(F.col("id").cast("int"))
    rank_in_partition = F.row_number().over(
        Window.partitionBy(F.pmod(F.hash("id"), F.lit(n_tasks))).orderBy("id")
    )
    keys = [
        row.id
        for row in candidate_keys.withColumn("turn", rank_in_partition)
        .orderBy("turn", "id")
        .take(n_chunks)
    ]
    return lambda chunk_id: F.from_json(F.lit(str(keys)), "array<int>")[
        chunk_id.cast("int")
    ]


def repartition_if_few_splits(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a file scan only if its input splits would occupy at most half of the cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, partition_key)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to ``at_most`` at a time, and return their results in order."""
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
