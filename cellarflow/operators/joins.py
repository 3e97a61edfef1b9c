"""Equi-joins that handle skewed join keys.

The lookup side is broadcast only if its size is within the session's broadcast threshold.
Otherwise hot keys are detected and salted. Adaptive query execution alone is not enough: it cannot
split a skewed partition when the other side of the join was just aggregated by the same key.
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarflow.session import choose_task_count
from cellarflow.workspace import create_local_table, stage

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLES_PER_SLICE = 20
_SLICES_PER_TASK = 4
# The build side of a hash join cannot spill to disk, so cap its rows per task. The limit assumes narrow rows.
_MAX_HASHED_ROWS_PER_TASK = 500_000


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate for a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_size_estimate(table: DataFrame) -> DataFrame:
    """Return an aggregated or filtered table with a size estimate suitable for join planning.

    Spark estimates such a table to be about as large as its input. If that rules out a broadcast, the
    table is staged to get its actual size, which may avoid shuffling the much larger side of the join.
    """
    return table if fits_broadcast(table) else stage(table)


class HotKeys:
    """Detects and salts keys that are too frequent for one task. Detection runs lazily on first use.

    Frequencies are estimated from a sample. This only affects partitioning, never the join result.
    """

    def __init__(self, table: DataFrame, key: str):
        self._keys = table.select(key)
        self._key = key

    @cached_property
    def slices(self) -> dict:
        """The number of slices (salt buckets) for each hot key. There are at most four hot keys per task."""
        max_hot_keys = _SLICES_PER_TASK * choose_task_count(self._keys.sparkSession)
        counts = (
            self._keys.sample(_SAMPLE_FRACTION, seed=0)
            .rollup(self._key)
            .agg(F.count("*").alias("n"), F.grouping(self._key).alias("is_total"))
            .orderBy(F.desc("is_total"), F.desc("n"))
            .take(max_hot_keys + 1)
        )
        if not counts:
            return {}
        slice_size = max(counts[0].n / max_hot_keys, _MIN_SAMPLES_PER_SLICE)
        return {
            row[0]: math.ceil(row.n / slice_size)
            for row in counts[1:]
            if row.n > slice_size
        }

    def scatter(self, table: DataFrame, spread_by: str, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values by hashing ``spread_by``."""
        salt = F.pmod(F.xxhash64(spread_by), F.col("_slices")).cast("int")
        return self._with_slices(table).withColumn(salt_col, salt).drop("_slices")

    def replicate(self, table: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key; ``_slices`` holds the number of copies."""
        return self._with_slices(table).withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def _with_slices(self, table: DataFrame) -> DataFrame:
        if not self.slices:
            return table.withColumn("_slices", F.lit(1))
        schema = (
            StructType()
            .add("_hot_key", self._keys.schema[0].dataType)
            .add("_slices", "integer")
        )
        slice_counts = create_local_table(
            table.sparkSession, self.slices.items(), schema
        )
        joined = table.join(
            F.broadcast(slice_counts),
            F.col(self._key).eqNullSafe(F.col("_hot_key")),
            "left",
        )
        return joined.drop("_hot_key").fillna({"_slices": 1})


class CountedHotKeys(HotKeys):
    """A ``HotKeys`` variant that uses known per-key counts (``size``) and the total ``n_rows`` to avoid a table scan."""

    def __init__(self, key_counts: DataFrame, key: str, size: str, n_rows: int):
        super().__init__(key_counts, key)
        max_hot_keys = _SLICES_PER_TASK * choose_task_count(key_counts.sparkSession)
        slice_size = max(
            n_rows / max_hot_keys, _MIN_SAMPLES_PER_SLICE / _SAMPLE_FRACTION
        )
        self._hot = key_counts.filter(F.col(size) > slice_size).select(
            key, F.ceil(F.col(size) / slice_size)
        )

    @cached_property
    def slices(self) -> dict:
        """The number of slices (salt buckets) for each hot key. There are at most four hot keys per task."""
        return dict(self._hot.collect())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
    n_entries: float = math.inf,
) -> DataFrame:
    """Join a DataFrame with a potentially skewed key to a lookup table with a bounded number of rows per key.

    ``spread_by`` names the column of ``df`` to salt by, usually the row id; it should vary within a key.
    ``how`` is left, inner, left_semi or left_anti. Pass ``hot`` to detect hot keys on a table that is
    cheaper to scan than ``df``. For a lookup with narrow rows, pass its row count as ``n_entries`` to
    allow a shuffle hash join, which avoids sorting ``df``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    hot = hot or HotKeys(df, key)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_join_hint(table: DataFrame) -> DataFrame:
        return (
            table.hint("shuffle_hash")
            if n_entries <= _MAX_HASHED_ROWS_PER_TASK * n_partitions
            else table
        )

    if not hot.slices:
        return df.join(with_join_hint(lookup), key, how)
    salted_lookup = hot.replicate(lookup.filter(F.col(key).isNotNull()), "_salt").drop(
        "_slices"
    )
    return (
        hot.scatter(df, spread_by, "_salt")
        .join(with_join_hint(salted_lookup), [key, "_salt"], how)
        .drop("_salt")
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Left-join two tables whose join key may be skewed on either or both sides.

    Hot keys are salted in two dimensions, by hashes of ``left_id`` and ``right_id``.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), key, "left")
    right = right.filter(F.col(key).isNotNull())
    hot_left = HotKeys(left, key)
    hot_right = HotKeys(right, key)
    if not hot_right.slices:
        return lookup_join(left, right, key, left_id, hot=hot_left)
    salted_left = hot_right.replicate(
        hot_left.scatter(left, left_id, "_row"), "_column"
    )
    salted_right = hot_left.replicate(
        hot_right.scatter(right, right_id, "_column"), "_row"
    ).drop("_slices")
    joined = salted_left.join(salted_right, [key, "_row", "_column"], "left")
    # A replicated left row always matches in some slice, so drop its unmatched copies from empty slices.
    return joined.filter((F.col("_slices") == 1) | F.col(right_id).isNotNull()).drop(
        "_row", "_column", "_slices"
    )
