"""Data profiling: summary statistics for common exploratory charts.

To profile several columns in a single scan, unpivot them first with ``unpivot_categories`` or
``unpivot_numeric``. Series are defined in code, so a table with one row per series is small enough to broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.functions import parsing
from cellarflow.operators.ranking import top_k, top_per_group
from cellarflow.workspace import materialize, collect_to_local_table

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39
_MIN_DENSITY = 1e-12
# Prevents floating-point error from putting a value on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Union tables with the same columns, prepending a column with each row's source table name."""
    labeled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total row count and the number of null or non-finite values for each numeric column."""
    missing_counts = [
        F.count_if(parsing.finite(F.col(name).cast("double")).isNull()).alias(name)
        for name in columns
    ]
    totals = df.agg(F.count("*").alias("n_rows"), *missing_counts)
    return totals.unpivot("n_rows", list(columns), "attribute", "n_missing").select(
        "attribute", "n_rows", "n_missing"
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into (attribute, category) rows, dropping nulls."""
    as_strings = df.select(*keep, *(F.col(name).cast("string") for name in columns))
    return as_strings.unpivot(
        list(keep), list(columns), "attribute", "category"
    ).dropna(subset="category")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column."""
    return (
        unpivot_categories(df, columns)
        .groupBy("attribute", "category")
        .agg(F.count("*").alias("n_rows"))
    )


def top_categories(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the k most frequent values of each column, breaking ties lexicographically."""
    ranked = top_per_group(
        value_counts(df, columns), ["attribute"], [F.desc("n_rows"), "category"], k
    )
    return ranked.select("attribute", "rank_no", "category", "n_rows")


def keep_top_categories(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Filter to rows whose value is among the k most frequent, and add that value's ``rank_no``."""
    counts = df.dropna(subset=column).groupBy(column).count()
    return df.join(
        F.broadcast(top_k(counts, [F.desc("count"), column], k).drop("count")), column
    )


def count_levels(
    df: DataFrame, columns: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Count the given levels in the given order, including zero counts. Other values are ignored."""
    level_counts = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.lit(level).alias("category"),
            F.lit(sort_no).alias("sort_no"),
            F.count_if(F.col(name) == level).alias("n_rows"),
        )
        for name in columns
        for sort_no, level in enumerate(levels, 1)
    ]
    return df.agg(F.array(*level_counts).alias("cells")).select(F.inline("cells"))


def unpivot_numeric(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Unpivot named numeric expressions into (series, value) rows, keeping only finite values."""
    entries = [
        F.struct(F.lit(name).alias("series"), value.cast("double").alias("value"))
        for name, value in columns.items()
    ]
    return df.select(F.inline(F.array(*entries))).filter(F.abs("value") < math.inf)


def compute_histograms(values: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram from each series' minimum to its maximum, including empty bins.

    Bins are left-closed and right-open, except the last, which is closed. A constant series falls in bin 1.
    """
    bins_by_series = F.create_map(
        *(F.lit(part) for entry in bins.items() for part in entry)
    )
    ranges = values.groupBy("series").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    ranges = collect_to_local_table(
        ranges.withColumn("bins", bins_by_series[F.col("series")])
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    n_bins = F.col("bins")

    offset = F.coalesce(
        F.try_divide((F.col("value") - low) * n_bins, width), F.lit(0.0)
    )
    bin_no = F.floor(F.least(offset + _EDGE_TOLERANCE, n_bins - 1)).cast("int") + 1
    counts = (
        values.join(F.broadcast(ranges), "series")
        .groupBy("series", bin_no.alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), n_bins)))
    return all_bins.join(F.broadcast(counts), ["series", "bin_no"], "left").select(
        "series",
        "bin_no",
        (low + (F.col("bin_no") - 1) * width / n_bins).alias("bin_low"),
        (low + F.col("bin_no") * width / n_bins).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
    )


def estimate_densities(values: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate over each series' range, using Scott's rule for the bandwidth.

    Duplicate values are pre-aggregated, and each contributes only to grid points within the kernel
    radius, which shrinks as the data grows. Constant series are omitted.
    """
    counts = materialize(values.groupBy("series", "value").agg(F.count("*").alias("n")))
    value, n = F.col("value"), F.col("n")
    stats = counts.groupBy("series").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(n).alias("size"),
        (F.sum(value * n) / F.sum(n)).alias("mean"),
    )
    stats = collect_to_local_table(stats.filter(F.col("high") > F.col("low")))
    low = F.col("low")
    width = F.col("high") - F.col("low")
    size = F.col("size")
    stddev = F.sqrt(F.sum(n * (value - F.col("mean")) ** 2) / (size - 1))
    by_series = counts.join(F.broadcast(stats), "series").groupBy(*stats.columns)
    bandwidths = by_series.agg((stddev * size**-0.2).alias("bandwidth"))
    bandwidth = F.col("bandwidth")

    def to_grid_position(x: Column) -> Column:
        return (
            F.least(F.greatest((x - low) / width, F.lit(0.0)), F.lit(1.0))
            * (n_points - 1)
            + 1
        )

    first_point = F.floor(to_grid_position(value - _KERNEL_RADIUS * bandwidth))
    last_point = F.ceil(to_grid_position(value + _KERNEL_RADIUS * bandwidth))
    # Explode the minimum value over the whole grid so that every point gets a row.
    grid_points = F.sequence(
        first_point, F.when(value == low, n_points).otherwise(last_point)
    ).cast("array<int>")
    exploded = (
        counts.join(F.broadcast(bandwidths.filter(bandwidth > 0)), "series")
        .withColumn("point_no", F.explode(grid_points))
        .withColumn("x", low + (F.col("point_no") - 1) * width / (n_points - 1))
        .withColumn("z", (F.col("x") - value) / bandwidth)
    )
    contribution = (
        n
        * F.exp(-F.col("z") * F.col("z") / 2)
        / (size * bandwidth * math.sqrt(math.tau))
    )
    curves = exploded.groupBy("series", "point_no", "x", "bandwidth").agg(
        F.sum(contribution).alias("density")
    )
    density = F.when(F.col("density") < _MIN_DENSITY, 0.0).otherwise(F.col("density"))
    return curves.select(
        "series", "point_no", "x", density.alias("density"), "bandwidth"
    )


def approx_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles per group with a mergeable sketch, plus the exact count ``n_values``."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = (
        df.dropna(subset=column)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(column, fractions, round(1 / rank_error)).alias(column),
        )
    )
    quantiles = sketches.select(
        *group_by,
        "n_values",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), column))
    )
    return quantiles.select(*group_by, "pct", "n_values", column)
