"""Per-group modes of arbitrary columns, and mode imputation of missing values.

Value counts for all columns are computed in one scan, and each group's mode is then selected with a
``min`` over the negated counts. Both steps use partial aggregation, so neither a very large group nor a
high-cardinality one has to fit in a single task's memory, as it would with Spark's built-in ``mode``.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cellarflow.functions.parsing import finite
from cellarflow.operators.joins import lookup_join, with_size_estimate


def compute_group_modes(
    table: DataFrame, group: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent value per group, computed independently for each column.

    Rows with a null in any ``group`` column are excluded. Null and non-finite values are ignored, and
    the mode is null if a group has no valid values in that column. Ties resolve to the smallest value.
    """
    group_cols = [group] if isinstance(group, str) else group
    key_cols = [f"key_{i}" for i in range(len(group_cols))]
    value_cols = [f"value_{i}" for i in range(len(columns))]
    cleaned = table.select(
        *group_cols, *(_null_if_non_finite(table, column) for column in columns)
    ).toDF(*key_cols, *value_cols)
    valid_rows = cleaned.filter(reduce(operator.and_, map(F.isnotnull, key_cols)))
    counts = valid_rows.groupingSets(
        [[*key_cols, name] for name in value_cols], *key_cols, *value_cols
    ).count()

    def build_mode_expr(name: str) -> Column:
        return F.min(F.when(F.isnotnull(name), F.struct(-F.col("count"), name)))[name]

    return (
        counts.groupBy(*key_cols)
        .agg(*map(build_mode_expr, value_cols))
        .toDF(*group_cols, *columns)
    )


def fill_by_group_mode(
    table: DataFrame,
    group: str | Sequence[str],
    columns: Sequence[str],
    row_id: str | None = None,
) -> DataFrame:
    """Impute null and non-finite values in ``columns`` using ``compute_group_modes``, or null if there is no mode.

    All rows and columns are preserved, and an added ``n_filled`` column counts the imputed values per row.
    Skewed groups are salted by ``row_id``, or by a hash of the row if it is not given.
    """
    group_key = (F.col(group) if isinstance(group, str) else F.struct(*group)).alias(
        "group"
    )
    modes = compute_group_modes(table, group, columns).select(
        group_key, F.struct(*columns).alias("modes")
    )
    hashable_cols = [
        table[i]
        for i, (_, dtype) in enumerate(table.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_rows = table.select(
        group_key,
        F.xxhash64(*[row_id] if row_id else hashable_cols).alias("row_id"),
        F.struct(
            *(_null_if_non_finite(table, name).alias(name) for name in columns)
        ).alias("present"),
        F.struct("*").alias("row"),
    )
    row_values = F.col("present")
    mode_values = F.col("modes")
    imputed_cols = {
        name: F.coalesce(row_values[name], mode_values[name]) for name in columns
    }
    n_filled = sum(
        (row_values[name].isNull() & mode_values[name].isNotNull()).cast("int")
        for name in columns
    )
    output_cols = [
        imputed_cols.get(name, F.col("row")[name]).alias(name)
        for name in table.drop("n_filled").columns
    ]
    return lookup_join(
        keyed_rows, with_size_estimate(modes), "group", spread_by="row_id"
    ).select(*output_cols, n_filled.alias("n_filled"))


def _null_if_non_finite(table: DataFrame, col_name: str) -> Column:
    value = F.col(col_name)
    is_floating = isinstance(
        table.select(value).schema[0].dataType, FloatType | DoubleType
    )
    return F.when(finite(value).isNotNull(), value) if is_floating else value
