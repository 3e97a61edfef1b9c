"""Stratified weighted sampling without replacement.

Each row draws an exponential random variable with its weight as the rate, and the rows with the
smallest draws in each group are selected (Efraimidis and Spirakis, 2006). The log of the draw is the
row's sampling key. To avoid sorting whole groups, the keys are counted in narrow buckets (cells).
Cumulative counts identify the cell where a group reaches its quota, and only rows up to that
threshold are kept and ranked within their cells.

For any weight, the density of the sampling key is at most 1/e. A cell of width w therefore holds at
most w/e of a group's rows in expectation, so cells can be sized independently of the weights.

The smallest unselected key determines each sampled row's inclusion probability. Inverse probability
weighting then gives unbiased estimates of population totals (Cohen and Kaplan, 2007).
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import draws
from cellarflow.functions.parsing import finite
from cellarflow.operators.joins import HotKeys, lookup_join, with_size_estimate
from cellarflow.operators.ranking import with_running_total
from cellarflow.workspace import materialize, stage

# Even in a small group, the threshold cell should add only a small fraction to the rows being ranked.
_MIN_CELLS_PER_UNIT = 8
_CELLS_PER_CHUNK = 2**16


def weighted_sample(
    table: DataFrame,
    key: str | Sequence[str],
    group: str | Sequence[str],
    weight: str | Column,
    quota: int | str | Column,
    seed: int = presets.SEED,
    cell_size: int = 100_000,
    with_chance: bool = False,
) -> DataFrame:
    """Sample each group without replacement, with each draw proportional to the remaining rows' weights.

    ``quota`` is the sample size per group: a constant, a column (its group maximum is used), or an
    aggregate such as ``ceil(count("*") / 10)``. It is rounded down and capped at the number of eligible
    rows, those with a finite, positive weight. A non-numeric quota is treated as 0. Sampled rows keep
    their columns and gain ``pick_no`` (1-based draw order), the capped ``quota`` and, if ``with_chance``
    is set, the inclusion probability ``chance`` required by ``estimate_totals``. These overwrite
    existing columns of the same names.

    ``key`` must be unique within each group. For a given key and seed, the sample is deterministic
    regardless of row order, partitioning or ``cell_size``, and a larger quota only adds rows. Null is
    treated as a regular ``group`` value, and with no group columns the whole table is one group. No task
    ranks more than ``cell_size`` rows at once.
    """
    key_cols, group_cols = (
        [names] if isinstance(names, str) else list(names) for names in (key, group)
    )
    rate = finite(
        (F.col(weight) if isinstance(weight, str) else weight).try_cast("double")
    )
    group_key = F.struct(*group_cols or [F.lit(0)]).alias("group")

    n_eligible = F.count_if(rate > 0)
    sizes = table.groupBy(group_key).agg(
        F.least(F.greatest(_as_quota_aggregate(table, quota), F.lit(0)), n_eligible)
        .cast("long")
        .alias("quota"),
        F.greatest(F.ceil(n_eligible / cell_size), F.lit(_MIN_CELLS_PER_UNIT)).alias(
            "cells_per_unit"
        ),
    )

    # The hash ignores nulls, so add a null indicator per column to avoid collisions.
    hash_inputs = [
        part
        for name in (*group_cols, *key_cols)
        for part in (F.isnull(name), F.col(name))
    ]
    sampling_key = F.log(
        draws.exponential(draws.random_bits(seed, "weighted sample", *hash_inputs))
    ) - F.log(rate)
    rows = table.filter(rate > 0).select(
        group_key,
        rate.alias("rate"),
        sampling_key.alias("time"),
        F.struct(*key_cols).alias("key"),
        F.struct("*").alias("row"),
    )
    sample = (
        _with_inclusion_probabilities if with_chance else _select_smallest_sampling_keys
    )(rows, stage(sizes.filter("quota > 0")))
    added_cols = ["pick_no", "quota", *["chance"] * with_chance]
    return sample.select(
        *(F.col("row")[name].alias(name) for name in table.drop(*added_cols).columns),
        *added_cols,
    )


def estimate_totals(
    sample: DataFrame, group_by: Sequence[str | Column], **values: str | Column
) -> DataFrame:
    """Estimate totals over the source table's eligible rows from a sample with inclusion probabilities (``chance``).

    ``group_by`` need not match the sampling groups, and the sample may be filtered first. The output has
    ``n_picks`` and, for each value, an estimate under its name and a standard error as ``<name>_error``.
    Values that are not finite numbers and groups with a quota of 0 contribute nothing. Standard errors
    are also estimated from the sample: they require quotas of at least 2 and are imprecise below a few
    dozen rows.
    """
    inclusion_prob, estimates = F.col("chance"), []
    for name, value in values.items():
        weighted = (
            finite(
                (F.col(value) if isinstance(value, str) else value).try_cast("double")
            )
            / inclusion_prob
        )
        total = F.zeroifnull(F.sum(weighted))
        variance = F.zeroifnull(F.sum(weighted * weighted * (1 - inclusion_prob)))
        estimates += [total.alias(name), F.sqrt(variance).alias(f"{name}_error")]
    return sample.groupBy(*group_by).agg(F.count("*").alias("n_picks"), *estimates)


def _as_quota_aggregate(table: DataFrame, quota: int | str | Column) -> Column:
    """Convert a quota to a nullable double aggregate. Only Spark's analyzer can tell if it is already an aggregate."""
    quota_expr = F.nanvl(
        (F.col(quota) if isinstance(quota, str) else F.lit(quota)).try_cast("double"),
        F.lit(None),
    )
    try:
        table.agg(F.max(quota_expr))
    except AnalysisException as error:
        if error.getCondition() != "NESTED_AGGREGATE_FUNCTION":
            raise
        return quota_expr
    return F.max(quota_expr)


def _with_inclusion_probabilities(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sample each group and add each row's inclusion probability as ``chance``.

    Conditional on all other sampling keys, a row is selected if its key is below the smallest
    unselected key. If there is no such key, every row was selected and the probability is 1.
    """
    quota = F.col("quota")
    candidates = materialize(
        _select_smallest_sampling_keys(
            rows, sizes.withColumn("quota", quota + 1)
        ).withColumn("quota", quota - 1)
    )
    thresholds = candidates.filter("pick_no > quota").select(
        "group", F.col("time").alias("deadline")
    )
    sample = lookup_join(
        candidates.filter("pick_no <= quota"),
        with_size_estimate(thresholds),
        "group",
        spread_by="pick_no",
    )
    return sample.withColumn(
        "chance",
        F.coalesce(-F.expm1(-F.exp(F.log("rate") + F.col("deadline"))), F.lit(1.0)),
    )


def _select_smallest_sampling_keys(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    hot_keys = HotKeys(rows, "group")

    def assign_cells(group_params: DataFrame) -> DataFrame:
        joined = lookup_join(
            rows, group_params, "group", spread_by="time", how="inner", hot=hot_keys
        )
        return joined.withColumn(
            "cell", F.floor(F.col("time") * F.col("cells_per_unit"))
        )

    counts = assign_cells(sizes).groupBy(*sizes.columns, "cell").count()
    chunk = F.floor(F.col("cell") / _CELLS_PER_CHUNK)
    cumulative = with_running_total(
        counts, ["group"], ["cell"], F.col("count"), "n_so_far", chunk
    )
    candidate_cells = stage(
        cumulative.withColumn("n_before", F.col("n_so_far") - F.col("count")).filter(
            "n_before < quota"
        )
    )
    thresholds = candidate_cells.groupBy(*sizes.columns).agg(
        F.max("cell").alias("last_cell")
    )

    rank = F.row_number().over(
        Window.partitionBy("group", "cell").orderBy("time", "key")
    )
    return (
        assign_cells(with_size_estimate(thresholds))
        .filter("cell <= last_cell")
        .join(candidate_cells.select("group", "cell", "n_before"), ["group", "cell"])
        .withColumn("pick_no", F.col("n_before") + rank)
        .filter("pick_no <= quota")
    )
