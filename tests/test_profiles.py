"""Test data profiling edge cases and compare approximate profiles with exact values."""

import math

import pytest
from pyspark.sql import functions as F

from cellarflow.operators import profiles
from cellarflow.plans import profiles as queries


def test_bin_edges_constant_series_and_missing_values(table):
    df = table("x double", *zip([0.0, 0.1, 0.3, 0.3, 1.0, None, math.nan, -math.inf]))
    values = profiles.unpivot_numeric(
        df, {"spread": F.col("x"), "constant": F.lit(7), "absent": F.lit(None)}
    )
    counts = (
        profiles.compute_histograms(values, {"spread": 10, "constant": 3, "absent": 3})
        .orderBy("bin_no")
        .toPandas()
    )
    assert counts.groupby("series").n_rows.agg(list).to_dict() == {
        "spread": [1, 1, 0, 2, 0, 0, 0, 0, 0, 1],
        "constant": [8, 0, 0],
    }
    assert dict(
        profiles.estimate_densities(values).groupBy("series").count().collect()
    ) == {"spread": 200}


def test_density_grid_covers_gap_before_extreme_outlier(spark):
    values = profiles.unpivot_numeric(
        spark.range(50_000),
        {"x": F.when(F.col("id") == 0, 1e9).otherwise(F.col("id") % 10)},
    )
    densities = [
        row.density
        for row in profiles.estimate_densities(values).orderBy("point_no").collect()
    ]
    assert (
        len(densities) == 200
        and densities[0] > densities[-1] > 0
        and not any(densities[20:180])
    )


def test_shape(table):
    assert profiles.shape(
        table("a int, b int", (1, 2), (None, None), (1, 2))
    ).first() == (3, 2)
