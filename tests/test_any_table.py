"""Tests for the schema-agnostic operators: weighted sampling and mode imputation."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.cli import main
from cellarflow.operators.modes import fill_by_group_mode, compute_group_modes
from cellarflow.operators.weighted import estimate_totals, weighted_sample
from cellarflow.plans import sampling
from tests.support import (
    NO_BROADCAST,
    assert_count_near_mean,
    assert_same_rows,
    settings,
    get_shuffles,
    stored_tables,
)


def test_draw_order_frequencies_match_sampling_without_replacement(spark):
    weights, n_groups = [1.0, 2.0, 5.0, 12.0], 20_000
    df = spark.range(n_groups).select(
        "id", F.posexplode(F.lit(weights)).alias("item", "weight")
    )
    sample = (
        weighted_sample(df, "item", "id", "weight", 3)
        .toPandas()
        .sort_values(["id", "pick_no"])
    )
    order_counts = Counter(map(tuple, sample["item"].to_numpy().reshape(n_groups, 3)))
    for order in permutations(range(4), 3):
        drawn_weights = [weights[item] for item in order]
        prob = math.prod(
            weight / (sum(weights) - sum(drawn_weights[:i]))
            for i, weight in enumerate(drawn_weights)
        )
        assert_count_near_mean(
            order_counts[order], n_groups * prob, n_groups * prob * (1 - prob)
        )


def test_review_sample_has_exact_quotas_and_matches_simulated_inclusion_rates(
    spark, larger_dir
):
    prices_by_variety = defaultdict(list)
    samples = defaultdict(list)
    for review in pq.read_table(f"{larger_dir}/wine_reviews.parquet").to_pylist():
        prices_by_variety[review["variety"]].append(review["price"])
    for row in sampling.weighted_sample(spark, larger_dir).collect():
        samples[row.variety].append(row)
    rng = np.random.default_rng(1)
    simulated = np.zeros((100, 3))
    for variety, prices in prices_by_variety.items():
        eligible = np.array(
            [price for price in prices if price and 0 < price < math.inf]
        )
        quota = min(-(-len(prices) // 10), len(eligible))
        assert sorted(row[1:3] for row in samples[variety]) == [
            (i + 1, quota) for i in range(quota)
        ]
        assert len({row.review_id for row in samples[variety]}) == quota
        for counts in simulated if quota else []:
            sampled_prices = rng.choice(
                eligible, quota, replace=False, p=eligible / eligible.sum()
            )
            counts += np.bincount(np.digitize(sampled_prices, [20, 50]), minlength=3)
    observed = np.bincount(
        np.digitize(
            [row.price for group in samples.values() for row in group], [20, 50]
        )
    )
    for count, mean, variance in zip(
        observed, simulated.mean(axis=0), simulated.var(axis=0), strict=True
    ):
        assert_count_near_mean(count, mean, variance)


def test_sample_handles_edge_case_weights_quotas_groups_and_column_names(table):
    weights = [None, math.nan, math.inf, 0.0, -1.0, 5e-324, 1.0, 1.7e308]
    rows = [(i, None, "x", weight, 100, 0) for i, weight in enumerate(weights)]
    rows += [(0, "x", None, 1.0, 1, 0), (0, "a", "b", 1.0, None, 0)]
    rows += [(0, "c", "d", 1.0, -2, 0), (0, "e", "f", 0.0, 1, 0)]
    schema = "row int, group string, cell string, time double, quota int, pick_no int"
    sample = weighted_sample(
        table(schema, *rows), ["row"], ["group", "cell"], "time", "quota"
    )
    assert sample.columns == ["row", "group", "cell", "time", "pick_no", "quota"]
    actual = sorted(sample.select("row", "pick_no", "quota").collect())
    assert actual == [(0, 1, 1), (5, 3, 3), (6, 2, 3), (7, 1, 3)]
    assert weighted_sample(table(schema), "row", [], F.lit(1), 5).isEmpty()


def test_weights_and_quotas_accept_strings_fractions_and_expressions(table):
    quotas = {
        "half": ["1", "2.5", None, "NaN"],
        "all": ["Infinity"] * 4,
        "none": ["NaN", "n/a", None, "-1e30"],
    }
    weights = ["1", "2.5", "3", "n/a"]
    rows = [
        (i, group, weights[i], quota)
        for group, column in quotas.items()
        for i, quota in enumerate(column)
    ]
    df = table("id int, group string, weight string, wanted string", *rows)
    for quota, n_half in ("wanted", 2), (F.col("wanted").try_cast("double") - 1, 1):
        sample = weighted_sample(df, "id", "group", "weight", quota)
        assert Counter(row.group for row in sample.collect()) == {
            "half": n_half,
            "all": 3,
        }


def test_total_and_variance_estimates_are_unbiased(spark, no_broadcast):
    weights = [1.0, 1.0, 2.0, 3.0, 3.0, 4.0, 5.0, 8.0, 12.0, 40.0]
    n_groups = 10_000
    df = spark.range(n_groups).select(
        "id", F.posexplode(F.lit(weights)).alias("item", "weight")
    )
    sample = weighted_sample(df, "item", "id", "weight", 6, with_chance=True)
    assert_same_rows(
        sample.drop("chance"), weighted_sample(df, "item", "id", "weight", 6)
    )
    odd_item_weights = F.when(F.col("item") % 2 == 1, F.col("weight"))
    estimates = estimate_totals(
        sample, ["id"], n_rows=F.lit(1), odd=odd_item_weights
    ).toPandas()
    for name, total in ("n_rows", len(weights)), ("odd", sum(weights[1::2])):
        assert estimates[name].mean() == pytest.approx(
            total, abs=5 * estimates[name].sem()
        )
        assert (estimates[f"{name}_error"] ** 2).mean() == pytest.approx(
            estimates[name].var(), rel=0.15
        )


def test_fully_sampled_group_has_exact_total(table):
    schema = "id int, weight double, chance double"
    df = table(schema, (1, 1e-300, 0.5), (2, 4.0, math.nan), (3, None, 9.0))
    sample = weighted_sample(
        df.withColumn("value", F.col("chance")), "id", [], "weight", 2, with_chance=True
    )
    assert estimate_totals(sample, [], total="value").collect() == [(2, 0.5, 0.0)]
    empty_sample = weighted_sample(
        table(schema), "id", [], "weight", 2, with_chance=True
    )
    assert estimate_totals(empty_sample, [], total="weight").collect() == [
        (0, 0.0, 0.0)
    ]


def test_country_estimates_are_close_to_true_totals(spark, larger_dir):
    reviews = pq.read_table(f"{larger_dir}/wine_reviews.parquet").to_pandas()
    prices_by_country = reviews[
        (reviews["price"] > 0) & np.isfinite(reviews["price"])
    ].groupby("country")["price"]
    estimates = (
        sampling.estimate_country_totals(spark, larger_dir)
        .where("n_picks >= 30")
        .dropna()
        .collect()
    )
    assert len(estimates) >= 3
    for row in estimates:
        prices = prices_by_country.get_group(row.country)
        assert (
            abs(row.n_reviews - len(prices))
            <= 4 * row.n_reviews_error
            < 2 * len(prices)
        )
        assert (
            abs(row.total_price - prices.sum())
            <= 4 * row.total_price_error
            < 2 * prices.sum()
        )


def test_skewed_group_is_ranked_in_bounded_cells_without_changing_sample(spark):
    group = F.when(F.col("id") % 3 > 0, F.col("id") % 100)
    df = spark.range(150_000).select(
        "id", group.alias("shop"), F.pow(10, F.col("id") % 4).alias("weight")
    )
    quota = F.ceil(F.count("*") / 10)
    baseline = weighted_sample(df, "id", "shop", "weight", quota)
    expected = baseline.toArrow()
    assert (
        len(expected) == 15_000
        and max(n_rows for _, n_rows in get_shuffles(baseline)) < 1.2 * 15_000
    )
    with settings(spark, NO_BROADCAST), stored_tables(spark) as stored_dfs:
        sample = weighted_sample(
            df.repartition(5, "weight"), "id", "shop", "weight", quota, cell_size=500
        )
        assert_same_rows(sample, expected)
    assert stored_dfs[1].agg(F.max("count")).first()[0] <= 500

    first_draws = {
        (row["id"], row["pick_no"])
        for row in expected.to_pylist()
        if row["pick_no"] <= 7
    }
    smaller_sample, reseeded = (
        weighted_sample(df, "id", "shop", "weight", 7, seed)
        for seed in (presets.SEED, 1)
    )
    assert set(smaller_sample.select("id", "pick_no").collect()) == first_draws
    assert (
        len(first_draws.intersection(reseeded.select("id", "pick_no").collect())) < 50
    )


def test_group_modes_match_reference_across_column_types(table, no_broadcast):
    rng = random.Random(2)
    domains = [
        ["a", "B", "", "é"],
        [0.5, -1.0, math.nan, math.inf],
        [Decimal(1), Decimal(2)],
    ]
    groups = [
        rng.choice([0, 0, None, rng.randrange(1500), rng.randrange(1500)])
        for _ in range(9000)
    ]
    rows = [
        (group, *(rng.choice([None, *values]) for values in domains), {"at": i})
        for i, group in enumerate(groups)
    ]
    df = table(
        "row int, count string, group float, modes decimal(3), extra map<string, int>",
        *rows,
    )

    def is_valid(value):
        return value is not None and not (
            isinstance(value, float) and not math.isfinite(value)
        )

    rows_by_group = defaultdict(list)
    for group, *values, _ in rows:
        rows_by_group[group].append(values)
    expected_modes = {None: [None] * 3}
    for group in rows_by_group.keys() - {None}:
        counters = [
            Counter(filter(is_valid, column))
            for column in zip(*rows_by_group[group], strict=True)
        ]
        expected_modes[group] = [
            max(sorted(counts), key=counts.get, default=None) for counts in counters
        ]

    columns = ["count", "group", "modes"]
    actual_modes = {
        group: values
        for group, *values in compute_group_modes(df, "row", columns).collect()
    }
    assert (
        None not in actual_modes and actual_modes | {None: [None] * 3} == expected_modes
    )
    filled = fill_by_group_mode(df, "row", columns)
    sorted_rows = sorted(filled.collect(), key=lambda row: row.extra["at"])
    for (group, *values, extra), row in zip(rows, sorted_rows, strict=True):
        expected = [
            value if is_valid(value) else mode
            for value, mode in zip(values, expected_modes[group], strict=True)
        ]
        assert row == (
            group,
            *expected,
            extra,
            sum(map(is_valid, expected)) - sum(map(is_valid, values)),
        )
    assert (
        fill_by_group_mode(filled, "row", columns).agg(F.sum("n_filled")).first()[0]
        == 0
    )


def test_mode_imputation_supports_composite_group_keys(table, no_broadcast):
    rows = [
        ("a", 1, 3),
        ("a", 1, None),
        ("a", 2, 4),
        ("a", 2, None),
        ("a", None, 5),
        ("a", None, None),
        ("b", 1, None),
    ]
    df = table(
        "at int, group string, key_0 int, value_0 int",
        *((i, *row) for i, row in enumerate(rows)),
    )
    filled = fill_by_group_mode(df, ["group", "key_0"], ["value_0"])
    assert [row.value_0 for row in sorted(filled.collect())] == [
        3,
        3,
        4,
        4,
        5,
        None,
        None,
    ]


def test_fill_and_sample_cli_commands(spark, table, tmp_path):
    source_path, filled_path, sample_path = (
        str(tmp_path / name) for name in ("source", "filled", "drawn")
    )
    rows = [(1, "a", 2.0), (2, "a", None), (3, "a", 2.0), (4, "b", None), (5, "c", 1.0)]
    table("id int, shop string, stock double", *rows).write.parquet(source_path)
    main(
        ["fill", source_path, filled_path, "--group", "shop", "--columns", "stock"],
        spark,
    )
    main(
        [
            "sample",
            filled_path,
            sample_path,
            "--key",
            "id",
            "--group",
            "shop",
            "--weight",
            "stock",
            "--quota",
            "count(*)",
        ],
        spark,
    )
    assert sorted(spark.read.parquet(sample_path).select("id", "quota").collect()) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (5, 1),
    ]
