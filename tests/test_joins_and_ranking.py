"""Test that skew-aware joins and rankings match their standard equivalents and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellarflow.operators import joins, ranking
from tests.support import assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 0, a sixth have a null key, and the rest span 500 keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 6 != 1, F.col("id") % 500 + 1
    )
    return spark.range(60_000).select(F.col("id").alias("row_no"), key.alias("key"))


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup = spark.range(300).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup, "key", "row_no", how),
        skewed.join(lookup, "key", how),
    )


def test_hot_keys_are_detected_and_spread_across_partitions(
    spark, skewed, no_broadcast
):
    lookup = spark.range(300).toDF("key")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        assert set(joins.HotKeys(skewed, "key").slices) == {0, None}
        assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
        assert (
            max_partition_fraction(joins.lookup_join(skewed, lookup, "key", "row_no"))
            < 0.17
        )


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))


def test_fan_out_join_with_hot_keys_on_either_side(spark, skewed, no_broadcast):
    left = skewed.union(spark.range(-3, 0).select("id", F.lit(-1)))
    key = F.when(F.col("id") < 20_000, -1).when(
        F.col("id") % 5 != 0, F.floor((F.col("id") - 20_000) / 3)
    )
    right = spark.range(20_600).select(F.col("id").alias("line_no"), key.alias("key"))
    assert -1 in joins.HotKeys(right, "key").slices
    assert_same_rows(
        joins.fan_out_join(left, right, "key", "row_no", "line_no"),
        left.join(right, "key", "left"),
    )


def test_fan_out_join_with_same_hot_key_on_both_sides(spark, no_broadcast):
    left, right = (
        spark.range(4000).select(F.col("id").alias(name), F.lit(0).alias("key"))
        for name in "ab"
    )
    joined = joins.fan_out_join(left.checkpoint(), right.checkpoint(), "key", "a", "b")
    assert joined.agg(F.count("*"), F.sum(F.col("a") * F.col("b"))).first() == (
        4000**2,
        sum(range(4000)) ** 2,
    )


@pytest.mark.parametrize("within", [None, "group"])
def test_number_rows_matches_window_row_number(spark, skewed, within):
    df = skewed.filter("row_no < 5000").withColumn("group", F.col("row_no") % 3)
    order_by = [F.desc("key"), "row_no"]
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "4", "spark.sql.adaptive.enabled": "false"},
    ):
        numbered = ranking.number_rows(df, order_by, "n", within=within)
    window = Window.partitionBy(*filter(None, [within])).orderBy(*order_by)
    assert_same_rows(numbered, df.withColumn("n", F.row_number().over(window)))
    assert max_partition_fraction(numbered) < 0.4


def test_chunked_running_total_matches_unchunked(skewed):
    df = skewed.dropna().filter("row_no < 5000")
    args = df, ["key"], ["row_no"], F.col("row_no") % 7, "total"
    assert_same_rows(
        ranking.with_running_total(*args, F.floor(F.col("row_no") / 100)),
        ranking.with_running_total(*args),
    )


def test_top_per_group_limits_before_the_shuffle(skewed, capsys):
    ranking.top_per_group(skewed, ["key"], ["row_no"], 3).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
