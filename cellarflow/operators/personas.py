"""Infer personas from liked wines, for users without stated preferences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.functions import labels, stars
from cellarflow.operators.joins import HotKeys, lookup_join, with_size_estimate
from cellarflow.presets import ATTRIBUTES, FACETS, PREFERENCES


def learn_personas(ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each user's most frequent country, color, price level and alcohol level over their ``n_liked`` wines.

    Likes are deduplicated per user and wine, and each wine uses the attributes of its first listing.
    Ties go to the lexicographically smallest value. Users who liked no listed wine get null preferences.
    Aggregation state is one counter per attribute value, so memory per user does not grow with activity.
    """
    first_listing = F.min_by(F.struct(*ATTRIBUTES), "line_no").alias("wine")
    wines = listings.groupBy(F.col("wine_name").alias("item_id")).agg(first_listing)
    is_liked = stars.on_scale(F.col("rating")) & stars.is_liked(F.col("rating"))
    user_items = ratings.select(
        "user_id", F.when(is_liked, F.col("item_id")).alias("item_id")
    )
    liked = lookup_join(
        user_items.distinct(),
        with_size_estimate(wines),
        "item_id",
        "user_id",
        hot=HotKeys(user_items, "item_id"),
    )

    n_liked, preference_cols = F.count("wine"), []
    for facet in FACETS:
        value_counts = {
            value: F.count_if(F.col("wine")[facet.attribute] == value)
            for value in facet.values
        }
        preference_cols.append(
            F.when(n_liked > 0, labels.argmax(value_counts)).alias(facet.preference)
        )
    return liked.groupBy("user_id").agg(*preference_cols, n_liked.alias("n_liked"))


def compare_with_stated(learned: DataFrame, stated: DataFrame) -> DataFrame:
    """Return learned personas for users in either table, with ``n_agree`` counting matches with stated preferences."""
    joined = learned.join(
        stated.select("user_id", F.struct(*PREFERENCES).alias("stated")),
        "user_id",
        "full",
    )
    n_agree = sum(
        F.when(F.col(name) == F.col("stated")[name], 1).otherwise(0)
        for name in PREFERENCES
    )
    compared = joined.withColumn("n_agree", F.when(F.isnotnull("stated"), n_agree))
    return compared.fillna({"n_liked": 0}).drop("stated")
