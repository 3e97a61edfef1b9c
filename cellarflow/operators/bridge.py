"""The variety bridge: a lookup table for imputing review attributes from shop listings.

Reviews have no color or alcohol level. Variety is their only join key to the shop data, so both
attributes are imputed with their mode among the shop's listings of that variety.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import labels, parsing
from cellarflow.operators.joins import lookup_join, with_size_estimate
from cellarflow.operators.ranking import top_per_group
from cellarflow.workspace import stage

_IMPUTED_ATTRIBUTE_VALUES = {
    "color_simple": presets.COLORS,
    "abv_level": presets.LEVELS,
}
FALLBACK_ATTRIBUTES = {
    "color_simple": presets.UNKNOWN_COLOR,
    "abv_level": presets.DEFAULT_LEVEL,
}


def build_bridge(listings: DataFrame) -> DataFrame:
    """Return each variety's most frequent color and alcohol level, breaking ties lexicographically.

    This is a single aggregation with eight counters per variety, so it can be updated incrementally on a stream.
    """
    mode_cols = [
        labels.argmax(_get_vote_columns(attribute)).alias(attribute)
        for attribute in _IMPUTED_ATTRIBUTE_VALUES
    ]
    return (
        _count_votes(listings)
        .filter(F.col("n_listings") > 0)
        .select("variety", *mode_cols, "n_listings")
    )


def look_up_variety(
    bridge: DataFrame, variety: str = presets.EXAMPLE_VARIETY
) -> DataFrame:
    """Return the bridge row for a variety, or an empty DataFrame if the shop does not list it."""
    return bridge.filter(F.col("variety") == variety)


def align_reviews(
    reviews: DataFrame, bridge: DataFrame, row_id: str = "review_id"
) -> DataFrame:
    """Enrich reviews with the shop's four attributes, all non-null. Extra columns pass through."""
    aligned = (
        lookup_join(
            reviews,
            with_size_estimate(bridge.select("variety", *_IMPUTED_ATTRIBUTE_VALUES)),
            "variety",
            spread_by=row_id,
        )
        .fillna(FALLBACK_ATTRIBUTES)
        .withColumns(
            {"price": parsing.finite(F.col("price")), "country": F.lower("country")}
        )
        .withColumns(
            {
                "country_norm": labels.normalize_country(F.col("country")),
                "price_level": labels.price_level(F.col("price")),
            }
        )
    )
    leading_cols = [
        "review_id",
        "title",
        "variety",
        *presets.ATTRIBUTES,
        "price",
        "points",
        "description",
    ]
    return aligned.select(
        *leading_cols,
        *(name for name in reviews.columns if name not in (*leading_cols, "country")),
    )


def bridge_coverage(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Classify each reviewed variety as an exact match, a match only after trimming and lowercasing, or unseen."""
    normalized_variety = F.lower(parsing.strip(F.col("variety")))
    review_counts = (
        reviews.dropna(subset="variety")
        .groupBy("variety")
        .agg(F.count("*").alias("n_reviews"))
    )
    bridge_varieties = stage(
        bridge.select("variety", "n_listings", normalized_variety.alias("spelling"))
    )
    entry = F.struct("variety", "n_listings")
    canonical_varieties = top_per_group(
        bridge_varieties, ["spelling"], [F.desc("n_listings"), "variety"], 1
    )

    joined = review_counts.withColumn("spelling", normalized_variety)
    joined = lookup_join(
        joined,
        canonical_varieties.select("spelling", entry.alias("alike")),
        "spelling",
        spread_by="variety",
    )
    joined = joined.join(
        bridge_varieties.select("variety", entry.alias("exact")), "variety", "left"
    )
    best_match = F.coalesce("exact", "alike")
    status = labels.case_when(
        [(F.isnotnull("exact"), "matched"), (F.isnotnull("alike"), "spelling")],
        "unseen",
    )
    return joined.select(
        "variety",
        "n_reviews",
        status.alias("status"),
        best_match["variety"].alias("bridge_variety"),
        F.coalesce(best_match["n_listings"], F.lit(0)).alias("n_listings"),
    )


def evaluate_leave_one_out(listings: DataFrame) -> DataFrame:
    """Count listings by actual attribute value and the bridge's leave-one-out prediction.

    Holding out a listing only decrements the vote count of its own value, so the predictions can be
    derived from the per-variety counts without a self-join.
    """
    has_other_listings = F.col("n_listings") > 1
    outcomes = []
    for attribute, fallback in FALLBACK_ATTRIBUTES.items():
        votes = _get_vote_columns(attribute)
        for actual, actual_votes in votes.items():
            predicted = F.when(
                has_other_listings, labels.argmax({**votes, actual: actual_votes - 1})
            ).otherwise(fallback)
            outcomes.append(
                F.struct(
                    F.lit(attribute).alias("attribute"),
                    F.lit(actual).alias("actual"),
                    predicted.alias("predicted"),
                    actual_votes.alias("n_listings"),
                )
            )
    return (
        _count_votes(listings)
        .select(F.inline(F.array(*outcomes)))
        .filter(F.col("n_listings") > 0)
        .groupBy("attribute", "actual", "predicted")
        .agg(F.sum("n_listings").alias("n_listings"))
    )


def _count_votes(listings: DataFrame) -> DataFrame:
    """Count listings with each attribute value per variety. The null variety has an ``n_listings`` of 0."""
    counters = [
        F.count_if(F.col(attribute) == value).alias(f"{attribute}_{i}")
        for attribute, values in _IMPUTED_ATTRIBUTE_VALUES.items()
        for i, value in enumerate(values)
    ]
    return listings.groupBy("variety").agg(
        *counters, F.count("variety").alias("n_listings")
    )


def _get_vote_columns(attribute: str) -> dict[str, Column]:
    return {
        value: F.col(f"{attribute}_{i}")
        for i, value in enumerate(_IMPUTED_ATTRIBUTE_VALUES[attribute])
    }
