"""Synthetic rating generation from a catalog, weighted sampling, and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.operators import weighted
from cellarflow.plans.inputs import Inputs

# With a smaller sample per variety, an extreme key on the first unsampled row can badly skew the estimate.
_MIN_SAMPLE_SIZE = 5


def weighted_sample(
    spark: SparkSession,
    data_dir: str,
    group: str = "variety",
    weight: str = "price",
    one_in: int = 10,
    seed: int = presets.SEED,
) -> DataFrame:
    """Sample one in ``one_in`` reviews from each group without replacement, weighted by the ``weight`` column."""
    reviews = Inputs(spark, data_dir).reviews.select("review_id", group, weight)
    sampled_reviews = weighted.weighted_sample(
        reviews, "review_id", group, weight, F.ceil(F.count("*") / one_in), seed
    )
    return sampled_reviews.select(group, "pick_no", "quota", "review_id", weight)


def estimate_country_totals(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = presets.SEED
) -> DataFrame:
    """Estimate each country's priced review count and total price, with sampling errors.

    Uses a price-weighted sample stratified by variety.
    """
    reviews = Inputs(spark, data_dir).reviews.select(
        "review_id", "variety", "country", "price"
    )
    sample_size = F.greatest(F.ceil(F.count("*") / one_in), F.lit(_MIN_SAMPLE_SIZE))
    sampled_reviews = weighted.weighted_sample(
        reviews, "review_id", "variety", "price", sample_size, seed, with_chance=True
    )
    return weighted.estimate_totals(
        sampled_reviews, ["country"], n_reviews=F.lit(1), total_price="price"
    )
