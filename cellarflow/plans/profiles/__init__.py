"""Data profiling for the catalogs, ratings and users."""

from pyspark.sql import DataFrame, SparkSession

from cellarflow.operators import profiles
from cellarflow.plans.inputs import Inputs


def reviews_in_top_varieties(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Filter reviews to the top k varieties by review count."""
    filtered_reviews = profiles.keep_top_categories(
        Inputs(spark, data_dir).reviews, "variety", k
    )
    return filtered_reviews.select(
        "review_id",
        "title",
        "variety",
        "country",
        "points",
        filtered_reviews["rank_no"].alias("variety_rank"),
    )
