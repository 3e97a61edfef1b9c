"""Queries that join ratings to listings and personas and export the results."""

from pyspark.sql import DataFrame, SparkSession

from cellarflow.functions import matching
from cellarflow.operators import personas, ratings
from cellarflow.plans.inputs import Inputs
from cellarflow.presets import FLAGS
from cellarflow.workspace import new_scratch_path, store


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the attributes of every listing with the same wine name."""
    inputs = Inputs(spark, data_dir)
    return ratings.attach_listings(inputs.rating_rows, inputs.listings)


def training_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content model's features: match flags between each rating's persona and the listing."""
    similarity = matching.similarity(
        matching.match_count(matching.encode_match_flags())
    )
    training_rows = Inputs(spark, data_dir).training_rows
    return training_rows.select(
        "rating_no", "line_no", "rating", *FLAGS, similarity.alias("similarity")
    )


def first_user_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first persona, used for recommendations, and flag users with conflicting personas."""
    return ratings.get_first_personas(Inputs(spark, data_dir).ratings)


def learn_personas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each user's persona from liked wines and save a drop-in replacement for the stated personas table."""
    inputs = Inputs(spark, data_dir)
    learned_personas = personas.compare_with_stated(
        personas.learn_personas(inputs.ratings, inputs.listings), inputs.personas
    )
    return store(learned_personas, output or new_scratch_path(spark, "personas"))


def attach_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deduplicated feed events with the user's current persona, if the user has an account."""
    inputs = Inputs(spark, data_dir)
    return ratings.attach_personas(
        inputs.events.select("event_id", "user_id", "item_id", "rating"),
        inputs.personas,
    )
