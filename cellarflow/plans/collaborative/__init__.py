"""Training, evaluation and scoring for the collaborative filtering model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellarflow import presets
from cellarflow.models import collaborative
from cellarflow.operators import co_ratings, ratings
from cellarflow.plans.inputs import Inputs
from cellarflow.workspace import new_scratch_path


def index_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add dense user and wine indexes to the valid ratings, and save both index mappings."""
    valid_ratings = ratings.filter_usable_ratings(
        Inputs(spark, data_dir).ratings
    ).select("rating_no", "user_id", "item_id", "rating")
    return ratings.with_indexes(
        valid_ratings, output or new_scratch_path(spark, "dictionaries")
    )


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean rating and the regularized bias of each user and wine."""
    return (
        collaborative.fit_biases(Inputs(spark, data_dir).ratings)
        .parameters()
        .drop("factors")
    )


def factorization_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the matrix factorization model on all ratings, save it and return its parameters."""
    model = collaborative.fit_factorization(
        Inputs(spark, data_dir).ratings, output or new_scratch_path(spark, "model")
    )
    return model.parameters()


def factorization_score_feed(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Score every feed event with the model saved at ``stored``, including unknown users and wines."""
    inputs = Inputs(spark, data_dir)
    predictions = inputs.rating_model(stored).predict(inputs.events, "event_id")
    return predictions.select(
        "event_id", "rating", "known_user", "known_item", "prediction"
    )


def co_rated_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each wine's k nearest neighbors by rating similarity among users who rated both wines."""
    return co_ratings.co_rated_neighbors(Inputs(spark, data_dir).ratings, k)
