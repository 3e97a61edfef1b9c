"""Preconfigured streaming queries that read Parquet files from ``inbox`` and write their tables to ``folder``.

Static data is read from the input tables in ``data_dir``.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cellarflow.plans.inputs import Inputs
from cellarflow.sources import schemas
from cellarflow.streaming import catalogs, ratings
from cellarflow.streaming.runner import read_parquet_stream
from cellarflow.workspace import stage


def training_rows(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Append incoming ratings as training rows with match flags, with exactly-once semantics."""
    inputs = Inputs(spark, data_dir)
    feed = read_parquet_stream(spark, inbox, schemas.RATING_FEED)
    return ratings.append_training_rows(
        feed, inputs.personas, stage(inputs.listings), folder
    )


def pattern_scores(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Incrementally update the 16 pattern scores from incoming ratings, without reprocessing history."""
    inputs = Inputs(spark, data_dir)
    feed = read_parquet_stream(spark, inbox, schemas.RATING_FEED)
    return ratings.update_pattern_scores(
        feed, inputs.ratings, inputs.personas, stage(inputs.listings), folder
    )


def daily_mix(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Count incoming ratings by star value and event date."""
    return ratings.update_daily_mix(
        read_parquet_stream(spark, inbox, schemas.RATING_FEED), folder
    )


def current_ratings(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Upsert incoming ratings into a table of the latest rating per user and wine."""
    feed = read_parquet_stream(spark, inbox, schemas.RATING_FEED)
    return ratings.merge_into_ratings(feed, Inputs(spark, data_dir).rating_rows, folder)


def variety_bridge(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Incrementally update the variety bridge table from incoming shop lines."""
    return catalogs.update_bridge(
        read_parquet_stream(spark, inbox, schemas.SHOP_LINES), folder
    )


def persona_lists(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Incrementally update each persona's top ten wines from incoming reviews."""
    inputs = Inputs(spark, data_dir)
    reviews = read_parquet_stream(spark, inbox, schemas.REVIEWS)
    return catalogs.update_persona_lists(
        reviews, stage(inputs.bridge), inputs.personas, inputs.scorer, folder
    )


def aligned_catalog(
    spark: SparkSession, data_dir: str, inbox: str, folder: str
) -> DataStreamWriter:
    """Apply incoming review inserts, updates and deletes to the aligned catalog."""
    inputs = Inputs(spark, data_dir)
    changes = read_parquet_stream(spark, inbox, schemas.REVIEW_CHANGES)
    return catalogs.apply_review_changes(
        changes, inputs.reviews, stage(inputs.bridge), folder
    )
