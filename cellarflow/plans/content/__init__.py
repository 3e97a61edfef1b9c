"""Training of the content-based model, and evaluation on held-out and out-of-time ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import matching, stars
from cellarflow.models import cold_start, patterns
from cellarflow.models.collaborative import fit_biases
from cellarflow.operators.profiles import union_with_label
from cellarflow.plans.inputs import Inputs
from cellarflow.session import run_concurrently
from cellarflow.workspace import materialize, new_scratch_path, collect_to_local_table


def pattern_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-balanced rating shares for the 16 match patterns, a deterministic random forest alternative."""
    return patterns.compute_balanced_shares(Inputs(spark, data_dir).pattern_counts)


def evaluate_cold_start(
    spark: SparkSession, data_dir: str, n_folds: int = cold_start.N_FOLDS
) -> DataFrame:
    """Evaluate how well content scores rank ratings of unseen wines, using listed, imputed or default attributes."""
    inputs = Inputs(spark, data_dir)
    return cold_start.evaluate_cold_start(inputs.ratings, inputs.listings, n_folds)
