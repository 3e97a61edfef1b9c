"""Resumable pipeline that builds and publishes per-user recommendation lists from the raw tables.

Each stage writes a ``VersionedTable`` whose latest version records a fingerprint of its inputs.
A stage runs only if that fingerprint is missing or stale.
"""

import hashlib
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import __version__
from cellarflow.functions import matching
from cellarflow.models import patterns
from cellarflow.operators import recommend
from cellarflow.operators.bridge import align_reviews, build_bridge
from cellarflow.operators.ratings import (
    attach_listings,
    get_first_tastes,
    filter_valid_stars,
)
from cellarflow.operators.shop import clean_listings
from cellarflow.sources.tables import InputTables
from cellarflow.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage. ``inputs`` names the raw tables or upstream stages passed to ``build``, in order."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


def _score_patterns(training_table: DataFrame) -> DataFrame:
    return patterns.compute_balanced_shares(
        patterns.count_patterns_from_flags(
            filter_valid_stars(training_table).withColumns(matching.match_flags())
        )
    )


def _build_recommendations(
    ratings: DataFrame, reviews: DataFrame, scores: DataFrame
) -> DataFrame:
    scorer = patterns.PatternScorer.from_table(scores)
    return recommend.for_all_users(
        get_first_tastes(ratings), recommend.Shortlist.of_reviews(reviews), scorer
    )


def _build_user_lists(ratings: DataFrame, recommendations: DataFrame) -> DataFrame:
    return recommend.one_row_per_user(
        ratings.select("user_id").distinct(), recommendations
    )


STAGES = (
    Stage("listings", ("shop_lines",), clean_listings),
    Stage("bridge", ("listings",), build_bridge),
    Stage("aligned_reviews", ("wine_reviews", "bridge"), align_reviews),
    Stage("training_table", ("wine_ratings", "listings"), attach_listings),
    Stage("pattern_scores", ("training_table",), _score_patterns),
    Stage(
        "recommendations",
        ("wine_ratings", "aligned_reviews", "pattern_scores"),
        _build_recommendations,
    ),
    Stage("published_lists", ("wine_ratings", "recommendations"), _build_user_lists),
)


def refresh(
    spark: SparkSession,
    data_folder: str,
    work_folder: str,
    last_stage: str | None = None,
) -> list[str]:
    """Run missing or stale stages, stopping after ``last_stage`` if given, and return the names of those run."""
    if last_stage not in (None, *(stage.name for stage in STAGES)):
        raise ValueError(f"There is no stage {last_stage!r}.")
    input_tables = InputTables(spark, data_folder)
    raw_dfs = {
        "shop_lines": input_tables.shop_lines,
        "wine_reviews": input_tables.reviews,
        "wine_ratings": input_tables.ratings,
    }
    fingerprints = {
        name: _fingerprint_files(spark, input_tables.path(name)) for name in raw_dfs
    }

    executed_stages = []
    for name, inputs, build in STAGES:
        hash_input = repr(
            [__version__, name, *(fingerprints[source] for source in inputs)]
        )
        fingerprints[name] = hashlib.sha256(hash_input.encode()).hexdigest()
        output_table = get_stage_output(spark, work_folder, name)
        latest_version = output_table.latest()
        if latest_version is None or latest_version.note != fingerprints[name]:
            logger.info("Running stage %s.", name)
            source_dfs = [
                (
                    raw_dfs[source]
                    if source in raw_dfs
                    else get_stage_output(spark, work_folder, source).read()
                )
                for source in inputs
            ]
            output_table.publish(build(*source_dfs), fingerprints[name])
            executed_stages.append(name)
        if name == last_stage:
            break
    return executed_stages


def get_stage_output(
    spark: SparkSession, work_folder: str, name: str
) -> VersionedTable:
    """Return the versioned table that stores a stage's output."""
    return VersionedTable(spark, f"{work_folder}/{name}")


def read_published_lists(spark: SparkSession, work_folder: str) -> DataFrame:
    """Read the latest published lists: one row per user, with ranked ``review_ids`` and ``top_score``."""
    return get_stage_output(spark, work_folder, STAGES[-1].name).read()


def load_scorer(spark: SparkSession, work_folder: str) -> patterns.PatternScorer:
    """Load a scorer from the pattern scores of the latest refresh."""
    return patterns.PatternScorer.from_table(
        get_stage_output(spark, work_folder, "pattern_scores").read()
    )


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash file metadata under ``path`` to detect added, removed or rewritten files without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )
