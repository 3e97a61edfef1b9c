"""End-to-end cross-validation of cold-start scoring: unseen wines, imputed attributes and pattern scores.

Wines are assigned to folds by name. Each fold is scored by a bridge (the variety-to-attribute lookup) and a
content model trained without its listings and ratings, as the review catalog is in production. The ratings
are read once for all folds and aggregated to counts per fold, rating and match patterns.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import matching, stars
from cellarflow.models import patterns
from cellarflow.operators.bridge import FALLBACK_ATTRIBUTES, build_bridge
from cellarflow.operators.evaluation import area_from_counts
from cellarflow.operators.joins import lookup_join, with_size_estimate
from cellarflow.operators.ratings import filter_valid_stars
from cellarflow.session import run_concurrently
from cellarflow.workspace import collect_to_local_table, create_local_table, stage

N_FOLDS = 5
# Sources of a wine's color and alcohol level: its listing, imputation from its variety, or the defaults.
SOURCES = ("listed", "bridged", "default")


def evaluate_cold_start(
    ratings: DataFrame, listings: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute the AUC of ranking liked ratings above the others, per ``fold_no`` and ``attribute_source``.

    ``listed`` is the upper bound for a bridge and ``default`` is the baseline without one, so
    ``bridged`` shows how much of that gap it closes. Ratings without a listing are in every fold's training set.
    """
    spark = ratings.sparkSession
    counts = collect_to_local_table(
        _count_rows(ratings, _build_wine_profiles(listings, n_folds))
    )

    def score_fold(fold_no: int) -> DataFrame:
        is_held_out = F.col("fold_no").eqNullSafe(fold_no)
        train_counts = counts.filter(~is_held_out).select(
            F.col("listed").alias("pattern"), "rating", "n_rows"
        )
        scorer = patterns.PatternScorer.from_table(
            patterns.compute_balanced_shares(patterns.sum_counts(train_counts))
        )
        test_counts = counts.filter(is_held_out).unpivot(
            ["fold_no", "rating", "n_rows"], list(SOURCES), "source", "pattern"
        )
        n_liked = F.when(stars.is_liked(F.col("rating")), F.col("n_rows")).otherwise(0)
        return test_counts.select(
            "fold_no",
            "source",
            scorer.standing(F.col("pattern")),
            n_liked,
            F.col("n_rows") - n_liked,
        )

    fold_scores = run_concurrently(
        spark, *(partial(score_fold, fold_no) for fold_no in range(n_folds))
    )
    placeholder_rows = [
        (fold_no, source, 0.0, 0, 0) for fold_no in range(n_folds) for source in SOURCES
    ]
    schema = (
        "fold_no int, attribute_source string, score double, n_liked long, n_other long"
    )
    score_counts = reduce(
        DataFrame.union,
        fold_scores,
        create_local_table(spark, placeholder_rows, schema),
    )
    return area_from_counts(score_counts, ["fold_no", "attribute_source"])


def _build_wine_profiles(listings: DataFrame, n_folds: int) -> DataFrame:
    """Assign each ``item_id`` a ``fold_no`` and count its listings by the profile from each attribute source."""
    listings = stage(
        listings.select(
            "line_no",
            F.col("wine_name").alias("item_id"),
            "variety",
            *presets.ATTRIBUTES
        )
    )
    folds = listings.groupBy("item_id").agg(
        F.pmod(F.min("line_no"), F.lit(n_folds)).cast("int").alias("fold_no")
    )
    listings_with_fold = lookup_join(
        listings, with_size_estimate(folds), "item_id", spread_by="line_no"
    )

    def make_variety_key(fold_col: str) -> Column:
        return F.when(
            F.isnotnull("variety"),
            F.struct("variety", F.col(fold_col).alias("fold_no")),
        )

    # The composite (variety, fold) key lets a single aggregation build the bridges for all folds.
    replicated = listings_with_fold.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    )
    bridges = build_bridge(
        replicated.filter("NOT other <=> fold_no").withColumn(
            "variety", make_variety_key("other")
        )
    )

    held_out = listings_with_fold.dropna(subset="fold_no").withColumn(
        "listed", matching.profile_code()
    )
    held_out = held_out.withColumn("variety", make_variety_key("fold_no")).drop(
        *FALLBACK_ATTRIBUTES
    )
    return (
        lookup_join(
            held_out, with_size_estimate(bridges), "variety", spread_by="line_no"
        )
        .fillna(FALLBACK_ATTRIBUTES)
        .withColumn("bridged", matching.profile_code())
        .withColumns(
            {name: F.lit(value) for name, value in FALLBACK_ATTRIBUTES.items()}
        )
        .withColumn("default", matching.profile_code())
        .groupBy("item_id", "fold_no", *SOURCES)
        .count()
    )


def _count_rows(ratings: DataFrame, wine_profiles: DataFrame) -> DataFrame:
    """Count training rows by fold, rating and each source's pattern, giving at most 1,280 rows per fold at any scale."""
    encoded = filter_valid_stars(ratings).select(
        "rating_no", "item_id", "rating", matching.taste_code().alias("taste")
    )
    pattern_cols = [
        matching.match_pattern(F.col("taste"), F.col(source)).alias(source)
        for source in SOURCES
    ]
    joined = lookup_join(
        encoded, stage(wine_profiles), "item_id", spread_by="rating_no"
    )
    return joined.groupBy("fold_no", "rating", *pattern_cols).agg(
        F.sum(F.coalesce("count", F.lit(1))).alias("n_rows")
    )
