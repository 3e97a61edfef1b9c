"""Count-based content model: rating shares for each of the 16 match patterns.

The four match flags are the model's only features, so the counts per pattern and rating are
sufficient statistics. Shares are class-balanced to keep the majority class (four stars) from
dominating every prediction. A fully grown, class-balanced random forest converges to the same values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.functions import matching, stars
from cellarflow.operators.evaluation import confusion_counts
from cellarflow.operators.joins import lookup_join, with_size_estimate
from cellarflow.operators.ratings import filter_valid_stars
from cellarflow.presets import STARS
from cellarflow.workspace import create_local_table

COUNTS_SCHEMA = "pattern int, rating int, n_rows bigint"


@dataclass(frozen=True)
class PatternScorer:
    """A fitted content model, stored as a lookup table of predictions for the 16 patterns.

    Unless ``exact`` is set, scores are rounded to nine decimals for ranking.
    """

    scores: tuple[float, ...]
    ratings: tuple[int | None, ...]
    exact: bool = False

    @classmethod
    def from_table(
        cls, pattern_table: DataFrame, exact: bool = False
    ) -> "PatternScorer":
        """Build a scorer from the 16 rows of ``compute_balanced_shares`` or a forest's ``pattern_table``."""
        rows = sorted(
            pattern_table.select(
                matching.encode_match_flags(), "score", "predicted_rating"
            ).collect()
        )
        return cls(
            tuple(row.score for row in rows),
            tuple(row.predicted_rating for row in rows),
            exact,
        )

    def score(self, pattern: Column) -> Column:
        """Return the probability of a four- or five-star rating."""
        return F.lit(list(self.scores))[pattern]

    def standing(self, pattern: Column) -> Column:
        """Return the score used for ranking."""
        return F.lit(
            [
                score if self.exact else round(score, stars.DECIMALS)
                for score in self.scores
            ]
        )[pattern]

    def rating(self, pattern: Column) -> Column:
        """Return the most probable rating, or null if the training set was empty."""
        return F.lit(list(self.ratings)).cast("array<int>")[pattern]


def count_patterns(ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Count training rows per pattern and rating without materializing them.

    Listings are pre-aggregated by name and profile, so duplicate listings increase a weight
    instead of fanning out the ratings in the join.
    """
    listing_counts = listings.groupBy(
        F.col("wine_name").alias("item_id"), matching.profile_code().alias("profile")
    ).count()
    encoded_ratings = filter_valid_stars(ratings).select(
        "rating_no", "item_id", "rating", matching.taste_code().alias("taste")
    )
    weighted_rows = lookup_join(
        encoded_ratings,
        with_size_estimate(listing_counts),
        "item_id",
        spread_by="rating_no",
    ).select(
        matching.match_pattern(F.col("taste"), F.col("profile")).alias("pattern"),
        "rating",
        F.coalesce("count", F.lit(1)).alias("n_rows"),
    )
    return sum_counts(weighted_rows)


def count_patterns_from_flags(df: DataFrame) -> DataFrame:
    """Count rows per pattern and rating in a DataFrame that already has the four match flags."""
    return sum_counts(
        df.select(
            matching.encode_match_flags().alias("pattern"),
            "rating",
            F.lit(1).alias("n_rows"),
        )
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``n_rows`` into exactly one row for each of the 80 (pattern, rating) combinations."""
    padded = counts.unionByName(zero_counts(counts.sparkSession))
    return padded.groupBy("pattern", "rating").agg(F.sum("n_rows").alias("n_rows"))


def zero_counts(spark: SparkSession) -> DataFrame:
    """Return a zero count for every (pattern, rating) combination."""
    zeros = [
        (pattern, rating, 0)
        for pattern in range(matching.N_PATTERNS)
        for rating in STARS
    ]
    return create_local_table(spark, zeros, COUNTS_SCHEMA)


def compute_balanced_shares(counts: DataFrame) -> DataFrame:
    """Compute class-balanced rating shares per pattern. Unseen patterns get equal shares of the observed ratings."""
    share_of_rating = F.try_divide("n_rows", "n_with_rating")
    weight = F.when(F.col("n_in_pattern") == 0, F.sign("n_with_rating")).otherwise(
        share_of_rating
    )
    return summarize_patterns(_compute_shares(counts, weight))


def compute_observed_shares(counts: DataFrame) -> DataFrame:
    """Compute observed rating shares per pattern. Unseen patterns fall back to the overall distribution."""
    weight = F.when(F.col("n_in_pattern") == 0, F.col("n_with_rating")).otherwise(
        F.col("n_rows")
    )
    return summarize_patterns(_compute_shares(counts, weight), exact=True)


def summarize_patterns(shares: DataFrame, exact: bool = False) -> DataFrame:
    """Pivot the 80 ``share`` rows into one row per pattern with flags, ``p1`` to ``p5``, score and predicted rating."""
    share = F.col("share")
    probabilities = {
        rating: F.max(F.when(F.col("rating") == rating, share)) for rating in STARS
    }
    sort_key = F.struct(share if exact else stars.round_score(share), -F.col("rating"))
    summary = shares.groupBy("pattern").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            probability.alias(f"p{rating}")
            for rating, probability in probabilities.items()
        ),
        F.least(stars.liked_probability(probabilities), F.lit(1.0)).alias("score"),
        F.max_by(F.when(share > 0, F.col("rating")), sort_key).alias(
            "predicted_rating"
        ),
    )
    return summary.select(
        *matching.decode_match_flags(F.col("pattern")), *summary.columns[1:]
    )


def compute_confusion_counts(counts: DataFrame, scorer: PatternScorer) -> DataFrame:
    """Compute a fitted model's confusion counts from evaluation data aggregated by pattern and rating."""
    predictions = counts.withColumn("predicted_rating", scorer.rating(F.col("pattern")))
    return confusion_counts(
        predictions.filter(F.col("n_rows") > 0).dropna(), weight="n_rows"
    )


def _compute_shares(counts: DataFrame, weight: Column) -> DataFrame:
    pattern_window = Window.partitionBy("pattern")
    return (
        counts.withColumn(
            "n_with_rating", F.sum("n_rows").over(Window.partitionBy("rating"))
        )
        .withColumn("n_in_pattern", F.sum("n_rows").over(pattern_window))
        .withColumn("weight", weight)
        .withColumn(
            "share",
            F.coalesce(
                F.try_divide("weight", F.sum("weight").over(pattern_window)), F.lit(0.0)
            ),
        )
    )
