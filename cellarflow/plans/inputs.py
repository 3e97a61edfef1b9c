"""Input tables and the derived tables shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from cellarflow.models import patterns
from cellarflow.models.collaborative import RatingModel, fit_factorization
from cellarflow.operators import ratings
from cellarflow.operators.bridge import align_reviews, build_bridge
from cellarflow.operators.shop import clean_listings
from cellarflow.operators.tfidf import Vectorizer
from cellarflow.session import repartition_if_few_splits
from cellarflow.sources.tables import InputTables
from cellarflow.workspace import new_scratch_path


class Inputs(InputTables):
    """Input and derived tables. Each query plan is built on first access and then reused."""

    @cached_property
    def listings(self) -> DataFrame:
        """The cleaned shop catalog."""
        return clean_listings(self.shop_lines)

    @cached_property
    def bridge(self) -> DataFrame:
        """The bridge table mapping each variety to its most frequent color and alcohol level."""
        return build_bridge(self.listings)

    @cached_property
    def aligned_reviews(self) -> DataFrame:
        """Reviews enriched with the four shop attributes."""
        return align_reviews(self.reviews, self.bridge)

    @cached_property
    def rating_rows(self) -> DataFrame:
        """Ratings, repartitioned if needed to parallelize row-level processing."""
        return repartition_if_few_splits(self.ratings, "rating_no")

    @cached_property
    def training_rows(self) -> DataFrame:
        """Ratings joined to listings, with match flags."""
        return ratings.flag_matches(self.rating_rows, self.listings)

    @cached_property
    def events(self) -> DataFrame:
        """The deduplicated rating feed."""
        return ratings.deduplicate_events(self.rating_feed)

    @cached_property
    def feed_rows(self) -> DataFrame:
        """Feed events joined to listings, with match flags."""
        return ratings.flag_events(self.events, self.personas, self.listings)

    @cached_property
    def pattern_counts(self) -> DataFrame:
        """Training row counts by match pattern and rating."""
        return patterns.count_patterns(self.ratings, self.listings)

    @cached_property
    def scorer(self) -> patterns.PatternScorer:
        """The class-balanced pattern scorer, fitted on all training rows."""
        return patterns.PatternScorer.from_table(
            patterns.compute_balanced_shares(self.pattern_counts)
        )

    @cached_property
    def user_tastes(self) -> DataFrame:
        """The taste code of each user who has ratings."""
        return ratings.get_first_tastes(self.ratings)

    @cached_property
    def documents(self) -> DataFrame:
        """Reviews, repartitioned if needed to parallelize text processing."""
        return repartition_if_few_splits(self.reviews, "review_id")

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """The TF-IDF vectorizer, fitted on all descriptions."""
        return Vectorizer.fit(self.documents, self.stop_words)

    @cached_property
    def fitted_model_path(self) -> str:
        """The path of the collaborative model, which is fitted on all ratings and saved on first access."""
        path = new_scratch_path(self.spark, "model")
        fit_factorization(self.ratings, path)
        return path

    def rating_model(self, model_path: str | None) -> RatingModel:
        """Load the collaborative model from ``model_path``, fitting it first if no path is given."""
        return RatingModel.load(self.spark, model_path or self.fitted_model_path)
