"""TF-IDF vectorization of a text column, with top-term extraction and similarity search.

Fitting is a single aggregation by term. Each document is then transformed to a unit vector row by
row, so building the matrix requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import text
from cellarflow.functions.stars import round_score
from cellarflow.operators.ranking import top_k, top_per_group
from cellarflow.sources import schemas
from cellarflow.sources.tables import collect_stop_words
from cellarflow.workspace import create_local_table, store

VOCABULARY_SCHEMA = (
    "term_id int, term string, total_count bigint, doc_freq bigint, idf double"
)


def load_english_stop_words() -> list[str]:
    """Load Spark's default English stop words, for use when no custom list is provided."""
    return StopWordsRemover.loadDefaultStopWords("english")


def count_document_terms(
    documents: DataFrame, stop_words: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per description and distinct term, with the term count in ``occurrences``."""
    return documents.select(
        *keep, F.inline(text.count_terms(text.terms(F.col("description"), stop_words)))
    )


def explode_sparse_vector(features_col: str) -> Column:
    """Explode the non-zero entries of a sparse vector column into (``term_id``, ``tfidf``) rows."""
    vector = F.unwrap_udt(features_col)
    return F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "term_id", "tfidf"
    )


@dataclass(frozen=True)
class Vectorizer:
    """A TF-IDF model: stop words and a size-limited vocabulary whose entries follow ``VOCABULARY_SCHEMA``."""

    spark: SparkSession
    stop_words: Sequence[str]
    entries: Sequence[tuple]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        stop_words: Sequence[str],
        vocab_size: int = presets.VOCABULARY_SIZE,
    ) -> "Vectorizer":
        """Fit a vocabulary of the most frequent terms, indexed lexicographically. Empty documents count toward IDF."""
        is_first_in_document = ~F.col("term").eqNullSafe(
            F.get("terms", F.col("place") - 1)
        )
        top_terms = (
            documents.select(
                F.sort_array(text.terms(F.col("description"), stop_words)).alias(
                    "terms"
                )
            )
            # A non-outer explode would make Spark tokenize again just to filter out empty documents.
            .select("terms", F.posexplode_outer("terms").alias("place", "term"))
            .dropna(subset="term")
            .groupBy("term")
            .agg(
                F.count("*").alias("total_count"),
                F.count_if(is_first_in_document).alias("doc_freq"),
            )
            .orderBy(F.desc("total_count"), "term")
            .take(vocab_size)
        )
        n_documents = documents.count()
        entries = [
            (term_id, *row, math.log((1 + n_documents) / (1 + row.doc_freq)) + 1)
            for term_id, row in enumerate(sorted(top_terms))
        ]
        return cls(documents.sparkSession, stop_words, entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        """Load a vectorizer written by ``save``."""
        words = collect_stop_words(
            spark.read.schema(schemas.STOP_WORDS).parquet(f"{path}/stop_words")
        )
        return cls(
            spark,
            words,
            sorted(
                spark.read.schema(VOCABULARY_SCHEMA)
                .parquet(f"{path}/vocabulary")
                .collect()
            ),
        )

    def save(self, path: str) -> DataFrame:
        """Overwrite the saved vocabulary and stop words, and return the vocabulary read back from storage."""
        words = create_local_table(
            self.spark, [(word,) for word in self.stop_words], schemas.STOP_WORDS
        )
        store(words, f"{path}/stop_words")
        return store(self.vocabulary(), f"{path}/vocabulary")

    def vocabulary(self) -> DataFrame:
        """Return the vocabulary as a DataFrame."""
        return create_local_table(self.spark, self.entries, VOCABULARY_SCHEMA)

    def with_features(
        self, documents: DataFrame, counts_col: str | None = None
    ) -> DataFrame:
        """Add ``features``, the description's sparse unit vector, or all zeros if no term is in the vocabulary.

        ``counts_col`` optionally names an extra output column for the raw term count vector.
        """
        with_terms = documents.withColumn(
            "_terms", text.terms(F.col("description"), self.stop_words)
        )
        vectorized = self._model.transform(with_terms).drop("_terms", "_weights")
        return (
            vectorized.withColumnRenamed("_counts", counts_col)
            if counts_col
            else vectorized.drop("_counts")
        )

    def matrix(
        self, documents: DataFrame, keep: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        """Return the TF-IDF matrix in long format, with one row per in-vocabulary term of each document."""
        return self.with_features(documents).select(
            *keep, explode_sparse_vector("features")
        )

    @cached_property
    def _model(self) -> PipelineModel:
        # MLlib rejects an empty vocabulary, so fall back to an empty-string term that never matches.
        _, terms, _, _, idfs = zip(*(self.entries or [(0, "", 0, 0, 1.0)]), strict=True)
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    list(terms), inputCol="_terms", outputCol="_counts"
                ),
                ElementwiseProduct(
                    scalingVec=Vectors.dense(idfs),
                    inputCol="_counts",
                    outputCol="_weights",
                ),
                Normalizer(inputCol="_weights", outputCol="features"),
            ]
        )


def find_signature_terms(
    reviews: DataFrame, vectorizer: Vectorizer, k: int = 10
) -> DataFrame:
    """Return each variety's top k terms by mean TF-IDF over all of its reviews."""
    labeled_reviews = reviews.dropna(subset="variety")
    review_counts = labeled_reviews.groupBy("variety").agg(F.count("*").alias("size"))
    means = (
        vectorizer.matrix(labeled_reviews, keep=["variety"])
        .groupBy("variety", "term_id")
        .agg(F.sum("tfidf").alias("total"), F.count("*").alias("n_reviews"))
        .join(review_counts, "variety")
        .withColumn("mean_tfidf", F.col("total") / F.col("size"))
    )
    top_terms = top_per_group(
        means, ["variety"], [round_score(F.col("mean_tfidf")).desc(), "term_id"], k
    )
    joined = top_terms.join(F.broadcast(vectorizer.vocabulary()), "term_id")
    return joined.select("variety", "rank_no", "term", "mean_tfidf", "n_reviews")


def search(
    reviews: DataFrame, vectorizer: Vectorizer, query: str, k: int = 10
) -> DataFrame:
    """Return the k reviews whose descriptions have the highest positive cosine similarity to the query."""
    query_terms = vectorizer.matrix(
        create_local_table(vectorizer.spark, [(query,)], "description string"), keep=[]
    )
    cosines = (
        vectorizer.matrix(reviews, keep=["review_id", "title"])
        .join(F.broadcast(query_terms.withColumnRenamed("tfidf", "wanted")), "term_id")
        .groupBy("review_id", "title")
        .agg(F.sum(F.col("tfidf") * F.col("wanted")).alias("cosine"))
    )
    top_matches = top_k(cosines, [round_score(F.col("cosine")).desc(), "review_id"], k)
    return top_matches.select("rank_no", "review_id", "title", "cosine")
