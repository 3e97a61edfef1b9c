"""Text feature extraction, search and models for the tasting notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.functions import text
from cellarflow.models import descriptions
from cellarflow.operators import heavy_hitters, tfidf
from cellarflow.operators.bridge import align_reviews
from cellarflow.operators.neighbors import find_nearest_neighbors
from cellarflow.plans.inputs import Inputs
from cellarflow.session import run_concurrently
from cellarflow.workspace import new_scratch_path, store


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each description, excluding stop words."""
    inputs = Inputs(spark, data_dir)
    n_words = F.when(F.col("term").contains(" "), 2).otherwise(1)
    term_counts = tfidf.count_document_terms(
        inputs.documents, inputs.stop_words, keep=["review_id"]
    )
    return term_counts.select(
        "review_id", "term", n_words.alias("n_words"), "occurrences"
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select, index and save the 5,000 most frequent terms with their inverse document frequencies."""
    return Inputs(spark, data_dir).vectorizer.save(
        output or new_scratch_path(spark, "tfidf")
    )


def tfidf_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the sparse TF-IDF matrix, with L2-normalized rows, alongside its vocabulary."""
    inputs, output = Inputs(spark, data_dir), output or new_scratch_path(spark, "tfidf")
    vectorizer = inputs.vectorizer
    matrix, _ = run_concurrently(
        spark,
        lambda: store(vectorizer.matrix(inputs.documents), f"{output}/matrix"),
        lambda: vectorizer.save(output),
    )
    return matrix


def tfidf_for_changed_reviews(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Vectorize new and updated descriptions with the vocabulary at ``stored``, fitting one if no path is given."""
    if stored is None:
        stored = new_scratch_path(spark, "tfidf")
        tfidf_vocabulary(spark, data_dir, stored)
    changes = Inputs(spark, data_dir).review_changes.filter(~F.col("withdrawn"))
    distinct_changes = changes.select(
        "change_id", "review_id", "description"
    ).distinct()
    return tfidf.Vectorizer.load(spark, stored).matrix(
        distinct_changes, keep=["change_id", "review_id"]
    )


def variety_signature_terms(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k terms by TF-IDF weight in each variety's descriptions."""
    inputs = Inputs(spark, data_dir)
    return tfidf.find_signature_terms(inputs.documents, inputs.vectorizer, k)


def search_descriptions(
    spark: SparkSession, data_dir: str, phrase: str = "red fruit", k: int = 10
) -> DataFrame:
    """Return the k reviews whose descriptions are most relevant to a search phrase."""
    inputs = Inputs(spark, data_dir)
    return tfidf.search(inputs.documents, inputs.vectorizer, phrase, k)


def similar_reviews(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each review's k approximate nearest neighbors by description, with exact cosine similarities."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs.vectorizer.with_features(inputs.documents, "counts").withColumn(
        "vector", F.unwrap_udt("features")
    )
    term_counts = F.unwrap_udt("counts")["values"].cast("array<int>").alias("counts")
    vectors = vectors.select(
        F.col("review_id").alias("id"), "vector.indices", "vector.values", term_counts
    )
    idfs = [idf for *_, idf in inputs.vectorizer.entries]
    return find_nearest_neighbors(vectors, k, weights=idfs).withColumnRenamed(
        "id", "review_id"
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5,000 most frequent terms using fixed-size sketches.

    The error of each count is at most 1/100,000 of all term occurrences.
    """
    inputs = Inputs(spark, data_dir)
    return heavy_hitters.approx_top_terms(
        inputs.documents, text.terms(F.col("description"), inputs.stop_words)
    )


def color_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict wine color from the description, mainly for reviews that the bridge lookup leaves as Other."""
    inputs = Inputs(spark, data_dir)
    return descriptions.predict_colors(
        inputs.vectorizer.with_features(align_reviews(inputs.documents, inputs.bridge))
    )


def description_style_clusters(
    spark: SparkSession, data_dir: str, n_styles: int = 20
) -> DataFrame:
    """Cluster reviews into styles by their descriptions."""
    inputs = Inputs(spark, data_dir)
    return descriptions.cluster_styles(
        inputs.vectorizer.with_features(inputs.documents), n_styles
    )
