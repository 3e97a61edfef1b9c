"""Text models for tasting notes: wine color classification and style clustering."""

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.functions import labels
from cellarflow.operators.splits import holdout_split
from cellarflow.operators.tfidf import explode_sparse_vector
from cellarflow.workspace import materialize, materialize_and_free_shuffles

# TF-IDF weights are far below 1, so the usual add-one smoothing would dominate them.
_SMOOTHING = 0.1
# A centroid moves about this far when 1% of its reviews change clusters.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100
_VECTORS_PER_TASK = 100_000


def predict_colors(reviews: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """Train single-pass naive Bayes on ``features`` and ``color_simple``, and predict a color for every review.

    Reviews of unknown color form the subset ``unlabeled``. A fifth of the others is held out as ``test``.
    """
    reviews = materialize(reviews.select("review_id", "color_simple", "features"))
    is_labeled = F.col("color_simple") != presets.UNKNOWN_COLOR
    split = holdout_split(reviews.filter(is_labeled), ["review_id"], seed=seed)
    subset = labels.case_when(
        [(F.isnull("is_test"), "unlabeled"), (F.col("is_test"), "test")], "train"
    )
    all_reviews = split.unionByName(
        reviews.filter(~is_labeled), allowMissingColumns=True
    ).withColumn("subset", subset)

    training = split.filter(~F.col("is_test"))
    colors = training.agg(F.sort_array(F.collect_set("color_simple"))).first()[0]
    if len(colors) < 2:
        color = F.lit(next(iter(colors), None))
        confidence = F.lit(1.0 if colors else None)
    else:
        class_labels = F.lit(colors)
        labeled = training.withColumn(
            "label", F.array_position(class_labels, F.col("color_simple")) - 1
        )
        all_reviews = (
            NaiveBayes(smoothing=_SMOOTHING).fit(labeled).transform(all_reviews)
        )
        color = class_labels[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return all_reviews.select(
        "review_id",
        "color_simple",
        "subset",
        color.cast("string").alias("predicted_color"),
        confidence.cast("double").alias("confidence"),
    )


def cluster_styles(
    reviews: DataFrame, n_styles: int = 20, seed: int = presets.SEED
) -> DataFrame:
    """Cluster the non-empty ``features`` with k-means; ``distance`` is the squared distance to the cluster centroid."""
    vectors = materialize(reviews.select("review_id", "features"))
    vectors = vectors.filter(F.size(F.unwrap_udt("features")["indices"]) > 0)
    vector_hash = F.xxhash64(F.unwrap_udt("features"))
    n_vectors, has_distinct_vectors = vectors.agg(
        F.count("*"), F.min(vector_hash) != F.max(vector_hash)
    ).first()
    # Vectors are many times the size of their compressed texts, so one file split yields too much data for a task.
    n_tasks = math.ceil(n_vectors / _VECTORS_PER_TASK)
    if n_tasks > vectors.rdd.getNumPartitions():
        vectors = materialize_and_free_shuffles(
            vectors.repartition(n_tasks, "review_id")
        )
    if has_distinct_vectors:
        k_means = KMeans(
            k=n_styles,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed,
            predictionCol="cluster_no",
        )
        clustered = k_means.fit(vectors).transform(vectors)
    else:
        # MLlib fails on fewer than two distinct vectors.
        clustered = vectors.withColumn("cluster_no", F.lit(0))

    # The fitted centroids lag one iteration behind the final assignments, so recompute them. They have
    # one coordinate per style and vocabulary term, regardless of the number of reviews.
    centroids = clustered.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("center")
    )
    coordinates = centroids.withColumn(
        "center_square", F.aggregate("center", F.lit(0.0), lambda acc, x: acc + x * x)
    ).select(
        "cluster_no",
        "center_square",
        F.posexplode_outer("center").alias("term_id", "coordinate"),
    )
    weight = F.col("tfidf")
    distance = F.max("center_square") + F.sum(
        weight * (weight - 2 * F.col("coordinate"))
    )
    return (
        clustered.select("review_id", "cluster_no", explode_sparse_vector("features"))
        .join(F.broadcast(coordinates), ["cluster_no", "term_id"])
        .groupBy("review_id", "cluster_no")
        .agg(F.greatest(distance, F.lit(0.0)).alias("distance"))
    )
