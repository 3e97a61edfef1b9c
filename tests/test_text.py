"""Test text features and the approximate algorithms and models that use them."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarflow.models import descriptions
from cellarflow.operators import heavy_hitters, neighbors, tfidf
from cellarflow.plans import text
from cellarflow.plans.sql import build_statement
from tests.support import assert_same_rows, run_sql, settings


def build_dense_tfidf_matrix(data_dir):
    entries = run_sql(data_dir, build_statement("tfidf_matrix")).to_pandas()
    return entries.pivot(index="review_id", columns="term_id", values="tfidf").fillna(0)


def test_tfidf_weights_persistence_and_search_on_small_corpus(spark, table, tmp_path):
    documents = table(
        "review_id long, title string, description string",
        (1, "a", "red fruit"),
        (2, "b", "red oak"),
        (3, "c", None),
    )
    fitted = tfidf.Vectorizer.fit(documents, tfidf.load_english_stop_words())
    fitted.save(str(tmp_path))
    loaded = tfidf.Vectorizer.load(spark, str(tmp_path))
    first_doc_weights = (
        loaded.matrix(documents)
        .where("review_id = 1")
        .join(loaded.vocabulary(), "term_id")
        .select("term", "tfidf")
    )
    assert dict(first_doc_weights.collect()) == pytest.approx(
        {"red": 0.473630, "fruit": 0.622766, "red fruit": 0.622766}, abs=1e-6
    )
    assert_same_rows(loaded.matrix(documents), fitted.matrix(documents))
    assert tfidf.search(documents, loaded, "RED and the Fruit").first() == (
        1,
        1,
        "a",
        pytest.approx(1),
    )
    assert tfidf.search(documents, loaded, "unheard of").isEmpty()


def test_all_vectors_get_neighbors_despite_many_duplicates(spark):
    is_duplicate = F.col("id") < 1000
    indices = F.when(is_duplicate, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(1), (F.col("id") % 50 + 2).cast("int"))
    )
    vectors = spark.range(3000).select(
        "id", indices.alias("indices"), F.lit([0.6, 0.8]).alias("values")
    )
    count, mean_cosine = (
        neighbors.find_nearest_neighbors(vectors, 5, block_size=64)
        .agg(F.count("*"), F.avg("cosine"))
        .first()
    )
    assert count == 3000 * 5 and mean_cosine > 0.98


def test_neighbor_search_raises_when_quality_target_is_not_met(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_WIDTHS", ((1, 1), (2, 1)))
    indices = F.array(F.col("id"), F.col("id") + 100, F.col("id") % 10 + 200).cast(
        "array<int>"
    )
    vectors = spark.range(100).select(
        "id", indices.alias("indices"), F.lit([0.8, 0.48, 0.36]).alias("values")
    )
    with pytest.raises(RuntimeError, match="0 of 100 probes have a list"):
        neighbors.find_nearest_neighbors(vectors, 5, block_size=4)


def test_heavy_hitters_stay_within_error_bound_with_few_counters(spark, table):
    rng = np.random.default_rng(0)
    rows = [[f"t{number}" for number in rng.zipf(1.3, 20)] for _ in range(2000)] + [[]]
    exact_counts = Counter(term for row in rows for term in row)
    error_bound = 40_000 / 100
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        top_terms = heavy_hitters.approx_top_terms(
            table("terms array<string>", *zip(rows)), F.col("terms"), 60, 100
        )
        approx_counts = dict(top_terms.select("term", "approx_count").collect())
    assert len(approx_counts) == 60 and any(
        count < exact_counts[term] for term, count in approx_counts.items()
    )
    assert all(
        0 <= exact_counts[term] - count <= error_bound
        for term, count in approx_counts.items()
    )
    assert (
        max(exact_counts[term] for term in exact_counts.keys() - approx_counts.keys())
        <= min(map(exact_counts.get, approx_counts)) + error_bound
    )


def test_color_classifier_beats_majority_baseline(spark, sample_dir):
    predictions = text.color_from_description(spark, sample_dir).toPandas()
    train = predictions[predictions.subset == "train"]
    test = predictions[predictions.subset == "test"]
    assert (
        predictions.review_id.is_unique and predictions.confidence.between(0, 1).all()
    )
    assert (
        (predictions.subset == "unlabeled") == (predictions.color_simple == "Other")
    ).all()
    assert len(test) == math.ceil((len(train) + len(test)) / 5)
    assert set(predictions.predicted_color) <= set(train.color_simple)
    baseline_accuracy = (test.color_simple == train.color_simple.mode()[0]).mean()
    assert (test.predicted_color == test.color_simple).mean() > baseline_accuracy + 0.05


def test_identical_descriptions_share_cluster_and_predicted_color(table):
    reviews = table(
        "review_id long, color_simple string, description string",
        *((n, "Red Wine", "oak") for n in range(3)),
    )
    vectors = tfidf.Vectorizer.fit(reviews, []).with_features(reviews)
    assert sorted(descriptions.cluster_styles(vectors).collect()) == [
        (n, 0, 0) for n in range(3)
    ]
    assert {row[3:] for row in descriptions.predict_colors(vectors).collect()} == {
        ("Red Wine", 1)
    }
