"""Tests for the disk usage, shuffle volume and task size of the large jobs. All ratings and texts are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from cellarflow.models import collaborative, descriptions
from cellarflow.models.affinities import compute_affinities
from cellarflow.models.collaborative import (
    RatingMatrix,
    RatingModel,
    fit_biases,
    fit_factorization,
)
from cellarflow.operators import neighbors
from cellarflow.operators.co_ratings import co_rated_neighbors
from cellarflow.operators.joins import CountedHotKeys, HotKeys
from cellarflow.operators.tfidf import Vectorizer
from cellarflow.plans.sql import build_statement
from cellarflow.workspace import get_checkpoint_root
from tests.support import (
    assert_same_rows,
    plan_of,
    run_sql,
    get_shuffles,
    stored_tables,
)


def list_checkpoints(spark):
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def list_staging_dirs(spark):
    return set(Path(get_checkpoint_root(spark)).glob("stage-*"))


def get_live_shuffle_ids(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return set(tracker.shuffleStatuses().keySet().mkString(" ").split())


def get_shuffle_row_counts(dfs, column):
    """Return the row count of each shuffle whose schema includes ``column``."""
    return [
        n_rows
        for df in dfs
        for columns, n_rows in get_shuffles(df)
        if column in columns
    ]


@pytest.fixture
def ratings(spark):
    """Create five ratings for each of 200 users, with one wine rated by every user."""
    return spark.range(1000).selectExpr(
        "id AS rating_no",
        "string(id div 5) AS user_id",
        "string(if(id % 5 = 0, 0, pmod(hash(id), 60))) AS item_id",
        "int(1 + pmod(hash(id, 1), 5)) AS rating",
    )


def test_extra_passes_do_not_leak_checkpoints_or_shuffles(spark, ratings):
    def count_retained_after(n_passes):
        before = list_checkpoints(spark), get_live_shuffle_ids(spark)
        [(n_completed, model)] = matrix.fit_factors(2, stops=[n_passes], tolerance=0)
        retained = len(list_checkpoints(spark) - before[0]), len(
            get_live_shuffle_ids(spark) - before[1]
        )
        assert n_completed == n_passes and model.sides["user"].count() == 200
        return retained

    with RatingMatrix(ratings, block_size=400) as matrix, stored_tables(spark):
        n_checkpoints, _ = count_retained_after(1)
        assert count_retained_after(3) == (n_checkpoints, 0)


def test_plan_size_estimates_stay_bounded_across_passes_with_hot_key(ratings):
    with RatingMatrix(ratings, block_size=600) as matrix:
        jdfs = [
            model.sides["user"]._jdf
            for _, model in matrix.fit_factors(2, stops=[2, 6], tolerance=0)
        ]
    early_bits, late_bits = (
        int(jdf.queryExecution().optimizedPlan().stats().sizeInBytes()).bit_length()
        for jdf in jdfs
    )
    assert late_bits <= 4 * early_bits


@pytest.fixture
def model(table):
    """Build a model with random biases and factors for the IDs in ``ratings``."""
    rng = np.random.default_rng(0)
    schema = "entity_id string, n_rows long, mean_rating double, bias double, factors array<float>"
    sides = {
        side: table(
            schema,
            *(
                (str(n), 1, 3.0, rng.normal(), rng.normal(size=4).tolist())
                for n in range(size)
            ),
        )
        for side, size in (("user", 200), ("item", 60))
    }
    return RatingModel(sides, 1000, 3.0, 4)


def test_vectors_are_shuffled_in_batches_for_many_blocks(spark, ratings, model):
    with stored_tables(spark) as stored_dfs:
        batched = compute_affinities(ratings, model.sides, block_size=20)
    shuffle_counts = get_shuffle_row_counts(stored_dfs, "side")
    assert 0 < max(shuffle_counts) < sum(shuffle_counts) / 2
    assert_same_rows(batched, compute_affinities(ratings, model.sides), tolerance=0)


def test_saved_model_does_not_depend_on_checkpoints(spark, ratings, tmp_path):
    before = list_checkpoints(spark)
    with stored_tables(spark):
        saved_model = fit_factorization(
            ratings, str(tmp_path), n_factors=2, max_passes=2
        )
        assert list_checkpoints(spark) <= before
    assert saved_model.parameters().count() == 1 + 200 + 60


def test_scoring_retains_only_staged_dot_products(spark, ratings, model):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = list_checkpoints(spark), set(checkpoint_root.glob("stage-*"))
    predictions = model.predict(ratings, "rating_no")
    assert (
        list_checkpoints(spark) <= before[0]
        and len(set(checkpoint_root.glob("stage-*")) - before[1]) == 1
    )
    assert predictions.filter("prediction BETWEEN 1 AND 5").count() == 1000


@pytest.mark.parametrize("block_size", [None, 100])
def test_biases_are_shuffled_as_packed_rows_and_match_sql(spark, ratings, block_size):
    # Swap the user and item columns so that one user has rated 200 wines.
    ratings = ratings.toDF("rating_no", "item_id", "user_id", "rating")
    with RatingMatrix(ratings, block_size=block_size) as matrix, stored_tables(
        spark
    ) as stored_dfs:
        biases = matrix.fit_biases().parameters().drop("factors")
    assert 0 < max(n_rows for df in stored_dfs for _, n_rows in get_shuffles(df)) < 60
    assert_same_rows(
        biases, run_sql("", build_statement("rating_biases"), wine_ratings=ratings)
    )


def test_each_pass_over_unsplit_users_shuffles_sums_and_biases_once(spark, ratings):
    with stored_tables(spark) as stored_dfs:
        fit_biases(ratings)
    assert len(get_shuffle_row_counts(stored_dfs, "parcel")) == 2 * 10 + 2


def test_pair_indexing_shuffles_item_ids_once(spark, ratings, no_broadcast):
    with stored_tables(spark) as stored_dfs:
        RatingMatrix(ratings)
    assert (
        sum(
            columns >= {"item_id", "weight"}
            for columns, _ in get_shuffles(stored_dfs[-1])
        )
        == 1
    )


def test_small_baskets_are_shuffled_to_tiles_in_few_packed_rows(spark):
    ratings = spark.range(6000).selectExpr(
        "string(id div 15) AS user_id",
        "string(pmod(hash(id), 900)) AS item_id",
        "int(1 + id % 7 % 5) AS rating",
    )
    with stored_tables(spark) as stored_dfs:
        actual = co_rated_neighbors(ratings, tile_size=1000)
    assert 0 < max(get_shuffle_row_counts(stored_dfs, "tile")) < 600
    assert_same_rows(
        actual, run_sql("", build_statement("co_rated_neighbors"), wine_ratings=ratings)
    )


def test_count_vectors_are_packed_and_fully_shuffled_only_for_accepted_width(
    spark, table, monkeypatch
):
    rng, rows = np.random.default_rng(0), []
    weights = rng.uniform(1, 5, 2000)
    for vec_id in range(600):
        indices, counts = np.unique(rng.integers(0, 20, 6) * 85, return_counts=True)
        values = counts * weights[indices]
        rows.append(
            (
                vec_id,
                indices.tolist(),
                (values / np.sqrt(sum(values * values))).tolist(),
                counts.tolist(),
            )
        )
    vectors = table(
        "id long, indices array<int>, values array<double>, counts array<int>", *rows
    )
    monkeypatch.setattr(neighbors, "_N_PROBES", 20)
    monkeypatch.setattr(neighbors, "_WIDTHS", ((1, 1), (4, 100)))
    with stored_tables(spark) as stored_dfs:
        packed_result = neighbors.find_nearest_neighbors(
            vectors, 3, block_size=2, weights=weights
        )
    n_trial_rows, n_search_rows = (
        n
        for df in stored_dfs
        for columns, n in get_shuffles(df)
        if columns >= {"terms", "block"}
    )
    assert n_trial_rows <= 40 < n_search_rows and not get_shuffle_row_counts(
        stored_dfs, "values"
    )
    assert_same_rows(
        packed_result,
        neighbors.find_nearest_neighbors(vectors.drop("counts"), 3, block_size=2),
    )


def test_styles_are_fitted_on_partitions_of_bounded_size(spark, monkeypatch):
    reviews = spark.range(200, numPartitions=1).selectExpr(
        "id AS review_id", "concat('oak', id % 4) AS description"
    )
    partition_sizes = []
    original_fit = descriptions.KMeans.fit

    def fit_spy(k_means, vectors):
        partition_sizes.extend(
            row[1] for row in vectors.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(k_means, vectors)

    monkeypatch.setattr(descriptions, "_VECTORS_PER_TASK", 50)
    monkeypatch.setattr(descriptions.KMeans, "fit", fit_spy)
    styles = descriptions.cluster_styles(
        Vectorizer.fit(reviews, []).with_features(reviews), 4
    )
    assert (
        styles.filter("distance < 1e-9").count() == sum(partition_sizes) == 200
        and max(partition_sizes) < 100
    )


def test_pairs_per_batch_do_not_exceed_entity_count(spark):
    dense_ratings = spark.range(256).selectExpr(
        "string(id div 16) AS user_id", "string(id % 16) AS item_id", "3 AS rating"
    )
    with RatingMatrix(dense_ratings, block_size=16) as matrix:
        assert 256 / len(matrix._blocked()._waves) <= 16 + 16


def test_user_checkpoint_is_deleted_before_item_factors_are_written(
    spark, ratings, tmp_path, monkeypatch
):
    get_checkpoint_root(spark)
    before = list_checkpoints(spark)
    checkpoint_counts = {}
    original_store = collaborative.store

    def store_spy(table, path, **kwargs):
        checkpoint_counts[Path(path).name] = len(list_checkpoints(spark) - before)
        return original_store(table, path, **kwargs)

    monkeypatch.setattr(collaborative, "store", store_spy)
    saved_model = fit_factorization(ratings, str(tmp_path), n_factors=2, max_passes=1)
    assert (
        checkpoint_counts == {"users": 2, "items": 1, "overall": 0}
        and saved_model.parameters().count() == 1 + 200 + 60
    )


def test_user_vectors_are_routed_to_blocks_without_shuffle_join(
    spark, ratings, model, no_broadcast, monkeypatch
):
    monkeypatch.setattr(HotKeys, "slices", {"7": 3})
    with stored_tables(spark) as stored_dfs:
        affinities = compute_affinities(ratings, model.sides, block_size=100).collect()
    join_row_counts = [
        n
        for df in stored_dfs
        for columns, n in get_shuffles(df)
        if columns == {"entity_id", "factors"}
    ]
    assert set(join_row_counts) == {60}
    users, items = (
        dict(side.select("entity_id", "factors").collect())
        for side in model.sides.values()
    )
    assert sorted(row[:2] for row in affinities) == sorted(
        set(ratings.select("user_id", "item_id").collect())
    )
    assert all(
        affinity == pytest.approx(np.dot(users[user], items[item]))
        for user, item, affinity in affinities
    )


def test_pair_indexing_does_not_sort_or_sample(
    spark, ratings, no_broadcast, monkeypatch
):
    monkeypatch.setattr(
        HotKeys, "slices", property(lambda _: pytest.fail("The pairs were sampled."))
    )
    with stored_tables(spark) as stored_dfs:
        RatingMatrix(ratings)
    assert "Sort" not in plan_of(stored_dfs[-1])


def test_counted_hot_keys_are_salted_in_proportion_to_frequency(table):
    key_counts = table(
        "name string, n long", ("hot", 75_000), ("warm", 4_999), ("cold", 1)
    )
    assert CountedHotKeys(key_counts, "name", "n", 80_000).slices == {"hot": 8}
