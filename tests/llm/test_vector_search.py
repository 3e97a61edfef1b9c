import math

import numpy as np
import pyarrow as pa
import pytest

from cellarflow.llm import queries
from cellarflow.llm.exact_search import (
    quantize,
    compute_segment_stats,
    prune_candidates,
    top_inner_products,
)
from cellarflow.llm.multiprobe import (
    LSHConfig,
    HashTables,
    Shard,
    approximate_neighbors,
)
from tests.llm.support import load, write_corpus
from tests.support import assert_same_rows, run_sql, get_shuffles, stored_tables

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [None, [], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_gaussian_vectors(n_rows, dimension, seed=9):
    return (
        np.random.default_rng(seed)
        .standard_normal((n_rows, dimension))
        .astype(np.float32)
    )


def compute_recall(neighbors, matrix, query_ids, k=10):
    """Return recall@k, after validating each query's neighbor count, ranking and distances."""
    n_hits, matrix = 0, matrix.astype(np.float64)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        ranked = sorted(
            (row.score, row.vec_id, row.rank)
            for row in neighbors
            if row.query_id == query_id
        )
        scores, ids, ranks = map(list, zip(*ranked, strict=True))
        assert ranks == list(range(1, k + 1)) and scores == pytest.approx(
            distances[ids], abs=1e-12
        )
        n_hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k]))
    return n_hits / (k * len(query_ids))


def test_nearest_embeddings_recall_on_sample_data(spark, sample_dir):
    matrix = np.array(
        load(sample_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, sample_dir).collect(),
            matrix,
            range(0, len(matrix), 100),
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_trial_queries_across_many_tiles(table):
    matrix = 50 * make_gaussian_vectors(6000, 24)
    matrix[::3] = matrix[0]
    vectors = table(EMBEDDINGS_SCHEMA, *enumerate(matrix.tolist()))
    neighbors = approximate_neighbors(
        vectors, vectors.filter("vec_id % 20 = 0"), n_trials=60, tile_values=24 * 290
    )
    assert compute_recall(neighbors.collect(), matrix, range(0, 6000, 20)) >= 0.9


def test_probes_start_at_query_buckets_and_decrease_in_hit_rate():
    config = LSHConfig(n_tables=4, n_hashes=8, n_probes=200)
    query = make_gaussian_vectors(1, 16)[0]
    tables = HashTables(config, 16, width=4.0)
    probes = tables.probes(query)
    assert len(set(probes)) == 200 and set(probes[:4]) == set(
        tables.locate(query[None])[0][0]
    )
    near_buckets, _ = tables.locate(
        query + 0.25 * make_gaussian_vectors(5000, 16, seed=1)
    )
    hits = [np.isin(near_buckets, quarter).sum() for quarter in np.split(probes, 4)]
    assert hits == sorted(hits, reverse=True)
    far_buckets, _ = tables.locate(make_gaussian_vectors(5000, 16, seed=2))
    assert (
        np.isin(near_buckets, probes).any(axis=1).mean() > 0.95
        and np.isin(far_buckets, probes).any(axis=1).mean() < 0.05
    )


def test_shard_returns_no_candidates_for_distant_query():
    tables = HashTables(LSHConfig(), 16, width=16.0)
    matrix = make_gaussian_vectors(3000, 16)
    shard = Shard(
        pa.table(
            {
                "vec_id": range(3000),
                "embedding": list(matrix),
                "buckets": list(tables.locate(matrix)[0]),
            }
        )
    )
    near_candidates, far_candidates = (
        shard.candidates(tables.probes(query)) for query in (matrix[7], matrix[7] + 100)
    )
    assert (
        7 in near_candidates
        and len(near_candidates) < len(matrix)
        and len(far_candidates) == 0
    )


def test_shuffle_size_scales_linearly_on_clustered_vectors(spark, table):
    def count_shuffled_vectors(n_rows):
        matrix = 100 * np.repeat(
            make_gaussian_vectors(n_rows // 15, 16, seed=3), 15, axis=0
        ) + make_gaussian_vectors(n_rows, 16)
        vectors = table(EMBEDDINGS_SCHEMA, *enumerate(matrix.tolist()))
        with stored_tables(spark) as stored_dfs:
            neighbors = approximate_neighbors(
                vectors,
                vectors.filter("vec_id % 20 = 0"),
                n_trials=40,
                tile_values=16 * 50,
            )
        assert compute_recall(neighbors.collect(), matrix, range(0, n_rows, 20)) >= 0.9
        (search_df,) = (df for df in stored_dfs if "score" in df.columns)
        search_df.collect()
        return sum(
            n
            for columns, n in get_shuffles(search_df)
            if {"embedding", "shard"} <= columns
        )

    small_count = count_shuffled_vectors(1500)
    large_count = count_shuffled_vectors(6000)
    assert 1500 < small_count < 2 * 1500 and large_count < 2 * 6000


def test_outlier_query_gets_exact_neighbors_alongside_clustered_queries(table):
    matrix = 30 * np.repeat(
        make_gaussian_vectors(100, 8, seed=3), 15, axis=0
    ) + make_gaussian_vectors(1500, 8)
    matrix[30] = 1e4
    vectors = table(EMBEDDINGS_SCHEMA, *enumerate(matrix.tolist()))
    neighbors = approximate_neighbors(
        vectors, vectors.filter("vec_id % 15 = 0"), tile_values=8 * 200
    ).collect()
    assert (
        compute_recall(neighbors, matrix, [30]) == 1
        and compute_recall(neighbors, matrix, range(0, 1500, 15)) >= 0.9
    )


def test_approximate_search_handles_edge_case_vectors(table):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (4, [3e38, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(5, [0.0, 0.0]), (6, [1.0, 0.0, 0.0]), *enumerate(INVALID_EMBEDDINGS, 10)]
    vectors = table(
        f"{EMBEDDINGS_SCHEMA}, shard int, score int", *((*row, 1, None) for row in rows)
    )
    neighbors = approximate_neighbors(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 4"), recall=0.5
    )
    assert sorted(neighbors.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, pytest.approx(3e38)),
    ]


def test_highest_inner_products_match_sql_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    vectors = load(sample_dir, "embeddings")["embedding"].to_pylist()
    edge_cases = INVALID_EMBEDDINGS + [
        [0.0] * len(vectors[0]),
        vectors[0],
        vectors[0],
        [0.5],
        [-0.001],
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[*enumerate(vectors), *zip(range(-600, 0, 50), edge_cases)]
    )
    expected = run_sql(
        data_dir,
        queries.definition("highest_inner_products"),
        embeddings=load(data_dir, "embeddings"),
    )
    assert_same_rows(queries.highest_inner_products(spark, data_dir), expected)


def test_top_k_is_exact_across_many_tiles_with_ties_and_duplicates(table):
    matrix = np.floor(1.5 * make_gaussian_vectors(3000, 11)).astype(np.int64)
    matrix[::3] = matrix[0]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    vectors = table(
        "vec_id long, embedding array<long>, block int",
        *rows,
        *rows[:50],
        (None, [9] * 11, 0),
    )
    actual = top_inner_products(
        vectors, vectors.filter("vec_id % 5 = 0"), k=5, tile_values=11 * 400
    )
    expected = []
    for query_id in range(0, 3000, 5):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(actual.collect()) == expected


def test_large_magnitude_vectors_are_ranked_and_overflow_raises_only_in_top_k(table):
    rows = [
        [1.0, 0.0],
        [1.2e7, 0.0],
        [0.5, 3e38],
        [-3e38, 0.0],
        [1e6, -0.001],
        [1e6, 1.0],
    ]
    vectors = quantize(table(EMBEDDINGS_SCHEMA, *enumerate(rows)), 256)
    actual = (
        top_inner_products(vectors, vectors.filter("vec_id = 0"), 4)
        .select("vec_id", "score")
        .collect()
    )
    assert actual == [
        (1, 786_432_000_000),
        (4, 256**2 * 10**6),
        (5, 256**2 * 10**6),
        (2, 256 * 128),
    ]
    nearly_equal = vectors.filter("vec_id > 3")
    assert (
        top_inner_products(nearly_equal, nearly_equal, 1).first().score
        == 256_000_000**2 - 256
    )
    with pytest.raises(Exception, match="0 and 3 does not fit 64 bits"):
        top_inner_products(vectors, vectors.filter("vec_id = 0"), 5).collect()


def test_upper_bounds_tighten_with_smaller_segments_and_prune_candidates():
    matrix = np.floor(30 * make_gaussian_vectors(5000, 32)).astype(np.int64)
    coarse, fine = (
        compute_segment_stats(matrix, size) @ compute_segment_stats(matrix[:20], size).T
        for size in (16, 2)
    )
    assert (coarse >= fine - 1e-6).all() and (
        fine >= matrix @ matrix[:20].T - 1e-6
    ).all()
    assert np.mean(
        [len(rows) for rows in prune_candidates(matrix, matrix[:20], 5, (16, 4, 2))]
    ) < 0.2 * len(matrix)
