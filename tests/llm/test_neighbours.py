import itertools
import math

import numpy as np
import pytest

from wardline.llm import neighbours, queries


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "0 AS id", "0 AS score", "0 AS rank")


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = neighbours.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_against_brute_force_with_varying_norms_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30, 24))[
        rng.integers(0, 30, 4000)
    ] + 0.4 * rng.standard_normal((4000, 24))
    vectors *= rng.uniform(0.7, 1.3, (4000, 1))
    vectors[::3] = vectors[0]
    windows = []
    original_measure_window = neighbours._measure_window
    monkeypatch.setattr(
        neighbours,
        "_measure_window",
        lambda *args: windows.append(original_measure_window(*args)) or windows[-1],
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), k=10, sample_queries=50
    ).collect()

    scores = np.round(vectors[::10] @ vectors.T, 9)
    scores[np.arange(400), np.arange(0, 4000, 10)] = -np.inf
    ground_truth = {
        (10 * query, item)
        for query, row in enumerate(scores)
        for item in np.argsort(-row, kind="stable")[:10]
    }
    assert len(result) == len(ground_truth) and len(
        ground_truth & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(scores[row.query_id // 10, row.vec_id], abs=1e-8)
        for row in result
    )
    assert windows[0] < 400


@pytest.mark.parametrize("window", [1, 7, 300])
def test_selects_exact_top_k_candidates_within_window(window):
    rng = np.random.default_rng(window)
    items = rng.standard_normal((500, 5))
    query_vectors = rng.standard_normal((700, 5))
    positions = np.sort(rng.integers(-window, 500 + window, 700))
    expected = set()
    for query, position in enumerate(positions):
        in_window = np.flatnonzero(np.abs(np.arange(500) - position) <= window)
        expected |= {
            (query, item)
            for item in in_window[
                np.argsort(-items[in_window] @ query_vectors[query])[:4]
            ]
        }
    assert (
        set(
            map(
                tuple,
                neighbours._select_window_candidates(
                    query_vectors, positions, items, window, 4
                ),
            )
        )
        == expected
    )


def test_anisotropic_vectors_need_fewer_comparisons_than_brute_force_at_any_block_size(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).standard_normal((12_000, 32)) / np.arange(1, 33)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    windows = []
    original_search = neighbours._search_windows

    def search_with_both_block_sizes(points, positions, size, window, k):
        windows.append(window)
        large_block_result = original_search(points, positions, size, window, k)
        monkeypatch.setattr(neighbours, "_BLOCK", 50)
        assert sorted(
            original_search(points, positions, size, window, k).collect()
        ) == sorted(large_block_result.collect())
        return large_block_result

    monkeypatch.setattr(neighbours, "_search_windows", search_with_both_block_sizes)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=10, sample_queries=50
    ).collect()
    ground_truth = np.argsort(-vectors[::20] @ vectors.T)[:, 1:11]
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in result])
        >= 0.9
        and len(result) == ground_truth.size
    )
    assert 16 * (2 * windows[0] + 1) < len(vectors) / 4


def test_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    edge_case_rows = [
        (4, None),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
        (9, [9.0]),
        (10, []),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(spark, valid_rows + edge_case_rows)
    result = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(result.collect()) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert (
        neighbours.nearest_neighbours(embeddings_df.limit(0), embeddings_df).count()
        == 0
    )


def test_searches_each_dimensionality_separately(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 1.0]), (4, [2.0]), (5, [-3.0])],
    )
    result = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (1, 4)"), k=1, curves=2
    )
    assert sorted(result.collect()) == [(1, 1, 3, 3.0), (4, 1, 5, -6.0)]


def test_query_finds_neighbours_of_every_twentieth_vector_with_high_recall(
    spark, data_dirs
):
    ids, vectors = map(
        np.array,
        zip(
            *queries.table(spark, data_dirs["small"], "embeddings")
            .select("vec_id", "embedding")
            .collect()
        ),
    )
    scores = vectors @ vectors.T - 1e9 * np.eye(len(ids))
    ground_truth = {
        (ids[row], neighbour_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[row])[:20]]
    }
    result = [
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, data_dirs["small"]).collect()
    ]
    assert len(result) == len(ground_truth) and len(
        ground_truth & set(result)
    ) >= 0.9 * len(ground_truth)
