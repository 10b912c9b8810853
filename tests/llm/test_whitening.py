import math

import numpy as np
import pytest

from wardline.llm import eigen, queries, whitening


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "vec_id long, embedding array<double>"
    )
    return df.selectExpr("*", "0 AS whitened", "0 AS row", "0 AS entries")


def make_matrix_with_eigenvalues(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(9, 1, 200),
        np.logspace(0, -14, 30),
        [5, 1 + 2e-9, 1 + 1e-9, 1, 0.5, 0.5, 0, 0],
        1 + 1e-10 * np.arange(40)[::-1],
        [3e200, 2e200, 1e200],
        [2, 2, 2],
        [0, 0],
        [7],
    ],
    ids=[
        "spread",
        "graded",
        "clusters",
        "one_cluster",
        "beyond_float32",
        "equal",
        "zero",
        "single",
    ],
)
def test_eigenvectors_reach_double_precision(values):
    matrix, _ = make_matrix_with_eigenvalues(np.array(values, float))
    eigenvalues, eigenvectors = eigen.decompose(matrix)
    np.testing.assert_allclose(eigenvalues, values, rtol=0, atol=1e-14 * max(values))
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(values)), rtol=0, atol=1e-14
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors,
        eigenvectors * eigenvalues,
        rtol=0,
        atol=1e-14 * max(values),
    )


def test_decompose_calls_eigh_only_in_float32_and_solves_clusters_separately(
    monkeypatch,
):
    eigh_calls, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg,
        "eigh",
        lambda matrix: eigh_calls.append((matrix.dtype, len(matrix)))
        or original_eigh(matrix),
    )
    matrix, basis = make_matrix_with_eigenvalues(
        np.array([5, 1 + 2e-9, 1 + 1e-9, 1, 0.5])
    )
    np.testing.assert_allclose(
        np.abs(basis.T @ eigen.decompose(matrix)[1]), np.eye(5), atol=1e-5
    )
    assert eigh_calls == [(np.float32, 5), (np.float32, 3)]


def test_whitening_matches_svd_with_large_mean_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 12)) @ rng.standard_normal((12, 12)) + 1e7
    vectors[::3] = vectors[0]
    df = whitening.clean_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )

    actual = np.array([row.whitened for row in whitening.whiten(df, 5).collect()])
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * left_vectors[0, :5]),
        left_vectors[:, :5] * 30,
        atol=1e-6,
    )
    model = whitening.fit(df)
    np.testing.assert_allclose(
        model.explained, singular_values**2 / (singular_values**2).sum(), rtol=1e-8
    )
    assert model.identity_error(df) < 1e-9 < model.identity_error(df.limit(100))


def test_coalesces_high_dimensional_input_to_limit_matrix_transfer_overhead(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(1, numPartitions=100 * parallelism)

    def count_partitions(n_rows, dim):
        return whitening._coalesce_partitions(df, n_rows, dim).rdd.getNumPartitions()

    assert [
        count_partitions(10**9, 63),
        count_partitions(16 * 4096 * 3 * parallelism, 4095),
        count_partitions(10, 4095),
    ] == [100 * parallelism, 3 * parallelism, parallelism]


def test_whiten_drops_invalid_vectors_and_pads_short_ones(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [-1.0]),
        (2, [-1.0, 0.0]),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0, 1.0]),
    ]
    actual = whitening.whiten(
        make_embeddings_df(spark, valid_rows + invalid_rows)
    ).collect()
    scale = math.sqrt(5 / 4)
    assert [row.vec_id for row in actual] == [1, 1, None, 2, 3]
    np.testing.assert_allclose(
        [row.whitened for row in actual], [[scale], [scale], [-scale], [-scale], [0]]
    )


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_input_has_no_components(spark, rows):
    assert whitening.whiten(make_embeddings_df(spark, rows)).collect() == [
        (1, [])
    ] * len(rows)


def test_fitted_model_transforms_new_vectors_of_any_length(spark):
    model = whitening.fit(
        make_embeddings_df(
            spark, [(0, [10.0 + x, y]) for x in (-4.0, 4.0) for y in (-2.0, 2.0)]
        )
    )
    new_rows = [
        (1, [18.0, 1.0]),
        (1, [18.0, 1.0, 99.0]),
        (None, [6.0]),
        (2, []),
        (3, None),
        (4, [1.0, 1.0, math.nan]),
    ]
    actual = model.transform(make_embeddings_df(spark, new_rows)).collect()
    assert actual == [
        (1, [2.0, 0.5]),
        (1, [2.0, 0.5]),
        (None, [-1.0, 0.0]),
        (2, [-2.5, 0.0]),
    ]
    assert model.transform(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 1, 30])
def test_model_save_load_round_trip(spark, tmp_path, count):
    df = make_embeddings_df(
        spark,
        list(enumerate(np.random.default_rng(2).standard_normal((count, 5)).tolist())),
    )
    model = whitening.fit(df, 3)
    model.save(spark, str(tmp_path / "fit"))
    loaded_model = whitening.Whitening.load(spark, str(tmp_path / "fit"))
    np.testing.assert_equal(vars(loaded_model), vars(model))
    assert [len(row.whitened) for row in loaded_model.transform(df).collect()] == [
        len(model.variances)
    ] * count


def test_query_whitens_all_embeddings(spark, data_dirs):
    whitened = np.array(
        [
            row.whitened
            for row in queries.whitened_embeddings(spark, data_dirs["small"]).collect()
        ]
    )
    assert (
        len(whitened) == queries.table(spark, data_dirs["small"], "embeddings").count()
    )
    np.testing.assert_allclose(
        whitened.T @ whitened / len(whitened), np.eye(whitened.shape[1]), atol=1e-12
    )
