"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The first pass computes the mean and the second the covariance. Vectors are centred before multiplying, so
a large common offset causes no loss of precision. Each task accumulates one partial matrix, the partials
are summed by row in a shuffle, and only the total is collected to the driver, where `eigen` decomposes it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import eigen
from wardline.llm.batches import groups, pack_binary, unpack_binary

_MATRIX_ROW_SCHEMA = "row long, entries binary"
# Each task shuffles a full square matrix, so it should read at least this many times as many input values.
_INPUT_TO_SHUFFLE_RATIO = 16


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat_values.reshape(len(vectors), len(flat_values) // max(len(vectors), 1))


def _matrix_to_batch(row_indices: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    packed_rows = pack_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
    return pa.record_batch({"row": row_indices, "entries": packed_rows})


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group_batches in groups(batches, "row"):
        total = 0.0
        for batch in group_batches:
            total = total + unpack_binary(batch["entries"], np.float64)[0].reshape(
                len(batch), -1
            ).sum(axis=0, keepdims=True)
        yield _matrix_to_batch(batch["row"].to_numpy()[:1], total)


def _sum_over_blocks(
    vectors_df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum the matrix `block_fn(block)` over all blocks of a vector column. Return None for empty input."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(_to_matrix(batch.column(0))) for batch in batches if len(batch)
        )
        if isinstance(total, np.ndarray):
            yield _matrix_to_batch(np.arange(len(total)), total)

    partial_sums_df = (
        vectors_df.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
        .repartition("row")
        .sortWithinPartitions("row")
    )
    summed_rows = (
        partial_sums_df.mapInArrow(_sum_matrix_rows, _MATRIX_ROW_SCHEMA)
        .toArrow()
        .sort_by("row")
    )
    return (
        unpack_binary(summed_rows["entries"], np.float64)[0].reshape(
            len(summed_rows), -1
        )
        if len(summed_rows)
        else None
    )


def _compute_covariance(vectors_df: DataFrame, approx_mean: np.ndarray) -> np.ndarray:
    """Compute the population covariance. An appended column of ones measures the error in `approx_mean`."""

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        centred = np.column_stack([block - approx_mean, np.ones(len(block))])
        return centred.T @ centred

    moments = _sum_over_blocks(vectors_df, compute_gram_matrix)
    moments = moments / moments[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _coalesce_partitions(
    vectors_df: DataFrame, num_vectors: int, dim: int
) -> DataFrame:
    """Coalesce partitions so per-task matrices stay smaller than their input, without going below one task per core."""
    num_partitions = num_vectors // (_INPUT_TO_SHUFFLE_RATIO * (dim + 1))
    return vectors_df.coalesce(
        max(num_partitions, vectors_df.sparkSession.sparkContext.defaultParallelism)
    )


def _filter_finite(embeddings_df: DataFrame) -> DataFrame:
    typed_df = embeddings_df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    return typed_df.filter(
        "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    )


def _pad_vectors(vectors_df: DataFrame, dim: int) -> DataFrame:
    return vectors_df.withColumn(
        "embedding",
        F.expr(f"concat(embedding, array_repeat(0D, {dim} - size(embedding)))"),
    )


@dataclass(frozen=True)
class Whitening:
    """A model fitted on `count` vectors: per-dimension `sums`, `components` as columns, and their `variances`."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vector: Column) -> Column:
        """Whiten a column of finite vectors that have the fitted dimension."""
        mean = self.sums / max(self.count, 1)
        projection = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            projected = (
                _to_matrix(vectors).reshape(len(vectors), len(mean)) - mean
            ) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projected.shape[1]
            return pa.ListArray.from_arrays(offsets, projected.ravel())

        return whitened(vector)

    def transform(self, embeddings_df: DataFrame) -> DataFrame:
        """Return `vec_id` and `whitened` for any embeddings, such as new data or search queries, without a shuffle.

        Edge cases are handled as in `whiten`. Extra dimensions are truncated, as the fit saw no variance there.
        """
        dim = len(self.sums)
        vectors_df = _pad_vectors(
            _filter_finite(embeddings_df).withColumn(
                "embedding", F.slice("embedding", 1, dim)
            ),
            dim,
        )
        return vectors_df.select(
            "vec_id", self.apply(F.col("embedding")).alias("whitened")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new Parquet folder, one row per component. Row 0 holds the sums and total variance."""
        vectors = [self.sums, *np.ascontiguousarray(self.components.T)]
        columns = {
            "component": np.arange(len(vectors)),
            "count": np.full(len(vectors), self.count),
            "variance": np.append(self.total_variance, self.variances),
            "vector": pa.array(vectors, pa.list_(pa.float64())),
        }
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a model written by `save`. The round trip is lossless."""
        table = spark.read.parquet(folder).toArrow().sort_by("component")
        vectors = _to_matrix(table["vector"].combine_chunks())
        variances = table["variance"].to_numpy()
        return cls(
            table["count"][0].as_py(),
            vectors[0],
            vectors[1:].T,
            variances[1:],
            float(variances[0]),
        )

    def identity_error(self, vectors_df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened embeddings' covariance and the identity.

        This takes a separate pass over the data, so it validates the fitted covariance as well as its eigenvectors.
        """
        num_components = len(self.variances)
        if not num_components:
            return 0.0
        covariance = _compute_covariance(
            vectors_df.select(self.apply(F.col("embedding"))), np.zeros(num_components)
        )
        return float(np.abs(covariance - np.eye(num_components)).max())


def clean_embeddings(embeddings_df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows whose values are all finite, zero-padded to a common dimension."""
    finite_df = _filter_finite(embeddings_df)
    return _pad_vectors(
        finite_df, finite_df.agg(F.max(F.size("embedding"))).first()[0] or 0
    )


def fit(vectors_df: DataFrame, num_components: int | None = None) -> Whitening:
    """Fit the top `num_components` components (all by default) on every row returned by `clean_embeddings`.

    Components whose variance is within rounding error cannot be scaled to unit variance and are dropped, so
    n vectors yield at most n - 1 components. For equal variances, the choice of orthonormal basis is arbitrary.
    """
    vectors_df = vectors_df.select("embedding")
    totals = _sum_over_blocks(
        vectors_df, lambda block: np.append(block.sum(axis=0), len(block))[None]
    )
    if totals is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, count = totals[0, :-1], int(totals[0, -1])
    covariance = _compute_covariance(
        _coalesce_partitions(vectors_df, count, len(sums)), sums / count
    )
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "The vectors are too large for their covariance to fit double precision."
        )
    variances, eigenvectors = eigen.decompose(covariance)
    epsilon = np.finfo(np.float64).eps
    max_abs_mean = np.abs(sums / count).max(initial=0)
    tolerance = len(sums) * (
        4 * epsilon * variances.max(initial=0) + (epsilon * max_abs_mean) ** 2
    )
    selected_indices = np.flatnonzero(variances > tolerance)[:num_components]
    return Whitening(
        count,
        sums,
        eigenvectors[:, selected_indices],
        variances[selected_indices],
        float(np.trace(covariance)),
    )


def whiten(embeddings_df: DataFrame, num_components: int | None = None) -> DataFrame:
    """Fit a whitening model on the `embedding` column and return each row's `vec_id` and `whitened` vector.

    Rows whose vector is null or contains a null or non-finite value are dropped. Shorter vectors, including
    empty ones, are zero-padded; the covariance matrix for the longest must fit in memory. Duplicate rows all
    contribute to the fit, and null or duplicate IDs pass through. If all vectors are equal, the whitened
    vectors are empty. Empty input returns no rows, and other columns are ignored.
    """
    return fit(clean_embeddings(embeddings_df), num_components).transform(embeddings_df)
