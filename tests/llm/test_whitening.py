"""Test whitening against exact integer arithmetic and a dense eigensolver."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockcurves.llm.queries import whitened_components
from stockcurves.llm.whitening import (
    Whitening,
    distinct_valid_vectors,
    fit_whitening,
    whiten,
    whiten_embeddings,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def write_embeddings(output_dir, vectors) -> str:
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float32())),
    ]
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding"]), output_dir / "embeddings.parquet"
    )
    return str(output_dir)


def test_query_matches_dense_eigensolver(spark, small_dir, tmp_path):
    valid_vectors = pq.read_table(f"{small_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    valid_vectors += valid_vectors[:1] * 250
    actual = whitened_components(
        spark, write_embeddings(tmp_path, valid_vectors + INVALID_VECTORS)
    )
    assert (
        " ".join(dict(actual.dtypes).values())
        == "bigint int bigint bigint double double double"
    )
    actual = actual.toPandas().pivot(index="vec_id", columns="component")

    quantized = np.floor(256 * np.array(valid_vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :4] for array in np.linalg.eigh(covariance)
    )
    whitened = (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)

    assert actual.index.tolist() == list(range(len(valid_vectors)))
    assert (actual["n"] == len(distinct)).all(axis=None)
    assert (actual["deviation"].to_numpy() == deviations[:, None]).all()
    signs = np.sign(actual["whitened"].to_numpy()[0] * whitened[0])
    np.testing.assert_allclose(actual["whitened"], whitened * signs, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"].drop_duplicates(), [eigenvalues / covariance.trace()]
    )
    assert (actual["identity_error"] < 1e-12).all(axis=None)


def test_preserves_precision_with_large_mean_and_passes_through_other_columns(spark):
    points = 1e9 + np.random.default_rng(1).normal(size=(200, 3)) * [5, 1, 0.1]
    embeddings = [(None, vector) for vector in [*points.tolist(), *INVALID_VECTORS]]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(embeddings, "vector long, embedding array<double>")
    )
    model = fit_whitening(distinct_valid_vectors(embeddings), 3)
    actual = whiten(embeddings, Whitening.from_json(model.to_json())).toPandas()
    assert len(actual) == 200
    assert all((actual[name] == f"own {name}").all() for name in CONFLICTING_COLUMNS)
    np.testing.assert_allclose(
        np.cov(np.stack(actual.whitened).T, bias=True), np.eye(3), atol=1e-8
    )


def test_whitens_equal_variance_components_and_drops_zero_variance_components(spark):
    square_corners = [([x, y, 7.0],) for x in (0.0, 1.0) for y in (0.0, 1.0)]
    actual = whiten_embeddings(
        spark.createDataFrame(square_corners, "embedding array<float>"), 3
    ).collect()
    whitened = np.array([row.whitened for row in actual])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(2), atol=1e-14)


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    actual = whitened_components(
        spark, write_embeddings(tmp_path, [[3e38], [-1e12]])
    ).collect()
    assert sorted((row.deviation, round(row.whitened)) for row in actual) == [
        (None, -1),
        (None, 1),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:5], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, tmp_path, vectors):
    assert (
        whitened_components(spark, write_embeddings(tmp_path, vectors)).collect() == []
    )
