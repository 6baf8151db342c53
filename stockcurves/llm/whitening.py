"""PCA whitening: project embeddings onto the top principal components, scaled to unit variance.

Spark computes the mean, then sums the outer products of the centred vectors. Only these aggregates
are collected to the driver, and their size depends on the dimension, not the row count. Spectrum
slicing finds the leading eigenpairs of the covariance matrix, and projection needs no shuffle.

A vector is *valid* if it is neither null nor empty and all its elements are finite. If lengths
differ, only vectors of the most frequent length are used, with ties going to the longest. Other
rows are excluded from both the fit and the output. Vectors are deduplicated before fitting so that
duplicates do not bias the components, but every duplicate is still whitened. Zero-variance
directions cannot be whitened, so the component count is capped at the rank of the covariance, which
is zero for an empty table or a single distinct vector. IDs are not used, and other columns are
passed through.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    forall,
    posexplode,
    size,
    struct,
)

from stockcurves.errors import require_columns
from stockcurves.llm.spectrum import leading_eigenpairs
from stockcurves.workspace import materialize

Batches = Iterator[pa.RecordBatch]


@dataclass
class Whitening:
    """A fitted model: the ``mean``, unit ``components`` as columns and descending ``variances``."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        return cls(
            **{name: np.array(value)[()] for name, value in json.loads(text).items()}
        )


def is_valid_vector(column: str) -> Column:
    """Check that a vector is non-empty and entirely finite. Spark orders NaN above infinity."""
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return (size(column) > 0) & is_finite


def distinct_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Deduplicate and materialize the valid vectors, returning them in a ``vector`` column."""
    vectors = require_columns(df, [column], "embeddings").toDF("vector")
    counts = materialize(
        vectors.filter(is_valid_vector("vector")).groupBy("vector").count()
    )
    lengths = counts.groupBy(size("vector").alias("length")).agg(
        F.sum("count").alias("rows")
    )
    modal_length = lengths.agg(F.max(struct("rows", "length"))["length"]).first()[0]
    return counts.filter(size("vector") == (modal_length or 0)).select("vector")


def fit_whitening(vectors: DataFrame, max_components: int) -> Whitening:
    """Fit up to ``max_components`` components on the output of :func:`distinct_valid_vectors`."""
    mean, cov = covariance(vectors)
    if not np.isfinite(cov).all():
        raise OverflowError("the vectors are too large to be multiplied")
    variances, eigenvectors = leading_eigenpairs(cov, max_components)
    return Whitening(mean, eigenvectors, variances, float(np.trace(cov)))


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Keep rows with a valid vector of the model's length, and whiten it into ``output_column``."""
    require_columns(df, [column], "embeddings")
    projection = model.components / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        values = (_to_matrix(vectors, len(model.mean)) - model.mean) @ projection
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    valid_rows = df.filter((size(column) == len(model.mean)) & is_valid_vector(column))
    return valid_rows.withColumn(output_column, project(column))


def whiten_embeddings(
    df: DataFrame, max_components: int, column: str = "embedding"
) -> DataFrame:
    """Fit a whitening model on ``df`` and add the ``whitened`` column."""
    return whiten(
        df, fit_whitening(distinct_valid_vectors(df, column), max_components), column
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    if not len(model.variances):
        return 0.0
    _, cov = covariance(materialize(whiten(vectors, model, "vector", "vector")))
    return float(np.abs(cov - np.eye(len(cov))).max())


def covariance(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population covariance matrix of equal-length vectors.

    Vectors are centred before multiplying to avoid losing precision when the mean is large.
    """
    by_dimension = vectors.select(posexplode("vector")).groupBy("pos")
    stats = sorted(
        by_dimension.agg(avg(col("col").cast("double")), count("*")).collect()
    )
    mean = np.array([row[1] for row in stats])
    cov = np.zeros((len(stats), len(stats)))
    if stats:
        cells = (
            vectors.mapInArrow(
                partial(_centred_products, mean), "cell long, product double"
            )
            .groupBy("cell")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        cov.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy() / stats[0][2]
    return mean, cov + np.triu(cov, 1).T


def _centred_products(mean: np.ndarray, batches: Batches) -> Batches:
    """Sum a partition's outer products. The sum is symmetric, so emit only the upper triangle."""
    total = np.zeros((len(mean), len(mean)))
    for batch in batches:
        centred = _to_matrix(batch["vector"], len(mean)) - mean
        total += centred.T @ centred
    cells = np.flatnonzero(np.triu(total))
    yield pa.record_batch({"cell": cells, "product": total.ravel()[cells]})


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(float).reshape(len(vectors), dimensions)
