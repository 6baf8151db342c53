"""Predict toxicity severity grades with ordinal (cumulative-link) regression.

Grade 0 is non-toxic, and higher grades are more severe. The features are words and word prefixes,
weighted as ``log2(1 + count)``. Feature selection runs in Spark at every grade threshold. The model
is fitted on a bounded sample of labelled documents. Scoring reads full texts and needs no shuffle.

Null text is treated as empty and has no features. Labels with a null ID or a null or negative grade
are ignored, and labelled texts are deduplicated, keeping the highest grade. With no labels, the
model always predicts grade 0; with only one distinct grade, it always predicts that grade. Rows are
scored independently, even with null or duplicate IDs, and empty input produces empty output. Other
columns are ignored, or passed through by functions that return documents.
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
    broadcast,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from stockcurves.errors import require_columns
from stockcurves.llm.batches import slice_batches
from stockcurves.llm.documents import (
    bounded_sample,
    set_default_arrow_batch_size,
    text_or_empty,
    select_texts,
)
from stockcurves.llm.ordinal import SparseRows, fit_cumulative_logit, sigmoid
from stockcurves.llm.words import WordHasher
from stockcurves.operators.balance import spread
from stockcurves.workspace import checkpointed

Batches = Iterator[pa.RecordBatch]

_SCORES_SCHEMA = "severity double, grade int, toxic_chance double"
_PROBE_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularization settings.

    Training uses at most ``max_rows`` labelled texts and every feature that separates the grades
    with a z-score of at least ``min_z``. A higher ``penalty`` produces sparser weights.
    """

    max_rows: int = 20_000
    min_z: float = 3.0
    penalty: float = 0.5


@dataclass
class SeverityModel:
    """Ordinal model with weights sorted by feature hash and thresholds between sorted ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each latent score."""
        cumulative_probs = sigmoid(self.thresholds - scores[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)

    def to_json(self) -> str:
        return json.dumps(
            {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> "SeverityModel":
        dtypes = {
            "features": np.int64,
            "weights": float,
            "thresholds": float,
            "grades": np.int32,
        }
        return cls(
            **{
                name: np.array(values, dtypes[name])
                for name, values in json.loads(text).items()
            }
        )


def fit_severity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a severity model on ``labels`` with ``doc_id`` and integer ``grade`` columns."""
    return _fit(*_build_training_data(docs, labels, "grade", config), config)


def fit_severity_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    toxic_grades: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a severity model on ``labels`` that only have a binary ``toxic`` flag.

    An initial binary model scores the toxic documents, which are then binned by score quantile into
    grades 1 to ``toxic_grades``. Severity therefore measures the amount of abusive content in a
    text; these pseudo-labels are no substitute for human-annotated grades.
    """
    features, matrix, flags = _build_training_data(docs, labels, "toxic", config)
    grades = np.minimum(flags, 1)
    if grades.any():
        weights, _ = fit_cumulative_logit(matrix, grades - grades.min(), config.penalty)
        toxic_scores = matrix.times(weights)[grades > 0]
        bin_edges = np.quantile(toxic_scores, np.arange(1, toxic_grades) / toxic_grades)
        grades[grades > 0] += np.searchsorted(bin_edges, toxic_scores)
    return _fit(features, matrix, grades, config)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, expected ``severity``, median ``grade`` and ``toxic_chance`` for each row.

    ``toxic_chance`` is the probability of a grade above 0. A document is flagged as ``toxic`` if
    this exceeds ``max_probability``.
    """
    return (
        select_texts(docs)
        .select("doc_id", _score_column(model).alias("scores"))
        .select("doc_id", "scores.*")
        .withColumn("toxic", col("toxic_chance") > max_probability)
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out documents that ``score_toxicity`` flags as toxic, preserving all columns."""
    require_columns(docs, ["text"], "documents")
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(_score_column(model)["toxic_chance"] <= max_probability)


def _fit(
    features: np.ndarray, matrix: SparseRows, grades: np.ndarray, config: TrainingConfig
) -> SeverityModel:
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_logit(matrix, ranks, config.penalty)
    levels = levels.astype(np.int32) if len(levels) else np.zeros(1, np.int32)
    return SeverityModel(
        features[weights != 0], weights[weights != 0], thresholds, levels
    )


def _build_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, config: TrainingConfig
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Sample labelled texts and return the selected features, feature matrix and grades."""
    valid_labels = (
        require_columns(labels, ["doc_id", label_col], "labels")
        .select("doc_id", col(label_col).cast("int").alias("grade"))
        .filter("doc_id IS NOT NULL AND grade >= 0")
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, config.max_rows, valid_labels.count())
    )
    sample = checkpointed(
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    # Duplicate document IDs can fan out the join, so enforce the row limit again.
    if (text_count := sample.count()) > config.max_rows:
        keyed_by_text = sample.withColumn("doc_id", xxhash64("text"))
        sample = checkpointed(
            spread(
                bounded_sample(keyed_by_text, config.max_rows, text_count), ["doc_id"]
            )
        )
    features = _select_features(sample, config)
    rows = (
        sample.withColumn("order", xxhash64("text"))
        .mapInArrow(
            partial(_project, features),
            "order long, grade int, columns array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("order")
    )
    columns = rows["columns"].combine_chunks()
    values = rows["values"].combine_chunks()
    matrix = SparseRows(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy().astype(float),
        (len(rows), len(features)),
    )
    return features, matrix, rows["grade"].to_numpy().astype(np.int64)


def _select_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select features that are significantly over- or underrepresented above any grade threshold."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.empty(0, np.int64)
    total = sum(grade_counts.values())
    doc_freq = F.sum("texts")

    def z_score(threshold: int) -> Column:
        base_rate = (
            sum(count for grade, count in grade_counts.items() if grade > threshold)
            / total
        )
        count_above = F.sum(when(col("grade") > threshold, col("texts")).otherwise(0))
        stddev = sqrt(base_rate * (1 - base_rate) * doc_freq * (1 - doc_freq / total))
        return try_divide(F.abs(count_above - doc_freq * base_rate), stddev)

    max_z = greatest(lit(0), *map(z_score, sorted(grade_counts)[:-1]))
    selected_features = (
        sample.mapInArrow(_feature_counts, "feature long, grade int, texts long")
        .groupBy("feature")
        .agg(doc_freq.alias("texts"), F.round(max_z, 6).alias("z"))
        .filter((col("texts") > 1) & (col("z") >= config.min_z))
        .select("feature")
    )
    return np.sort(selected_features.toArrow()["feature"].to_numpy())


class _Featuriser:
    """Vectorizes texts into a sparse matrix over a sorted array of known feature hashes."""

    def __init__(self, known_features: np.ndarray):
        self._hasher = WordHasher()
        self._known = known_features
        self._probe = np.zeros(1 << _PROBE_BITS, bool)
        self._probe[known_features & (len(self._probe) - 1)] = True

    def matrix(self, texts: pa.Array) -> SparseRows:
        rows, features = _extract_feature_hashes(self._hasher, texts)
        candidates = np.flatnonzero(self._probe.take(features & (len(self._probe) - 1)))
        columns = np.searchsorted(self._known, features[candidates])
        is_known = self._known.take(columns, mode="clip") == features[candidates]
        width = max(len(self._known), 1)
        flat_idx, counts = np.unique(
            rows[candidates[is_known]] * width + columns[is_known], return_counts=True
        )
        shape = len(texts), len(self._known)
        return SparseRows(
            flat_idx // width, flat_idx % width, np.log2(1 + counts), shape
        )


def _extract_feature_hashes(
    hasher: WordHasher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    words = hasher.split(texts.to_pylist(), with_stems=True)
    features = np.concatenate([words.hashes, words.stems]).view(np.int64)
    return np.tile(words.text_index, 2), features


def _feature_counts(batches: Batches) -> Batches:
    """Yield partial document frequencies by feature and grade."""
    hasher = WordHasher()
    for batch in slice_batches(batches, max_bytes=2 << 20):
        grades = batch["grade"].to_numpy()
        for grade in np.unique(grades):
            rows, features = _extract_feature_hashes(
                hasher, batch["text"].filter(grades == grade)
            )
            unique_features, columns = np.unique(features, return_inverse=True)
            flat_idx = np.sort(columns * len(batch) + rows)
            doc_freq = np.bincount(
                flat_idx[np.diff(flat_idx, prepend=-1) > 0] // len(batch)
            )
            yield pa.record_batch(
                {
                    "feature": unique_features,
                    "grade": np.full(len(unique_features), grade),
                    "texts": doc_freq,
                }
            )


def _project(features: np.ndarray, batches: Batches) -> Batches:
    featuriser = _Featuriser(features)
    for batch in slice_batches(batches):
        matrix = featuriser.matrix(batch["text"])
        row_offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "order": batch["order"],
                "grade": batch["grade"],
                "columns": pa.ListArray.from_arrays(
                    row_offsets, matrix.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    row_offsets, matrix.values.astype(np.float32)
                ),
            }
        )


def _score_column(model: SeverityModel) -> Column:
    @arrow_udf(_SCORES_SCHEMA)
    def severity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featuriser = _Featuriser(model.features)
        for batch in slice_batches(
            pa.record_batch([texts], ["text"]) for texts in text_batches
        ):
            probs = model.chances(featuriser.matrix(batch["text"]).times(model.weights))
            median_grade = model.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
            yield pa.StructArray.from_arrays(
                [probs @ model.grades, median_grade, probs @ (model.grades > 0)],
                ["severity", "grade", "toxic_chance"],
            )

    return severity(text_or_empty())
