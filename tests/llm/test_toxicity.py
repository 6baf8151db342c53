"""Test ordinal regression for parameter recovery and accuracy on held-out documents.

The toxic words used in these tests are made up.
"""

import random

import numpy as np
import pytest

from stockcurves.llm import toxicity
from stockcurves.llm.ordinal import SparseRows, fit_cumulative_logit
from stockcurves.llm.queries import toxicity_severity
from stockcurves.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    drop_toxic,
    fit_severity,
    fit_severity_from_flags,
    score_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

TOXIC_WORDS = {
    0: [""],
    1: ["grumph", "snarf"],
    2: ["blaggo", "wretz"],
    5: ["xorgle", "quazzit"],
}


def graded_text(number: int) -> tuple[str, int]:
    rng = random.Random(number)
    grade = rng.choice([0, 0, 0, 1, 2, 5])
    return (
        f"{generate_text(number, 40)} {rng.choice(TOXIC_WORDS[grade])} {generate_text(-number, 10)}",
        grade,
    )


def make_labels_df(spark, rows, label_col="grade"):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    texts, grades = zip(*map(graded_text, range(900)))
    edge_case_labels = [(None, 5), (3, None), (4, -1), (-1, 0), (-1, 0), (10**9, 5)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    labels_df = make_labels_df(spark, [*enumerate(grades), *edge_case_labels])
    return fit_severity(docs_df, labels_df, TrainingConfig(max_rows=700))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((30_000, 5)) < 0.3
    weights = np.array([2.0, -1.0, 0.0, 0.5, 3.0])
    thresholds = np.array([0.0, 1.0, 3.5])
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    rows, columns = dense.nonzero()
    matrix = SparseRows(rows, columns, np.ones(len(rows)), dense.shape)
    fitted = np.concatenate(fit_cumulative_logit(matrix, ranks, penalty=0.5))
    np.testing.assert_allclose(fitted, [*weights, *thresholds], atol=0.1)


def test_fit_matches_proximal_gradient_descent_optimum():
    rng, penalty = np.random.default_rng(1), 2.0
    dense = rng.poisson(0.4, (300, 6)).astype(float)
    ranks = np.searchsorted(
        [0, 1.5], dense @ [1.5, -1, 0, 0, 0.5, 0] + rng.logistic(size=300)
    )
    weights, thresholds, step_size = np.zeros(6), np.array([0.0, 1.0]), 2e-3
    for _ in range(5000):
        bounds = np.array([-np.inf, *thresholds, np.inf])
        cdf_lower, cdf_upper = (
            1 / (1 + np.exp(dense @ weights - bounds[ranks + offset]))
            for offset in (0, 1)
        )
        grad_lower, grad_upper = (
            cdf * (1 - cdf) / (cdf_upper - cdf_lower) for cdf in (cdf_lower, cdf_upper)
        )
        thresholds += step_size * (
            np.bincount(ranks, grad_upper)[:-1] - np.bincount(ranks, grad_lower)[1:]
        )
        weights -= step_size * (dense.T @ (grad_upper - grad_lower) + 0.01 * weights)
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * penalty, 0
        )
    rows, columns = dense.nonzero()
    matrix = SparseRows(rows, columns, dense[rows, columns], dense.shape)
    fitted = np.concatenate(
        fit_cumulative_logit(matrix, ranks, penalty, tolerance=1e-10)
    )
    np.testing.assert_allclose(fitted, [*weights, *thresholds], atol=1e-4)


def test_fit_uses_all_screened_features_and_respects_max_rows(spark, monkeypatch):
    shapes = []

    def fake_fit(matrix, ranks, penalty):
        shapes.append(matrix.shape)
        return np.zeros(matrix.shape[1]), np.zeros(1)

    monkeypatch.setattr(toxicity, "fit_cumulative_logit", fake_fit)
    large_vocab_text = " ".join(f"abuse{number}" for number in range(12_000))
    rows = [(1, f"{large_vocab_text} {n}") for n in range(30)] + [
        (2, f"harmless {n}") for n in range(90)
    ]
    fit_severity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(1, 1), (2, 0)]),
        TrainingConfig(max_rows=60),
    )
    ((num_samples, num_features),) = shapes
    assert num_samples <= 60 and num_features > 12_000


def test_query_matches_sample_corpus_labels(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", "toxic AS flag"
    )
    scores = (
        toxicity_severity(spark, small_dir).join(labels_df, "doc_id", "left").toPandas()
    )
    assert len(scores) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert (scores.toxic == (scores.grade > 0)).all() and scores.severity.between(
        0, 3
    ).all()
    assert (scores.toxic == scores.flag)[scores.flag.notna()].mean() > 0.98


def test_predicts_grade_and_severity_for_held_out_documents(spark, model):
    texts, grades = zip(*map(graded_text, range(1000, 1300)))
    restored_model = SeverityModel.from_json(model.to_json())
    scores = score_toxicity(
        make_documents_df(spark, enumerate(texts)), restored_model
    ).toPandas()
    scores = scores.sort_values("doc_id").assign(true_grade=grades)
    assert (np.diff(model.thresholds) > 0).all()
    assert (scores.grade == scores.true_grade).mean() > 0.97
    assert (scores.toxic == (scores.true_grade > 0)).mean() > 0.99
    assert scores.groupby("true_grade").severity.mean().tolist() == pytest.approx(
        [*TOXIC_WORDS], abs=0.2
    )


def test_scores_full_text_and_preserves_edge_case_rows(spark, model):
    toxic_rows = [(None, "BLAGGO!"), (-7, f"{LONG_TEXT} xorgle")] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted_tuples(row[:2] for row in filtered_df.collect()) == sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert sum(row.toxic for row in score_toxicity(docs_df, model).collect()) == len(
        toxic_rows
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_severity_is_constant_with_fewer_than_two_grades(spark, labels, severity):
    docs_df = make_documents_df(spark, [(1, "grumph"), (2, None)])
    model = fit_severity_from_flags(docs_df, make_labels_df(spark, labels, "toxic"))
    assert {row.severity for row in score_toxicity(docs_df, model).collect()} == {
        severity
    }


def test_model_fitted_on_binary_flags_generalizes_to_held_out_documents(
    spark, large_dir
):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ["documents", "labels"]
    )
    model = fit_severity_from_flags(docs_df, labels_df.where("doc_id % 4 != 0"))
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS labelled"
    )
    scores = score_toxicity(docs_df, model).join(held_out_df, "doc_id").toPandas()
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert scores.toxic[scores.labelled].mean() > 0.9
    assert scores.toxic[~scores.labelled].mean() < 0.01
