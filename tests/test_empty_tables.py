"""Tests that jobs and models with data-dependent logic handle empty input tables."""

import pytest

pytestmark = pytest.mark.parametrize("tables", ["empty_dir"])


@pytest.mark.parametrize(
    "name",
    [
        "weekly_service_score",
        "score_csv_job",
        "score_database_job",
        "strict_weekly_publish",
        "score_backfill_resume",
        "scores_as_json",
        "scores_by_week",
        "sampled_fleet_score",
        "stream_delivery_rescoring",
        "stream_unconfirmed_purchases",
        "similar_demand_locations",
        "demand_shape_clusters",
        "unconstrained_demand_fit",
        "forecast_demand_profile",
        "forecast_product_units",
        "forecast_service_score",
        "stockout_risk_model",
        "strict_step_run",
        "compact_reading_log",
        "restock_plan",
        "restock_replay",
        "substitution_effects",
        "substitution_gap_weights",
    ],
)
def test_empty_input_produces_empty_output(result_of, name, tables):
    assert result_of(name, tables).num_rows == 0


@pytest.mark.parametrize(
    ("name", "counts"),
    [("approx_input_profile", 5), ("provision_database", 40)],
)
def test_profiles_report_zero_counts(result_of, name, tables, counts):
    numeric_columns = result_of(name, tables).to_pandas().select_dtypes("number")
    assert numeric_columns.to_numpy().ravel().tolist() == [0] * counts
