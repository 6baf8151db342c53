"""Holdout-week forecast tests: accuracy against naive baselines and no data leakage."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import expr, to_date, when

from stockcurves import read_inputs, weekly_scores
from stockcurves.models.forecasts import (
    forecast_demand_profile,
    forecast_product_units,
    forecast_service_score,
)
from stockcurves.models.shapes import weekly_shapes
from stockcurves.models.stockout_risk import stockout_risk
from stockcurves.workspace import checkpointed
from tests.compare import run_sql_with_fragments
from tests.fleets import WEEKS

LAST_EDGE_CASE_WEEK_FILTER = f"week_start = DATE '{WEEKS[4]}'"

SHELF_SALES_SQL = """
    SELECT location, product, week_start, coalesce(sum(quantity), 0)::BIGINT AS actual_units
    FROM (SELECT DISTINCT location, product, week_start FROM scored_inventory)
    LEFT JOIN sales USING (location, product, week_start)
    WHERE product IS NOT NULL GROUP BY ALL"""


def mean_absolute_error(actual, forecast) -> float:
    return np.abs(np.asarray(actual) - np.asarray(forecast)).mean()


def replace_curve_values(curves, condition: str, value_expr: str):
    """Replace each ``level`` at ``minute`` with ``value_expr`` in rows matching ``condition``."""
    new_y_expr = f"zip_with(x, y, (minute, level) -> {value_expr})"
    return curves.withColumn("y", expr(f"if({condition}, {new_y_expr}, y)"))


def assert_only_outcomes_differ(
    left_df, right_df, keys: list[str], forecast: str, outcome: str
):
    joined = left_df.toPandas().merge(right_df.toPandas(), on=keys)
    assert not np.allclose(
        joined[f"{outcome}_x"].astype(float), joined[f"{outcome}_y"].astype(float)
    )
    assert (joined[f"{forecast}_x"] >= 0).all()
    np.testing.assert_allclose(
        joined[f"{forecast}_x"], joined[f"{forecast}_y"], rtol=1e-6
    )


def assert_same_frames(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert sorted(actual[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )


def test_demand_forecast_beats_last_week_baseline(spark, large_dir):
    shapes_df = checkpointed(weekly_shapes(*read_inputs(spark, large_dir)))
    result = forecast_demand_profile(shapes_df).toPandas()
    hourly = result.pivot(index="location", columns="hour_of_week")

    shapes = shapes_df.toPandas().dropna().sort_values("week_start")
    is_holdout = shapes.week_start == shapes.week_start.max()
    holdout = shapes[is_holdout].set_index("location")["shape"]
    baseline = shapes[~is_holdout].groupby("location")["shape"].last()
    assert set(hourly.index) == set(holdout.index) & set(baseline.index)
    np.testing.assert_allclose(hourly.actual_share, np.stack(holdout[hourly.index]))
    np.testing.assert_allclose(hourly.forecast_share.sum(axis=1), 1)
    baseline_mae = mean_absolute_error(
        hourly.actual_share, np.stack(baseline[hourly.index])
    )
    assert (
        mean_absolute_error(hourly.actual_share, hourly.forecast_share)
        <= 0.8 * baseline_mae
    )


def test_demand_forecast_has_no_data_leakage(spark, awkward_dir):
    menu, curves = read_inputs(spark, awkward_dir)
    perturbed = replace_curve_values(
        curves, LAST_EDGE_CASE_WEEK_FILTER, "level * (1 + minute / 1000)"
    )
    results = (
        forecast_demand_profile(weekly_shapes(menu, df)) for df in (curves, perturbed)
    )
    keys = ["location", "hour_of_week"]
    assert_only_outcomes_differ(*results, keys, "forecast_share", "actual_share")


def test_unit_forecast_beats_mean_baseline(spark, large_dir):
    tables = read_inputs(spark, large_dir, "purchases", "products", "sites")
    result = forecast_product_units(*tables).toPandas()
    examples = run_sql_with_fragments(large_dir, SHELF_SALES_SQL)
    is_holdout = examples.week_start == examples.week_start.max()
    assert_same_frames(result, examples[is_holdout])
    baseline_mae = mean_absolute_error(
        result.actual_units, examples[~is_holdout].actual_units.mean()
    )
    assert (
        mean_absolute_error(result.actual_units, result.forecast_units)
        <= 0.85 * baseline_mae
    )


def test_unit_forecast_has_no_data_leakage(spark, awkward_dir):
    menu, curves, sales, *dims = read_inputs(
        spark, awkward_dir, "purchases", "products", "sites"
    )
    factor = when(to_date("bought_at") < WEEKS[4], 1).otherwise(9)
    perturbed = sales.withColumn("quantity", sales.quantity * factor)
    results = (
        forecast_product_units(menu, curves, df, *dims) for df in (sales, perturbed)
    )
    keys = ["location", "product"]
    assert_only_outcomes_differ(*results, keys, "forecast_units", "actual_units")


def test_score_forecast_beats_mean_baseline_without_data_leakage(spark, large_dir):
    menu, curves, sites = read_inputs(spark, large_dir, "sites")
    scores = checkpointed(weekly_scores(menu, curves))
    forecast = forecast_service_score(scores, sites)

    result = forecast.toPandas()
    actuals = scores.toPandas()
    last_week = actuals.week_start.max()
    assert_same_frames(result, actuals[actuals.week_start == last_week])
    baseline_mae = mean_absolute_error(
        result.score, actuals[actuals.week_start < last_week].score.mean()
    )
    assert (
        mean_absolute_error(result.score, result.forecast_score) <= 0.95 * baseline_mae
    )

    perturbed = scores.withColumn(
        "score", expr(f"if(week_start = '{last_week}', 0, score)")
    )
    new_forecast = forecast_service_score(perturbed, sites)
    assert_only_outcomes_differ(
        forecast, new_forecast, ["location"], "forecast_score", "score"
    )


def test_stockout_risk_meets_auc_threshold(spark, large_dir):
    result = stockout_risk(*read_inputs(spark, large_dir)).toPandas()
    assert result.risk.between(0, 1).all()
    num_positive = result.sold_out.sum()
    num_negative = (~result.sold_out).sum()
    roc_auc = (
        result.risk.rank()[result.sold_out].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert roc_auc >= 0.7


def test_stockout_risk_covers_in_stock_mornings_without_data_leakage(
    spark, awkward_dir
):
    menu, curves = read_inputs(spark, awkward_dir)
    result = stockout_risk(menu, curves)
    mornings = run_sql_with_fragments(
        awkward_dir,
        f"""SELECT location, week_start, inventory_curve_id, t // 1440 AS day_index,
                max(stock) FILTER (t % 1440 = 600) AS stock, bool_or(NOT in_stock) AS sold_out
            FROM scored_inventory JOIN minute_stock USING (inventory_curve_id)
            WHERE {LAST_EDGE_CASE_WEEK_FILTER} AND t % 1440 >= 600 GROUP BY ALL""",
    )
    assert_same_frames(result.toPandas(), mornings[mornings.stock >= 1])

    perturbed = replace_curve_values(
        curves, LAST_EDGE_CASE_WEEK_FILTER, "if(minute > 600, 50, level)"
    )
    mondays = (
        df.where("day_index = 0") for df in (result, stockout_risk(menu, perturbed))
    )
    assert_only_outcomes_differ(*mondays, ["inventory_curve_id"], "risk", "sold_out")
