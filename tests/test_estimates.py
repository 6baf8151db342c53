"""Tests comparing sketches, samples and simplified curves with exact results."""

import math
import random

import numpy as np
import pytest

from stockcurves import read_inputs, weekly_scores
from stockcurves.operators.partial_scoring import sampled_fleet_score
from stockcurves.operators.sketches import approx_popular_products
from stockcurves.plans import estimates
from stockcurves.plans.curves import thin_consumption_curves
from tests.compare import run_reference_query, run_sql, run_sql_with_fragments
from tests.fleets import WEEK, Fleet, timestamp_at


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantile(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_approx_input_profile(spark, data_dir):
    (exact,) = run_sql(
        data_dir,
        """SELECT count(DISTINCT location) AS locations, count(DISTINCT product) AS products,
               count(DISTINCT (location, product))
                   FILTER (location IS NOT NULL AND product IS NOT NULL) AS location_products,
               count(*) AS menu_entries,
               (SELECT count(DISTINCT curve_id) FROM curves) AS curve_ids
           FROM (SELECT DISTINCT * EXCLUDE (menu_date) FROM menu_days)""",
    ).to_pylist()
    estimated = dict(estimates.approx_input_profile(spark, data_dir).collect())
    assert estimated == {
        measure: approx_count(count) for measure, count in exact.items()
    }


def test_approx_score_quantiles(spark, data_dir):
    scores_by_week = (
        run_reference_query(data_dir, "weekly_service_score")
        .to_pandas()
        .groupby("week_start")
        .score
    )
    rows = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert {
        row.week_start: row.locations for row in rows
    } == scores_by_week.size().to_dict()
    for row in rows:
        for estimate, quantile in [(row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)]:
            assert_quantile(
                estimate,
                scores_by_week.get_group(row.week_start).to_numpy(),
                quantile,
                0.01,
            )


def test_approx_stockout_durations(spark, data_dir):
    durations = run_sql(
        data_dir,
        """SELECT coalesce(category, 'unknown') AS category, to_minute - from_minute + 1 AS minutes
           FROM intervals LEFT JOIN products USING (product)""",
        intervals=run_reference_query(data_dir, "stockout_intervals"),
    )
    by_category = durations.to_pandas().groupby("category").minutes
    rows = estimates.approx_stockout_durations(spark, data_dir).collect()
    assert {row.category: row.intervals for row in rows} == by_category.size().to_dict()
    for row in rows:
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_quantile(
                estimate,
                by_category.get_group(row.category).to_numpy(),
                quantile,
                0.005,
            )


def test_approx_customers_affected(spark, data_dir):
    visits = run_sql(
        data_dir,
        """SELECT week_start, badge_id, ratio FROM rated JOIN purchases USING (purchase_id)
           WHERE ratio IS NOT NULL AND badge_id IS NOT NULL""",
        rated=run_reference_query(data_dir, "availability_at_purchase"),
    ).to_pandas()
    affected_visits = visits[visits.ratio < 0.75]
    rows = estimates.approx_customers_affected(spark, data_dir).collect()
    assert sorted(row.week_start for row in rows) == sorted(set(visits.week_start))
    for week, customers, affected, affected_to_date in rows:
        assert customers == approx_count(
            visits[visits.week_start == week].badge_id.nunique()
        )
        assert affected == approx_count(
            affected_visits[affected_visits.week_start == week].badge_id.nunique()
        )
        assert affected_to_date == approx_count(
            affected_visits[affected_visits.week_start <= week].badge_id.nunique()
        )


def test_finds_popular_products_when_cardinality_exceeds_sketch_capacity(spark):
    rng, fleet = random.Random(0), Fleet()
    sales = [(f"dish {index}", rng.randint(1, 3)) for index in range(30_000)]
    sales += (
        [("water", 1)] * 9000
        + [("tea", 3)] * 280
        + [("soup", 1)] * 300
        + [("crate", 8191)]
    )
    for product, quantity in rng.sample(sales, len(sales)):
        fleet.purchase("hall", product, timestamp_at(WEEK, 0), quantity)
    fleet.rows["purchases"] += fleet.rows["purchases"][:5000]
    fleet.purchase("hall", "water", timestamp_at(WEEK, 0), -5000)
    fleet.purchase(None, "water", timestamp_at(WEEK, 0), 5000)

    total_units = sum(quantity for _, quantity in sales)
    rows = approx_popular_products(fleet.table(spark, "purchases")).collect()
    assert {row.total_units for row in rows} == {total_units}
    assert {row.product: row.estimated_units for row in rows} == pytest.approx(
        {"water": 9000, "crate": 8191, "tea": 840}, abs=0.002 * total_units
    )


def test_sample_has_exact_scores_and_is_independent_of_input_order(spark, awkward_dir):
    menu, curves = read_inputs(spark, awkward_dir)
    sample = sampled_fleet_score(menu, curves, one_in=3, at_least=3).toPandas()
    scores = run_reference_query(awkward_dir, "weekly_service_score").to_pandas()
    for week, population in scores.groupby("week_start"):
        week_sample = sample[sample.week_start == week]
        count = len(population)
        assert (
            len(week_sample)
            == week_sample.location.nunique()
            == min(count, max(3, math.ceil(count / 3)))
        )
        assert set(week_sample.population) == {count}
        assert np.allclose(
            week_sample.score,
            population.set_index("location").score[week_sample.location],
        )
        assert np.allclose(week_sample.estimated_mean, week_sample.score.mean())

    rerun = sampled_fleet_score(
        menu.repartition(5), curves.repartition(3), 3, 3
    ).toPandas()
    assert (
        len(rerun)
        == len(rerun.merge(sample, on=["location", "week_start"]))
        == len(sample)
    )


def test_default_sample_stays_within_error_bound(spark, large_dir):
    sample = estimates.sampled_fleet_score(spark, large_dir).toPandas()
    scores = weekly_scores(*read_inputs(spark, large_dir)).toPandas()
    for week, population in scores.groupby("week_start"):
        week_sample = sample[sample.week_start == week]
        assert len(week_sample) == 30 < len(population)
        error = abs(week_sample.estimated_mean - population.score.mean()).max()
        assert error <= 5 * population.score.std(ddof=0) / math.sqrt(30)


def brute_force_min_knots(x: np.ndarray, y: np.ndarray, tolerance: float) -> int:
    """Return the minimum knot count within ``tolerance`` by checking every pair of knots."""

    def is_within_tolerance(start: int, end: int) -> bool:
        interpolated = np.interp(x[start:end], x[[start, end]], y[[start, end]])
        return abs(interpolated - y[start:end]).max() <= tolerance

    min_knots = [1]
    for end in range(1, len(x)):
        min_knots.append(
            1
            + min(
                min_knots[start]
                for start in range(end)
                if is_within_tolerance(start, end)
            )
        )
    return min_knots[-1]


def test_simplified_curves_use_minimum_knots_within_tolerance(spark, data_dir):
    knots = run_sql_with_fragments(
        data_dir,
        """SELECT location, week_start, x0, y0
           FROM scored_weeks JOIN demand_segments USING (profile_id)""",
    )
    curves = knots.sort_values("x0").groupby(["location", "week_start"])
    simplified = sorted(
        thin_consumption_curves(spark, data_dir).collect(), key=lambda row: row[2]
    )
    assert len(simplified) == len(curves)
    for index, row in enumerate(simplified):
        x, y = (
            curves.get_group((row.location, row.week_start))[["x0", "y0"]].to_numpy().T
        )
        assert (row.knots_before, row.peak) == (len(x), abs(y).max())
        assert row.x == sorted({0, *row.x, 10079}) and set(zip(row.x, row.y)) <= set(
            zip(x, y)
        )
        assert abs(np.interp(x, row.x, row.y) - y).max() <= 0.02 * row.peak
        if index < 5 or len(x) < 50:
            assert len(row.x) == brute_force_min_knots(x, y, 0.02 * row.peak)
