"""Tests for restock plans, substitution and lost sales on fleets with known ground truth."""

import math
import random

import numpy as np
import pytest

from stockcurves import read_inputs, weekly_scores
from stockcurves.models.lost_sales import estimate_lost_sales
from stockcurves.models.restocking import restock_plan
from stockcurves.models.substitution import substitution_adjusted_scores
from stockcurves.operators.stockouts import stockout_demand
from stockcurves.plans.models import (
    substitution_adjusted_score,
    substitution_gap_weights,
)
from tests.compare import run_sql_with_fragments
from tests.fleets import (
    EMPTY_CURVE,
    FIRST_HALF_CURVE,
    WEEK,
    WEEKS,
    Fleet,
    timestamp_at,
    make_edge_case_fleet,
)

HOUR, DAY = 60, 1440


def make_curve_with_stockouts(
    units: float, *stockouts: tuple[int, int]
) -> tuple[list, list]:
    """Build a curve with ``units`` in stock, except in the hour-of-week ranges ``stockouts``."""
    minutes = [0, *(hour * HOUR for interval in stockouts for hour in interval), 10079]
    return minutes, [units, 0] * len(stockouts) + [units] * 2


def sale_probabilities(mean: float, max_units: int) -> list[float]:
    pmf = [
        math.exp(-mean) * mean**count / math.factorial(count)
        for count in range(max_units)
    ]
    return list(1 - np.cumsum(pmf))


def test_restock_visits_match_stockout_locations_and_times(spark):
    stockouts = {
        "twice": [(36, 48), (116, 120)],
        "by day": [(10, 23)],
        "at dawn": [(29, 33)],
        "for days": [(70, 130)],
    }
    units = {"twice": 4, "by day": 100, "at dawn": 4, "for days": 9}
    units_sold = {"twice": 20, "by day": 600, "at dawn": 40, "for days": 10}
    fleet = Fleet()
    for week in WEEKS[:2]:
        for location in stockouts:
            fleet.demand(location, week=week)
            fleet.shelf(location, "tea", week=week)
            fleet.shelf(
                location,
                "soup",
                make_curve_with_stockouts(units[location], *stockouts[location]),
                week,
            )
            fleet.purchase(
                location, "soup", timestamp_at(week, 0), quantity=units_sold[location]
            )
    fleet.rows["products"] = [("soup", "soup", 500)]

    expected = [
        (location, "tea", "unknown", None, None, 0, 0, None, 0)
        for location in stockouts
    ]
    for location, intervals in stockouts.items():
        in_stock_fraction = 1 - sum(end - start for start, end in intervals) / 168
        rate = (2 * units_sold[location] + 1) / (2 * in_stock_fraction + 0.2)
        for start, end in intervals:
            probs = sale_probabilities(rate * (end - start) / 168, units[location])
            probs = [prob for prob in probs if prob >= 0.1]
            metrics = len(probs), sum(probs), 500 * sum(probs), sum(probs) / rate / 2
            expected.append((location, "soup", "soup", *divmod(start, 24), *metrics))
    plan = sorted(
        map(
            tuple, restock_plan(*fleet.inputs(spark, "purchases", "products")).collect()
        )
    )
    assert plan == [pytest.approx(row) for row in sorted(expected)]
    assert max(row[5] for row in plan) > 50


def simulate_weekly_gain(plan, shelves) -> float:
    """Return the plan's expected score gain given a week's actual stockouts and mean sales."""
    total_gain = 0.0
    for visit in (
        plan[plan.quantity > 0].merge(shelves, on=["location", "product"]).itertuples()
    ):
        start = int(DAY * visit.day_index + HOUR * visit.hour_of_day)
        stock = np.repeat(visit.levels, np.diff([*visit.minutes, 10080]))[start:]
        restock_cycle = slice(np.argmax(np.append(np.diff(stock) > 0, True)) + 1)
        missed_demand = (visit.demand[start:] * (stock < 1))[restock_cycle].sum()
        units_added = int(min(visit.quantity, max(visit.capacity - stock[0], 0)))
        total_gain += (
            sum(sale_probabilities(visit.rate * missed_demand, units_added))
            / visit.rate
            / visit.product_count
        )
    return total_gain


def test_restock_plan_outperforms_fixed_schedule_on_holdout_week(spark, small_dir):
    menu, curves, *other_tables = read_inputs(spark, small_dir, "purchases", "products")
    training_inputs = menu, curves.where("week_start < '2025-04-21'"), *other_tables
    plan = restock_plan(*training_inputs).toPandas()
    visits = plan[plan.quantity > 0].drop_duplicates(
        ["location", "day_index", "hour_of_day"]
    )
    assert visits.groupby("location").size().max() == 3
    assert not visits.duplicated(["location", "day_index"]).any()
    assert plan.groupby("location").expected_score_gain.sum().between(0, 1).all()

    shelves = run_sql_with_fragments(
        small_dir,
        """SELECT location, product, profile_id, product_count, rate,
               list(x ORDER BY x) AS minutes, list(coalesce(stock, 0) ORDER BY x) AS levels,
               greatest(max(stock), 1) AS capacity
           FROM scored_inventory JOIN stock_knots USING (inventory_curve_id)
           JOIN (SELECT location, product, sum(quantity) / count(DISTINCT week_start) AS rate
                 FROM sales GROUP BY ALL) USING (location, product)
           WHERE week_start = '2025-04-21'
           GROUP BY location, product, profile_id, product_count, rate, inventory_curve_id""",
    ).merge(
        run_sql_with_fragments(
            small_dir,
            "SELECT profile_id, list(demand ORDER BY t) AS demand FROM minute_demand GROUP BY 1",
        )
    )
    fixed_plan = restock_plan(*training_inputs, visit_hours=[12, 60, 108]).toPandas()
    assert (
        simulate_weekly_gain(plan, shelves)
        > simulate_weekly_gain(fixed_plan, shelves)
        > 0
    )


def make_drinks_fleet(diversion_rate: float, feed: str) -> Fleet:
    """Build a fleet where cola (two curves) diverts to lemonade or cake and coffee never diverts."""
    rng, fleet = random.Random(5), Fleet()
    menu = ["cola", "lemonade", "coffee", "water", "cake", "juice"]
    fleet.rows["products"] = [
        (name, "snack" if name == "cake" else "drink", 200) for name in menu
    ]
    for week in WEEKS:
        fleet.demand("hall", week=week)
        stockout_starts = {
            drink: rng.randint(3000, 7000) for drink in ["cola", "coffee"]
        }
        fleet.shelf("hall", "cola", ([0, 1000, 10079], [9.0, 0.0, 0.0]), week)
        for product in menu:
            level = 0.0 if product in stockout_starts else 9.0
            minutes = [0, stockout_starts.get(product, 5000), 10079]
            fleet.shelf("hall", product, (minutes, [9.0, level, level]), week)
        for customer in list(range(300)) * 5:
            product = menu[customer % 6] if rng.random() < 0.9 else rng.choice(menu)
            minute = rng.randrange(10080)
            if minute >= stockout_starts.get(product, math.inf):
                is_diverted = product == "cola" and rng.random() < diversion_rate
                product = (
                    rng.choice(["lemonade", "lemonade", "cake"])
                    if is_diverted
                    else None
                )
            if feed == "panel":
                fleet.visit(customer, "hall", timestamp_at(week, minute), product)
            else:
                fleet.purchase(
                    "hall", product, timestamp_at(week, minute), badge=customer
                )
    return fleet


@pytest.mark.parametrize("feed", ["purchases", "panel"])
def test_recovers_simulated_substitutes_and_lost_demand(spark, tmp_path, feed):
    effects = substitution_gap_weights(
        spark, make_drinks_fleet(0.75, feed).write(tmp_path)
    )
    actual = effects.select(
        "product", "position", "substitute", "feed", "diversion", "gap_weight"
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("coffee", None, None, None, None, 1.0),
        pytest.approx(("cola", 1, "lemonade", feed, 0.5, 0.25), abs=0.1),
        pytest.approx(("cola", 2, "cake", feed, 0.25, 0.25), abs=0.1),
    ]


def test_adjusted_score_credits_substituted_demand(spark, tmp_path):
    data_dir = make_drinks_fleet(0.75, "purchases").write(tmp_path)
    stockouts = stockout_demand(*read_inputs(spark, data_dir)).where("product = 'cola'")
    missed_by_week = dict(
        stockouts.groupBy("week_start").sum("missed_demand").collect()
    )
    for row in substitution_adjusted_score(spark, data_dir).collect():
        recovery_rate = (row.adjusted_score - row.score) / (
            missed_by_week[row.week_start] / 6
        )
        assert recovery_rate == pytest.approx(0.75, abs=0.1)


def test_stockouts_keep_full_weight_without_substitution(spark, tmp_path):
    data_dir = make_drinks_fleet(0, "purchases").write(tmp_path)
    effects = substitution_gap_weights(spark, data_dir).select(
        "product", "substitute", "gap_weight"
    )
    assert sorted(map(tuple, effects.collect())) == [
        ("coffee", None, 1.0),
        ("cola", None, 1.0),
    ]
    scores = substitution_adjusted_score(spark, data_dir).collect()
    assert len(scores) == len(WEEKS) and all(
        row.adjusted_score == row.score for row in scores
    )


def test_stockout_penalty_is_scaled_by_gap_weight(spark):
    fleet = Fleet()
    fleet.demand("hall")
    fleet.shelf("hall", "cola", EMPTY_CURVE)
    fleet.shelf("hall", "soup", FIRST_HALF_CURVE)
    effects = spark.createDataFrame(
        [("cola", 0.2)] * 3, "product string, gap_weight double"
    )
    scores = weekly_scores(*fleet.inputs(spark))
    stockouts = stockout_demand(*fleet.inputs(spark))
    (row,) = substitution_adjusted_scores(scores, stockouts, effects).collect()
    assert (row.score, row.adjusted_score) == pytest.approx(
        (0.25, 1 - 0.2 / 2 - 0.5 / 2)
    )


def test_lost_sales_count_only_offered_products_with_sales(spark):
    fleet = Fleet()
    fleet.demand("hall")
    fleet.shelf("hall", "monday dish", ([0, DAY, 10079], [3.0, 0.0, 0.0]), days=[0])
    fleet.shelf("hall", "never sold", FIRST_HALF_CURVE, days=range(7))
    fleet.shelf("hall", "soup", make_curve_with_stockouts(9, (84, 126)), days=range(7))
    fleet.purchase("hall", "monday dish", timestamp_at(WEEK, 600), quantity=7)
    stockout_hours = [hour for hour in range(168) if 84 <= hour < 126]
    for hour in set(range(168)).difference(stockout_hours):
        fleet.purchase("hall", "soup", timestamp_at(WEEK, hour * HOUR))
    fleet.rows["products"] = [("soup", "soup", 500)]

    lost_sales = estimate_lost_sales(
        *fleet.inputs(spark, "purchases", "products")
    ).collect()
    assert [row[3:] for row in sorted(lost_sales)] == [
        pytest.approx((7, 0, 0, None, 6 / 7, 30)),
        pytest.approx((0, 0.5, 0, None, 0, 0)),
        pytest.approx(
            (126, 0.25, len(stockout_hours), 500 * len(stockout_hours), 0, 0)
        ),
    ]


def test_plans_and_effects_stay_in_range_for_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    fleet = make_edge_case_fleet(seed=2)
    for _, location, product, *_ in fleet.rows["menu_days"] * 3:
        timestamp = rng.choice(
            [None, *(timestamp_at(week, rng.randrange(10080)) for week in WEEKS)]
        )
        fleet.purchase(location, product, timestamp, badge=rng.randrange(9))
        fleet.visit(rng.choice([None, 1, 2]), location, timestamp, product)
    plan = restock_plan(*fleet.inputs(spark, "purchases", "products")).toPandas()
    assert plan.quantity.any() and (plan.expected_units_sold <= plan.quantity).all()
    assert (
        np.isfinite(plan.expected_score_gain).all()
        and (plan.expected_score_gain >= 0).all()
    )
    effects = substitution_gap_weights(spark, fleet.write(tmp_path)).toPandas()
    assert len(effects) and effects.gap_weight.between(0, 1).all()
    assert effects.diversion.dropna().between(0, 1).all()
