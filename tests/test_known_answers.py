"""Query tests on a fleet small enough to compute the expected results by hand.

Demand is uniform in the first three weeks and missing in the fourth.

week  tea                            soup
0     always in stock                in stock for the first half
1     in stock for the third quarter never in stock
2     in stock for the first half
3     always in stock
"""

import duckdb
import pytest

from stockcurves.plans.scores import stockout_corrected_profiles
from tests.fleets import (
    EMPTY_CURVE,
    FIRST_HALF_CURVE,
    FULL_CURVE,
    WEEKS,
    Fleet,
    timestamp_at,
)

W0, W1, W2, W3 = WEEKS[:4]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    fleet = Fleet()
    for week in (W0, W1, W2):
        fleet.demand("hall", week=week)
    third_quarter_curve = ([0, 2520, 5040, 7560, 10079], [0.0, 0.0, 4.0, 0.0, 0.0])
    fleet.shelf("hall", "tea", FULL_CURVE, W0, days=[0, 3])
    fleet.shelf("hall", "soup", FIRST_HALF_CURVE, W0, days=[3, 6])
    fleet.shelf("hall", "tea", third_quarter_curve, W1, days=[0])
    fleet.shelf("hall", "soup", EMPTY_CURVE, W1, days=[0])
    fleet.shelf("hall", "tea", FIRST_HALF_CURVE, W2, days=[0, 7, 7])
    fleet.shelf("hall", "tea", FULL_CURVE, W3)
    fleet.offer("hall", "tea", 7)
    for product, minute, quantity in [
        ("tea", 30, 3),
        ("soup", 60, 1),
        ("soup", 6000, 1),
    ]:
        fleet.purchase("hall", product, timestamp_at(W0, minute), quantity)
    for minute, units in [(10, 5), (1510, 2), (3000, 1)]:
        fleet.reading("hall", "tea", timestamp_at(W0, minute), units)
    fleet.reading("never back", "tea", timestamp_at(W0, 0), 1)
    fleet.rows["products"] = [("tea", "drink", 200), ("Soup ", "soup", 500)]
    fleet.rows["sites"] = [("hall", "North", "office", 40)]
    return fleet.write(tmp_path_factory.mktemp("worked"))


def approx_if_numeric(value):
    return pytest.approx(value) if isinstance(value, int | float) else value


def test_corrected_profile_downweights_poorly_stocked_week(spark, tmp_path):
    fleet = Fleet()
    fleet.demand("hall", ([0, 59, 60, 10079], [1.0, 1.0, 0.0, 0.0]), W0)
    fleet.demand(
        "hall", ([0, 59, 60, 119, 120, 10079], [0.0, 0.0, 1.0, 1.0, 0.0, 0.0]), W1
    )
    for product, knots, week in [
        ("tea", FULL_CURVE, W0),
        ("tea", FULL_CURVE, W1),
        ("soup", EMPTY_CURVE, W1),
    ]:
        fleet.shelf("hall", product, knots, week)
    hourly_rows = sorted(
        stockout_corrected_profiles(spark, fleet.write(tmp_path)).collect()
    )
    assert [row[2:] for row in hourly_rows[:3]] == [
        pytest.approx(shares) for shares in [(0.5, 2 / 3), (0.5, 1 / 3), (0, 0)]
    ]
