"""Tests for restock planning histories at locations with many shelves or curves."""

from stockcurves.models.restocking import restock_plan, shelf_histories
from stockcurves.operators.shelves import shelf_stock
from tests.fleets import FIRST_HALF_CURVE, Fleet


def test_location_demand_is_not_duplicated_per_shelf(spark):
    fleet = Fleet()
    fleet.demand("hall")
    for product in range(200):
        fleet.shelf("hall", f"dish {product}", FIRST_HALF_CURVE)
    tables = [*fleet.inputs(spark), fleet.table(spark, "purchases")]
    histories = shelf_histories(*tables).toArrow()
    assert len(histories) > 1 and histories.nbytes < 200 * 168 * 8 / 5
    plan = restock_plan(
        *tables, fleet.table(spark, "products"), visits_per_week=1
    ).collect()
    assert len(plan) == len({row.product for row in plan}) == 200
    assert len({(row.day_index, row.hour_of_day, row.quantity) for row in plan}) == 1


def test_shelf_stock_sums_all_curves_when_knots_outnumber_minutes(spark):
    fleet, minutes = Fleet(), list(range(10080))
    fleet.demand("hall")
    fleet.shelf("hall", "soup", ([0, 7, 10079], [None, 2.5, 0.0]))
    for _ in range(2):
        fleet.shelf("hall", "tea", (minutes, [float(minute % 3) for minute in minutes]))
    rows = shelf_stock(*fleet.inputs(spark)).collect()
    assert {row.product: tuple(row.knots) for row in rows} == {
        "soup": ([0, 7, 10079], [0, 2, 0]),
        "tea": (minutes, [minute % 3 * 2 for minute in minutes]),
    }
