"""Tests for restock plan replay against hand-computed results and a per-unit simulation."""

from collections import Counter

import pytest

from stockcurves.models import replay
from stockcurves.plans.models import restock_replay
from stockcurves.schemas import LOCATION_WEEK
from stockcurves.workspace import checkpointed
from tests.compare import run_sql, run_sql_with_fragments
from tests.fleets import WEEK, Fleet, timestamp_at


def test_replay_matches_hand_computed_week(spark, tmp_path):
    fleet = Fleet()
    for location in ["hall", "bare", "no terms"]:
        fleet.demand(location)
    for product in ["soup", "soup", "tea"]:
        fleet.shelf("hall", product)
    fleet.rows["restock_terms"] = [
        ("hall", 1000, 10, 1),
        ("bare", 1, 1, 1),
        ("no terms", 1, 0, 1),
    ]
    fleet.rows["shelf_capacities"] = [("hall", "soup", 2), ("hall", "soup", 4)]
    fleet.rows["shelf_lives"] = [("soup", 42)]
    for minute, quantity in [(0, 3), (1000, 3), (2520, 1)]:
        fleet.order("a", "hall", "soup", minute, quantity)
    fleet.order("a", "hall", "tea", 1000, 5)
    fleet.order("idle", "hall", "cake", 0, 1)
    for product, minute, quantity in [
        ("soup", 1001, 1),
        ("soup", 2520, 1),
        ("tea", 1000, 2),
    ]:
        fleet.purchase("hall", product, timestamp_at(WEEK, minute), quantity)

    rows = sorted(
        restock_replay(spark, fleet.write(tmp_path)).drop("week_start").collect()
    )
    assert list(map(tuple, rows)) == [
        ("a", "bare", 0, 0, 0, 0, 0.0),
        ("a", "hall", 3, 3120, 3, 3, pytest.approx(0.25)),
        ("idle", "bare", 0, 0, 0, 0, 0.0),
        ("idle", "hall", 0, 0, 0, 0, 0.0),
    ]


def simulate_per_unit(shelf) -> Counter:
    totals, units, orders, sales = Counter(), [], Counter(), Counter()
    for events, counts in [(shelf.orders, orders), (shelf.sales, sales)]:
        for minute, quantity in events:
            counts[minute] += quantity
    for minute, demand in enumerate(shelf.demand):
        unexpired = [
            stocked_at for stocked_at in units if minute != stocked_at + shelf.life
        ]
        totals["units_wasted"] += len(units) - len(unexpired)
        units = (unexpired + [minute] * orders[minute])[: shelf.capacity]
        totals["units_sold"] += len(units[: sales[minute]])
        units = units[sales[minute] :]
        totals["score"] += demand * bool(units) / shelf.product_count
    return totals


def test_replay_matches_per_unit_simulation_on_edge_cases(spark, awkward_dir):
    terms = """(FROM restock_terms WHERE visit_cents > 0 AND unit_cents > 0
                AND shelf_budget_cents > 0)"""
    shelves = run_sql_with_fragments(
        awkward_dir,
        f"""SELECT shelf.*, visit_cents, unit_cents, coalesce(sales, []) AS sales, demand,
                greatest(capacity, 1) AS capacity, coalesce(life_hours::BIGINT * 60, -1) AS life
            FROM (
                SELECT plan, location, week_start, product, profile_id, product_count,
                    list([minute, quantity]) AS orders
                FROM (SELECT DISTINCT * EXCLUDE (inventory_curve_id) FROM scored_inventory)
                JOIN (SELECT DISTINCT * FROM restock_orders) USING (location, week_start, product)
                WHERE plan IS NOT NULL AND quantity > 0 AND minute BETWEEN 0 AND 10079
                GROUP BY ALL
            ) AS shelf
            JOIN {terms} USING (location)
            JOIN (SELECT profile_id, list(demand ORDER BY t) demand FROM minute_demand GROUP BY 1)
                USING (profile_id)
            LEFT JOIN (SELECT location, week_start, product, list([t, quantity]) AS sales
                       FROM sales GROUP BY ALL) USING (location, week_start, product)
            LEFT JOIN (SELECT location, product, max(capacity) AS capacity
                       FROM shelf_capacities GROUP BY ALL) USING (location, product)
            LEFT JOIN shelf_lives USING (product)""",
    )
    weeks = run_sql_with_fragments(
        awkward_dir, f"FROM scored_weeks NATURAL JOIN {terms}"
    )[LOCATION_WEEK]
    plans = run_sql(awkward_dir, "SELECT DISTINCT plan FROM restock_orders")[
        "plan"
    ].drop_null()
    expected = {
        (plan, *week): (0,) * 5
        for plan in plans.to_pylist()
        for week in weeks.to_numpy()
    }
    for key, group in shelves.groupby(["plan", "location", "week_start"]):
        totals, orders = Counter(), [
            order for order_list in group.orders for order in order_list
        ]
        for shelf in group.itertuples():
            totals.update(simulate_per_unit(shelf))
        visits = len({minute for minute, _ in orders})
        cost = (
            visits * shelf.visit_cents
            + sum(units for _, units in orders) * shelf.unit_cents
        )
        expected[key] = (
            visits,
            cost,
            totals["units_sold"],
            totals["units_wasted"],
            totals["score"],
        )

    actual = restock_replay(spark, awkward_dir).collect()
    assert any(row.units_sold and row.units_wasted for row in actual)
    assert {row[:3]: row[3:] for row in actual} == {
        key: pytest.approx(values) for key, values in expected.items()
    }


def test_checkpointed_orders_have_one_row_per_plan_and_shelf(
    spark, small_dir, monkeypatch
):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpointed(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(replay, "checkpointed", checkpoint_spy)
    restock_replay(spark, small_dir)
    (orders,) = (df for df in checkpointed_dfs if "plan" in df.columns)
    assert (
        orders.count()
        == orders.select("plan", "product", *LOCATION_WEEK).distinct().count()
        > 0
    )
