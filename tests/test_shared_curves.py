"""Tests for grouping locations by shared curve IDs, against a naive union-find reference."""

import random

from stockcurves.operators.shared_curves import shared_curve_groups
from tests.fleets import EDGE_CASE_NAMES, Fleet


def reference_connected_components(menu_rows: list[tuple]) -> set[tuple]:
    rows_with_location = [row for row in menu_rows if row[1] is not None]
    groups = {row[1]: {row[1]} for row in rows_with_location}
    first_location_by_curve = {}
    for _, location, _, *curve_ids in rows_with_location:
        for column, curve_id in enumerate(curve_ids):
            if curve_id is not None:
                neighbor = first_location_by_curve.setdefault(
                    (column, curve_id), location
                )
                merged = groups[location] | groups[neighbor]
                groups.update(dict.fromkeys(merged, merged))
    return {(location, min(group), len(group)) for location, group in groups.items()}


def test_groups_match_reference_for_long_chains_hubs_and_edge_cases(spark):
    rng, fleet = random.Random(3), Fleet()
    chain = rng.sample([f"link {i}" for i in range(150)], 150)
    for step, location in enumerate(chain):
        fleet.offer(
            location, "tea", 1000 + step // 2, 1000 + (step + 1) // 2, days=[0, 1]
        )
    for i in range(300):
        fleet.offer(f"spoke {i}", "tea", 0, None)
    for location in [None, *EDGE_CASE_NAMES] * 2:
        curve_ids = (rng.choice([None, rng.randint(1, 25)]) for _ in range(2))
        fleet.offer(location, None, *curve_ids)
    fleet.offer("other column", "tea", None, 0)
    fleet.offer("no ids", "tea", None, None)

    groups = shared_curve_groups(fleet.table(spark, "menu_days")).collect()
    assert sorted(map(tuple, groups)) == sorted(
        reference_connected_components(fleet.rows["menu_days"])
    )
