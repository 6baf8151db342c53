"""Scoring tests with hand-computed expected values."""

from math import inf, nan

import pytest

from stockcurves import DataFaultError, MissingColumnsError, run_scoring, weekly_scores
from stockcurves.schemas import INVENTORY
from tests.fleets import (
    MALFORMED_LISTS,
    EMPTY_CURVE,
    WEEK_ENDPOINTS,
    FIRST_HALF_CURVE,
    FLAT_DEMAND,
    FULL_CURVE,
    WEEKS,
    Fleet,
)

MIDWEEK_KNOTS = [0, 5040, 10079]
EVERY_MINUTE = list(range(10080))

# One location per case, mapped to (inventory curves, consumption curve, expected score).
CASES = {
    "always stocked": ([FULL_CURVE], FLAT_DEMAND, 1.0),
    "one of two products stocked": ([FULL_CURVE, EMPTY_CURVE], FLAT_DEMAND, 0.5),
    "demand above one is not clamped": (
        [FULL_CURVE],
        (WEEK_ENDPOINTS, [1.01 / 10080] * 2),
        1.01,
    ),
    "sold out at midweek": ([FIRST_HALF_CURVE], FLAT_DEMAND, 0.5),
    "sold out as demand rises": (
        [FIRST_HALF_CURVE],
        (WEEK_ENDPOINTS, [0.0, 2 / 10080]),
        5039 / 20158,
    ),
    "stocked in the last minute only": (
        [(WEEK_ENDPOINTS, [0.0, 1.0])],
        FLAT_DEMAND,
        1 / 10080,
    ),
    "tiny demand survives": (
        [(WEEK_ENDPOINTS, [0.0, 1.0])],
        (WEEK_ENDPOINTS, [2 / 10080, 1e-20]),
        1e-20,
    ),
    "less than a whole unit": ([(WEEK_ENDPOINTS, [0.5, -1.0])], FLAT_DEMAND, 0.0),
    "no inventory": ([], FLAT_DEMAND, 0.0),
    "unsorted stock": ([([10079, 0, 5040], [0.0, 1.0, 0.0])], FLAT_DEMAND, 0.5),
    "missing stock is carried over": (
        [(MIDWEEK_KNOTS, [1.0, None, 1.0])],
        FLAT_DEMAND,
        1.0,
    ),
    "non-finite stock is missing": (
        [(MIDWEEK_KNOTS, [0.0, nan, inf])],
        FLAT_DEMAND,
        0.0,
    ),
    "unknown opening stock": ([(MIDWEEK_KNOTS, [None, 1.0, 1.0])], FLAT_DEMAND, 0.5),
    "a product that is never known counts": (
        [FULL_CURVE, (WEEK_ENDPOINTS, [None, None])],
        FLAT_DEMAND,
        0.5,
    ),
    "missing demand is bridged": (
        [FULL_CURVE],
        (MIDWEEK_KNOTS, [1 / 10080, None, 1 / 10080]),
        1.0,
    ),
    "a knot at every minute": (
        [(EVERY_MINUTE, [float(minute % 2) for minute in EVERY_MINUTE])],
        (EVERY_MINUTE, [minute % 2 / 10080 for minute in EVERY_MINUTE]),
        0.5,
    ),
}


@pytest.fixture(scope="module")
def fleet() -> Fleet:
    fleet = Fleet()
    for location, (inventory_curves, demand, _) in CASES.items():
        fleet.demand(location, demand)
        for i, knots in enumerate(inventory_curves):
            fleet.shelf(location, f"product {i}", knots)

    for location in [
        "one day",
        "no curve",
        "two curves",
        "copy",
        "shares",
        "shared",
        "several",
    ]:
        fleet.demand(location)
        fleet.shelf(location, "tea", days=range(7))
    fleet.shelf("one day", "soup", EMPTY_CURVE, days=[3])
    fleet.offer("no curve", "soup", -1)
    fleet.shelf("two curves", "tea")
    fleet.shelf("no demand", "tea")
    fleet.curve(INVENTORY, MALFORMED_LISTS[3])

    fleet.curve(INVENTORY, FULL_CURVE, curve_id=fleet.shelf("copy", "soup"))
    fleet.offer("shares", "soup", fleet.shelf("shared", "soup"))
    fleet.demand("several")
    fleet.demand("several", week=WEEKS[1])
    for i, knots in enumerate(MALFORMED_LISTS):
        fleet.demand(f"broken {i}")
        fleet.shelf(f"broken {i}", "tea", knots)
    return fleet


@pytest.fixture(scope="module")
def run(spark, fleet):
    return run_scoring(*fleet.inputs(spark))


@pytest.fixture(scope="module")
def scores(run) -> dict[str, float]:
    return {
        row.location: row.score
        for row in run.scores.collect()
        if row.week_start == WEEKS[0]
    }


@pytest.mark.parametrize("case", CASES)
def test_score_matches_expected(scores, case):
    assert scores[case] == pytest.approx(CASES[case][2], rel=1e-12, abs=0)


def test_product_offered_for_one_day_counts_all_week(scores):
    assert scores["one day"] == pytest.approx(0.5)


def test_product_without_curve_is_excluded(scores):
    assert scores["no curve"] == pytest.approx(1.0)


def test_product_with_two_curves_counts_twice(scores):
    assert scores["two curves"] == pytest.approx(2.0)


def test_inventory_without_demand_has_no_score(scores):
    assert "no demand" not in scores


def test_invalid_location_weeks_are_quarantined(spark, run, scores):
    expected = {
        "copy": (False, True, False),
        "shares": (False, True, False),
        "shared": (False, True, False),
        "several": (False, False, True),
        **{f"broken {i}": (True, False, False) for i in range(len(MALFORMED_LISTS))},
    }
    quarantined_rows = spark.read.parquet(run.quarantine_path).collect()
    assert {row.location: tuple(row[2:]) for row in quarantined_rows} == expected
    assert run.quarantined_count == len(expected)
    assert not expected.keys() & scores.keys()


def test_invalid_week_does_not_affect_other_weeks_of_location(run):
    rows = run.scores.filter("location = 'several'").collect()
    assert [row.week_start for row in rows] == [WEEKS[1]]


def test_strict_mode_reports_failed_checks(spark, fleet):
    with pytest.raises(DataFaultError, match="malformed_curve") as exc_info:
        run_scoring(*fleet.inputs(spark), strict=True)
    assert exc_info.value.faults == {
        "malformed_curve": len(MALFORMED_LISTS),
        "reused_id": 3,
        "several_profiles": 1,
        "menu_inventory": 1,
        "curves_inventory": 1,
    }


def test_strict_mode_accepts_clean_input_and_rejects_duplicate_ids(spark):
    clean = Fleet()
    clean.demand("hall")
    assert run_scoring(*clean.inputs(spark), strict=True).scores.count() == 1

    clean.curve(INVENTORY, FULL_CURVE, curve_id=clean.curve(INVENTORY, FULL_CURVE))
    with pytest.raises(DataFaultError, match="curves_inventory"):
        run_scoring(*clean.inputs(spark), strict=True)


def test_error_lists_missing_columns(spark, fleet):
    menu, curves = fleet.inputs(spark)
    with pytest.raises(MissingColumnsError, match="menu lacks .* product"):
        weekly_scores(menu.drop("product"), curves)
    with pytest.raises(MissingColumnsError, match="curves lacks .* x, y"):
        weekly_scores(menu, curves.drop("x", "y"))


def test_input_must_be_spark_dataframe(spark, fleet):
    with pytest.raises(TypeError, match="menu must be a Spark DataFrame"):
        weekly_scores(fleet.arrow("menu_days"), fleet.table(spark, "curves"))


def test_upper_case_and_extra_columns_are_accepted(spark, fleet, run):
    input_dfs = [df.selectExpr("*", "1 AS score") for df in fleet.inputs(spark)]
    menu, curves = (df.toDF(*map(str.upper, df.columns)) for df in input_dfs)
    result = weekly_scores(menu, curves)
    assert result.columns == ["location", "week_start", "score"]
    assert result.count() == run.scores.count()
