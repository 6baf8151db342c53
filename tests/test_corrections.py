"""Tests for curve repair and for applying deliveries to stored curves and scores."""

import pytest

from stockcurves import read_inputs
from stockcurves.functions.knots import finite_or_null
from stockcurves.jobs import cleaning
from stockcurves.jobs.corrections import CurveTable, IncrementalScorer, diff_scores
from stockcurves.operators import balance
from stockcurves.operators.curve_edits import drop_unchanged_knots
from stockcurves.operators.partial_scoring import CurveReferenceIndex, score_subset
from stockcurves.schemas import CONSUMPTION, INVENTORY
from stockcurves.sources.tables import read_table
from tests.compare import assert_same_rows, run_reference_query
from tests.fleets import EDGE_CASE_NAMES, MALFORMED_LISTS, EMPTY_CURVE, WEEKS, Fleet

ENDS_TEXT = "[0, 10079]"
STOCKED_TEXT = "{3.0,3.0}"


def test_drop_unchanged_knots_is_idempotent(spark, awkward_dir):
    once = drop_unchanged_knots(read_table(spark, awkward_dir, "curves"))
    twice = drop_unchanged_knots(once.selectExpr("*", f"'{INVENTORY}' AS curve_type"))
    assert_same_rows(
        twice.drop("knots_before").toArrow(), once.drop("knots_before").toArrow()
    )


def test_rejected_delivery_retains_raw_text_and_reason(spark, tmp_path):
    fleet = Fleet()
    fleet.delivery(1, ENDS_TEXT, STOCKED_TEXT)
    # The malformed list is synthetic test data.
    fleet.delivery(2, "[0; 100", STOCKED_TEXT)
    cleaning.write_decoded_deliveries(
        fleet.table(spark, "curve_deliveries"), str(tmp_path)
    )
    (accepted,) = spark.read.parquet(f"{tmp_path}/accepted").collect()
    (rejected,) = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert (accepted.curve_id, accepted.x, accepted.y) == (1, [0, 10079], [3.0, 3.0])
    assert (rejected.curve_id, rejected.status, rejected.raw.x) == (
        2,
        "bad_list",
        "[0; 100",
    )


def test_merge_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    deliveries = read_table(spark, awkward_dir, "curve_deliveries")
    table = CurveTable(spark, str(tmp_path))
    table.start_with(read_table(spark, awkward_dir, "curves"))
    for batch_filter in ["hour(delivered_at) = 1", "hour(delivered_at) = 0", "true"]:
        table.merge(deliveries.filter(batch_filter))
    merged = table.read().withColumn("y", finite_or_null("y"))
    assert_same_rows(
        merged.toArrow(), run_reference_query(awkward_dir, "merge_curve_deliveries")
    )


def test_only_affected_location_weeks_are_rescored(spark, tmp_path):
    fleet = Fleet()
    for location in ["untouched", "corrected", "released", "moved"]:
        profile_id = fleet.demand(location)
    fleet.delivery(profile_id, ENDS_TEXT, "[1e-4, 1e-4]", CONSUMPTION, WEEKS[1])
    fleet.delivery(
        fleet.shelf("corrected", "tea", EMPTY_CURVE), ENDS_TEXT, STOCKED_TEXT
    )
    fleet.delivery(
        fleet.shelf("released", "tea", MALFORMED_LISTS[3]), ENDS_TEXT, STOCKED_TEXT
    )
    menu, curves, deliveries = fleet.inputs(spark, "curve_deliveries")

    scorer = IncrementalScorer(menu, str(tmp_path))
    scorer.start_with(curves)
    initial_scores = scorer.scores.read()
    # Simulate a run that merged the deliveries but failed before rescoring.
    scorer.curves.merge(deliveries)
    scorer.apply(deliveries)

    changes = diff_scores(initial_scores, scorer.scores.read()).collect()
    assert {(row.location, row.week_start): row.change for row in changes} == {
        ("untouched", WEEKS[0]): "unchanged",
        ("corrected", WEEKS[0]): "updated",
        ("released", WEEKS[0]): "inserted",
        ("moved", WEEKS[0]): "deleted",
        ("moved", WEEKS[1]): "inserted",
    }
    assert (
        scorer.scores.log.read()
        .filter("batch >= 0 AND location = 'untouched'")
        .isEmpty()
    )


@pytest.mark.parametrize(("listed", "broadcast"), [(0, 0), (0, 1000), (1000, 1000)])
def test_score_subset_matches_full_scoring(
    spark, awkward_dir, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(balance, "LISTED_KEYS", listed)
    monkeypatch.setattr(balance, "BROADCAST_KEYS", broadcast)
    menu, curves = read_inputs(spark, awkward_dir)
    locations = ["borrower", "two weeks", "harmless", *EDGE_CASE_NAMES[:6]]
    keys = [(location, week) for location in locations for week in WEEKS[:2]]
    keys_df = spark.createDataFrame(keys, "location string, week_start date")
    scored = score_subset(CurveReferenceIndex(menu), curves, keys_df).collect()

    all_scores = run_reference_query(awkward_dir, "weekly_service_score").to_pylist()
    expected = {
        (row["location"], row["week_start"]): row["score"] for row in all_scores
    }
    assert {
        (row.location, row.week_start): row.score for row in scored
    } == pytest.approx({key: expected.get(key) for key in keys})
