"""Tests for shuffle bytes per reading in the streaming jobs, using a synthetic fleet."""

import itertools
import random

import pytest

from stockcurves.streaming.job import replay
from stockcurves.streaming.purchases import UnconfirmedPurchases
from stockcurves.streaming.readings import ScoresFromReadings, StockoutAlerts
from tests.fleets import WEEK, Fleet, timestamp_at
from tests.plans import settings, measure_shuffle_bytes


@pytest.fixture(scope="module")
def fleet() -> Fleet:
    """Build a fleet with enough long shelf names that compression cannot hide their repetition."""
    fleet, rng = Fleet(), random.Random(0)
    locations = [rng.randbytes(20).hex() for _ in range(50)]
    shelves = [(location, rng.randbytes(20).hex()) for location in locations * 10]
    for location in locations:
        fleet.demand(location)
    for step, shelf in itertools.product(range(40), shelves):
        fleet.reading(
            *shelf, timestamp_at(WEEK, 200 * step + rng.randrange(200)), 39 - step
        )
    for shelf in shelves:
        fleet.purchase(*shelf, timestamp_at(WEEK, 9000))
    return fleet


def bytes_per_reading(job, fleet: Fleet) -> float:
    feeds = {feed: fleet.table(job.spark, feed) for feed in job.feeds}
    with settings(job.spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            job.spark, lambda: replay(job, feeds, batches=2)
        )
    return shuffle_bytes / len(fleet.rows["stock_readings"])


def test_alerts_do_not_shuffle_names_with_every_reading(spark, fleet, tmp_path):
    job = StockoutAlerts(spark, str(tmp_path))
    assert bytes_per_reading(job, fleet) < 200
    assert job.result().count() == 500


def test_purchase_confirmation_adds_one_shuffle_of_readings(spark, fleet, tmp_path):
    job = UnconfirmedPurchases(spark, str(tmp_path))
    assert bytes_per_reading(job, fleet) < 130
    assert job.result().count() == 500


def test_scoring_groups_readings_by_shelf_to_limit_shuffle(spark, fleet, tmp_path):
    job = ScoresFromReadings(spark, str(tmp_path), *fleet.inputs(spark))
    assert bytes_per_reading(job, fleet) < 140
    assert [row.product_count for row in job.result().collect()] == [10] * 50
