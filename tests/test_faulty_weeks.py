"""Tests for strict-mode rejections and their causes, on a fleet small enough to verify by hand.

week  hall                                      annex
0     tea all week, soup for the first half     demand only
1     tea curve that ends one minute early      demand only
2     tea curve whose ID the annex also uses    shared tea curve, two demand curves
"""

import pytest
from stockcurves.plans.runs import strict_step_run
from tests.fleets import FIRST_HALF_CURVE, WEEKS, Fleet

W0, W1, W2 = WEEKS[:3]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    fleet = Fleet()
    for week in [W0, W1, W2]:
        fleet.demand("hall", week=week)
        fleet.demand("annex", week=week)
    fleet.shelf("hall", "tea")
    fleet.shelf("hall", "soup", FIRST_HALF_CURVE)
    fleet.shelf("hall", "tea", ([0, 10078], [1.0, 1.0]), W1)
    fleet.offer("annex", "Tea", fleet.shelf("hall", "tea", week=W2), week=W2)
    fleet.demand("annex", week=W2)
    return fleet.write(tmp_path_factory.mktemp("faulty"))


def test_each_step_rejects_only_faults_in_its_own_inputs(spark, tables):
    assert sorted(map(tuple, strict_step_run(spark, tables).collect())) == [
        (W0, "align", "done", 0, 6, 3 * 5 + 1),
        (W0, "interpolate", "done", 0, 2 * 10080, pytest.approx(2)),
        (W0, "ratio", "done", 0, 2 * 10080, 5040 + 5040 / 2),
        (W1, "align", "refused", 1, None, None),
        (W1, "interpolate", "done", 0, 2 * 10080, pytest.approx(2)),
        (W1, "ratio", "refused", 1, None, None),
        (W2, "align", "refused", 2, None, None),
        (W2, "interpolate", "refused", 1, None, None),
        (W2, "ratio", "refused", 2, None, None),
    ]
