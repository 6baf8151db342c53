"""Tests for the version history of published scores and for lookups in stored results."""

from datetime import date, datetime

import pytest

from stockcurves import MissingColumnsError
from stockcurves.cli import main
from stockcurves.jobs import lookups
from stockcurves.jobs.history import build_score_history, read_score_history
from stockcurves.operators.history import scores_as_of
from stockcurves.sources.week_table import WeekTable
from tests.plans import settings

WEEK = date(2025, 3, 3)

# The third timestamp falls in a DST gap, so it does not exist in the session time zone.
TIMES = [datetime(2025, 3, day, 2, 30) for day in (10, 20, 30, 31)]
RUNS = [
    {"steady": 0.5, "drifting": 0.5, "returning": 0.7, "revised": 0.1, "gone": 0.3},
    {"steady": 0.5, "drifting": 0.5 + 8e-10, "revised": 0.2, "Steady": 0.9},
    {"steady": 0.5, "drifting": 0.5 + 16e-10, "returning": 0.7, "revised": 0.1},
    {},
]
VERSIONS = {
    ("steady", 0, 3, 0.5),
    ("drifting", 0, 3, 0.5),
    ("returning", 0, 1, 0.7),
    ("returning", 2, 3, 0.7),
    ("revised", 0, 1, 0.1),
    ("revised", 1, 2, 0.2),
    ("revised", 2, 3, 0.1),
    ("gone", 0, 1, 0.3),
    ("Steady", 1, 2, 0.9),
}


def publish(
    output_dir, run: int, template: str = "scores_{}.csv", header: str = "SCORE"
) -> str:
    path = output_dir / template.format(f"{TIMES[run]:%y%m%d%H%M}")
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        f"{location},03.03.2025,{score!r}\n" for location, score in RUNS[run].items()
    )
    path.write_text(f"LOCATION,WEEK_START,{header}\n{''.join(lines)}")
    return str(path)


def expected_versions(end_times: list) -> list[tuple]:
    return sorted(
        (name, WEEK, TIMES[i], end_times[j], score) for name, i, j, score in VERSIONS
    )


def test_history_handles_out_of_order_and_duplicate_results(spark, tmp_path):
    results_dir = tmp_path / "runs_2501010000"
    path = str(tmp_path / "history")
    publish(results_dir, 2, "scores_{}/part-0.csv")
    assert main(["score-history", str(results_dir), path]) == 0
    assert {row.valid_from for row in read_score_history(spark, path).collect()} == {
        TIMES[2]
    }

    publish(results_dir, 0, header="RATING")
    for template in ["scores_{}.csv", "a copy_{}.csv"]:
        publish(results_dir, 1, template)
    for ignored_template in [
        "notes.csv",
        "scores_2513010000.csv",
        "_staging/scores_{}.csv",
    ]:
        publish(results_dir, 3, ignored_template)
    history = build_score_history(spark, str(results_dir), path, ["SCORE", "RATING"])
    assert sorted(map(tuple, history.collect())) == expected_versions(
        [*TIMES[:3], None]
    )
    assert {
        row.location: row.score for row in scores_as_of(history, TIMES[0]).collect()
    } == RUNS[0]
    assert {row.location for row in scores_as_of(history).collect()} == RUNS[2].keys()

    publish(results_dir, 3)
    history = build_score_history(spark, str(results_dir), path, ["SCORE", "RATING"])
    assert sorted(map(tuple, history.collect())) == expected_versions(TIMES)


def test_rejects_missing_results_and_unknown_score_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        build_score_history(spark, str(tmp_path), f"{tmp_path}/history")
    path = publish(tmp_path, 0, header="RATING")
    with pytest.raises(MissingColumnsError, match="score"):
        build_score_history(spark, str(tmp_path), f"{tmp_path}/history")
    assert (
        lookups.scores_by_location_week(spark, path, "gone", WEEK, "rating").first()[2]
        == 0.3
    )


def test_location_lookup_skips_non_matching_row_groups(spark, tmp_path):
    def count_returned_and_scanned(location: str) -> tuple[int, int]:
        result_df = lookups.scores_by_location(spark, str(tmp_path), location)
        returned_count = len(result_df.collect())
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return returned_count, scan.metrics().apply("numOutputRows").value()

    columns = [
        "concat('site ', id) AS location",
        f"DATE '{WEEK}' AS week_start",
        "0.5D AS score",
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        WeekTable(spark, str(tmp_path)).replace_weeks(
            spark.range(8000).selectExpr(*columns)
        )
    files = list(tmp_path.glob("week_start=*/*.parquet"))
    assert len(files) == 8 and all(file.stat().st_size < 30_000 for file in files)
    assert count_returned_and_scanned("site 4321") == (1, pytest.approx(1000, rel=0.2))
    assert count_returned_and_scanned("site 4321 and a half") == (0, 0)
