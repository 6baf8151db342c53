"""Test weekly publish and backfill jobs, including validation failures and interrupted runs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stockcurves import DataFaultError
from stockcurves.jobs.backfill import BackfillRun, backfill_scores, get_completed_weeks
from stockcurves.jobs.publishing import publish_weeks
from stockcurves.schemas import INVENTORY, SCORES
from stockcurves.sources.folders import Folder
from stockcurves.sources.week_table import WeekTable
from tests.fleets import MALFORMED_LISTS, FULL_CURVE, WEEKS, Fleet


@pytest.fixture
def fleet() -> Fleet:
    fleet = Fleet()
    for week in WEEKS[:4]:
        for location in ["hall", "yard"]:
            fleet.demand(location, week=week)
            fleet.shelf(location, "tea", week=week)
    return fleet


def get_file_mtimes(table_path: Path, weeks) -> set[tuple[Path, int]]:
    files = (
        file for week in weeks for file in (table_path / f"week_start={week}").iterdir()
    )
    return {(file, file.stat().st_mtime_ns) for file in files}


def test_failed_week_writes_nothing_and_does_not_block_other_weeks(
    spark, fleet, tmp_path
):
    fleet.shelf("hall", "soup", MALFORMED_LISTS[3], WEEKS[0])
    fleet.curve(
        INVENTORY, FULL_CURVE, WEEKS[1], fleet.curve(INVENTORY, FULL_CURVE, WEEKS[1])
    )
    fleet.curve(INVENTORY, MALFORMED_LISTS[3], WEEKS[4])

    report = sorted(publish_weeks(*fleet.inputs(spark), str(tmp_path)).collect())
    assert [tuple(week[1:5]) for week in report] == [
        ("failed", 1, 0, 0),
        ("failed", 0, 1, 0),
        ("published", 0, 0, 2),
        ("published", 0, 0, 2),
        ("published", 0, 0, 0),
    ]
    written_partitions = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert written_partitions == {f"week_start={week}" for week in WEEKS[2:4]}


def test_republish_removes_week_that_fails_validation(spark, fleet, tmp_path):
    publish_weeks(*fleet.inputs(spark), str(tmp_path))
    fleet.demand("yard", week=WEEKS[3])
    report = sorted(publish_weeks(*fleet.inputs(spark), str(tmp_path)).collect())
    outcomes = [(week.status, week.rows_written) for week in report[2:]]
    assert outcomes == [("published", 2), ("failed", 0)]


def test_interrupted_partition_swap_loses_no_data(spark, tmp_path, monkeypatch):
    table = WeekTable(spark, str(tmp_path))
    original_move = Folder._move_to
    old_df, new_df = (
        spark.createDataFrame([("hall", WEEKS[0], score)], SCORES)
        for score in (0.5, 0.9)
    )
    table.replace_weeks(old_df)

    def fail_on_staged_move(source: Folder, target: Folder) -> None:
        if "/_staging/" in source.path:
            raise OSError("stopped by the test")
        original_move(source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "_move_to", fail_on_staged_move)
        table.replace_weeks(new_df)
    assert table.read().collect() == old_df.collect()
    table.replace_weeks(new_df)
    assert table.read().collect() == new_df.collect()


def test_strict_publishing_raises_before_any_write(spark, fleet, tmp_path):
    fleet.demand("yard", week=WEEKS[3])
    with pytest.raises(
        DataFaultError, match=f"{WEEKS[3]} failed validation: several_profiles"
    ):
        publish_weeks(*fleet.inputs(spark), str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_backfill_resumes_incomplete_weeks_and_is_idempotent(spark, fleet, tmp_path):
    inputs, path = fleet.inputs(spark), str(tmp_path)
    interrupted_run = BackfillRun(*inputs, path)
    interrupted_run.complete(WEEKS[:2])
    interrupted_run.write(WEEKS[2:3])
    first_run_mtimes = get_file_mtimes(tmp_path, WEEKS[:2])

    scores_df = backfill_scores(*inputs, path)
    assert sorted(
        (row.week_start, row.run_number) for row in scores_df.collect()
    ) == sorted([*zip(WEEKS, [1, 1, 2, 2])] * 2)
    assert get_completed_weeks(spark, path) == WEEKS[:4]
    assert get_file_mtimes(tmp_path, WEEKS[:2]) == first_run_mtimes

    second_run_mtimes = get_file_mtimes(tmp_path, WEEKS[:4])
    backfill_scores(*inputs, path)
    assert get_file_mtimes(tmp_path, WEEKS[:4]) == second_run_mtimes


def test_failed_write_preserves_existing_partition(spark, tmp_path):
    table = WeekTable(spark, str(tmp_path))
    scores_df = spark.createDataFrame([("hall", WEEKS[0], 0.5)], SCORES)
    table.replace_weeks(scores_df)
    with pytest.raises(PySparkException):
        table.replace_weeks(scores_df.withColumn("score", 1 / (scores_df.score - 0.5)))
    assert table.read().collect() == scores_df.collect()
