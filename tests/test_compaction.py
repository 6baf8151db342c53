"""Tests for stock reading compaction: retained rows, rewritten files and failure recovery."""

from pathlib import Path

import pytest

from stockcurves.jobs.compaction import compact_readings
from stockcurves.sources.folders import Folder
from stockcurves.sources.reading_table import ReadingTable
from tests.fleets import WEEKS, Fleet, timestamp_at

UNITS = [5, 5, 5, 3, 3, 5, 5, 5]
UNCOMPACTED_ROWS = [(units, 1) for units in UNITS]
COMPACTED_ROWS = [(5, 3), (3, 2), (5, 2), (5, 1)]


@pytest.fixture
def table(spark, tmp_path) -> ReadingTable:
    table = ReadingTable(spark, str(tmp_path))
    for batch in range(2):
        fleet = Fleet()
        for week in WEEKS[:4]:
            for index in range(batch, len(UNITS), 2):
                fleet.reading(
                    "hall", "tea", timestamp_at(week, 25 * index), UNITS[index]
                )
        table.append(fleet.table(spark, "stock_readings"))
    return table


def collect_by_week(table: ReadingTable) -> list[list[tuple]]:
    rows = table.read().orderBy("read_at").collect()
    return [[row[-2:] for row in rows if row.week_start == week] for week in WEEKS[:4]]


def list_partition_files(table_dir: Path, weeks) -> set[Path]:
    return {
        file for week in weeks for file in table_dir.glob(f"week={week}/*/*.parquet")
    }


def test_compacts_closed_weeks_once_and_skips_open_weeks(table, tmp_path):
    open_week_files = list_partition_files(tmp_path, WEEKS[2:])
    result = compact_readings(table)
    assert (result.weeks, result.left_to_delete) == (WEEKS[:2], [])
    assert collect_by_week(table) == [
        COMPACTED_ROWS,
        COMPACTED_ROWS,
        UNCOMPACTED_ROWS,
        UNCOMPACTED_ROWS,
    ]
    assert (
        len(list_partition_files(tmp_path, WEEKS[:2])) == 2
        and list_partition_files(tmp_path, WEEKS[2:]) == open_week_files
    )

    all_files = list_partition_files(tmp_path, WEEKS)
    assert (
        compact_readings(table).weeks == []
        and list_partition_files(tmp_path, WEEKS) == all_files
    )


def test_resumes_failed_run_without_deleting_files_from_other_writers(
    spark, table, tmp_path, monkeypatch
):
    original_move = Folder._move_to
    original_files = list_partition_files(tmp_path, WEEKS)

    def move_first_week_only(source: Folder, target: Folder) -> None:
        if str(WEEKS[0]) not in target.path:
            raise OSError("stopped by the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "_move_to", move_first_week_only)
        compact_readings(table)
    reopened_table = ReadingTable(spark, str(tmp_path))
    assert collect_by_week(reopened_table) == [
        COMPACTED_ROWS,
        UNCOMPACTED_ROWS,
        UNCOMPACTED_ROWS,
        UNCOMPACTED_ROWS,
    ]

    result = compact_readings(reopened_table)
    assert (result.weeks, len(result.left_to_delete)) == ([WEEKS[1]], 4)
    assert collect_by_week(reopened_table) == [
        COMPACTED_ROWS,
        COMPACTED_ROWS,
        UNCOMPACTED_ROWS,
        UNCOMPACTED_ROWS,
    ]
    assert original_files < list_partition_files(tmp_path, WEEKS)


def test_late_reading_triggers_recompaction_of_its_week(spark, table):
    compact_readings(table)
    late_fleet = Fleet()
    late_fleet.reading("hall", "tea", timestamp_at(WEEKS[0], 9000), 5)
    table.append(late_fleet.table(spark, "stock_readings"))
    assert compact_readings(table).weeks == [WEEKS[0]]
    assert collect_by_week(table)[0] == [(5, 3), (3, 2), (5, 3), (5, 1)]
