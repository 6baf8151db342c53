"""Test the sink tables used by merge and streaming jobs."""

import pytest
from pyspark.errors import PySparkException

from stockcurves.schemas import INT, STRING, build_schema
from stockcurves.sources.batch_tables import BatchLog, KeyedTable

SCHEMA = build_schema(product=STRING, units=INT)


@pytest.fixture
def rows(spark):
    return lambda **units: spark.createDataFrame(list(units.items()), SCHEMA)


def test_append_is_idempotent_for_replayed_batch(spark, rows, tmp_path):
    assert BatchLog(spark, str(tmp_path), SCHEMA).append(0, rows(tea=1))
    reopened = BatchLog(spark, str(tmp_path), SCHEMA)
    assert not reopened.append(0, rows(tea=2))
    assert [tuple(row) for row in reopened.read().collect()] == [("tea", 1, 0)]


def test_failed_batch_is_not_visible_and_can_be_retried(spark, rows, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        log.append(
            0, rows(tea=1, soup=0).selectExpr("product", "int(1 / units) AS units")
        )
    assert log.read().isEmpty()
    assert log.append(0, rows(tea=1))
    assert log.read().count() == 1


def test_files_without_commit_marker_are_ignored(spark, rows, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(0, rows(tea=1))
    rows(soup=2).write.parquet(f"{tmp_path}/batch=1/attempt=stopped")
    assert log.batches() == [0]
    assert log.read().count() == 1


def test_compaction_preserves_rows_and_skips_latest_batch(spark, rows, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(7):
        log.append(batch_id, rows(tea=batch_id))
        log.compact(when_over=3)
    reopened = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.batches() == reopened.batches() == [4, 5, 6]
    assert not reopened.append(2, rows(tea=0)) and reopened.append(7, rows(tea=7))
    assert sorted(row[1:] for row in log.read().collect()) == [
        (n, max(n, 4)) for n in range(8)
    ]


def test_failed_compaction_leaves_table_unchanged(spark, rows, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        log.append(batch_id, rows(tea=batch_id))
    with pytest.raises(PySparkException):
        log.compact(lambda df: df.selectExpr("product", "int(1 / units) AS units"))
    assert sorted(row[1:] for row in log.read().collect()) == [(0, 0), (1, 1), (2, 2)]


def test_compaction_does_not_restore_deleted_keys(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["product"], compact_after=3)
    changes = [{"tea": 1}, {"soup": 1}, {"soup": 2}, {"tea": None}, *[{"cake": 3}] * 3]
    for batch_id, change in enumerate(changes):
        table.upsert(batch_id, rows(**change), delete_where="units IS NULL")
    assert table.log.batches() == [4, 5, 6]
    assert dict(table.read().collect()) == {"soup": 2, "cake": 3}


@pytest.mark.parametrize("compact_after", [2, 50])
def test_upsert_updates_deletes_and_reinserts_keys(
    spark, rows, tmp_path, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["product"], compact_after=compact_after
    )
    steps = [
        ({"tea": 1, "soup": 2, "cake": 3}, {"tea": 1, "soup": 2, "cake": 3}),
        ({"tea": 4, "soup": None}, {"tea": 4, "cake": 3}),
        ({"soup": 5, "cake": None}, {"tea": 4, "soup": 5}),
    ]
    for batch_id, (change, expected) in enumerate(steps, start=8):
        table.upsert(batch_id, rows(**change), delete_where="units IS NULL")
        assert dict(table.read().collect()) == expected
    assert not table.upsert(9, rows(tea=0))
    assert len(table.log.batches()) == min(compact_after, len(steps))
