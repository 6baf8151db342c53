"""Tests for failed, interrupted, retried and concurrent loads and runs. Bad records are synthetic.

The JDBC tests use Spark's bundled Derby database, running in memory inside the session.
"""

import re
import uuid
from dataclasses import replace

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from stockcurves.errors import (
    AlreadyProvisionedError,
    BadRecordsError,
    IncompleteWriteError,
    InputChangedError,
)
from stockcurves.jobs.scoring import score_database
from stockcurves.jobs.staging import load_staging, provision_database
from stockcurves.sources import csv_records
from stockcurves.sources.csv_files import CsvInputs
from stockcurves.sources.database import (
    CatalogDatabase,
    JdbcDatabase,
    ResultTable,
    StagedInputs,
)
from stockcurves.sources.jdbc import range_predicates
from tests.fleets import write_csv_example
from tests.plans import get_physical_plan


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


@pytest.fixture
def schema() -> str:
    return f"schema_{uuid.uuid4().hex}"


@pytest.fixture
def catalog(tmp_path) -> CatalogDatabase:
    return CatalogDatabase(str(tmp_path))


@pytest.fixture
def jdbc() -> JdbcDatabase:
    return JdbcDatabase("jdbc:derby:memory:recovery;create=true", connections=4)


@pytest.fixture(params=["catalog", "jdbc"])
def database(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(tmp_path) -> tuple[CsvInputs, CsvInputs]:
    """Return valid inputs (5 menu rows, 7 curves) and a copy that adds a non-numeric curve ID."""
    valid = CsvInputs(write_csv_example(tmp_path))
    (tmp_path / "broken.csv").write_text(
        (tmp_path / "curves.csv").read_text() + "x,inventory,,,\n"
    )
    return valid, replace(valid, curves_file="broken.csv")


def row_counts(spark, database, *tables: str) -> list[int]:
    return [
        database.has_table(spark, name) and database.read(spark, name).count()
        for name in tables
    ]


def run_until_crash(monkeypatch, database, job) -> None:
    """Run ``job`` and simulate a crash after its first table write, with cleanup disabled."""
    database_cls = type(database)
    original_write = type(database).write_hidden

    def write_then_crash(*args):
        original_write(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(database_cls, "write_hidden", write_then_crash)
        patch.setattr(database_cls, "tidy", lambda *_: None)
        job()


def test_load_is_atomic_and_idempotent(spark, database, schema, files, monkeypatch):
    valid, malformed = files
    tables = f"{schema}.menu", f"{schema}.curves"
    staging = StagedInputs(database, *tables)
    with pytest.raises(BadRecordsError):
        load_staging(spark, malformed, staging, "it's March")
    run_until_crash(
        monkeypatch, database, lambda: load_staging(spark, valid, staging, "it's March")
    )
    assert row_counts(spark, database, *tables) == [0, 0]

    assert load_staging(spark, valid, staging, "it's March")
    assert not load_staging(
        spark, CsvInputs("files that are gone"), staging, "it's March"
    )
    run_until_crash(
        monkeypatch, database, lambda: load_staging(spark, valid, staging, "April")
    )
    assert row_counts(spark, database, *tables) == [5, 7]

    assert load_staging(spark, valid, staging, "April")
    assert row_counts(spark, database, *tables) == [10, 14]
    assert staging.loads(spark) == ["it's March", "April"]


def test_provisioning_and_first_run_recover_and_commit_exactly_once(
    spark, database, schema, files, monkeypatch
):
    valid, malformed = files
    schemas = schema, f"{schema}_results"
    with pytest.raises(BadRecordsError):
        provision_database(spark, malformed, database, *schemas)
    staging = provision_database(spark, valid, database, *schemas).staging
    with pytest.raises(AlreadyProvisionedError):
        provision_database(spark, valid, database, *schemas)
    assert row_counts(spark, database, staging.menu_table, staging.curves_table) == [
        5,
        7,
    ]

    result = ResultTable(database, f"{schemas[1]}.scores")
    scores = spark.sql(
        "SELECT 'lost' AS location, current_date() AS week_start, 1D AS score"
    )
    run_until_crash(
        monkeypatch, database, lambda: replace(result, run="first").write(scores)
    )
    assert score_database(spark, staging, result, "first").output == result.table
    assert score_database(spark, staging, result, "first") is None
    assert row_counts(spark, database, result.table) == [3]


def test_run_fails_if_load_commits_during_read(spark, jdbc, schema, files, monkeypatch):
    staging = StagedInputs(jdbc, f"{schema}.menu", f"{schema}.curves")
    read = StagedInputs.read
    load_staging(spark, files[0], staging)

    def read_with_concurrent_load(self, session):
        tables = read(self, session)
        load_staging(session, files[0], staging)
        return tables

    monkeypatch.setattr(StagedInputs, "read", read_with_concurrent_load)
    with pytest.raises(InputChangedError):
        score_database(spark, staging, ResultTable(jdbc, f"{schema}.scores"), "A")
    assert not jdbc.has_table(spark, f"{schema}.scores")


def test_concurrent_appends_with_same_name_commit_once(
    spark, database, schema, monkeypatch
):
    table = f"{schema}.numbers"
    original_complete = type(database).complete

    def complete_after_concurrent_append(self, attempt):
        monkeypatch.undo()
        assert database.append({table: spark.range(3)}, "shared")
        return original_complete(self, attempt)

    monkeypatch.setattr(type(database), "complete", complete_after_concurrent_append)
    assert not database.append({table: spark.range(10)}, "shared")
    assert row_counts(spark, database, table) == [3]


@pytest.mark.parametrize("name", ["", " padded", "long" * 51])
def test_rejects_ambiguous_append_names(spark, catalog, name):
    with pytest.raises(ValueError):
        catalog.append({"numbers": spark.range(1)}, name)


def test_catalog_reads_without_join_and_appends_to_plain_tables(spark, catalog, schema):
    catalog.append({f"{schema}.own": spark.range(3)})
    plan = get_physical_plan(spark.table(f"{schema}.own"))
    assert "Join" not in plan and re.search(
        r"PartitionFilters: \[[^]]*array_contains", plan
    )
    spark.range(2).write.saveAsTable(f"{schema}.plain")
    assert [catalog.append({f"{schema}.plain": spark.range(3)}, "A") for _ in "12"] == [
        True,
        False,
    ]
    assert spark.table(f"{schema}.plain").count() == 5


def test_failure_on_second_table_rolls_back_first(spark, jdbc, schema):
    first = f"{schema}.numbers"
    second = f"{schema}.names"
    jdbc.append({first: spark.range(2)})
    writer = spark.sql("SELECT 'tea' AS name").write
    writer.option("createTableColumnTypes", "name VARCHAR(3)").jdbc(jdbc.url, second)
    with pytest.raises(Py4JJavaError):
        jdbc.append(
            {first: spark.range(5), second: spark.sql("SELECT 'too long' AS name")}, "A"
        )
    assert row_counts(spark, jdbc, first, second) == [2, 1]
    assert jdbc.append(
        {first: spark.range(5), second: spark.sql("SELECT 'pie' AS name")}, "A"
    )
    assert row_counts(spark, jdbc, first, second) == [7, 2]

    tables_query = f"""(SELECT tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid)
                  WHERE schemaname = '{schema.upper()}') listed"""
    tables = {name for (name,) in spark.read.jdbc(jdbc.url, tables_query).collect()}
    assert tables == {"COMPLETED_APPENDS", "NUMBERS", "NAMES"}


def test_repeated_task_commit_does_not_duplicate_rows(spark, jdbc, schema, monkeypatch):
    table, original_write, pending_duplicates = (
        f"{schema}.numbers",
        JdbcDatabase._write,
        [1],
    )

    def write_with_duplicate_partition(self, df, target):
        original_write(self, df, target)
        if pending_duplicates and pending_duplicates.pop():
            original_write(self, df.filter("id < 25"), target)

    monkeypatch.setattr(JdbcDatabase, "_write", write_with_duplicate_partition)
    assert jdbc.append({table: spark.range(0, 100, 1, 4)})
    pending_duplicates += [1, 1, 1]
    with pytest.raises(IncompleteWriteError):
        jdbc.append({table: spark.range(0, 100, 1, 4)})
    assert sorted(row.id for row in jdbc.read(spark, table).collect()) == list(
        range(100)
    )


def test_task_commit_after_validation_aborts_append(spark, jdbc, schema, monkeypatch):
    table = f"{schema}.numbers"
    original_complete = JdbcDatabase.complete

    def complete_after_late_commit(self, attempt):
        work_table = f"{schema}.unfinished_{attempt.id}_0"
        spark.sql("SELECT 1L AS ID, 0 AS WRITTEN_PART").write.jdbc(
            self.url, work_table, mode="append"
        )
        return original_complete(self, attempt)

    monkeypatch.setattr(JdbcDatabase, "complete", complete_after_late_commit)
    with pytest.raises(IncompleteWriteError):
        jdbc.append({table: spark.range(5)}, "A")
    assert row_counts(spark, jdbc, table) == [0] and jdbc.completed(spark, table) == []


def test_read_partitions_are_balanced_with_outlier_skewed_and_null_ids(
    spark, jdbc, schema
):
    id_expr = f"CASE WHEN id = 2 THEN {2**63 - 1} WHEN id % 3 = 0 THEN 50 WHEN id % 3 = 1 THEN id END"
    jdbc.append(
        {
            f"{schema}.pairs": spark.range(6000).selectExpr(
                f"{id_expr} AS one", "id AS other"
            )
        }
    )
    df = jdbc.read(spark, f"{schema}.pairs", ["one", "other"])
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and partition_sizes == pytest.approx(
        [1500] * 4, rel=0.1
    )


KEY_STRATEGY = st.tuples(*[st.sampled_from([None, -1, 0, 2])] * 2)


@settings(deadline=None, database=None, max_examples=50)
@given(st.sets(KEY_STRATEGY, max_size=5))
def test_every_row_matches_exactly_one_range_predicate(bounds):
    sorted_bounds = sorted(
        bounds, key=lambda key: [(value is not None, value) for value in key]
    )
    matches = " + ".join(
        f"({predicate})::INT" for predicate in range_predicates("ab", sorted_bounds)
    )
    values = "(VALUES (NULL), (-2), (-1), (0), (1), (2), (3))"
    counts = duckdb.sql(
        f"SELECT DISTINCT {matches} FROM {values} AS one (a), {values} AS other (b)"
    )
    assert counts.fetchall() == [(1,)]


def test_failed_load_scans_for_line_breaks_once_per_file(
    spark, files, tmp_path, monkeypatch
):
    scanned_headers = []
    original_scan = csv_records._unusual_files

    def scan_spy(lines, header):
        scanned_headers.append(header)
        return original_scan(lines, header)

    monkeypatch.setattr(csv_records, "_unusual_files", scan_spy)
    schema = f"staging_{uuid.uuid4().hex}"
    staging = StagedInputs(
        CatalogDatabase(str(tmp_path)), f"{schema}.menu", f"{schema}.curves"
    )
    with pytest.raises(BadRecordsError):
        load_staging(spark, files[1], staging, "March")
    assert len(scanned_headers) == len(set(scanned_headers)) == 2
