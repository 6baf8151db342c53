"""Tests for the scoring job on CSV files and database tables, and for score lookups."""

import csv
import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stockcurves import (
    DataFaultError,
    JobSettings,
    MissingColumnsError,
    read_inputs,
    run_job,
)
from stockcurves.errors import AlreadyProvisionedError
from stockcurves.functions.knots import finite_or_null
from stockcurves.jobs import lookups
from stockcurves.jobs.scoring import score_csv_folder
from stockcurves.jobs.staging import audit_staging, load_staging, provision_database
from stockcurves.plans.lookups import scores_as_json
from stockcurves.sources.csv_files import CsvInputs, CsvResult
from stockcurves.sources.database import (
    CatalogDatabase,
    JdbcDatabase,
    ResultTable,
    StagedInputs,
)
from stockcurves.sources.text_curves import encode_curves
from stockcurves.sources.week_table import WeekTable
from tests.compare import assert_same_rows, run_reference_query
from tests.fleets import write_csv_example


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_csv_example(tmp_path_factory.mktemp("csv"))


@pytest.fixture(scope="module")
def report(spark, example, tmp_path_factory):
    return score_csv_folder(
        spark, example, str(tmp_path_factory.mktemp("out") / "not" / "there")
    )


def read_part_file_rows(output_dir: str) -> list[list[str]]:
    """Read all part files in filename order, asserting that each starts with the header."""
    rows = []
    for part_file in sorted(Path(output_dir).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == ["LOCATION", "WEEK_START", "SCORE"]
        rows += data_rows
    return rows


def test_csv_job_writes_timestamped_output_sorted_by_location_and_date(report):
    assert re.fullmatch(r"scores_\d{10}", Path(report.output).name)
    assert [
        (*key, float(score)) for *key, score in read_part_file_rows(report.output)
    ] == [
        ("Hall, East", "31.03.2025", pytest.approx(0.504)),
        ("Hall, East", "07.04.2025", pytest.approx(1.008)),
        ("annex", "31.03.2025", 0.0),
    ]


def test_csv_job_reports_counts_and_quarantine_path(spark, report):
    assert (report.locations, report.weeks, report.quarantined_count) == (3, 2, 1)
    assert spark.read.parquet(report.quarantine_path).first().location == "Yard"


def test_rerun_overwrites_only_output_with_same_timestamp(spark, report, tmp_path):
    scores = lookups.read_scores(spark, report.output)
    previous_output = CsvResult(
        str(tmp_path), run_time=datetime(2025, 5, 1, 9, 29)
    ).write(scores)
    sink = CsvResult(str(tmp_path), run_time=datetime(2025, 5, 1, 9, 30))
    assert (
        sink.write(scores)
        == sink.write(scores.limit(1))
        == f"{tmp_path}/scores_2505010930"
    )
    assert len(read_part_file_rows(f"{tmp_path}/scores_2505010930")) == 1
    assert len(read_part_file_rows(previous_output)) == 3


def test_strict_job_writes_no_output_on_data_fault(spark, example, tmp_path):
    with pytest.raises(DataFaultError):
        run_job(
            spark,
            JobSettings(CsvInputs(example), CsvResult(str(tmp_path)), strict=True),
        )
    assert not list(tmp_path.iterdir())


def test_missing_folder_file_or_column_raises(spark, example, tmp_path):
    with pytest.raises(FileNotFoundError):
        score_csv_folder(spark, str(tmp_path / "absent"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        CsvInputs(example, curves_file="absent.csv").read(spark)
    with pytest.raises(MissingColumnsError, match="curve_type"):
        CsvInputs(example, curves_file="menu.csv").read(spark)


def test_csv_round_trip_preserves_all_rows(spark, awkward_dir, tmp_path):
    menu, curves = read_inputs(spark, awkward_dir)
    csv_inputs = CsvInputs(str(tmp_path))
    csv_inputs.write(menu, curves)
    loaded_menu, loaded_curves = csv_inputs.read(spark)
    assert_same_rows(loaded_menu.toArrow(), menu.toArrow())
    assert loaded_curves.count() == curves.count()
    assert (
        curves.withColumn("y", finite_or_null("y")).exceptAll(loaded_curves).isEmpty()
    )


@pytest.fixture(params=["catalog", "jdbc"])
def database(request, tmp_path):
    """Return a catalog or JDBC database. JDBC uses Spark's bundled Derby, embedded in memory."""
    if request.param == "catalog":
        return CatalogDatabase(str(tmp_path))
    return JdbcDatabase(f"jdbc:derby:memory:{tmp_path.name};create=true", connections=3)


def test_database_job_creates_tables_and_is_append_only(
    spark, example, report, database
):
    inputs = StagedInputs(database)
    result_table = ResultTable(database)
    load_staging(spark, CsvInputs(example), inputs)
    staged_row = inputs.read_text(spark)[1].filter("curve_id = 1").first()
    assert staged_row[2:] == ("31.03.2025", "{0,5040.0,10079}", "{2,0,NULL}")

    expected = lookups.read_scores(spark, report.output)
    assert run_job(spark, JobSettings(inputs, result_table)).quarantined_count == 1
    assert_same_rows(result_table.read(spark).toArrow(), expected.toArrow())
    result_table.write(expected)
    assert_same_rows(
        result_table.read(spark).toArrow(), expected.union(expected).toArrow()
    )


def with_curve_rows(folder: Path, rows: str) -> CsvInputs:
    """Write the example CSV inputs and append the given synthetic malformed curve rows."""
    csv_inputs = CsvInputs(write_csv_example(folder))
    with (folder / "curves.csv").open("a", encoding="utf-8") as curves_file:
        curves_file.write(rows)
    return csv_inputs


MALFORMED_CURVES_CSV = """\
21,inventory,3.3.2025,"[1, None, 1]","[0, 615.5, 10079]"
22,inventory,31.03.2025,"","[1, 2, 3,]"
23,inventory,,,"[0, 10079]"
"""


def test_provisioning_stages_malformed_text_and_rejects_reruns(
    spark, tmp_path, database
):
    csv_inputs = with_curve_rows(tmp_path, MALFORMED_CURVES_CSV)
    schemas = ["first_load", "first_results"]
    assert not any(database.has_schema(spark, schema) for schema in schemas)
    provisioned = provision_database(spark, csv_inputs, database, *schemas)
    assert all(database.has_schema(spark, schema) for schema in schemas)
    with pytest.raises(AlreadyProvisionedError):
        provision_database(spark, csv_inputs, database, "second_load", schemas[1])
    assert not database.has_schema(spark, "second_load")

    staged_rows = (
        provisioned.staging.read_text(spark)[1].filter("curve_id > 20").collect()
    )
    assert provisioned.undecodable_curves == 3
    assert [row[2:] for row in sorted(staged_rows)] == [
        ("3.3.2025", "{0,615.5,10079}", "{1,NULL,1}"),
        ("31.03.2025", "{1,2,3,}", ""),
        (None, "{0,10079}", None),
    ]
    audit = {
        row[:2]: row[2:] for row in audit_staging(spark, provisioned.staging).collect()
    }
    assert len(audit) == 10 and audit["curves", "week_start"] == (10, 1, 3, 88)


def test_job_counts_undecodable_curves(spark, tmp_path, caplog):
    csv_inputs = with_curve_rows(tmp_path, MALFORMED_CURVES_CSV)
    assert (
        score_csv_folder(spark, csv_inputs.folder, f"{tmp_path}/out").undecodable_curves
        == 3
    )
    assert "3 curves have an unreadable week or list" in caplog.text


def test_reads_multiline_records_unless_one_line_curves_is_set(spark, tmp_path):
    csv_inputs = with_curve_rows(
        tmp_path, '21,inventory,31.03.2025,"[1, 1]","[0,\n10079]"\n'
    )
    with pytest.raises(PySparkException, match="Unreadable CSV record, bad_fields"):
        CsvInputs(csv_inputs.folder, one_line_curves=True).read(spark)[1].collect()
    assert csv_inputs.read(spark)[1].filter("curve_id = 21").first().x == [0, 10079]


def test_partitioned_jdbc_read_preserves_all_rows(spark, awkward_dir):
    menu, curves = read_inputs(spark, awkward_dir)
    staging = StagedInputs(
        JdbcDatabase("jdbc:derby:memory:awkward;create=true", connections=3)
    )
    staging.append(menu, encode_curves(curves))
    loaded_menu, loaded_curves = staging.read(spark)
    assert loaded_curves.rdd.getNumPartitions() == 3
    assert_same_rows(loaded_menu.toArrow(), menu.toArrow())
    assert_same_rows(
        loaded_curves.toArrow(), curves.withColumn("y", finite_or_null("y")).toArrow()
    )


@pytest.fixture(scope="module", params=["csv", "by week"])
def result_path(request, spark, report, tmp_path_factory) -> str:
    if request.param == "csv":
        return report.output
    path = str(tmp_path_factory.mktemp("weeks"))
    WeekTable(spark, path).replace_weeks(lookups.read_scores(spark, report.output))
    return path


def test_lookup_by_location_matches_exactly(spark, result_path):
    expected_counts = {
        "Hall, East": 2,
        "hall, east": 0,
        "Hall%": 0,
        "' OR ''='": 0,
        None: 0,
    }
    for location, row_count in expected_counts.items():
        assert (
            lookups.scores_by_location(spark, result_path, location).count()
            == row_count
        )


def test_lookup_by_week_accepts_string_or_date(spark, result_path):
    expected_counts = {
        "31.03.2025": 2,
        date(2025, 3, 31): 2,
        "01.04.2025": 0,
        "2025-03-31": 0,
        None: 0,
    }
    for week, row_count in expected_counts.items():
        assert lookups.scores_by_week(spark, result_path, week).count() == row_count


def test_lookup_by_location_and_week(spark, result_path):
    scores = lookups.scores_by_location_week(
        spark, result_path, "Hall, East", "07.04.2025"
    )
    assert [row.score for row in scores.collect()] == [pytest.approx(1.008)]
    assert lookups.scores_by_location_week(
        spark, result_path, "annex", "07.04.2025"
    ).isEmpty()


def test_json_has_string_values_and_positions_in_sort_order(spark, awkward_dir):
    actual = scores_as_json(spark, awkward_dir).toArrow()
    expected = run_reference_query(awkward_dir, "weekly_service_score")
    assert_same_rows(actual.select(expected.column_names), expected)
    sorted_rows = sorted(
        actual.to_pylist(), key=lambda row: (row["location"], row["week_start"])
    )
    for position, row in enumerate(sorted_rows, start=1):
        body = json.loads(row["body"])
        assert row["position"] == position
        assert (
            isinstance(body["SCORE"], str) and float(body.pop("SCORE")) == row["score"]
        )
        assert body == {
            "LOCATION": row["location"],
            "WEEK_START": f"{row['week_start']:%d.%m.%Y}",
        }
