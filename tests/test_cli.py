"""Test the CLI commands using the shared test SparkSession."""

import json
import shutil
from pathlib import Path

import pytest

from stockcurves.cli import main
from stockcurves.sources.reading_table import ReadingTable
from tests.fleets import WEEK, Fleet, timestamp_at, write_csv_example

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def tables(tmp_path) -> str:
    fleet = Fleet()
    fleet.demand("hall")
    fleet.delivery(fleet.shelf("hall", "tea"), "[0, 10079]", "[0, 0]")
    fleet.reading("hall", "tea", timestamp_at(WEEK, 0), 1)
    fleet.purchase("hall", "tea", timestamp_at(WEEK, 5))
    return fleet.write(tmp_path / "tables")


def test_score_csv_then_lookup(tmp_path, capsys):
    column_args = ["--score-column", "RATING"]
    assert (
        main(
            ["score-csv", write_csv_example(tmp_path), f"{tmp_path}/out", *column_args]
        )
        == 0
    )
    result_path = capsys.readouterr().out.strip()
    assert main(["lookup", result_path, "--week", "31.03.2025", *column_args]) == 0
    scores = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [score["LOCATION"] for score in scores] == ["Hall, East", "annex"]


def test_missing_input_returns_nonzero_exit_code(tmp_path, caplog):
    assert main(["score-csv", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert "there is no input" in caplog.text


def test_load_and_score_database(spark, tmp_path):
    url = "jdbc:derby:memory:commands;create=true"
    (tmp_path / "database.toml").write_text(f'url = "{url}"')
    jdbc_args = ["--jdbc", f"{tmp_path}/database.toml"]
    input_path = write_csv_example(tmp_path)
    assert [main(["provision", input_path, *jdbc_args]) for _ in range(2)] == [0, 1]
    for _ in range(2):
        assert (
            main(
                [
                    "score-database",
                    *jdbc_args,
                    "--result-table",
                    "weekly",
                    "--name",
                    "A",
                ]
            )
            == 0
        )
    assert spark.read.jdbc(url, "weekly").count() == 3
    for _ in range(2):
        assert main(["load-staging", input_path, *jdbc_args, "--name", "A"]) == 0
    assert spark.read.jdbc(url, "staging.curves").count() == 14


def test_store_and_compact_readings(spark, tables, tmp_path):
    assert main(["store-readings", tables, f"{tmp_path}/readings"]) == 0
    assert main(["compact-readings", f"{tmp_path}/readings"]) == 0
    assert ReadingTable(spark, f"{tmp_path}/readings").read().first().units == 1


@pytest.mark.parametrize("command", ["publish", "backfill"])
def test_writes_score_table(spark, tables, tmp_path, command):
    assert main([command, tables, f"{tmp_path}/scores"]) == 0
    assert spark.read.parquet(f"{tmp_path}/scores").first().score == pytest.approx(1)


@pytest.mark.parametrize(
    ("command", "table"), [("repair", "curves"), ("build-inputs", "curves.parquet")]
)
def test_writes_curve_table(spark, tables, tmp_path, command, table):
    assert main([command, tables, f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == 2


def test_apply_deliveries(spark, tables, tmp_path):
    assert (
        main(
            [
                "apply-deliveries",
                tables,
                f"{tmp_path}/job",
                "--export",
                f"{tmp_path}/now",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/now").first().score == 0


def test_stream_processes_available_data_and_exits(spark, tables, tmp_path):
    source_dir = tmp_path / "inbox" / "purchases"
    source_dir.mkdir(parents=True)
    shutil.copy(Path(tables, "purchases.parquet"), source_dir)
    path_args = [
        str(source_dir.parent),
        f"{tmp_path}/job",
        "--export",
        f"{tmp_path}/hours",
    ]
    assert main(["stream", "hourly-demand", *path_args, "--compact"]) == 0
    assert spark.read.parquet(f"{tmp_path}/hours").first().units == 1
