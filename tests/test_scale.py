"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from stockcurves import read_inputs, weekly_scores
from stockcurves.jobs import backfill
from stockcurves.jobs.lookups import scores_by_location_week
from stockcurves.operators.attach import attach_curves, distinct_curve_references
from stockcurves.operators.balance import make_key_filter, skew_join
from stockcurves.operators.location_weeks import location_weeks
from stockcurves.operators.ranking import with_positions
from stockcurves.plans import all_queries
from stockcurves.schemas import INVENTORY, SCORES
from stockcurves.sources.csv_files import CsvInputs
from stockcurves.sources.week_table import WeekTable
from stockcurves.workspace import checkpointed, get_shared_root, new_work_path
from tests.fleets import FULL_CURVE, WEEKS, Fleet, write_csv_example
from tests.plans import get_physical_plan, settings

QUERIES = all_queries()

PYTHON_OPERATOR_PATTERN = "EvalPython|InArrow|InPandas"
UNSCALABLE_OPERATOR_PATTERN = "Cartesian|NestedLoop|SinglePartition|BroadcastExchange"


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "normalized_service_score",
        "daily_menu_score",
        "popularity_weighted_score",
        "category_service_score",
        "service_by_hour_of_week",
        "product_score_loss",
        "poor_service_streaks",
        "inventory_curves_from_readings",
    ],
)
def test_plan_has_no_python_or_unscalable_operators(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|{UNSCALABLE_OPERATOR_PATTERN}", plan
    )


@pytest.mark.parametrize("name", ["service_by_hour_of_week", "weekly_service_score"])
def test_exploded_segments_are_hash_aggregated_without_sort(spark, small_dir, name):
    post_explode_plan = get_physical_plan(QUERIES[name](spark, small_dir)).split(
        "Generate"
    )[0]
    assert (
        "Sort" not in post_explode_plan
        and post_explode_plan.count("HashAggregate") == 2
    )


def test_corrected_profiles_pass_one_row_per_week_to_python(spark, small_dir):
    plan = get_physical_plan(QUERIES["stockout_corrected_profiles"](spark, small_dir))
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
    (python_operator,) = re.findall(f".*(?:{PYTHON_OPERATOR_PATTERN}).*", plan)
    assert "product_count#" in python_operator and "product#" not in python_operator


@pytest.mark.parametrize("name", ["drop_unchanged_knots"])
def test_curve_transforms_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, small_dir))


def test_scoring_prunes_columns_and_pushes_down_filters(spark, small_dir):
    scans = re.findall(
        "FileScan.*", get_physical_plan(weekly_scores(*read_inputs(spark, small_dir)))
    )
    assert not any("menu_date" in scan for scan in scans)
    curve_scans = [scan for scan in scans if "curves.parquet" in scan]
    assert len(curve_scans) == 2
    for scan in curve_scans:
        assert re.search(r"PushedFilters: .*(In|EqualTo)\(curve_type", scan)


def test_lookup_prunes_week_partitions_and_pushes_down_location_filter(spark, tmp_path):
    df = spark.createDataFrame([("hall", week, 0.5) for week in WEEKS], SCORES)
    WeekTable(spark, str(tmp_path)).replace_weeks(df)
    plan = get_physical_plan(
        scores_by_location_week(spark, str(tmp_path), "hall", "17.03.2025")
    )
    assert re.search(r"PartitionFilters: .*week_start#\d+ = 2025-03-17", plan)
    assert "EqualTo(location,hall)" in plan


def test_single_curve_file_is_split_across_tasks(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        _, curves = CsvInputs(write_csv_example(tmp_path)).read(spark)
        rows = curves.selectExpr("curve_id", "spark_partition_id() AS task").collect()
    assert (
        "Exchange" not in get_physical_plan(curves)
        and len({row.task for row in rows}) >= 4
    )
    assert sorted(row.curve_id for row in rows) == [1, 2, 3, 11, 12, 13, 14]


def test_backfill_skips_curve_arrays_of_completed_weeks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(backfill, "checkpointed", checkpoint_spy)
    WeekTable(spark, str(tmp_path)).folder.mark(f"_complete/{WEEKS[0]}")
    resumed_run = backfill.BackfillRun(*read_inputs(spark, awkward_dir), str(tmp_path))
    assert WEEKS[0] not in resumed_run.pending
    array_scans = re.findall("FileScan.*ReadSchema.*[xy]:array.*", plans[0])
    assert array_scans and all(
        f"Not(EqualTo(week_start,{WEEKS[0]}))" in scan for scan in array_scans
    )


def test_small_key_filter_is_pushed_down(spark, small_dir):
    _, curves = read_inputs(spark, small_dir)
    key_filter = make_key_filter(spark.range(3).toDF("curve_id"), "curve_id")
    assert re.search(
        r"PushedFilters: \[In\(curve_id", get_physical_plan(key_filter(curves))
    )


def test_hot_key_on_both_sides_does_not_cause_join_fanout(spark):
    fleet = Fleet()
    for i in range(500):
        fleet.offer(f"site {i}", "tea", fleet.curve(INVENTORY, FULL_CURVE, curve_id=7))
    menu, curves = fleet.inputs(spark)
    assert (
        attach_curves(distinct_curve_references(menu), curves)
        .where("reused_id")
        .count()
        == 500
    )


def test_hot_location_aggregates_stock_changes_by_minute(spark):
    fleet = Fleet()
    for i in range(3000):
        fleet.shelf("hall", f"dish {i}", ([0, 1 + i % 50, 10079], [1.0, 0.0, 0.0]))
    (week,) = location_weeks(*fleet.inputs(spark)).collect()
    assert (week.product_count, len(week.stock_changes)) == (3000, 51)


def test_join_to_aggregate_splits_skewed_partition(spark):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        df = spark.range(0, 90_000, 1, 6).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 997) AS key"
        )
        joined = skew_join(df, df.groupBy("key").count(), ["key"])
        result = joined.groupBy("key").max("id", "count")
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_positions_are_exact_when_group_spans_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(1000).selectExpr(
            "if(id < 700, NULL, 'few') AS kind", "-id AS value"
        )
        ranked_rows = with_positions(df, ["kind"], ["value"]).collect()
    expected = [(None, -i, 700 - i, 700) for i in range(700)]
    expected += [("few", -i, 1000 - i, 300) for i in range(700, 1000)]
    assert sorted(map(tuple, ranked_rows), key=lambda row: -row[1]) == expected


def test_work_paths_are_unique_and_under_shared_root(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or get_shared_root(spark)
    paths = {new_work_path(spark, "trial") for _ in range(2)}
    assert len(paths) == 2 and all(path.startswith(root) for path in paths)
