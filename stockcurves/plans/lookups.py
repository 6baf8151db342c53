"""Queries that write scores and serve lookups using only the stored results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcurves.jobs import lookups
from stockcurves.operators.scoring import weekly_scores
from stockcurves.sources.csv_files import write_scores_csv
from stockcurves.sources.tables import read_inputs
from stockcurves.sources.week_table import WeekTable
from stockcurves.workspace import new_work_path

DEFAULT_LOCATION = "Quillmere Market Hall"


def scores_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scores to CSV and return them in order as JSON objects with string values."""
    path = new_work_path(spark, "result")
    write_scores_csv(weekly_scores(*read_inputs(spark, data_dir)), path)
    return lookups.scores_as_json(lookups.read_scores(spark, path))


def scores_by_location(
    spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Return all stored scores for a location."""
    return lookups.scores_by_location(spark, _store_scores(spark, data_dir), location)


def scores_by_week(
    spark: SparkSession, data_dir: str, week: date | str = "17.03.2025"
) -> DataFrame:
    """Return the stored scores for all locations in a given week."""
    return lookups.scores_by_week(spark, _store_scores(spark, data_dir), week)


def scores_by_location_week(
    spark: SparkSession,
    data_dir: str,
    location: str = DEFAULT_LOCATION,
    week: date | str = "07.04.2025",
) -> DataFrame:
    """Return the stored score for a given location and week."""
    return lookups.scores_by_location_week(
        spark, _store_scores(spark, data_dir), location, week
    )


def _store_scores(spark: SparkSession, data_dir: str) -> str:
    path = new_work_path(spark, "scores")
    WeekTable(spark, path).replace_weeks(weekly_scores(*read_inputs(spark, data_dir)))
    return path
