"""Look up stored scores by location and week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from stockcurves.errors import require_columns
from stockcurves.functions.calendar import format_day, parse_day
from stockcurves.operators.ranking import with_positions
from stockcurves.schemas import LOCATION_WEEK, SCORES
from stockcurves.sources.csv_files import SCORE_COLUMN, read_scores_csv
from stockcurves.sources.folders import Folder
from stockcurves.sources.week_table import WeekTable


def read_scores(
    spark: SparkSession, path: str, score_column: str = SCORE_COLUMN
) -> DataFrame:
    """Read all scores from a week-partitioned table or a CSV result with ``score_column``."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"there is no result at {path}")
    if folder.path.endswith(".csv") or folder.find("*.csv"):
        return read_scores_csv(spark, folder.path, score_column)
    return WeekTable(spark, path).read()


def scores_by_location(
    spark: SparkSession,
    path: str,
    location: str | None,
    score_column: str = SCORE_COLUMN,
) -> DataFrame:
    """Return the stored scores that match ``location`` exactly, or no rows if it is unknown."""
    return read_scores(spark, path, score_column).filter(
        col("location") == lit(location)
    )


def scores_by_week(
    spark: SparkSession,
    path: str,
    week: date | str | None,
    score_column: str = SCORE_COLUMN,
) -> DataFrame:
    """Return any stored scores for the week starting on ``week`` (a date or dd.MM.yyyy string)."""
    week_start = parse_day(lit(week)) if isinstance(week, str) else lit(week)
    return read_scores(spark, path, score_column).filter(
        col("week_start") == week_start
    )


def scores_by_location_week(
    spark: SparkSession,
    path: str,
    location: str | None,
    week: date | str | None,
    score_column: str = SCORE_COLUMN,
) -> DataFrame:
    """Return the stored score for ``location`` and ``week``, if one exists."""
    week_scores = scores_by_week(spark, path, week, score_column)
    return week_scores.filter(col("location") == lit(location))


def scores_as_json(scores: DataFrame) -> DataFrame:
    """Add a ``position`` ordered by location and date, and a JSON ``body`` with string values."""
    body = struct(
        col("location").alias("LOCATION"),
        format_day("week_start").alias("WEEK_START"),
        col("score").cast("string").alias("SCORE"),
    )
    ordered = with_positions(
        require_columns(scores, SCORES.names, "scores"), [], LOCATION_WEEK
    )
    return ordered.select(*SCORES.names, "position", to_json(body).alias("body"))
