"""Version history (SCD Type 2) of published scores across runs."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit, max_by, min_by, when

from stockcurves.errors import require_columns
from stockcurves.schemas import LOCATION_WEEK, SCORE_HISTORY, SCORES, TIMESTAMP_NTZ


def score_versions(published: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return one row per series of consecutive runs in which a location-week's score is unchanged.

    Each row of ``published`` has a gapless ``run`` number, that run's ``run_time`` and the
    ``next_run_time``. A score is unchanged if it is within ``tolerance`` of the score in the
    immediately preceding run. A version takes its score and ``valid_from`` time from its first run.
    ``valid_to`` is the time of the run after its last, or null for the current version.

    If a run has duplicate rows for a location-week, the highest score is used, so no window
    partition has more rows than there are runs.
    """
    run_columns = ["run", "run_time", "next_run_time"]
    run_window = Window.partitionBy(*LOCATION_WEEK).orderBy("run")
    score = col("score")
    previous_score = lag("score").over(run_window)
    is_unchanged = (lag("run").over(run_window) == col("run") - 1) & (
        score.eqNullSafe(previous_score) | (F.abs(score - previous_score) <= tolerance)
    )
    return (
        require_columns(published, [*SCORES.names, *run_columns], "published scores")
        .groupBy(*LOCATION_WEEK, *run_columns)
        .agg(F.max("score").alias("score"))
        .withColumn("starts", when(is_unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(run_window))
        .groupBy(*LOCATION_WEEK, "version")
        .agg(
            F.min("run_time").alias("valid_from"),
            max_by("next_run_time", "run").alias("valid_to"),
            min_by("score", "run").alias("score"),
        )
        .select(*SCORE_HISTORY.names)
    )


def scores_as_of(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the published scores in effect at ``as_of``, or the current scores by default."""
    history = require_columns(history, SCORE_HISTORY.names, "score history")
    is_valid = isnull("valid_to")
    if as_of is not None:
        as_of_ts = lit(as_of.isoformat()).cast(TIMESTAMP_NTZ)
        is_valid = (col("valid_from") <= as_of_ts) & (
            is_valid | (col("valid_to") > as_of_ts)
        )
    return history.filter(is_valid).select(*SCORES.names)
