"""Reports built from the weekly scores table.

The table has one row per location and week, so windows partitioned by location are small. A week
has a row for every location, so a full week is never shuffled to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    row_number,
    unix_date,
    when,
)

from stockcurves.errors import require_columns
from stockcurves.functions.scores import meets_service_level, round_for_determinism
from stockcurves.operators.catalogue import with_site_attributes
from stockcurves.operators.ranking import with_positions
from stockcurves.schemas import DAYS_PER_WEEK, SCORES
from stockcurves.workspace import checkpointed


def good_service_rollup(scores: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of scores by region and week, with subtotals.

    The median uses row numbers because Spark's built-in holds a whole group's values in memory.
    """
    group_keys = ["level", "region", "week"]
    expanded = with_site_attributes(
        checkpointed(_validate_scores(scores)), sites, "region"
    ).selectExpr(
        """stack(4, 'region_week', region, week_start,
                    'region', region, NULL,
                    'week', NULL, week_start,
                    'fleet', NULL, NULL) AS (level, region, week)""",
        *SCORES.names,
    )
    return (
        with_positions(expanded, group_keys, ["score", "location", "week_start"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("location_weeks"),
            count_if(meets_service_level("score")).alias("good_count"),
            avg("score").alias("mean_score"),
            expr(
                "avg(score) FILTER (WHERE abs(2 * position - group_size - 1) <= 1)"
            ).alias("median_score"),
        )
        .withColumnRenamed("week", "week_start")
    )


def worst_locations_per_week(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` lowest scores per week. Each task applies the limit before the shuffle."""
    scores = checkpointed(_validate_scores(scores))
    rank_window = Window.partitionBy("week_start").orderBy(
        round_for_determinism("score"), "location"
    )
    lowest_scores = scores.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= limit)
    location_counts = scores.groupBy("week_start").agg(
        count("*").alias("locations_scored")
    )
    return lowest_scores.join(location_counts, "week_start").select(
        "week_start", "position", "location", "score", "locations_scored"
    )


def score_trend(scores: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Add the score from exactly one week earlier and a rolling mean over ``window_weeks``."""
    date_window = Window.partitionBy("location").orderBy(unix_date("week_start"))
    previous_week_window = date_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    rolling_window = date_window.rangeBetween(-DAYS_PER_WEEK * (window_weeks - 1), 0)
    return _validate_scores(scores).withColumns(
        {
            "previous_score": F.max("score").over(previous_week_window),
            "recent_weeks": count("*").over(rolling_window),
            "recent_mean": avg("score").over(rolling_window),
        }
    )


def poor_service_streaks(scores: DataFrame) -> DataFrame:
    """Return each location's streaks of consecutive weeks below the good-service threshold."""
    location_window = Window.partitionBy("location").orderBy("week_start")
    is_poor = ~meets_service_level("score")
    previous_poor_week = lag(when(is_poor, col("week_start"))).over(location_window)
    continues_streak = datediff("week_start", previous_poor_week).eqNullSafe(
        DAYS_PER_WEEK
    )
    return (
        _validate_scores(scores)
        .withColumn("goes_on", continues_streak)
        .withColumn("streak", count_if(~col("goes_on")).over(location_window))
        .filter(is_poor)
        .groupBy("location", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("weeks"),
            avg("score").alias("mean_score"),
        )
        .drop("streak")
    )


def _validate_scores(scores: DataFrame) -> DataFrame:
    return require_columns(scores, SCORES.names, "scores")
