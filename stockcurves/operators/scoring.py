"""The weekly service score and metrics derived from the same aggregates.

For each minute of a week, the *availability ratio* is the number of a location's inventory curves
that are in stock, divided by its number of distinct products. The score is the sum of these
ratios, each weighted by its minute's share of demand. It is neither normalised nor clamped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct, when

from stockcurves.functions.scores import round_for_determinism
from stockcurves.operators.location_weeks import (
    is_faulty,
    location_weeks,
    filter_quarantined,
    filter_scorable,
    stock_and_demand,
    validated_weeks,
    with_demand,
)
from stockcurves.operators.timeline import aggregate_weekly_totals
from stockcurves.schemas import LOCATION_WEEK, PROFILE_ID, SCORES
from stockcurves.workspace import checkpointed

# Plausible ranges for a week's total demand and score.
DEMAND_TOTAL_RANGE = (0.98, 1.02)
SCORE_RANGE = (0.0, 1.02)


def weekly_scores(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Score every location-week that has a consumption curve and passes validation."""
    return score_details(menu, curves).select(*SCORES.names)


def score_details(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return scores with ``product_count``, ``demand_total``, ``mean_ratio`` and ``max_ratio``."""
    return aggregate_weekly_totals(stock_and_demand(menu, curves))


def quarantined_location_weeks(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the quarantined location-weeks excluded from :func:`weekly_scores`, with reasons."""
    return filter_quarantined(validated_weeks(menu, curves))


def score_location_weeks(weeks: DataFrame, curves: DataFrame) -> DataFrame:
    """Score rows of ``location_weeks``, for jobs that inspect or filter those rows first."""
    totals = aggregate_weekly_totals(with_demand(filter_scorable(weeks), curves))
    return totals.select(*LOCATION_WEEK, "inventory_curves", "product_count", "score")


def normalized_scores(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return each score divided by the week's total demand, along with the time-averaged ratio."""
    return score_details(menu, curves).selectExpr(
        *LOCATION_WEEK,
        "if(demand_total > 0, score / demand_total, NULL) AS normalized_score",
        "mean_ratio AS time_average",
    )


def score_plausibility(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return each score with range-check flags for total demand, maximum ratio and score."""
    return score_details(menu, curves).select(
        *LOCATION_WEEK,
        "demand_total",
        "max_ratio",
        "score",
        round_for_determinism("demand_total")
        .between(*DEMAND_TOTAL_RANGE)
        .alias("demand_ok"),
        (round_for_determinism("max_ratio") <= 1).alias("ratio_ok"),
        round_for_determinism("score").between(*SCORE_RANGE).alias("score_ok"),
    )


def scores_with_earlier_profile(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute scores, forward-filling missing consumption curves within each location.

    ``profile_week`` is the week whose demand was used. Both it and the score are null if the
    location has no scored week up to that point.
    """
    current_profile = when(isnotnull(PROFILE_ID), struct("week_start", PROFILE_ID))
    location_window = Window.partitionBy("location").orderBy("week_start")
    weeks = checkpointed(
        location_weeks(menu, curves)
        .filter(~is_faulty())
        .withColumn("profile", F.max(current_profile).over(location_window))
        .selectExpr(
            *LOCATION_WEEK,
            "product_count",
            "stock_changes",
            "profile.week_start AS profile_week",
            f"profile.{PROFILE_ID}",
        )
    )
    columns = [*LOCATION_WEEK, "profile_week"]
    scored = aggregate_weekly_totals(with_demand(weeks, curves)).select(
        *columns, "score"
    )
    unscored = weeks.filter(isnull(PROFILE_ID)).select(*columns)
    return scored.unionByName(unscored, allowMissingColumns=True)
