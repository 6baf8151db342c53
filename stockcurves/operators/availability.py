"""Availability and demand for each location over the course of a week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from stockcurves.functions.calendar import every, hour_index
from stockcurves.functions.scores import round_for_determinism
from stockcurves.operators.location_weeks import PROFILE_WEEK_KEY, stock_and_demand
from stockcurves.operators.timeline import timeline, timeline_segments
from stockcurves.schemas import GOOD_SERVICE_THRESHOLD, LOCATION_WEEK, MINUTES_PER_HOUR


def ratio_runs(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the timeline of each scored location-week as maximal runs of constant ratio."""
    changes = expr(
        "filter(stock_changes, change -> change.delta != 0 AND product_count > 0)"
    )
    return timeline(stock_and_demand(menu, curves).withColumn("stock_changes", changes))


def availability_by_demand_share(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Map each run of constant ratio to its range in the cumulative share of weekly demand.

    The area under this step curve is the normalised score. Weeks without demand are excluded.
    """
    week_window = Window.partitionBy(*PROFILE_WEEK_KEY).orderBy("from_minute")

    def sum_demand_up_to(frame_end: int) -> Column:
        return F.sum("demand").over(
            week_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    demand_sums = {
        "before": sum_demand_up_to(-1),
        "through": sum_demand_up_to(0),
        "total": sum_demand_up_to(Window.unboundedFollowing),
    }
    return (
        ratio_runs(menu, curves)
        .withColumns(demand_sums)
        .filter("total > 0")
        .selectExpr(
            *LOCATION_WEEK,
            "from_minute",
            "next_minute - 1 AS to_minute",
            "ratio",
            "coalesce(before, 0) / total AS share_from",
            "through / total AS share_to",
        )
    )


def low_availability_spells(
    menu: DataFrame, curves: DataFrame, threshold: float = GOOD_SERVICE_THRESHOLD
) -> DataFrame:
    """Return each contiguous interval with a ratio below ``threshold``, and its total demand."""
    is_low = col("ratio") < threshold
    week_window = Window.partitionBy(*PROFILE_WEEK_KEY).orderBy("from_minute")
    return (
        timeline(stock_and_demand(menu, curves))
        .withColumn("spell", count_if(~is_low).over(week_window))
        .filter(is_low)
        .groupBy(*PROFILE_WEEK_KEY, "spell")
        .agg(
            F.min("from_minute").alias("from_minute"),
            (F.max("next_minute") - 1).alias("to_minute"),
            F.min("ratio").alias("lowest_ratio"),
            round_for_determinism(F.sum("demand")).alias("demand"),
        )
        .select(*LOCATION_WEEK, "from_minute", "to_minute", "lowest_ratio", "demand")
    )


def service_by_hour_of_week(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Aggregate the fleet-wide mean ratio, total demand and served demand by week and hour."""
    return (
        timeline_segments(
            stock_and_demand(menu, curves).withColumn("cuts", every(MINUTES_PER_HOUR))
        )
        .groupBy("week_start", hour_index("from_minute").alias("hour_of_week"))
        .agg(
            expr("sum(ratio * minutes) / sum(minutes) AS mean_ratio"),
            expr("sum(demand) AS demand"),
            expr("sum(ratio * demand) AS served"),
        )
    )
