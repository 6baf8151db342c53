"""Demand over any interval of a week, computed from an array of cumulative sums.

The array is computed once per location and joined to its curves, so a hot location's curves can be
spread across any number of tasks. Apply higher-order functions before that join: Spark copies the
whole row, including the array, before evaluating a lambda.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lead

from stockcurves.operators.balance import skew_join
from stockcurves.operators.feeds import hourly_units
from stockcurves.operators.location_weeks import PROFILE_WEEK_KEY
from stockcurves.operators.timeline import timeline
from stockcurves.schemas import HOURS_PER_WEEK, LOCATION_WEEK, MINUTES_PER_HOUR


def running_demand(weeks: DataFrame) -> DataFrame:
    """Build the cumulative demand arrays for :func:`demand_between` from ``stock_and_demand`` rows.

    The result is meant to be joined to curves, and includes ``product_count`` and ``demand_total``.
    """
    cumulative_window = Window.partitionBy(*PROFILE_WEEK_KEY).orderBy("next_minute")
    return (
        timeline(weeks)
        .withColumn("demand", F.sum("demand").over(cumulative_window))
        .groupBy(*PROFILE_WEEK_KEY, "product_count")
        .agg(expr("sort_array(collect_list(struct(next_minute, demand))) AS running"))
        .selectExpr(
            *LOCATION_WEEK,
            "product_count",
            "array(0) || running.next_minute AS marks",
            "array(0D) || running.demand AS demand_before",
            "element_at(demand_before, -1) AS demand_total",
        )
    )


def demand_between(start: str, end: str) -> Column:
    """Return the demand in minutes ``[start, end)`` according to the consumption curve.

    Each bound must be a week boundary, a stock transition of one of its curves, or a cut point.
    """
    return expr(f"""element_at(demand_before, int(array_position(marks, {end})))
            - element_at(demand_before, int(array_position(marks, {start})))""")


def with_running_sales(
    df: DataFrame, sales: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join cumulative hourly ``sales`` on ``keys``, for use by :func:`sales_share_between`.

    Sales are aggregated by hour of the week across all weeks.
    """
    hour_window = Window.partitionBy(*keys).orderBy("hour_of_week")
    next_hour = lead("hour_of_week", default=HOURS_PER_WEEK).over(hour_window)
    forward_filled = array_repeat(
        F.sum("units").over(hour_window), next_hour - col("hour_of_week")
    )
    running_sales = (
        hourly_units(sales, keys)
        .withColumn("totals", forward_filled)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(hour_of_week, totals))) AS runs"))
        .selectExpr(
            *keys,
            "array_repeat(0L, runs[0].hour_of_week + 1) || flatten(runs.totals) AS sold_before",
        )
    )
    return skew_join(df, running_sales, keys, "left")


def sales_share_between(start: str, end: str) -> Column:
    """Return the share of sales in minutes ``[start, end)``, assuming a uniform rate in each hour.

    The result is null if there were no sales at all.
    """

    def cumulative_sales_sql(minute: str) -> str:
        hour = f"int({minute} DIV {MINUTES_PER_HOUR})"
        hour_units = f"coalesce(get(sold_before, {hour} + 1) - sold_before[{hour}], 0)"
        hour_fraction = f"{minute} % {MINUTES_PER_HOUR} / {MINUTES_PER_HOUR}"
        return f"(sold_before[{hour}] + {hour_units} * ({hour_fraction}))"

    return expr(
        f"({cumulative_sales_sql(end)} - {cumulative_sales_sql(start)}) / element_at(sold_before, -1)"
    )
