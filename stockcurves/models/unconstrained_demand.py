"""Estimate the hourly demand that would be observed without stock-outs.

Sales are censored: they only reflect demand while a product is in stock. Units sold per product
and hour of day are modelled as ``rate(product) * level(hour) * minutes in stock``, with rates and
levels fitted by alternating updates for each location.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline

from stockcurves.functions.knots import in_stock_intervals
from stockcurves.functions.vectorised import sent_with_tasks, to_lists, to_matrix
from stockcurves.operators.attach import referenced_inventory
from stockcurves.operators.balance import skew_join
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import scored_weeks, filter_to_location_weeks
from stockcurves.schemas import (
    HOURS_PER_DAY,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    SHELF,
    SHELF_WEEK,
)
from stockcurves.workspace import checkpointed

_HOURS = range(HOURS_PER_DAY)


def unconstrained_demand(
    menu: DataFrame,
    curves: DataFrame,
    purchases: DataFrame,
    iterations: int = 10,
    shelves_per_task: int = 20_000,
) -> DataFrame:
    """Estimate each location's ``share`` of demand per ``hour_of_day`` over its scored weeks.

    A location with up to ``shelves_per_task`` products is fitted in a single task. Larger
    locations use a distributed fit that requires one join and one aggregation per iteration.
    """
    shelves = checkpointed(_aggregate_shelves_by_hour(menu, curves, purchases))
    shelf_counts = shelves.groupBy("location").count()
    large_locations = checkpointed(shelf_counts.filter(col("count") > shelves_per_task))
    if large_locations.isEmpty():
        levels = _fit_within_partitions(shelves, iterations)
    else:
        local_shelves = skew_join(shelves, large_locations, ["location"], "left_anti")
        distributed_shelves = checkpointed(
            skew_join(shelves, large_locations, ["location"], "left_semi")
        )
        levels = _fit_within_partitions(local_shelves, iterations).union(
            _fit_across_partitions(distributed_shelves, large_locations, iterations)
        )
    return (
        levels.withColumn("total", expr(_hourly_sum_sql("levels[{hour}]")))
        .selectExpr(
            "location", "total", "posexplode_outer(levels) AS (hour_of_day, level)"
        )
        .selectExpr("location", "hour_of_day", "level / total AS share")
    )


def _aggregate_shelves_by_hour(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate each shelf's in-stock ``minutes`` and ``units`` sold into arrays by hour of day.

    Only sales in hours with some time in stock are counted. Shelves with no such sales are dropped
    because they have a rate of 0 and do not affect the fit.
    """

    def elapsed_minutes_sql(minute_col: str) -> str:
        minutes_into_hour = (
            f"{minute_col} % {MINUTES_PER_DAY} - {{hour}} * {MINUTES_PER_HOUR}"
        )
        prior_day_minutes = f"({minute_col} DIV {MINUTES_PER_DAY}) * {MINUTES_PER_HOUR}"
        return f"({prior_day_minutes} + least(greatest({minutes_into_hour}, 0), {MINUTES_PER_HOUR}))"

    stock = referenced_inventory(menu, curves).select(
        *SHELF_WEEK, inline(in_stock_intervals())
    )
    sales = clean_purchases(purchases).selectExpr(
        *SHELF_WEEK, "hour(bought_at) AS h", "quantity"
    )
    minutes_sql = f"sum({elapsed_minutes_sql('next_minute')} - {elapsed_minutes_sql('from_minute')})"
    units_sql = f"if({minutes_sql} > 0, sum(if(h = {{hour}}, quantity, 0)), 0)"
    return (
        filter_to_location_weeks(
            stock.unionByName(sales, allowMissingColumns=True),
            scored_weeks(menu, curves),
        )
        .groupBy(*SHELF)
        .agg(
            expr(_hourly_array_sql(f"double({minutes_sql})")).alias("minutes"),
            expr(_hourly_array_sql(f"double({units_sql})")).alias("units"),
        )
        .filter("array_max(units) > 0")
    )


def _fit_within_partitions(shelves: DataFrame, iterations: int) -> DataFrame:
    fit_udf = arrow_udf(
        lambda locations: _fit_batch(locations, iterations), "array<double>"
    )
    grouped = shelves.groupBy("location").agg(
        expr("collect_list(struct(minutes, units)) AS all")
    )
    return grouped.select("location", fit_udf("all").alias("levels"))


@sent_with_tasks
def _fit_batch(locations: pa.Array, iterations: int) -> pa.Array:
    """Fit hourly demand levels for a batch of locations, each given as a list of shelves."""
    location_indices = locations.value_parent_indices().to_numpy()
    location_offsets = np.flatnonzero(np.diff(location_indices, prepend=-1))
    minutes, units = (
        to_matrix(lists, HOURS_PER_DAY) for lists in locations.flatten().flatten()
    )
    shelf_units = units.sum(axis=1)
    hourly_units = np.add.reduceat(units, location_offsets)
    levels = np.ones_like(hourly_units)
    for _ in range(iterations):
        rates = shelf_units / (levels[location_indices] * minutes).sum(axis=1)
        exposure = np.add.reduceat(rates[:, None] * minutes, location_offsets)
        levels = hourly_units / np.where(exposure > 0, exposure, 1)
    return to_lists(levels)


def _fit_across_partitions(
    shelves: DataFrame, locations: DataFrame, iterations: int
) -> DataFrame:
    units_sql = _hourly_sum_sql("units[{hour}]")
    exposure_sql = _hourly_sum_sql("levels[{hour}] * minutes[{hour}]")
    level_sql = (
        "coalesce(try_divide(sum(units[{hour}]), sum(rate * minutes[{hour}])), 0)"
    )
    levels = locations.selectExpr(
        "location", f"array_repeat(1D, {HOURS_PER_DAY}) AS levels"
    )
    for _ in range(iterations):
        levels = checkpointed(
            skew_join(shelves, levels, ["location"])
            .withColumn("rate", expr(f"{units_sql} / {exposure_sql}"))
            .groupBy("location")
            .agg(expr(_hourly_array_sql(level_sql)).alias("levels"))
        )
    return levels


def _hourly_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(hour=hour) for hour in _HOURS)})"


def _hourly_sum_sql(template: str) -> str:
    return f"({' + '.join(template.format(hour=hour) for hour in _HOURS)})"
