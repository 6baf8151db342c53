"""Demand *shapes*: the distribution of a week's demand across its 168 hours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from stockcurves.functions.vectorised import sent_with_tasks, to_lists
from stockcurves.operators.location_weeks import scored_profiles
from stockcurves.schemas import (
    HOURS_PER_WEEK,
    LOCATION_WEEK,
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
)


def weekly_shapes(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each scored location-week's ``shape``, or null if total demand is not positive."""
    # Nondeterministic, so filter pushdown cannot run the UDF on malformed curves before validation.
    shape = arrow_udf(_hourly_shares, "array<double>").asNondeterministic()("x", "y")
    return scored_profiles(menu, curves).select(*LOCATION_WEEK, shape.alias("shape"))


def location_shapes(shapes: DataFrame) -> DataFrame:
    """Return the mean ``shape`` and number of ``weeks`` for each location with a non-null shape."""
    return (
        shapes.groupBy("location")
        .agg(count("shape").alias("weeks"), mean_shape().alias("shape"))
        .filter("weeks > 0")
    )


def mean_shape(condition: str = "true") -> Column:
    """Build an aggregate for the element-wise mean of the weekly shapes matching ``condition``.

    Collects the shapes into an array, which assumes few weeks per location.
    """
    shapes = f"collect_list(if({condition}, shape, NULL))"
    return expr(f"""aggregate(slice({shapes}, 2, size({shapes})), get({shapes}, 0),
                      (total, week) -> zip_with(total, week, (a, b) -> a + b),
                      total -> transform(total, share -> share / size({shapes})))""")


@sent_with_tasks
def _hourly_shares(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Compute hourly demand shares per curve, concatenating the batch's weeks on one time axis.

    Demand is linear between adjacent knots and hour boundaries, so each segment's total is its
    duration in minutes times the demand at its midpoint.
    """
    end = len(xs) * MINUTES_PER_WEEK
    knots = (
        xs.value_parent_indices().to_numpy() * MINUTES_PER_WEEK
        + xs.flatten().to_numpy()
    )
    starts = np.sort(
        np.concatenate([knots, np.arange(0, end, MINUTES_PER_HOUR)]), kind="stable"
    )
    durations = np.diff(starts, append=end)
    demand = durations * np.interp(
        starts + (durations - 1) / 2, knots, ys.flatten().to_numpy()
    )
    hourly_demand = np.bincount(starts // MINUTES_PER_HOUR, demand).reshape(
        -1, HOURS_PER_WEEK
    )
    totals = hourly_demand.sum(axis=1)
    has_shape = np.isfinite(totals) & (totals > 0)
    return to_lists(
        hourly_demand / np.where(has_shape, totals, 1)[:, None], is_null=~has_shape
    )
