"""Average demand profiles per location, corrected for stock-outs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockcurves.functions.vectorised import sent_with_tasks
from stockcurves.operators.balance import spread
from stockcurves.operators.location_weeks import stock_and_demand
from stockcurves.schemas import HOURS_PER_WEEK, MINUTES_PER_WEEK


def stockout_corrected_profiles(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each location's uncorrected and corrected share of demand by ``hour_of_week``.

    Sales during a stock-out say little about true demand, so the corrected profile weights each
    week's demand at a given minute by that week's in-stock ratio at that minute.

    A task receives one location's data, pre-aggregated to one row per week, and sums it per minute.
    With built-in Spark functions, every week would have to be split at the stock changes of all
    other weeks, which is quadratic in the number of weeks.
    """
    weeks = stock_and_demand(menu, curves).select(
        "location",
        "product_count",
        col("stock_changes.minute").alias("change_minutes"),
        col("stock_changes.delta").alias("changes"),
        "demand_knots.*",
    )
    schema = (
        "location string, hour_of_week int, plain_share double, corrected_share double"
    )
    return (
        spread(weeks, ["location"])
        .groupBy("location")
        .applyInArrow(_compute_weekly_profile, schema)
    )


@sent_with_tasks
def _compute_weekly_profile(weeks: pa.Table) -> pa.Table:
    minutes = np.arange(MINUTES_PER_WEEK)
    demand_sum, ratio_sum, weighted_sum = np.zeros((3, MINUTES_PER_WEEK))
    for row, product_count in enumerate(weeks["product_count"].to_pylist()):
        x, y, change_minutes, changes = (
            weeks[name][row].values.to_numpy()
            for name in ["x", "y", "change_minutes", "changes"]
        )
        demand = np.interp(minutes, x, y)
        demand_sum += demand
        if product_count:
            ratio = (
                np.bincount(change_minutes, changes, MINUTES_PER_WEEK).cumsum()
                / product_count
            )
            ratio_sum += ratio
            weighted_sum += ratio * demand
    uncorrected = demand_sum / len(weeks)
    corrected = np.divide(
        weighted_sum, ratio_sum, out=uncorrected.copy(), where=ratio_sum > 0
    )
    return pa.table(
        {
            "location": pa.repeat(weeks["location"][0], HOURS_PER_WEEK),
            "hour_of_week": np.arange(HOURS_PER_WEEK, dtype=np.int32),
            "plain_share": _hourly_shares(uncorrected),
            "corrected_share": _hourly_shares(corrected),
        }
    )


def _hourly_shares(demand: np.ndarray) -> pa.Array:
    """Return each hour's share of weekly demand, or all nulls if the total is not positive."""
    hourly_demand = demand.reshape(HOURS_PER_WEEK, -1).sum(axis=1)
    total = hourly_demand.sum()
    return (
        pa.array(hourly_demand / total)
        if total > 0
        else pa.nulls(HOURS_PER_WEEK, pa.float64())
    )
