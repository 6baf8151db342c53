"""Plan extra restock visits by simulating them against historical weeks.

A visit tops up shelves within their free capacity. The extra units remain until the next regular
restock and are sold only if the regular stock runs out first. Customers arrive as a Poisson
process at the shelf's in-stock sales rate. An early visit has little free capacity to fill and a
late one recovers few lost sales, so the best hour varies by location. Demand is assumed to be
uniform within each hour.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from stockcurves.functions.scores import round_for_determinism
from stockcurves.functions.vectorised import sent_with_tasks, to_lists, to_matrix
from stockcurves.models.shapes import weekly_shapes
from stockcurves.operators.balance import skew_join, spread
from stockcurves.operators.catalogue import with_product_attributes
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import filter_to_location_weeks
from stockcurves.operators.shelves import shelf_stock
from stockcurves.schemas import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    LOCATION_WEEK,
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
    SHELF,
    SHELF_WEEK,
)
from stockcurves.workspace import checkpointed

Batches = Iterator[pa.RecordBatch]

# Prior for a shelf's sales rate: one unit sold in 0.2 weeks.
PRIOR_UNITS, PRIOR_WEEKS = 1.0, 0.2

_SHELVES_PER_GROUP = 64
_GROUP_KEY = ["location", "group"]


def restock_plan(
    menu: DataFrame,
    curves: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    visits_per_week: int = 3,
    visit_hours: Iterable[int] = range(HOURS_PER_WEEK),
    least_sale_chance: float = 0.1,
) -> DataFrame:
    """Plan the visits with the highest expected score gain per location, at most one per day.

    Visits are selected greedily from ``visit_hours`` (hours of the week). Each is credited only
    with stock-outs not covered by a previously selected visit. A unit is restocked if its
    probability of selling is at least ``least_sale_chance``.

    Returns one row per visit and product to restock, for the products in the location's latest
    scored week. A product that needs no restocking has one row with quantity 0 and a null time.
    """
    groups = checkpointed(shelf_histories(menu, curves, purchases))
    schedule = groups.selectExpr(
        "location", "CAST(array() AS ARRAY<INT>) AS visits"
    ).distinct()
    for _ in range(visits_per_week):
        gains = _with_visits(groups, schedule).mapInArrow(
            partial(_gains_by_hour, least_sale_chance),
            "location string, visits array<int>, gains array<double>",
        )
        schedule = checkpointed(_with_best_visit(gains, list(visit_hours)))
    plan = _with_visits(groups, schedule).mapInArrow(
        partial(_compute_top_ups, least_sale_chance),
        "location string, product string, visit long, quantity long, sales double, gain double",
    )
    return with_product_attributes(
        plan, products, "category", "price_cents"
    ).selectExpr(
        *SHELF,
        "category",
        f"int(visit DIV {HOURS_PER_DAY}) AS day_index",
        f"int(visit % {HOURS_PER_DAY}) AS hour_of_day",
        "quantity",
        "sales AS expected_units_sold",
        "sales * price_cents AS expected_revenue_cents",
        "gain AS expected_score_gain",
    )


def shelf_histories(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Bucket active ``shelves`` into small groups, each with its location's weekly ``demand``.

    Each shelf has an array of ``weeks``, bounded in size by the number of calendar weeks. Weekly
    demand data is several times larger than a shelf's stock data, so it is stored once per group.
    """
    stock = checkpointed(shelf_stock(menu, curves).drop("flips"))
    demand = checkpointed(
        stock.groupBy(*LOCATION_WEEK)
        .agg(count("*").alias("product_count"))
        .join(weekly_shapes(menu, curves).filter("shape IS NOT NULL"), LOCATION_WEEK)
    )
    sales = (
        clean_purchases(purchases)
        .groupBy(*SHELF_WEEK)
        .agg(F.sum("quantity").alias("units"))
    )
    week_sql = "struct(week_start, knots.x, knots.y, coalesce(units, 0) AS units)"
    shelves = (
        filter_to_location_weeks(stock.join(sales, SHELF_WEEK, "left"), demand)
        .groupBy(*SHELF)
        .agg(
            expr(f"collect_list({week_sql}) AS weeks"),
            F.max("week_start").alias("week_start"),
        )
    )
    latest_weeks = demand.groupBy("location").agg(
        F.max("week_start").alias("week_start"),
        expr(
            f"ceil(max_by(product_count, week_start) / {_SHELVES_PER_GROUP}) AS groups"
        ),
    )
    groups = (
        skew_join(shelves, latest_weeks, LOCATION_WEEK)
        .groupBy("location", expr("pmod(xxhash64(product), groups)").alias("group"))
        .agg(expr("collect_list(struct(product, weeks)) AS shelves"))
    )
    weekly_demand = expr(
        "collect_list(struct(week_start, shape, product_count)) AS demand"
    )
    return skew_join(
        groups, demand.groupBy("location").agg(weekly_demand), ["location"]
    )


def _with_visits(groups: DataFrame, schedule: DataFrame) -> DataFrame:
    """Repartition the groups evenly and join the ``visits`` scheduled for each location."""
    visits = skew_join(groups.select(*_GROUP_KEY), schedule, ["location"])
    return spread(groups, _GROUP_KEY).join(visits.hint("shuffle_hash"), _GROUP_KEY)


def _with_best_visit(gains: DataFrame, hours: list[int]) -> DataFrame:
    """Append the highest-gain candidate in ``hours`` to each location's ``visits``.

    An hour is eligible only if its gain is positive and its day has no visit yet.
    """
    day_is_free = (
        f"forall(visits, v -> v DIV {HOURS_PER_DAY} != hour DIV {HOURS_PER_DAY})"
    )
    is_eligible = col("hour").isin(hours) & expr(day_is_free) & (col("gain") > 0)
    best_hour = F.min(when(is_eligible, struct(-col("gain"), "hour")))["hour"]
    return (
        gains.selectExpr("location", "visits", "posexplode(gains) AS (hour, gain)")
        .groupBy("location", "visits", "hour")
        .agg(round_for_determinism(F.sum("gain")).alias("gain"))
        .groupBy("location", "visits")
        .agg(best_hour.alias("best"))
        .selectExpr("location", "array_compact(array_append(visits, best)) AS visits")
    )


class _VisitSimulation:
    """Simulates restock visits to one shelf, using matrices indexed by week and visit hour."""

    def __init__(
        self, weeks: pa.StructArray, demand: pa.StructArray, least_sale_chance: float
    ):
        self._least_chance = least_sale_chance
        demand = demand.take(
            pc.index_in(weeks.field("week_start"), demand.field("week_start"))
        )
        shapes = to_matrix(demand.field("shape"), HOURS_PER_WEEK)
        cycles, stock, missed_demand, fill_rates = zip(
            *map(_simulate_week, weeks, shapes)
        )
        levels = weeks.field("y")
        units = weeks.field("units")
        product_counts = demand.field("product_count")
        rate = (units.to_numpy().sum() + PRIOR_UNITS) / (
            max(sum(fill_rates), 0) + PRIOR_WEEKS
        )
        self._cycles = np.array(cycles)
        self._room = max(levels.flatten().to_numpy().max(), 1) - np.array(stock)
        self._customers = rate * np.maximum(missed_demand, 0)
        self._gain_per_sale = 1 / (rate * product_counts.to_numpy() * len(weeks))

    def outcomes(self, hours: slice = slice(None)) -> np.ndarray:
        """Return the restock quantity, expected sales and score gain for each visit hour.

        The nth unit sells if at least n customers arrive. This tail probability is one minus a
        cumulative sum of Poisson terms, computed in log space to avoid overflow for large means.
        """
        customers = self._customers[:, hours]
        free_capacity = self._room[:, hours]
        totals = np.zeros((3, customers.shape[1]))
        log_mean = np.log(
            customers, out=np.full_like(customers, -np.inf), where=customers > 0
        )
        tail_probs = -np.expm1(-customers)
        for unit in range(1, free_capacity.max() + 1):
            sale_probs = np.where(free_capacity >= unit, np.maximum(tail_probs, 0), 0)
            sales = sale_probs.mean(axis=0)
            is_eligible = (sales >= self._least_chance) & (sales > 1e-12)
            if not is_eligible.any():
                break
            totals += is_eligible * np.array(
                [is_eligible, sales, self._gain_per_sale @ sale_probs]
            )
            tail_probs -= np.exp(unit * log_mean - customers - math.lgamma(unit + 1))
        return totals

    def make_visit(self, hour: int) -> tuple[int, float, float]:
        """Return a visit's outcome and clear the stock-outs it covers to avoid double counting."""
        quantity, sales, gain = self.outcomes(slice(hour, hour + 1))[:, 0]
        if quantity:
            is_covered = (self._cycles == self._cycles[:, [hour]]) & (
                self._room[:, [hour]] > 0
            )
            self._customers[is_covered] = 0
        return int(quantity), sales, gain


def _simulate_week(
    week: pa.StructScalar, shape: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return each hour's restock cycle index, stock level and missed demand until the next restock.

    Also returns the fill rate: the share of weekly demand that occurred while in stock.
    """
    minutes, levels = (week[name].values.to_numpy() for name in ["x", "y"])
    hour_boundaries = np.arange(0, MINUTES_PER_WEEK + 1, MINUTES_PER_HOUR)
    breakpoints = np.union1d(minutes, hour_boundaries)
    stock = levels[np.searchsorted(minutes, breakpoints[:-1], side="right") - 1]
    demand = (
        shape[breakpoints[:-1] // MINUTES_PER_HOUR]
        * np.diff(breakpoints)
        / MINUTES_PER_HOUR
    )
    cumulative_missed = np.append(0, np.cumsum(demand * (stock < 1)))

    restock_indices = np.append(np.flatnonzero(np.diff(stock) > 0) + 1, len(stock))
    visit_indices = np.searchsorted(breakpoints, hour_boundaries[:-1])
    cycles = np.searchsorted(restock_indices, visit_indices, side="right")
    missed_demand = (
        cumulative_missed[restock_indices[cycles]] - cumulative_missed[visit_indices]
    )
    return cycles, stock[visit_indices], missed_demand, 1 - cumulative_missed[-1]


def _simulate_shelves(
    batch: pa.RecordBatch, least_sale_chance: float
) -> Iterator[tuple[int, str, _VisitSimulation, list[tuple]]]:
    """Apply the scheduled visits and yield (row index, product, simulation, outcomes) per shelf."""
    groups = zip(batch["shelves"], batch["demand"], batch["visits"].to_pylist())
    for row_index, (shelves, demand, visits) in enumerate(groups):
        for shelf in shelves:
            simulation = _VisitSimulation(
                shelf["weeks"].values, demand.values, least_sale_chance
            )
            visit_outcomes = [(hour, *simulation.make_visit(hour)) for hour in visits]
            yield row_index, shelf["product"].as_py(), simulation, visit_outcomes


@sent_with_tasks
def _gains_by_hour(least_sale_chance: float, batches: Batches) -> Batches:
    for batch in batches:
        gains = np.zeros((len(batch), HOURS_PER_WEEK))
        for row_index, _, simulation, _ in _simulate_shelves(batch, least_sale_chance):
            gains[row_index] += simulation.outcomes()[2]
        yield batch.select(["location", "visits"]).append_column(
            "gains", to_lists(gains)
        )


@sent_with_tasks
def _compute_top_ups(least_sale_chance: float, batches: Batches) -> Batches:
    for batch in batches:
        top_ups = []
        for row_index, product, _, visit_outcomes in _simulate_shelves(
            batch, least_sale_chance
        ):
            restocks = [visit for visit in visit_outcomes if visit[1]] or [
                (None, 0, 0.0, 0.0)
            ]
            top_ups += [(row_index, product, *visit) for visit in restocks]
        row_indices, products, hours, *outcomes = map(list, zip(*top_ups))
        yield pa.record_batch(
            [
                batch["location"].take(row_indices),
                products,
                pa.array(hours, pa.int64()),
                *outcomes,
            ],
            [*SHELF, "visit", "quantity", "sales", "gain"],
        )
