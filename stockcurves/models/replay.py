"""Backtest restock plans by replaying their orders against historical purchases."""

from collections import deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, inline

from stockcurves.errors import require_columns
from stockcurves.functions.vectorised import sent_with_tasks
from stockcurves.operators.attach import referenced_inventory
from stockcurves.operators.balance import collect_by, skew_join
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import (
    location_weeks,
    filter_scorable,
    with_demand,
    filter_to_location_weeks,
)
from stockcurves.operators.timeline import sum_stock_changes, aggregate_weekly_totals
from stockcurves.schemas import (
    CAPACITIES,
    LAST_MINUTE,
    LOCATION_WEEK,
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
    ORDERS,
    PROFILE_ID,
    RESTOCK_TERMS,
    SHELF,
    SHELF_LIVES,
    SHELF_WEEK,
)
from stockcurves.workspace import checkpointed

_PLAN_WEEK_KEY = ["plan", *LOCATION_WEEK]


def replay_orders(
    orders: DataFrame,
    menu: DataFrame,
    curves: DataFrame,
    purchases: DataFrame,
    capacities: DataFrame,
    shelf_lives: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Compute visits, cost, sales, waste and score for each plan and scored location-week.

    Only locations with valid ``terms`` are included. Shelves start each week empty. Within each
    minute, expired units are removed, then orders restock up to capacity, then purchases consume
    the oldest units (FIFO). Orders with no matching shelf-week, an out-of-range minute or a
    non-positive quantity are ignored.
    """
    orders = require_columns(orders, ORDERS.names, "orders").filter("plan IS NOT NULL")
    weeks = checkpointed(
        filter_scorable(location_weeks(menu, curves))
        .select(*LOCATION_WEEK, PROFILE_ID, "product_count")
        .join(filter_valid_terms(terms), "location")
    )
    shelves = (
        filter_to_location_weeks(referenced_inventory(menu, curves), weeks)
        .select(*SHELF_WEEK)
        .distinct()
    )
    valid_orders = orders.filter(f"quantity > 0 AND minute BETWEEN 0 AND {LAST_MINUTE}")
    order_events = _units_by_minute(
        valid_orders.dropDuplicates(["order_id"]), "delivered", "plan"
    )
    deliveries = checkpointed(order_events.join(shelves, SHELF_WEEK))
    sales = clean_purchases(purchases).withColumnRenamed("x", "minute")
    events = deliveries.join(_units_by_minute(sales, "wanted"), SHELF_WEEK, "left")
    outcomes = with_shelf_limits(events, capacities, shelf_lives).mapInArrow(
        _replay_shelves,
        "plan string, location string, product string, week_start date, "
        "flips array<int>, units_sold long, units_wasted long",
    )
    stock = sum_stock_changes(
        outcomes, _PLAN_WEEK_KEY, sums=["units_sold", "units_wasted"]
    )
    delivery_totals = collect_by(
        deliveries.select(*_PLAN_WEEK_KEY, inline("delivered")),
        _PLAN_WEEK_KEY,
        "bigint(size(collect_set(minute))) AS visits",
        "sum(units) AS ordered",
    )
    plan_weeks = (
        weeks.withColumn("plans", orders.agg(collect_set("plan")).scalar())
        .selectExpr("* EXCEPT (plans)", "explode(plans) AS plan")
        .join(stock.drop("product_count"), _PLAN_WEEK_KEY, "left")
        .join(delivery_totals, _PLAN_WEEK_KEY, "left")
        .withColumn("stock_changes", coalesce("stock_changes", array()))
    )
    return aggregate_weekly_totals(with_demand(plan_weeks, curves)).selectExpr(
        *_PLAN_WEEK_KEY,
        "coalesce(visits, 0) AS visits",
        "coalesce(visits * visit_cents + ordered * unit_cents, 0) AS cost_cents",
        "coalesce(units_sold, 0) AS units_sold",
        "coalesce(units_wasted, 0) AS units_wasted",
        "score",
    )


def filter_valid_terms(terms: DataFrame) -> DataFrame:
    """Keep the locations whose visit cost, unit cost and shelf budget are all positive."""
    terms = require_columns(terms, RESTOCK_TERMS.names, "restock terms")
    return terms.filter("visit_cents > 0 AND unit_cents > 0 AND shelf_budget_cents > 0")


def with_shelf_limits(
    shelves: DataFrame, capacities: DataFrame, shelf_lives: DataFrame
) -> DataFrame:
    """Add the maximum ``capacity`` (at least 1) and shelf ``life`` in minutes (at most a week)."""
    max_capacities = (
        require_columns(capacities, CAPACITIES.names, "capacities")
        .groupBy(*SHELF)
        .agg(F.max("capacity").alias("capacity"))
    )
    shelf_lives = require_columns(shelf_lives, SHELF_LIVES.names, "shelf lives").filter(
        "life_hours > 0"
    )
    return skew_join(
        shelves.join(max_capacities, SHELF, "left"), shelf_lives, ["product"], "left"
    ).selectExpr(
        *shelves.columns,
        "greatest(capacity, 1) AS capacity",
        f"int(least(life_hours * {MINUTES_PER_HOUR}L, {MINUTES_PER_WEEK})) AS life",
    )


def _units_by_minute(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    """Collect per-minute totals (at most 10,080) into array ``name`` by shelf-week and ``keys``."""
    totals = rows.groupBy(*keys, *SHELF_WEEK, "minute").agg(
        F.sum("quantity").alias("units")
    )
    collect_sql = f"collect_list(struct(minute, units)) AS {name}"
    return collect_by(
        totals.repartition(*SHELF_WEEK), [*keys, *SHELF_WEEK], collect_sql
    )


def _as_dicts(events: pa.ListArray) -> Iterator[dict[int, int]]:
    """Convert each list to ``{minute: units}``. Columnar conversion is far faster than row-wise."""
    pairs = zip(*(column.to_numpy().tolist() for column in events.flatten().flatten()))
    counts = events.value_lengths().fill_null(0).to_numpy().tolist()
    return (dict(islice(pairs, count)) for count in counts)


@sent_with_tasks
def _replay_shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        events = (_as_dicts(batch[name]) for name in ["delivered", "wanted"])
        limits = (batch[name].to_numpy().tolist() for name in ["capacity", "life"])
        transitions, sold, wasted = zip(*map(_replay_shelf, *events, *limits))
        yield (
            batch.select(["plan", *SHELF_WEEK])
            .append_column("flips", pa.array(transitions, pa.list_(pa.int32())))
            .append_column("units_sold", pa.array(sold))
            .append_column("units_wasted", pa.array(wasted))
        )


def _replay_shelf(
    supply: dict[int, int], demand: dict[int, int], capacity: int, life: int
) -> tuple[list[int], int, int]:
    """Return the minutes of alternating in-stock/stock-out transitions, units sold and wasted.

    Inventory is FIFO, so cumulative inflow and outflow are enough to track the shelf's state.
    """
    expiries = {minute + life for minute in supply if minute + life <= LAST_MINUTE}
    inflow = outflow = sold = 0
    delivery_end_offsets, transitions = deque(), []
    for minute in sorted({*supply, *demand, *expiries}):
        if minute in expiries:
            outflow = max(outflow, delivery_end_offsets.popleft())
        if minute in supply:
            inflow = min(inflow + supply[minute], outflow + capacity)
            delivery_end_offsets.append(inflow)
        fulfilled = min(demand.get(minute, 0), inflow - outflow)
        outflow = outflow + fulfilled
        sold = sold + fulfilled
        if (inflow > outflow) != len(transitions) % 2:
            transitions.append(minute)
    return transitions, sold, outflow - sold
