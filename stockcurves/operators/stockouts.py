"""Shelf-level events: stock-outs, restocks and stock mismatches at week boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockcurves.functions.knots import stockout_stretches
from stockcurves.functions.scores import round_for_determinism
from stockcurves.operators.attach import referenced_inventory
from stockcurves.operators.balance import skew_join
from stockcurves.operators.location_weeks import scored_inventory, stock_and_demand
from stockcurves.operators.running_demand import demand_between, running_demand
from stockcurves.schemas import (
    DAYS_PER_WEEK,
    INVENTORY_ID,
    LOCATION_WEEK,
    SHELF,
    SHELF_WEEK,
)
from stockcurves.workspace import checkpointed

_INVENTORY_CURVE_KEY = [*LOCATION_WEEK, "product", INVENTORY_ID]


def stockout_demand(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return each scored curve's stock-outs ``[from_minute, next_minute)`` with ``missed_demand``.

    ``earlier_demand`` is the week's cumulative demand before the stock-out. ``is_first`` flags one
    row per curve. A curve with no stock-outs has only that row, with null stock-out columns.
    """
    inventory = referenced_inventory(menu, curves).withColumn(
        "outs", stockout_stretches()
    )
    return (
        skew_join(
            inventory, running_demand(stock_and_demand(menu, curves)), LOCATION_WEEK
        )
        .selectExpr("*", "posexplode_outer(outs) AS (number, stretch)")
        .withColumn("earlier_demand", demand_between("0", "stretch.from_minute"))
        .withColumn(
            "missed_demand",
            demand_between("stretch.from_minute", "stretch.next_minute"),
        )
        .selectExpr(
            *_INVENTORY_CURVE_KEY,
            "product_count",
            "demand_total",
            "coalesce(number, 0) = 0 AS is_first",
            "stretch.*",
            "earlier_demand",
            "missed_demand",
        )
    )


def stockout_intervals(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return each curve's out-of-stock intervals with the share of demand missed in each."""
    return (
        stockout_demand(menu, curves)
        .filter("from_minute IS NOT NULL")
        .withColumn("missed_demand", round_for_determinism("missed_demand"))
        .selectExpr(
            *_INVENTORY_CURVE_KEY,
            "from_minute",
            "next_minute - 1 AS to_minute",
            "missed_demand",
        )
    )


def product_score_loss(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Sum the score lost to stock-outs for each product across all locations."""
    return (
        stockout_demand(menu, curves)
        .filter("product IS NOT NULL")
        .groupBy("product")
        .agg(
            expr("count_if(is_first) AS curve_count"),
            expr("count(DISTINCT location) AS locations"),
            expr("coalesce(sum(next_minute - from_minute), 0) AS minutes_out"),
            expr("coalesce(sum(missed_demand / product_count), 0) AS score_loss"),
        )
        .withColumn("score_loss", round_for_determinism("score_loss"))
    )


def restock_cycles(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return each restock (known stock increasing to at least one unit) and the next stock-out.

    ``sold_out_minute`` is null if the next restock or the end of the week came first.
    """
    event_indexes = """filter(
        sequence(0, size(knots.y)),
        i -> get(knots.y, i) < 1 OR get(knots.y, i) > get(knots.y, i - 1))"""
    return (
        scored_inventory(menu, curves)
        .selectExpr(*_INVENTORY_CURVE_KEY, "knots", f"{event_indexes} AS events")
        .selectExpr("*", "posexplode_outer(events) AS (event, i)")
        .withColumn("next", expr("get(events, event + 1)"))
        .filter("get(knots.y, i) >= 1")
        .selectExpr(
            *_INVENTORY_CURVE_KEY,
            "knots.x[i] AS restock_minute",
            "knots.y[i - 1] AS stock_before",
            "knots.y[i] AS stock_after",
            "if(knots.y[next] < 1, knots.x[next], NULL) AS sold_out_minute",
        )
    )


def week_boundary_mismatches(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Find curves whose opening stock differs from the shelf's closing stock in the previous week.

    A shelf may have many curves in a week. To limit join fan-out, each is first compared with the
    previous week's distinct closing levels, so only mismatched curve pairs are produced.
    """
    boundary_stock = checkpointed(
        scored_inventory(menu, curves)
        .filter("product IS NOT NULL")
        .selectExpr(
            *_INVENTORY_CURVE_KEY,
            "if(get(knots.x, 0) = 0, knots.y[0], NULL) AS opening_stock",
            "try_element_at(knots.y, -1) AS closing_stock",
        )
    )
    previous_week = boundary_stock.selectExpr(
        *SHELF,
        f"date_add(week_start, {DAYS_PER_WEEK}) AS week_start",
        f"{INVENTORY_ID} AS previous_curve_id",
        "closing_stock",
    )
    join_keys = [*SHELF_WEEK, "closing_stock"]
    closing_levels = previous_week.select(join_keys).distinct()
    joined = skew_join(boundary_stock.drop("closing_stock"), closing_levels, SHELF_WEEK)
    return skew_join(
        joined.filter("closing_stock != opening_stock"), previous_week, join_keys
    ).select(
        *SHELF_WEEK, "previous_curve_id", INVENTORY_ID, "closing_stock", "opening_stock"
    )
