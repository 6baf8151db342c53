"""Join and reconcile purchases with recorded stock levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockcurves.functions.calendar import explode_interval_hours, hour_index
from stockcurves.functions.knots import stock_deltas
from stockcurves.operators.attach import referenced_inventory
from stockcurves.operators.balance import collect_by, skew_join
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import (
    location_weeks,
    filter_scorable,
    scored_weeks,
    filter_to_location_weeks,
)
from stockcurves.operators.series import (
    stock_at_times,
    with_knot_points,
    with_time_points,
)
from stockcurves.operators.timeline import stock_steps
from stockcurves.schemas import LOCATION_WEEK, SHELF_WEEK
from stockcurves.workspace import checkpointed


def availability_at_purchase(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each valid purchase with the location ``ratio`` and product ``stock`` at that minute.

    Both are null if the location-week has no score.
    """
    sales = checkpointed(
        clean_purchases(purchases).select("purchase_id", *SHELF_WEEK, "x")
    )
    stock = stock_at_minutes(sales, referenced_inventory(menu, curves))
    enriched = with_ratio(
        skew_join(sales, stock, [*SHELF_WEEK, "x"], "left"), menu, curves
    )
    return enriched.selectExpr(
        "purchase_id",
        *LOCATION_WEEK,
        "x",
        "ratio",
        "if(ratio IS NULL, NULL, stock) AS stock",
    )


def with_ratio(df: DataFrame, menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the availability ``ratio`` at minute ``x``, or null if the location-week has no score.

    This is a range join binned by hour: each row joins only to the constant-ratio intervals that
    overlap its hour (at most 60), exactly one of which contains its minute.
    """
    weeks = filter_scorable(location_weeks(menu, curves))
    intervals = stock_steps(
        weeks.select(*LOCATION_WEEK, "product_count", "stock_changes")
    ).select(
        *LOCATION_WEEK,
        "from_minute",
        "next_minute",
        "ratio",
        explode_interval_hours().alias("hour"),
    )
    binned = df.withColumn("hour", hour_index("x"))
    return (
        skew_join(binned, intervals, [*LOCATION_WEEK, "hour"], "left")
        .filter("ratio IS NULL OR x >= from_minute AND x < next_minute")
        .select(*df.columns, "ratio")
    )


def stock_at_minutes(lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the maximum known ``stock`` for each distinct shelf and minute ``x`` in ``lookups``.

    A shelf may have several curves in a week. The requested minutes (at most 10,080) are collected
    into one array first, which avoids a many-to-many join between purchases and curves.
    """
    lookup_times = collect_by(
        lookups, SHELF_WEEK, "sort_array(collect_set(x)) AS times"
    )
    curves = with_knot_points(inventory.select(*SHELF_WEEK, "knots"))
    curves = skew_join(curves, with_time_points(lookup_times), SHELF_WEEK)
    return (
        stock_at_times(curves).groupBy(*SHELF_WEEK, "x").agg(F.max("y").alias("stock"))
    )


def stock_purchase_reconciliation(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Reconcile stock inflow and outflow with units bought, per shelf and scored week.

    ``unexplained`` units left the shelf without a sale: waste, theft or lost records. The stock
    columns are null for a product that was sold but has no curve.
    """
    stock_movements = (
        referenced_inventory(menu, curves)
        .filter("product IS NOT NULL")
        .withColumn("moves", stock_deltas())
        .selectExpr(
            *SHELF_WEEK,
            "aggregate(moves, 0D, (total, move) -> total + greatest(move, 0)) AS units_in",
            "aggregate(moves, 0D, (total, move) -> total + greatest(-move, 0)) AS units_out",
        )
    )
    sales = clean_purchases(purchases).select(*SHELF_WEEK, "quantity")
    shelf_totals = (
        stock_movements.unionByName(sales, allowMissingColumns=True)
        .groupBy(*LOCATION_WEEK, "product")
        .agg(
            F.sum("units_in").alias("units_in"),
            F.sum("units_out").alias("units_out"),
            expr("coalesce(sum(quantity), 0) AS units_bought"),
        )
        .withColumn("unexplained", expr("units_out - units_bought"))
    )
    return filter_to_location_weeks(shelf_totals, scored_weeks(menu, curves))
