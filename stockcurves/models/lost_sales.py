"""Estimate the units and revenue lost to stock-outs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from stockcurves.functions.calendar import every
from stockcurves.functions.knots import stockout_stretches
from stockcurves.operators.attach import offered_inventory
from stockcurves.operators.balance import skew_join
from stockcurves.operators.catalogue import with_product_attributes
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import stock_and_demand
from stockcurves.operators.running_demand import demand_between, running_demand
from stockcurves.schemas import LOCATION_WEEK, MINUTES_PER_DAY, SHELF, SHELF_WEEK

# Lower bound on in-stock time in the sales rate, which limits how far sales are extrapolated.
MIN_WEEKS_IN_STOCK = 0.2


def estimate_lost_sales(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``units_sold`` and ``units_lost`` for each shelf and scored week with demand.

    ``missed_share`` is the share of demand during stock-outs on days when the product was on the
    menu. It is converted to units using the shelf's in-stock sales rate across all weeks, so a
    shelf with no sales has no losses. Demand during stock-outs on other days is not counted as
    lost, and is reported separately as ``off_menu_share`` and ``off_menu_units``. Multiple curves
    for the same shelf are averaged.
    """
    sales = (
        clean_purchases(purchases)
        .groupBy(*SHELF_WEEK)
        .agg(F.sum("quantity").alias("units"))
    )
    shelf_window = Window.partitionBy(*SHELF)
    weeks_in_stock = F.sum(1 - col("missed_share") - col("off_menu_share")).over(
        shelf_window
    )
    rate = F.sum("units").over(shelf_window) / greatest(
        weeks_in_stock, lit(MIN_WEEKS_IN_STOCK)
    )
    shelves = (
        _stockout_demand_shares(menu, curves)
        .join(sales, SHELF_WEEK, "left")
        .fillna({"units": 0})
        .withColumn("rate", rate)
    )
    return with_product_attributes(shelves, products, "price_cents").selectExpr(
        *SHELF_WEEK,
        "units AS units_sold",
        "missed_share",
        "rate * missed_share AS units_lost",
        "units_lost * price_cents AS revenue_lost_cents",
        "off_menu_share",
        "rate * off_menu_share AS off_menu_units",
    )


def _stockout_demand_shares(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each shelf's share of weekly demand during stock-outs, on and off the menu."""
    weeks = stock_and_demand(menu, curves).withColumn("cuts", every(MINUTES_PER_DAY))
    demand = running_demand(weeks)
    daily_stockouts_sql = f"""flatten(transform(outs, out -> transform(
        sequence(int(out.from_minute DIV {MINUTES_PER_DAY}),
                 int((out.next_minute - 1) DIV {MINUTES_PER_DAY})),
        day -> struct(greatest(out.from_minute, day * {MINUTES_PER_DAY}) AS since,
                      least(out.next_minute, (day + 1) * {MINUTES_PER_DAY}) AS until,
                      array_contains(offered_days, day) AS offered))))"""
    inventory = (
        offered_inventory(menu, curves)
        .filter("product IS NOT NULL")
        .withColumn("outs", stockout_stretches())
        .selectExpr(*SHELF_WEEK, f"{daily_stockouts_sql} AS gaps")
    )

    def share_sql(condition: str) -> str:
        total = f"sum(if({condition}, missed / demand_total, 0))"
        return f"least(greatest({total} / count_if(coalesce(number, 0) = 0), 0), 1)"

    return (
        skew_join(inventory, demand.filter("demand_total > 0"), LOCATION_WEEK)
        .selectExpr("*", "posexplode_outer(gaps) AS (number, gap)")
        .withColumn("missed", demand_between("gap.since", "gap.until"))
        .groupBy(*SHELF_WEEK)
        .agg(
            expr(f"{share_sql('gap.offered')} AS missed_share"),
            expr(f"{share_sql('NOT gap.offered')} AS off_menu_share"),
        )
    )
