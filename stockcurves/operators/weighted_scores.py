"""Score variants that weight products by popularity, category or daily menu."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    when,
)

from stockcurves.functions.calendar import every
from stockcurves.functions.knots import in_stock_intervals
from stockcurves.operators.attach import referenced_inventory, offered_inventory
from stockcurves.operators.balance import skew_join
from stockcurves.operators.catalogue import with_category
from stockcurves.operators.feeds import clean_purchases, hourly_units
from stockcurves.operators.location_weeks import (
    scored_weeks,
    stock_and_demand,
    with_demand,
)
from stockcurves.operators.running_demand import (
    demand_between,
    running_demand,
    sales_share_between,
    with_running_sales,
)
from stockcurves.operators.timeline import sum_stock_changes, aggregate_weekly_totals
from stockcurves.schemas import LOCATION_WEEK, MINUTES_PER_DAY, SHELF

# A day with less than this share of the week's demand has no meaningful score.
MIN_DAILY_DEMAND = 1e-6

LOCATION_CATEGORY = ["location", "category"]


def popularity_weighted_scores(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute scores with each curve weighted by its product's total units sold at the location.

    ``weighted_score`` is null if none of a location-week's products has any sales.
    """
    units_sold = (
        clean_purchases(purchases)
        .groupBy(*SHELF)
        .agg(F.sum("quantity").alias("weight"))
    )
    weighted_curves = skew_join(referenced_inventory(menu, curves), units_sold, SHELF)
    stock = sum_stock_changes(
        weighted_curves, LOCATION_WEEK, weight="weight", sums=["weight"]
    )
    weeks = (
        scored_weeks(menu, curves)
        .join(stock, LOCATION_WEEK, "left")
        .withColumn("stock_changes", coalesce("stock_changes", array()))
    )
    return aggregate_weekly_totals(with_demand(weeks, curves)).selectExpr(
        *LOCATION_WEEK,
        "coalesce(weight, 0) AS total_weight",
        "demand_in_stock / weight AS weighted_score",
    )


def category_demand_profiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by location, category and hour of the week across all weeks."""
    hourly_sales = hourly_units(
        with_category(clean_purchases(purchases), products), LOCATION_CATEGORY
    )
    category_window = Window.partitionBy(*LOCATION_CATEGORY)
    return hourly_sales.withColumn(
        "share", col("units") / F.sum("units").over(category_window)
    )


def category_scores(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Score each category in each scored location-week against its own hourly sales profile.

    ``category_score`` is null if the location has no sales in the category.
    """
    inventory = (
        referenced_inventory(menu, curves)
        .filter("product IS NOT NULL")
        .select(*LOCATION_WEEK, "product", in_stock_intervals().alias("stretches"))
    )
    sales = with_category(clean_purchases(purchases), products)
    return (
        with_running_sales(with_category(inventory, products), sales, LOCATION_CATEGORY)
        .selectExpr("*", "inline_outer(stretches)")
        .fillna({"from_minute": 0, "next_minute": 0})
        .groupBy(*LOCATION_WEEK, "category")
        .agg(
            count_distinct("product").alias("product_count"),
            F.sum(sales_share_between("from_minute", "next_minute")).alias("served"),
        )
        .join(scored_weeks(menu, curves), LOCATION_WEEK, "left_semi")
        .selectExpr("* EXCEPT (served)", "served / product_count AS category_score")
    )


def daily_menu_scores(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Score each day using the products on that day's menu, normalized by that day's demand."""
    inventory = offered_inventory(menu, curves).select(
        *LOCATION_WEEK,
        "product",
        "offered_days",
        in_stock_intervals().alias("stretches"),
    )
    weeks = stock_and_demand(menu, curves).withColumn("cuts", every(MINUTES_PER_DAY))
    served_demand = when(
        expr("since < until"), demand_between("since", "until")
    ).otherwise(0)
    return (
        skew_join(inventory, running_demand(weeks), LOCATION_WEEK)
        .selectExpr("*", "explode(offered_days) AS day")
        .selectExpr("*", "inline_outer(stretches)")
        .selectExpr(
            "*",
            f"day * {MINUTES_PER_DAY} AS day_start",
            f"day_start + {MINUTES_PER_DAY} AS day_end",
            "greatest(from_minute, day_start) AS since",
            "least(coalesce(next_minute, 0), day_end) AS until",
        )
        .groupBy(*LOCATION_WEEK, "day")
        .agg(
            count_distinct("product").alias("product_count"),
            F.sum(served_demand).alias("served"),
            any_value(demand_between("day_start", "day_end")).alias("demand"),
        )
        .filter("product_count > 0")
        .selectExpr(
            *LOCATION_WEEK,
            "date_add(week_start, day) AS service_date",
            "product_count",
            f"if(demand >= {MIN_DAILY_DEMAND}, served / demand / product_count, NULL) AS day_score",
        )
    )
