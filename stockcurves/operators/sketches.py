"""Approximate distinct counts, quantiles and heavy hitters from fixed-size, bounded-error sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from stockcurves.errors import require_columns
from stockcurves.functions.knots import stockout_stretches
from stockcurves.operators.catalogue import with_category
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import scored_inventory
from stockcurves.operators.purchases import with_ratio
from stockcurves.schemas import (
    GOOD_SERVICE_THRESHOLD,
    LOCATION_WEEK,
    MENU_ENTRY,
    SCORES,
)

MEASURES = ["locations", "products", "location_products", "menu_entries", "curve_ids"]

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def approx_input_profile(
    menu: DataFrame, curves: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimate distinct counts for ``MEASURES`` in a single pass that shuffles only sketches.

    ``relative_error`` is the relative standard deviation of each estimate. Row order and duplicate
    rows do not affect the estimates.
    """
    entry_hash_args = ", ".join(f"{name}, {name} IS NULL" for name in MENU_ENTRY)
    menu_items = require_columns(menu, MENU_ENTRY, "menu").selectExpr(f"""stack(4,
            'locations', if(location IS NULL, NULL, xxhash64(location)),
            'products', if(product IS NULL, NULL, xxhash64(product)),
            'location_products',
                if(location IS NULL OR product IS NULL, NULL, xxhash64(location, product)),
            'menu_entries', xxhash64({entry_hash_args})) AS (measure, item)""")
    curve_items = require_columns(curves, ["curve_id"], "curves").selectExpr(
        "'curve_ids' AS measure", "curve_id AS item"
    )
    placeholder_rows = menu.sparkSession.range(1, numPartitions=1).select(
        explode(lit(MEASURES)), lit(None)
    )
    return (
        menu_items.union(curve_items)
        .union(placeholder_rows)
        .groupBy("measure")
        .agg(approx_count_distinct("item", relative_error).alias("estimate"))
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each week's p10, p50 and p90 scores, with a rank error of 1 / ``accuracy``."""
    return (
        require_columns(scores, SCORES.names, "scores")
        .groupBy("week_start")
        .agg(
            count("*").alias("locations"),
            percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("p"),
        )
        .selectExpr(
            "week_start", "locations", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
        )
    )


def approx_stockout_durations(
    menu: DataFrame, curves: DataFrame, products: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 stock-out durations by category, with rank error 1 / ``accuracy``."""
    inventory = scored_inventory(menu, curves).select("product", "flips")
    duration = expr("next_minute - from_minute")
    return (
        with_category(inventory, products)
        .select("category", inline(stockout_stretches()))
        .groupBy("category")
        .agg(
            count("*").alias("intervals"),
            percentile_approx(duration, [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "category", "intervals", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_customers_affected(
    menu: DataFrame, curves: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Estimate distinct customers per week, and how many purchased while availability was poor.

    ``affected_to_date`` merges the weekly sketches, so its window processes only one row per week.
    """
    sales = clean_purchases(purchases).filter("badge_id IS NOT NULL")
    affected_badge = when(col("ratio") < GOOD_SERVICE_THRESHOLD, col("badge_id"))
    cumulative_window = Window.orderBy("week_start")
    weekly_sketches = (
        with_ratio(sales.select(*LOCATION_WEEK, "x", "badge_id"), menu, curves)
        .filter("ratio IS NOT NULL")
        .groupBy("week_start")
        .agg(
            hll_sketch_agg("badge_id", SKETCH_BITS).alias("customers"),
            hll_sketch_agg(affected_badge, SKETCH_BITS).alias("affected"),
        )
        .withColumn(
            "affected_to_date", hll_union_agg("affected").over(cumulative_window)
        )
    )
    sketch_columns = ["customers", "affected", "affected_to_date"]
    return weekly_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def approx_popular_products(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of all units sold, using frequent-items sketches.

    No product below half the threshold is reported, and the error is at most a fifth of it. The
    sketch counts rows, not quantities, so there is one sketch per bit of the quantity: a purchase
    of 5 is counted once in the sketch with weight 1 and once in the sketch with weight 4.
    """
    max_items = round(50 / min_share)
    bit_positions = "explode(sequence(0, int(log2(quantity + 0.5D)))) AS digit"
    sketches = (
        clean_purchases(purchases)
        .selectExpr("product", "quantity", bit_positions)
        .filter("getbit(quantity, digit) = 1")
        .groupBy(expr("1L << digit AS worth"))
        .agg(
            count("*").alias("purchases"),
            expr(f"approx_top_k(product, {max_items}, {max_items}) AS frequent"),
        )
    )
    return (
        sketches.selectExpr(
            "sum(worth * purchases) AS total_units",
            "collect_list(struct(worth, frequent)) AS digits",
        )
        .selectExpr("total_units", "inline(digits)")
        .selectExpr("total_units", "worth", "inline(frequent)")
        .groupBy(col("item").alias("product"), "total_units")
        .agg(expr("sum(worth * count) AS estimated_units"))
        .filter(col("estimated_units") >= col("total_units") * (0.75 * min_share))
        .select("product", "estimated_units", "total_units")
    )
