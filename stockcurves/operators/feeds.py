"""Build curves in the scoring input format from raw fridge readings and purchases."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
)

from stockcurves.errors import require_columns
from stockcurves.functions.calendar import (
    format_day,
    hour_index,
    trunc_to_hour,
    minute_of_week,
    trunc_to_week,
    count_whole_periods,
)
from stockcurves.operators.balance import collect_by, merge_by_minute, skew_join
from stockcurves.schemas import (
    CONSUMPTION,
    CURVES,
    INVENTORY,
    INVENTORY_ID,
    LAST_MINUTE,
    LOCATION_WEEK,
    MENU,
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
    PROFILE_ID,
    PURCHASES,
    SHELF,
    SHELF_WEEK,
)
from stockcurves.workspace import materialize

VALID_READING_CONDITION = """location IS NOT NULL AND product IS NOT NULL AND read_at IS NOT NULL
                    AND units IS NOT NULL"""
VALID_PURCHASE_CONDITION = """location IS NOT NULL AND product IS NOT NULL AND bought_at IS NOT NULL
                     AND quantity IS NOT NULL AND quantity > 0"""


def clean_readings(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and add ``week_start`` and minute ``x``. Duplicates are kept."""
    columns = ["reading_id", *SHELF, "read_at", "units"]
    valid_readings = require_columns(readings, columns, "readings").filter(
        VALID_READING_CONDITION
    )
    return with_week_and_minute(valid_readings, "read_at")


def clean_purchases(
    purchases: DataFrame,
    deduplicate: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Filter to valid purchases, deduplicate them, and add ``week_start`` and minute ``x``.

    Refunds and cancellations are excluded. If given, ``deduplicate`` replaces ``dropDuplicates``.
    """
    columns = [name for name in PURCHASES.names if name != "received_at"]
    valid_purchases = require_columns(purchases, columns, "purchases").filter(
        VALID_PURCHASE_CONDITION
    )
    key = ["purchase_id"]
    unique_purchases = (
        deduplicate(valid_purchases, key)
        if deduplicate
        else valid_purchases.dropDuplicates(key)
    )
    return with_week_and_minute(unique_purchases, "bought_at")


def with_week_and_minute(rows: DataFrame, timestamp_column: str) -> DataFrame:
    """Add ``week_start`` and the minute of the week ``x``, derived from ``timestamp_column``."""
    return rows.withColumns(
        {
            "week_start": trunc_to_week(timestamp_column),
            "x": minute_of_week(timestamp_column),
        }
    )


def inventory_curves_from_readings(readings: DataFrame) -> DataFrame:
    """Build one inventory curve per location, product and week that has a reading.

    If a week has no reading in its first minute, the shelf's previous reading is carried forward.
    """
    weeks = readings_by_week(clean_readings(readings))
    shelf_window = Window.partitionBy(*SHELF).orderBy("week_start")
    opening_units = lag(element_at("y", -1)).over(shelf_window)
    return add_week_boundary_knots(weeks.withColumn("opening_units", opening_units))


def readings_by_week(readings: DataFrame) -> DataFrame:
    """Collect the latest valid reading of each minute into arrays by shelf and week.

    The collecting task receives at most 10,080 rows per shelf-week, however often a shelf reports.
    """
    reading_structs = readings.selectExpr(
        *SHELF_WEEK, "x", "struct(read_at, reading_id, units) AS reading"
    )
    latest = merge_by_minute(reading_structs, SHELF_WEEK, "max(reading) AS reading")
    knots = latest.selectExpr(*SHELF_WEEK, "x", "double(reading.units) AS y")
    weeks = collect_by(
        knots, SHELF_WEEK, "sort_array(collect_list(struct(x, y))) AS knots"
    )
    return weeks.select(*SHELF_WEEK, "knots.x", "knots.y")


def add_week_boundary_knots(weeks: DataFrame) -> DataFrame:
    """Add missing boundary knots: ``opening_units`` at the start and the last value at the end."""
    start_padding = "int(x[0] > 0)"
    end_padding = f"int(element_at(x, -1) < {LAST_MINUTE})"
    return weeks.selectExpr(
        *SHELF_WEEK,
        f"array_repeat(0, {start_padding}) || x || array_repeat({LAST_MINUTE}, {end_padding}) AS x",
        f"""array_repeat(double(opening_units), {start_padding}) || y
            || array_repeat(element_at(y, -1), {end_padding}) AS y""",
    )


def consumption_curves_from_purchases(purchases: DataFrame) -> DataFrame:
    """Return total ``units`` and a curve that sums to 1 for each location-week with a sale.

    The curve is constant within each hour, with knots at the hour's first and last minute.
    """
    hour_starts = range(0, MINUTES_PER_WEEK, MINUTES_PER_HOUR)
    knot_minutes_sql = ", ".join(
        f"{start}, {start + MINUTES_PER_HOUR - 1}" for start in hour_starts
    )
    return (
        hourly_units(clean_purchases(purchases), LOCATION_WEEK)
        .withColumn("sale", expr("struct(hour_of_week AS hour, units AS sold)"))
        .groupBy(*LOCATION_WEEK)
        .agg(
            F.sum("units").alias("units"),
            expr("sort_array(collect_list(sale)) AS sales"),
        )
        .selectExpr(
            *LOCATION_WEEK,
            "units",
            f"array({knot_minutes_sql}) AS x",
            f"""flatten(transform(sales, (sale, i) ->
                    array_repeat(0D, 2 * (sale.hour - coalesce(get(sales, i - 1).hour + 1, 0)))
                    || array_repeat(sale.sold / units / {MINUTES_PER_HOUR}, 2)))
                || array_repeat(0D, 2 * ({len(hour_starts) - 1} - element_at(sales, -1).hour)) AS y""",
        )
    )


def hourly_units(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the quantities of cleaned purchases as ``units`` by ``keys`` and ``hour_of_week``."""
    hour = hour_index("x").alias("hour_of_week")
    return sales.groupBy(*keys, hour).agg(F.sum("quantity").alias("units"))


def inputs_from_feeds(
    readings: DataFrame, purchases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the menu and curve tables from the raw feeds, generating new curve ids.

    The ids are materialized before either table is derived, so a task retry cannot give the same
    curve different ids in the two. A week with sales but no readings gets one menu row with a null
    product, which references its consumption curve.
    """
    inventory = inventory_curves_from_readings(readings).withColumn(
        "curve_type", lit(INVENTORY)
    )
    consumption = consumption_curves_from_purchases(purchases).select(
        *LOCATION_WEEK, "x", "y", lit(CONSUMPTION).alias("curve_type")
    )
    curves = inventory.unionByName(consumption, allowMissingColumns=True)
    curves_with_ids = materialize(
        curves.withColumn("curve_id", monotonically_increasing_id())
    )
    shelves = curves_with_ids.filter(col("curve_type") == INVENTORY).select(
        *SHELF_WEEK, col("curve_id").alias(INVENTORY_ID)
    )
    profiles = curves_with_ids.filter(col("curve_type") == CONSUMPTION).select(
        *LOCATION_WEEK, col("curve_id").alias(PROFILE_ID)
    )
    inventory_weeks = shelves.select(*LOCATION_WEEK).distinct()
    unmatched_profiles = profiles.join(inventory_weeks, LOCATION_WEEK, "left_anti")
    menu = (
        skew_join(shelves, profiles, LOCATION_WEEK, "left")
        .unionByName(unmatched_profiles, allowMissingColumns=True)
        .withColumn("menu_date", format_day("week_start"))
    )
    return menu.select(*MENU.names), curves_with_ids.select(*CURVES.names)


def find_reading_gaps(readings: DataFrame, least_hours: int = 24) -> DataFrame:
    """Find gaps of at least ``least_hours`` (1 or more) in each fridge's valid readings.

    Stock carried forward through a gap may be stale. An ongoing gap has a null ``next_read_at`` and
    is measured up to the latest ``received_at`` in the feed, which is unaffected by fridge clock
    skew. Readings are pre-aggregated to the first and last of each hour, so each location's window
    partition is bounded by the number of hours.
    """
    if least_hours < 1:
        raise ValueError("least_hours must be at least 1")
    valid_readings = clean_readings(readings)
    location_window = Window.partitionBy("location").orderBy("hour")
    max_received_at = require_columns(readings, ["received_at"], "readings").agg(
        F.max("received_at")
    )
    return (
        valid_readings.groupBy("location", trunc_to_hour("read_at").alias("hour"))
        .agg(F.min("read_at").alias("earliest"), F.max("read_at").alias("last_read_at"))
        .select(
            "location",
            "last_read_at",
            lead("earliest").over(location_window).alias("next_read_at"),
        )
        .withColumn("until", coalesce("next_read_at", max_received_at.scalar()))
        .withColumn(
            "hours", count_whole_periods("last_read_at", "until", MINUTES_PER_HOUR)
        )
        .filter(col("hours") >= least_hours)
        .drop("until")
    )
