"""Size metrics for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count

from stockcurves.errors import require_columns
from stockcurves.schemas import MENU_ENTRY


def input_profile(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return one row of location, week, row, entry and knot counts. Null counts as a value."""
    by_location = (
        require_columns(menu, MENU_ENTRY, "menu")
        .groupBy(*MENU_ENTRY)
        .count()
        .groupBy("location")
        .agg(F.sum("count").alias("menu_rows"), count("*").alias("menu_entries"))
    )
    by_week = (
        require_columns(curves, ["week_start", "x"], "curves")
        .groupBy("week_start")
        .agg(count("*").alias("curve_rows"), F.sum(array_size("x")).alias("knots"))
    )
    sum_columns = ["menu_rows", "menu_entries", "curve_rows", "knots"]
    return by_location.unionByName(by_week, allowMissingColumns=True).selectExpr(
        "count(menu_rows) AS locations",
        "count(curve_rows) AS weeks",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in sum_columns),
    )


def count_locations_and_weeks(menu: DataFrame, curves: DataFrame) -> tuple[int, int]:
    """Count locations and weeks as in :func:`input_profile`, reading only one column per table."""
    locations = menu.selectExpr("true AS in_menu", "location")
    weeks = curves.selectExpr("false AS in_menu", "week_start")
    distinct_values = locations.unionByName(weeks, allowMissingColumns=True).distinct()
    return tuple(
        distinct_values.selectExpr("count_if(in_menu)", "count_if(NOT in_menu)").first()
    )
