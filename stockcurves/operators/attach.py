"""Join the menu to the curves it references.

An *entry* is a menu row without its date. Entries and curves are expected to match one to one, but
this is not enforced, so an id may appear in any number of rows on either side.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, first, when

from stockcurves.errors import require_columns
from stockcurves.functions.calendar import parse_day
from stockcurves.functions.knots import finite_or_null, clean_knots, stock_transitions
from stockcurves.functions.shape import has_known_type, is_valid_curve
from stockcurves.operators.balance import skew_join
from stockcurves.schemas import (
    CONSUMPTION,
    CURVE_KEY,
    CURVES,
    DAYS_PER_WEEK,
    INVENTORY,
    INVENTORY_ID,
    MENU_ENTRY,
    PROFILE_ID,
    SHELF,
)


def split_inventory_curves(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Join each menu entry to the inventory curves it references, without validation.

    ``one_to_one`` is false where the curve id occurs in more than one joined row.
    """
    entries = require_columns(menu, MENU_ENTRY, "menu").distinct()
    return _join_references_to_curves(
        entries, curves_of_type(curves, INVENTORY, INVENTORY_ID), INVENTORY_ID
    )


def split_consumption_curves(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Join each location to the consumption curves it references, without validation.

    ``one_to_one`` is false where the curve id occurs in more than one joined row.
    """
    profiles = require_columns(menu, ["location", PROFILE_ID], "menu").distinct()
    return _join_references_to_curves(
        profiles, curves_of_type(curves, CONSUMPTION, PROFILE_ID), PROFILE_ID
    )


def curves_of_type(curves: DataFrame, curve_type: str, id_column: str) -> DataFrame:
    """Filter curves to one type and rename ``curve_id`` to the menu's ``id_column``."""
    return (
        require_columns(curves, CURVES.names, "curves")
        .filter(f"curve_type = '{curve_type}'")
        .withColumnRenamed("curve_id", id_column)
    )


def dated_curves(curves: DataFrame) -> DataFrame:
    """Return the curves eligible for scoring: those with a known type and a non-null week."""
    curves = require_columns(curves, CURVES.names, "curves")
    return curves.filter(has_known_type()).filter("week_start IS NOT NULL")


def explode_curve_references(menu: DataFrame) -> DataFrame:
    """Unpivot the menu to one row per curve reference, adding ``curve_id`` and ``curve_type``."""
    stack_sql = (
        f"stack(2, {INVENTORY_ID}, '{INVENTORY}', {PROFILE_ID}, '{CONSUMPTION}')"
    )
    return menu.selectExpr("*", f"{stack_sql} AS (curve_id, curve_type)").dropna(
        subset=CURVE_KEY
    )


def distinct_curve_references(menu: DataFrame) -> DataFrame:
    """Return distinct curve references: per entry for inventory, per location for consumption."""
    with_location = require_columns(menu, MENU_ENTRY, "menu").filter(
        "location IS NOT NULL"
    )
    product_sql = f"if(curve_type = '{INVENTORY}', product, NULL) AS product"
    return (
        explode_curve_references(with_location)
        .selectExpr(*CURVE_KEY, "location", product_sql, PROFILE_ID)
        .distinct()
    )


def attach_curves(references: DataFrame, curves: DataFrame) -> DataFrame:
    """Return one row per reference and curve week, with the columns for validation and scoring.

    The arrays are dropped before the shuffle: each curve is reduced to its ``malformed_curve`` flag
    and, for inventory, its few stock transitions (``flips``). Rows are aggregated by id before the
    join, so an id duplicated on both sides does not fan out. It is flagged as ``reused_id``
    instead, and is malformed in a week if any of its rows for that week is.
    """
    validated = (
        dated_curves(curves)
        .withColumn("sound", is_valid_curve())
        .withColumn("knots", when(expr(f"curve_type = '{INVENTORY}'"), clean_knots()))
        .withColumn("flips", when(expr("sound"), stock_transitions()))
        .selectExpr(*CURVE_KEY, "struct(week_start AS start, sound) AS week", "flips")
    )
    curve_summaries = (
        validated.unionByName(
            references.selectExpr(*CURVE_KEY), allowMissingColumns=True
        )
        .groupBy(*CURVE_KEY)
        .agg(
            expr("count(week) > 1 OR count_if(week IS NULL) > 1 AS reused_id"),
            expr("first(flips) IGNORE NULLS AS flips"),
            expr("collect_set(week) AS weeks"),
        )
        .selectExpr("*", "explode(array_distinct(weeks.start)) AS week_start")
        .selectExpr(
            "* EXCEPT (weeks)",
            "array_contains(weeks, struct(week_start AS start, false AS sound)) AS malformed_curve",
        )
    )
    return skew_join(references, curve_summaries, CURVE_KEY)


def referenced_inventory(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return one valid curve per referenced inventory id, with its entry, ``knots`` and ``flips``.

    If an id has several entries or curves, an arbitrary one of each is kept. Every affected
    location-week is quarantined, so join the result to the location-weeks that passed validation.
    """
    entries = require_columns(menu, MENU_ENTRY, "menu").filter("location IS NOT NULL")
    return _inventory_by_id(curves).join(
        entries.dropDuplicates([INVENTORY_ID]), INVENTORY_ID
    )


def offered_inventory(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Like :func:`referenced_inventory`, with ``offered_days`` (0 to 6) derived from menu dates."""
    dates_by_id = (
        require_columns(menu, ["menu_date", *SHELF, INVENTORY_ID], "menu")
        .filter("location IS NOT NULL")
        .groupBy(INVENTORY_ID)
        .agg(
            *(first(name).alias(name) for name in SHELF),
            collect_set(parse_day("menu_date")).alias("dates"),
        )
    )
    offered_days_sql = f"""filter(sequence(0, {DAYS_PER_WEEK - 1}),
                              day -> array_contains(dates, date_add(week_start, day)))"""
    return (
        _inventory_by_id(curves)
        .join(dates_by_id, INVENTORY_ID)
        .selectExpr("* EXCEPT (dates)", f"{offered_days_sql} AS offered_days")
    )


def with_stock(inventory: DataFrame) -> DataFrame:
    """Add cleaned ``knots`` and stock transitions (``flips``) from the ``x`` and ``y`` arrays."""
    return inventory.withColumn("knots", clean_knots()).withColumn(
        "flips", stock_transitions()
    )


def _inventory_by_id(curves: DataFrame) -> DataFrame:
    inventory = curves_of_type(curves, INVENTORY, INVENTORY_ID).filter(
        "week_start IS NOT NULL"
    )
    return with_stock(
        inventory.filter(is_valid_curve()).drop("curve_type")
    ).dropDuplicates([INVENTORY_ID])


def _join_references_to_curves(
    references: DataFrame, curves: DataFrame, id_column: str
) -> DataFrame:
    reused_ids = (
        references.selectExpr(id_column, "true AS in_menu")
        .union(curves.selectExpr(id_column, "false"))
        .groupBy(id_column)
        .agg(expr("count_if(in_menu) > 1 OR count_if(NOT in_menu) > 1 AS reused"))
        .filter("reused")
    )
    flagged_references = skew_join(references, reused_ids, [id_column], "left")
    return (
        skew_join(flagged_references, curves, [id_column])
        .withColumn("y", finite_or_null("y"))
        .selectExpr(
            *references.columns, "week_start", "x", "y", "reused IS NULL AS one_to_one"
        )
    )
