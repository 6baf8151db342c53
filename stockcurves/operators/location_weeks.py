"""Operations on location-weeks, the grain at which data is validated and scored.

A location-week is quarantined instead of scored if it has any of three faults:

``malformed_curve``   one of its curves is invalid
``reused_id``         one of its curves is attached more than once, anywhere in the input
``several_profiles``  it has consumption curves with different ids
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stockcurves.functions.knots import clean_knots
from stockcurves.operators.attach import (
    attach_curves,
    distinct_curve_references,
    curves_of_type,
    referenced_inventory,
)
from stockcurves.operators.balance import skew_join
from stockcurves.operators.timeline import sum_stock_changes
from stockcurves.schemas import CONSUMPTION, INVENTORY, LOCATION_WEEK, PROFILE_ID

FAULT_FLAGS = ["malformed_curve", "reused_id", "several_profiles"]

# The output of with_demand is partitioned by profile id. Grouping it by these columns instead of
# the location-week alone gives the same groups and avoids a shuffle.
PROFILE_WEEK_KEY = [PROFILE_ID, *LOCATION_WEEK]

_PROFILE_ID_SQL = f"if(curve_type = '{CONSUMPTION}', curve_id, NULL)"


def location_weeks(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Validate every location-week that has a curve, and aggregate its stock in the same pass.

    Each row has the ``FAULT_FLAGS`` columns, the consumption curve id, ``inventory_curves``,
    ``product_count`` and ``stock_changes``.
    """
    return summarise_weeks(attach_curves(distinct_curve_references(menu), curves))


def summarise_weeks(attached: DataFrame) -> DataFrame:
    """Compute :func:`location_weeks` from the output of ``attach_curves``."""
    with_counts = attached.selectExpr(
        f"* EXCEPT ({PROFILE_ID})",
        f"{_PROFILE_ID_SQL} AS {PROFILE_ID}",
        f"int(curve_type = '{CONSUMPTION}') AS profiles",
        f"int(curve_type = '{INVENTORY}') AS inventory_curves",
    )
    weeks = sum_stock_changes(
        with_counts,
        LOCATION_WEEK,
        sums=["profiles", "inventory_curves"],
        maxima=["malformed_curve", "reused_id", PROFILE_ID],
    )
    return weeks.selectExpr("* EXCEPT (profiles)", "profiles > 1 AS several_profiles")


def validated_weeks(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return only the fault flags and profile id of location-weeks with a fault or a profile.

    Inventory curves without faults, which are nearly all rows, are dropped before the menu join.
    """
    return validate_attached(attach_curves(distinct_curve_references(menu), curves))


def validate_attached(attached: DataFrame) -> DataFrame:
    """Compute :func:`validated_weeks` from the output of ``attach_curves``."""
    return (
        attached.filter(f"malformed_curve OR reused_id OR curve_type = '{CONSUMPTION}'")
        .groupBy(*LOCATION_WEEK)
        .agg(
            expr("max(malformed_curve) AS malformed_curve"),
            expr("max(reused_id) AS reused_id"),
            expr(f"count({_PROFILE_ID_SQL}) > 1 AS several_profiles"),
            expr(f"max({_PROFILE_ID_SQL}) AS {PROFILE_ID}"),
        )
    )


def is_faulty() -> Column:
    """Return the quarantine predicate: true if any of a location-week's ``FAULT_FLAGS`` is set."""
    return expr(" OR ".join(FAULT_FLAGS))


def filter_quarantined(weeks: DataFrame) -> DataFrame:
    """Return the ``weeks`` that failed validation, with their fault flags."""
    return weeks.filter(is_faulty()).selectExpr(*LOCATION_WEEK, *FAULT_FLAGS)


def filter_scorable(weeks: DataFrame) -> DataFrame:
    """Return the ``weeks`` that passed validation and have a consumption curve."""
    return (
        weeks.filter(~is_faulty())
        .filter(f"{PROFILE_ID} IS NOT NULL")
        .drop(*FAULT_FLAGS)
    )


def with_demand(rows: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``demand_knots`` to rows that have the profile id of a scorable location-week.

    Consumption curves are the bulk of the input, so they are joined last and shuffled only once.
    Curves with duplicate ids belong to no scorable week and are deduplicated before the join.
    """
    profiles = (
        curves_of_type(curves, CONSUMPTION, PROFILE_ID)
        .filter("week_start IS NOT NULL")
        .select(PROFILE_ID, clean_knots().alias("demand_knots"))
        .dropDuplicates([PROFILE_ID])
    )
    return rows.join(profiles.hint("merge"), PROFILE_ID)


def scored_weeks(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the keys and profile id of every scorable location-week."""
    return filter_scorable(validated_weeks(menu, curves))


def stock_and_demand(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return every scorable location-week with its ``stock_changes`` and ``demand_knots``."""
    return with_demand(
        filter_scorable(location_weeks(menu, curves)).drop("inventory_curves"), curves
    )


def scored_profiles(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the consumption curves of all scorable location-weeks."""
    return get_profiles_for_weeks(scored_weeks(menu, curves), curves)


def get_profiles_for_weeks(weeks: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the consumption curves of scorable ``weeks`` as cleaned ``x`` and ``y`` arrays."""
    return with_demand(weeks, curves).selectExpr(*PROFILE_WEEK_KEY, "demand_knots.*")


def scored_inventory(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the inventory curves of all scorable location-weeks."""
    return filter_to_location_weeks(
        referenced_inventory(menu, curves), scored_weeks(menu, curves)
    )


def accepted_inventory(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the inventory curves of all non-quarantined location-weeks, scorable or not."""
    quarantined = filter_quarantined(validated_weeks(menu, curves))
    return skew_join(
        referenced_inventory(menu, curves), quarantined, LOCATION_WEEK, "left_anti"
    )


def filter_to_location_weeks(rows: DataFrame, weeks: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given ``weeks``, which must be unique by location-week."""
    return skew_join(rows, weeks.selectExpr(*LOCATION_WEEK), LOCATION_WEEK)


def collect_distinct_weeks(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct weeks. The list grows with the date range, not the row count."""
    weeks = rows.select("week_start").dropna().distinct()
    return sorted(row.week_start for row in weeks.collect())
