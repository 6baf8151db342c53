"""Row-level transformations that explode, compact and repair curves. None requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockcurves.errors import require_columns
from stockcurves.functions.knots import INFINITY, clean_knots
from stockcurves.functions.shape import rule_violations, has_known_type, is_valid_curve
from stockcurves.operators.attach import curves_of_type
from stockcurves.schemas import CURVES, INVENTORY, LAST_MINUTE, MINUTES_PER_WEEK

_HEADER_COLUMNS = ["curve_id", "curve_type", "week_start"]


def explode_knots(curves: DataFrame) -> DataFrame:
    """Explode each valid curve to one row per knot, with the next knot's minute as ``next_x``."""
    return (
        require_columns(curves, CURVES.names, "curves")
        .filter(has_known_type() & is_valid_curve())
        .selectExpr(*_HEADER_COLUMNS, "sort_array(arrays_zip(x, y)) AS knots")
        .selectExpr("*", "posexplode_outer(knots) AS (i, knot)")
        .selectExpr(
            *_HEADER_COLUMNS,
            "knot.x",
            f"coalesce(get(knots, i + 1).x, {MINUTES_PER_WEEK}) AS next_x",
            f"if(abs(knot.y) < {INFINITY}, knot.y, NULL) AS y",
        )
    )


def drop_unchanged_knots(curves: DataFrame) -> DataFrame:
    """Compact valid inventory curves to the week's endpoints and the knots where stock changes.

    The stock level at every minute is preserved. It is null at an endpoint where it is unknown.
    """
    return (
        curves_of_type(curves, INVENTORY, "curve_id")
        .filter(is_valid_curve())
        .withColumn("knots", clean_knots())
        .selectExpr(
            "*",
            f"""filter(arrays_zip(knots.x, knots.y), (knot, i) ->
                    knot.x NOT IN (0, {LAST_MINUTE}) AND NOT knot.y <=> get(knots.y, i - 1))
                AS changes""",
            "if(get(knots.x, 0) = 0, knots.y[0], NULL) AS opening",
            "try_element_at(knots.y, -1) AS closing",
        )
        .selectExpr(
            "curve_id",
            "week_start",
            "size(x) AS knots_before",
            f"concat(array(0), changes.x, array({LAST_MINUTE})) AS x",
            "concat(array(opening), changes.y, array(closing)) AS y",
        )
    )


def repair_curves(curves: DataFrame) -> DataFrame:
    """Return every malformed curve with its ``broken_rules`` and, where possible, repaired arrays.

    Knots outside the week or without a finite value are dropped, the last knot of a duplicate
    minute is kept, and a missing endpoint takes the value of the nearest knot. ``status`` is
    ``unrepairable``, with null arrays, if the arrays differ in length or no knot remains.
    """
    valid_knots_sql = f"""filter(
        transform(x, (minute, i) -> struct(minute AS x, i, y[i] AS y)),
        knot -> knot.x >= 0 AND knot.x <= {LAST_MINUTE} AND abs(knot.y) < {INFINITY})"""
    return (
        require_columns(curves, CURVES.names, "curves")
        .filter(has_known_type() & ~is_valid_curve())
        .withColumn("broken_rules", rule_violations())
        .withColumn(
            "usable",
            expr(f"if(size(x) = size(y), sort_array({valid_knots_sql}), NULL)"),
        )
        .withColumn(
            "kept", expr("filter(usable, (k, i) -> NOT k.x <=> get(usable, i + 1).x)")
        )
        .withColumn(
            "inside", expr(f"filter(kept, knot -> knot.x NOT IN (0, {LAST_MINUTE}))")
        )
        .selectExpr(
            *_HEADER_COLUMNS,
            "if(size(kept) > 0, 'repaired', 'unrepairable') AS status",
            f"if(size(kept) > 0, concat(array(0), inside.x, array({LAST_MINUTE})), NULL) AS x",
            """if(size(kept) > 0,
                  concat(array(kept[0].y), inside.y, array(element_at(kept, -1).y)), NULL) AS y""",
            "broken_rules",
        )
    )


def cleaned_curves(curves: DataFrame, repairs: DataFrame) -> DataFrame:
    """Union the valid curves with those repaired by :func:`repair_curves`."""
    valid_curves = require_columns(curves, CURVES.names, "curves").filter(
        has_known_type() & is_valid_curve()
    )
    return valid_curves.union(
        repairs.filter("status = 'repaired'").select(*CURVES.names)
    )
