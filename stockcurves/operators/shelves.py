"""Stock per location and product, aggregated across its inventory curves."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockcurves.functions.knots import stock_transitions
from stockcurves.operators.balance import merge_by_minute
from stockcurves.operators.location_weeks import scored_inventory
from stockcurves.schemas import SHELF_WEEK
from stockcurves.workspace import checkpointed

# A cap above any real shelf's capacity, so that outliers cannot overflow the sums.
_MAX_UNITS = 10**9


def shelf_stock(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Return stock ``knots`` and ``flips`` per shelf and scored week, excluding null products.

    Stock is the sum of whole units across a shelf's curves, so it is zero only when all are empty.
    """
    units = f"transform(knots.y, y -> bigint(least(greatest(y, 0), {_MAX_UNITS})))"
    cumulative_window = f"PARTITION BY {', '.join(SHELF_WEEK)} ORDER BY x"
    levels = checkpointed(
        scored_inventory(menu, curves)
        .filter("product IS NOT NULL")
        .selectExpr(
            *SHELF_WEEK,
            "array(0) || knots.x AS minutes",
            f"array(0L) || {units} AS units",
        )
    )
    deltas = levels.selectExpr("*", "posexplode(minutes) AS (i, x)").selectExpr(
        *SHELF_WEEK, "x", "units[i] - coalesce(get(units, i - 1), 0) AS change"
    )
    return (
        merge_by_minute(deltas, SHELF_WEEK, "sum(change) AS change")
        .selectExpr("*", f"sum(change) OVER ({cumulative_window}) AS y")
        .groupBy(*SHELF_WEEK)
        .agg(expr("sort_array(collect_list(struct(x, y))) AS points"))
        .selectExpr(*SHELF_WEEK, "struct(points.x AS x, points.y AS y) AS knots")
        .withColumn("flips", stock_transitions())
    )
