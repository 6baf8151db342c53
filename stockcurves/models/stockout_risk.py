"""Predict same-day stock-outs for products that are in stock in the morning."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit

from stockcurves.functions.knots import stock_at
from stockcurves.models.forecasts import latest_weeks
from stockcurves.operators.attach import referenced_inventory
from stockcurves.operators.balance import skew_join
from stockcurves.operators.location_weeks import scored_weeks, filter_to_location_weeks
from stockcurves.schemas import (
    DAYS_PER_WEEK,
    INVENTORY_ID,
    LOCATION_WEEK,
    MINUTES_PER_DAY,
    SHELF,
    SHELF_WEEK,
)
from stockcurves.workspace import checkpointed

# Model features. The constants are smoothing priors for when there is no history yet.
_FEATURES = [
    "ln(stock)",
    "1 / stock",
    "ln((weekday_taken + 0.1D) / (weekday_mornings + 0.2D))",
    "ln((weekday_sellouts + 0.1D) / (weekday_mornings + 1))",
    "ln((shelf_taken + 1) / (shelf_mornings + 2))",
    "ln((shelf_sellouts + 1) / (shelf_mornings + 8))",
]


def stockout_risk(
    menu: DataFrame, curves: DataFrame, minute_of_day: int = 600
) -> DataFrame:
    """Return the stock-out ``risk`` and actual outcome for each morning of the latest scored week.

    Trains a logistic regression on the earlier weeks. Features are the morning stock level and
    historical totals per shelf and per location and weekday, using only the weeks before each
    example's own week.
    """
    weeks = checkpointed(scored_weeks(menu, curves))
    (test_week,) = latest_weeks(weeks, 1)
    outcomes = checkpointed(
        _daily_stock_outcomes(
            filter_to_location_weeks(referenced_inventory(menu, curves), weeks),
            minute_of_day,
        )
    )
    examples = outcomes
    for prefix, keys in {"weekday": ["location", "day_index"], "shelf": SHELF}.items():
        examples = skew_join(
            examples, _prior_week_totals(outcomes, keys, prefix), [*keys, "week_start"]
        )
    columns = [*LOCATION_WEEK, INVENTORY_ID, "day_index", "stock", "sold_out"]
    examples = checkpointed(
        examples.selectExpr(*columns, f"array({', '.join(_FEATURES)}) AS seen")
    )

    train_df = examples.filter(col("week_start") < test_week)
    test_df = examples.filter(col("week_start") == test_week)
    if train_df.isEmpty():
        return test_df.selectExpr(*columns, "1 / (2 + stock * stock) AS risk")
    regression = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=25, tol=1e-4
    )
    features = array_to_vector(col("seen"))
    label = col("sold_out").cast("double")
    model = regression.fit(
        train_df.select(features.alias("features"), label.alias("label"))
    )
    terms = (
        col("seen")[i] * weight for i, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = sum(terms, start=lit(model.intercept))
    return test_df.select(*columns, (1 / (1 + exp(-log_odds))).alias("risk"))


def _daily_stock_outcomes(inventory: DataFrame, minute_of_day: int) -> DataFrame:
    """Return the outcome up to midnight for each curve and day in stock at ``minute_of_day``."""
    return (
        inventory.fillna({"product": ""})
        .selectExpr("*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS day_index")
        .selectExpr(
            "*",
            f"day_index * {MINUTES_PER_DAY} + {minute_of_day} AS morning",
            f"(day_index + 1) * {MINUTES_PER_DAY} - 1 AS night",
            f"{stock_at('morning')} AS stock",
        )
        .filter("stock >= 1")
        .selectExpr(
            *SHELF_WEEK,
            INVENTORY_ID,
            "day_index",
            "stock",
            "exists(flips, flip -> flip > morning AND flip <= night) AS sold_out",
            f"greatest(stock - {stock_at('night')}, 0) AS taken",
        )
    )


def _prior_week_totals(
    outcomes: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Sum in-stock mornings, stock-outs and units over all prior weeks, by ``keys`` and week."""
    week_window = Window.partitionBy(*keys).orderBy("week_start")
    prior_weeks = week_window.rowsBetween(Window.unboundedPreceding, -1)
    aggs = {
        "mornings": count("*"),
        "sellouts": count_if("sold_out"),
        "taken": F.sum("taken"),
    }
    return outcomes.groupBy(*keys, "week_start").agg(
        *(
            coalesce(F.sum(weekly_total).over(prior_weeks), lit(0)).alias(
                f"{prefix}_{metric}"
            )
            for metric, weekly_total in aggs.items()
        )
    )
