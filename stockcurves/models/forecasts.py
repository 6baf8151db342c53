"""Forecasts of a week's demand profile, unit sales and service score.

Each model trains on the earlier weeks, predicts the latest scored week and returns the forecast
alongside the actuals, so every run is also a holdout evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    var_samp,
)

from stockcurves.models.shapes import mean_shape
from stockcurves.operators.attach import offered_inventory
from stockcurves.operators.balance import skew_join
from stockcurves.operators.catalogue import with_category, with_site_attributes
from stockcurves.operators.feeds import clean_purchases
from stockcurves.operators.location_weeks import (
    scored_weeks,
    collect_distinct_weeks,
    filter_to_location_weeks,
)
from stockcurves.schemas import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    LOCATION_WEEK,
    SHELF,
    SHELF_WEEK,
)
from stockcurves.workspace import checkpointed

# Prior strength: at this many expected units, a group's sales and the prior have equal weight.
PRIOR_UNITS = 10.0

# Scores more than this many interquartile ranges outside the quartiles are clipped.
OUTLIER_FENCE = 1.5


def latest_weeks(df: DataFrame, count: int) -> list[date]:
    """Return the last ``count`` weeks in order, left-padded with a sentinel date if too few."""
    return ([date(1900, 1, 1)] * count + collect_distinct_weeks(df))[-count:]


def forecast_demand_profile(shapes: DataFrame) -> DataFrame:
    """Forecast each location's share of demand by ``hour_of_week`` from its ``weekly_shapes``.

    The forecast blends the historical mean shape with a smoothed version in which every day has
    the same hourly profile. The blend weight is fitted by least squares, predicting the week
    before the test week from the weeks before that.
    """
    shapes = checkpointed(shapes)
    validation_week, test_week = latest_weeks(shapes, 2)
    least_squares = (
        "try_divide(sum((actual - mean) * (smooth - mean)), sum(pow(smooth - mean, 2)))"
    )
    (weight,) = (
        _hourly_history(shapes, validation_week).selectExpr(least_squares).first()
    )
    weight = 0.5 if weight is None else min(max(weight, 0.0), 1.0)
    return _hourly_history(shapes, test_week).select(
        "location",
        lit(test_week).alias("week_start"),
        "hour_of_week",
        col("actual").alias("actual_share"),
        (col("mean") * (1 - weight) + col("smooth") * weight).alias("forecast_share"),
    )


def _hourly_history(shapes: DataFrame, week: date) -> DataFrame:
    """Return the ``actual`` share in ``week`` and its two predictors, by location and hour."""

    def sums_sql(length: int, num_terms: int, index: str) -> str:
        total = f"aggregate(sequence(0, {num_terms - 1}), 0D, (total, j) -> total + past[{index}])"
        return f"transform(sequence(0, {length - 1}), i -> {total})"

    return (
        shapes.groupBy("location")
        .agg(
            mean_shape(f"week_start < DATE '{week}'").alias("earlier"),
            expr(
                f"first(if(week_start = DATE '{week}', shape, NULL), true) AS held_out"
            ),
        )
        .selectExpr(
            "location",
            "if(earlier IS NULL, NULL, held_out) AS shape",
            "transform(earlier, share -> greatest(share, 0)) AS past",
            f"{sums_sql(DAYS_PER_WEEK, HOURS_PER_DAY, f'i * {HOURS_PER_DAY} + j')} AS by_day",
            f"{sums_sql(HOURS_PER_DAY, DAYS_PER_WEEK, f'j * {HOURS_PER_DAY} + i')} AS by_hour",
            "aggregate(by_day, 0D, (total, share) -> total + share) AS total",
        )
        .selectExpr("*", "posexplode(shape) AS (hour_of_week, actual)")
        .selectExpr(
            "location",
            "hour_of_week",
            "actual",
            "past[hour_of_week] / total AS mean",
            f"""by_day[hour_of_week DIV {HOURS_PER_DAY}] / total
                * by_hour[hour_of_week % {HOURS_PER_DAY}] / total AS smooth""",
        )
    )


def forecast_product_units(
    menu: DataFrame,
    curves: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Forecast unit sales for each product on each location's menu.

    The model is multiplicative: days on offer times one factor each for the fleet, site kind and
    size, category, location, product and shelf. Each factor is fitted to the residual of the
    previous ones and shrunk towards 1 where sales are sparse. A new location or product therefore
    falls back on the estimates for similar ones.
    """
    weeks = checkpointed(scored_weeks(menu, curves))
    (test_week,) = latest_weeks(weeks, 1)
    shelves = with_category(
        _shelf_histories(menu, curves, purchases, weeks, test_week), products
    )
    shelves = with_site_attributes(shelves, sites, "site_kind", "headcount")
    size_class = expr("coalesce(floor(log2(headcount)), -1)")
    shelves = checkpointed(shelves.withColumn("size_class", size_class))

    (fleet_rate,) = shelves.selectExpr(
        "try_divide(sum(past_units), sum(past_days))"
    ).first()
    shelves = shelves.withColumn("rate", lit(fleet_rate or 1.0))
    for keys in (["site_kind", "size_class"], ["category"], ["location"], ["product"]):
        factors = shelves.groupBy(*keys).agg(
            _sales_factor("sum(past_units)", "sum(rate * past_days)").alias("factor")
        )
        adjusted = skew_join(shelves, factors, keys).withColumn(
            "rate", expr("rate * factor")
        )
        shelves = checkpointed(adjusted.drop("factor"))
    shelf_factor = _sales_factor("past_units", "rate * past_days")
    return shelves.filter("test_days IS NOT NULL").select(
        *SHELF,
        lit(test_week).alias("week_start"),
        "actual_units",
        (expr("test_days * rate") * shelf_factor).alias("forecast_units"),
    )


def _shelf_histories(
    menu: DataFrame,
    curves: DataFrame,
    purchases: DataFrame,
    weeks: DataFrame,
    test_week: date,
) -> DataFrame:
    """Aggregate days on offer and units sold per shelf, for ``test_week`` and the other weeks."""
    offers = offered_inventory(menu, curves).selectExpr(
        *SHELF_WEEK, "greatest(size(offered_days), 1) AS days"
    )
    sales = clean_purchases(purchases).select(*SHELF_WEEK, "quantity")
    is_test = f"week_start = DATE '{test_week}'"
    return (
        filter_to_location_weeks(
            offers.unionByName(sales, allowMissingColumns=True), weeks
        )
        .groupBy(*SHELF_WEEK)
        .agg(expr("max(days) AS days"), expr("coalesce(sum(quantity), 0) AS units"))
        .filter("product IS NOT NULL AND days IS NOT NULL")
        .groupBy(*SHELF)
        .agg(
            expr(f"sum(if({is_test}, 0, days)) AS past_days"),
            expr(f"sum(if({is_test}, 0, units)) AS past_units"),
            expr(f"max(if({is_test}, days, NULL)) AS test_days"),
            expr(f"max(if({is_test}, units, NULL)) AS actual_units"),
        )
    )


def _sales_factor(observed: str, expected: str) -> Column:
    """Return the posterior mean of a Poisson rate multiplier under a gamma prior with mean 1."""
    return expr(f"({observed} + {PRIOR_UNITS}D) / ({expected} + {PRIOR_UNITS}D)")


def forecast_service_score(scores: DataFrame, sites: DataFrame) -> DataFrame:
    """Forecast each location's score as a weighted average of its own mean and its site kind's.

    A location's weight increases with the length of its history and with the ratio of
    between-location to within-location variance (Bühlmann credibility). A single mis-scaled
    consumption curve gives a score far above 1, so outliers are clipped before averaging.
    """
    scores = checkpointed(with_site_attributes(scores, sites, "site_kind"))
    (test_week,) = latest_weeks(scores, 1)
    train = scores.filter(col("week_start") < test_week)
    q1, median, q3 = train.approxQuantile("score", [0.25, 0.5, 0.75], 1e-4) or [
        0.0,
        0.75,
        1.0,
    ]
    margin = OUTLIER_FENCE * (q3 - q1)
    clipped = least(greatest("score", lit(q1 - margin)), lit(q3 + margin))
    location_stats = train.groupBy("location", "site_kind").agg(
        F.count("*").alias("weeks"),
        avg(clipped).alias("own"),
        var_samp(clipped).alias("spread"),
    )
    kind_means = location_stats.groupBy("site_kind").agg(
        ((F.sum("own") + median) / (F.count("*") + 1)).alias("kind")
    )
    prior = coalesce("kind", lit(median))
    credibility = col("weeks") / (col("weeks") + _estimate_prior_weeks(location_stats))
    forecast = coalesce(prior + credibility * (col("own") - prior), prior)
    test = scores.filter(col("week_start") == test_week).join(
        location_stats.drop("site_kind"), "location", "left"
    )
    return skew_join(test, kind_means, ["site_kind"], "left").select(
        *LOCATION_WEEK, "score", greatest(forecast, lit(0.0)).alias("forecast_score")
    )


def _estimate_prior_weeks(location_stats: DataFrame) -> float:
    """Estimate the weeks of history at which a location and its site kind have equal weight."""
    within_variance, variance_of_means, mean_inverse_weeks = location_stats.selectExpr(
        "coalesce(avg(spread), 1)",
        "coalesce(var_samp(own), 0)",
        "coalesce(avg(1 / weeks), 1)",
    ).first()
    between_variance = variance_of_means - within_variance * mean_inverse_weeks
    return within_variance / between_variance if between_variance > 0 else 1.0
