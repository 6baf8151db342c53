"""Estimate which substitutes panel members choose when their preferred product is out of stock.

A member's *preferred* product is the one they chose most often. Each visit during its stock-out
counts as one opportunity (``chances``) for every in-stock product, and as one selection
(``taken``) for the product that the member chooses.

Members without a substitute either leave or choose at random. Random choices are uniform over the
in-stock products, which gives a baseline selection rate for each pair. Bayes' rule compares that
baseline with the plausible rates of a true substitute.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, when

from stockcurves.errors import require_columns
from stockcurves.functions.calendar import explode_interval_hours, hour_index
from stockcurves.operators.balance import collect_by, skew_join
from stockcurves.operators.feeds import with_week_and_minute
from stockcurves.operators.location_weeks import scored_weeks, filter_to_location_weeks
from stockcurves.operators.shelves import shelf_stock
from stockcurves.operators.timeline import stock_steps, sum_stock_changes
from stockcurves.schemas import LOCATION_WEEK, MEMBER_VISITS, SHELF_WEEK
from stockcurves.workspace import checkpointed

# Priors: a substitute's rate has pseudo-counts of two selections in five opportunities, and one in
# five out-of-stock products has a substitute in stock.
PRIOR_TAKEN, PRIOR_CHANCES = 2, 5
PRIOR_SUBSTITUTES = 0.2

# Always keep pairs that meet these thresholds: they matter for planning even with few alternatives.
SURE_CHANCES, SURE_RATE = 20, 0.3

_PAIR_KEY = ["product", "substitute"]
_SUBSTITUTE_RATES = np.arange(0.15, 0.9, 0.1)
_REFITS = 3

# Whether a shelf is in stock at minute ``x``, based on its ``flips``. False if it has no curve.
_IS_IN_STOCK = "(array_size(filter(flips, flip -> flip <= x)) % 2 <=> 1)"


def substitute_shares(
    menu: DataFrame,
    curves: DataFrame,
    member_visits: DataFrame,
    before: date | None = None,
) -> DataFrame:
    """Return pairs of a preferred ``product`` and a ``substitute`` chosen above the random rate.

    Each pair has its opportunities (``chances``), selections (``taken``) and estimated future
    selection rate (``share``). Only scored weeks earlier than ``before`` are used. By default, the
    latest week is held out for evaluation.
    """
    weeks = checkpointed(scored_weeks(menu, curves))
    is_training = col("week_start") < lit(
        before or weeks.agg(F.max("week_start")).first()[0]
    )
    visits = require_columns(member_visits, MEMBER_VISITS.names, "member visits")
    visits = with_week_and_minute(visits.filter("member_id IS NOT NULL"), "visited_at")
    visits = checkpointed(
        filter_to_location_weeks(
            visits.filter(is_training).dropDuplicates(["visit_id"]), weeks
        )
    )
    shelves = checkpointed(
        shelf_stock(menu, curves).filter(is_training).select(*SHELF_WEEK, "flips")
    )

    stockout_visits = checkpointed(_stockout_visits(visits, shelves))
    pairs = checkpointed(_count_pair_opportunities(stockout_visits, shelves))
    total_visits, total_choices = stockout_visits.agg(
        count("*"), count("substitute")
    ).first()

    # Re-estimate the random choice rate on each iteration, excluding the pairs identified so far.
    excluded_exposure = excluded_choices = 0
    for _ in range(_REFITS):
        substitutes = _select_likely_substitutes(
            pairs,
            (total_choices - excluded_choices + 1)
            / (total_visits - excluded_exposure + 2),
        )
        excluded_exposure, excluded_choices = (
            substitutes.agg(F.sum("even"), F.sum("taken")).fillna(0).first()
        )
    return substitutes.select(*_PAIR_KEY, "chances", "taken", "share")


def _stockout_visits(visits: DataFrame, shelves: DataFrame) -> DataFrame:
    """Return visits where the preferred ``product`` was out of stock but others were ``in_stock``.

    ``substitute`` is the in-stock product that the member chose, or null if there was none.
    """
    preferred = (
        visits.filter("product IS NOT NULL")
        .groupBy("member_id", "product")
        .count()
        .groupBy("member_id")
        .agg(expr("min(struct(-count, product)).product AS product"))
    )
    visits = skew_join(
        visits.withColumnRenamed("product", "substitute"), preferred, ["member_id"]
    )
    stockout_visits = skew_join(visits, shelves, SHELF_WEEK, "left").filter(
        f"NOT {_IS_IN_STOCK}"
    )
    stockout_visits = skew_join(
        stockout_visits.drop("flips"),
        _rename_product_to_substitute(shelves),
        [*LOCATION_WEEK, "substitute"],
        "left",
    ).withColumn("substitute", expr(f"if({_IS_IN_STOCK}, substitute, NULL)"))

    intervals = stock_steps(sum_stock_changes(shelves, LOCATION_WEEK)).filter(
        "in_stock > 0"
    )
    hourly_intervals = intervals.withColumn("hour", explode_interval_hours())
    return (
        skew_join(
            stockout_visits.withColumn("hour", hour_index("x")),
            hourly_intervals,
            [*LOCATION_WEEK, "hour"],
        )
        .filter("x >= from_minute AND x < next_minute")
        .select(*LOCATION_WEEK, *_PAIR_KEY, "x", "in_stock")
    )


def _count_pair_opportunities(
    stockout_visits: DataFrame, shelves: DataFrame
) -> DataFrame:
    """Count opportunities for pairs selected at least twice, as once is insufficient evidence.

    ``even`` is the pair's expected selection count if every visit ended in a random choice.

    To avoid joining visits to entire menus, each pair is joined first to the location-weeks of its
    rarer product, then to the other product. This prevents join fan-out between widely stocked
    products and local ones.
    """
    visit_counts = stockout_visits.groupBy(*SHELF_WEEK, "x", "in_stock").count()
    gaps = collect_by(
        visit_counts, SHELF_WEEK, "collect_list(struct(x, in_stock, count)) AS visits"
    )
    join_sides = {"product": gaps, "substitute": _rename_product_to_substitute(shelves)}
    pairs = (
        stockout_visits.groupBy(*_PAIR_KEY)
        .agg(count("substitute").alias("taken"))
        .filter("taken > 1")
    )
    for key, side_df in join_sides.items():
        pairs = skew_join(
            pairs, side_df.groupBy(key).agg(count("*").alias(f"{key}s")), [key]
        )
    pairs, has_fewer_gaps = checkpointed(pairs), col("products") < col("substitutes")

    def join_rarer_first(
        condition: Column, rarer_key: str, other_key: str
    ) -> DataFrame:
        pair_weeks = skew_join(
            pairs.filter(condition), join_sides[rarer_key], [rarer_key]
        )
        return skew_join(pair_weeks, join_sides[other_key], [*LOCATION_WEEK, other_key])

    return (
        join_rarer_first(has_fewer_gaps, *_PAIR_KEY)
        .unionByName(join_rarer_first(~has_fewer_gaps, *reversed(_PAIR_KEY)))
        .select(*_PAIR_KEY, "taken", "flips", inline("visits"))
        .filter(_IS_IN_STOCK)
        .groupBy(*_PAIR_KEY, "taken")
        .agg(F.sum("count").alias("chances"), expr("sum(count / in_stock) AS even"))
    )


def _select_likely_substitutes(
    pairs: DataFrame, random_choice_rate: float
) -> DataFrame:
    """Keep pairs that are more likely than not to be substitutes and estimate their ``share``."""
    selections = col("taken")
    opportunities = col("chances")
    rates = _SUBSTITUTE_RATES
    baseline_rate = random_choice_rate * col("even") / opportunities
    weights = rates ** (PRIOR_TAKEN - 1) * (1 - rates) ** (
        PRIOR_CHANCES - PRIOR_TAKEN - 1
    )
    likelihood_ratios = (
        expr(
            f"""{weight} * exp(taken * ln({rate} / by_coincidence)
                               + (chances - taken) * ln({1 - rate} / (1 - by_coincidence)))"""
        )
        for rate, weight in zip(rates, weights / weights.sum())
    )
    odds = PRIOR_SUBSTITUTES * col("even") / opportunities * sum(likelihood_ratios)
    smoothed_rate = (selections + PRIOR_TAKEN) / (opportunities + PRIOR_CHANCES)
    posterior = col("belief")
    meets_thresholds = (opportunities >= SURE_CHANCES) & (
        selections / opportunities >= SURE_RATE
    )
    return (
        pairs.withColumn("by_coincidence", baseline_rate)
        .withColumn("belief", when(meets_thresholds, 1.0).otherwise(1 - 1 / (1 + odds)))
        .filter(
            meets_thresholds
            | (posterior >= 0.5) & (selections / opportunities > baseline_rate)
        )
        .withColumn(
            "share", posterior * smoothed_rate + (1 - posterior) * baseline_rate
        )
    )


def _rename_product_to_substitute(shelves: DataFrame) -> DataFrame:
    return shelves.withColumnRenamed("product", "substitute")
