"""Compute weekly stock and demand timelines without generating a row per minute.

The number of curves in stock is a step function, and demand is piecewise linear. Demand between
adjacent breakpoints of either function can therefore be summed as an arithmetic series, so the
cost scales with the number of knots instead of the 10,080 minutes in a week.

Both functions are stored as arrays in a single row. Their size is bounded by the length of a week,
regardless of how many products a location has:

``stock_changes``  ``array<struct<minute, delta>>``, the net change of curves in stock per minute
``demand_knots``   ``struct<x, y>``, the known knots of a consumption curve in ascending order
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stockcurves.operators.balance import collect_by
from stockcurves.schemas import MINUTES_PER_WEEK

_ARRAY_COLUMNS = ("stock_changes", "demand_knots", "cuts")

_INTERVAL_BOUNDS_SQL = (
    "get(starts, step) AS from_minute",
    f"coalesce(get(starts, step + 1), {MINUTES_PER_WEEK}) AS next_minute",
)
_RATIO_SQL = "coalesce(try_divide(in_stock, product_count), 0) AS ratio"


def sum_stock_changes(
    curves: DataFrame,
    keys: Sequence[str],
    *,
    weight: str = "1",
    extra_minutes_col: str | None = None,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate curves with ``product`` and ``flips`` columns to one row per ``keys``.

    Each row contains ``stock_changes``, with each curve weighted by ``weight``, the distinct
    product count as ``product_count``, and aggregates of the columns in ``sums`` and ``maxima``.
    Minutes in the array column ``extra_minutes_col`` are included even if stock does not change.

    Each curve is exploded into one row for its product and one per stock transition. These rows
    are pre-aggregated by product or by minute, which distributes skewed locations across the
    cluster and leaves at most 10,080 changes to collect per group.
    """
    agg_exprs = [f"sum({name}) AS {name}" for name in sums]
    agg_exprs += [f"max({name}) AS {name}" for name in maxima]
    minutes_sql = (
        f"array_union(flips, {extra_minutes_col})" if extra_minutes_col else "flips"
    )
    events = curves.selectExpr(
        "*",
        f"posexplode(array_prepend(coalesce({minutes_sql}, array()), NULL)) AS (flip, minute)",
    ).selectExpr(
        *keys,
        "minute",
        f"if(flip > size(flips), 0, if(flip % 2 = 1, 1, -1)) * {weight} AS delta",
        *(
            f"if(flip = 0, {name}, NULL) AS {name}"
            for name in ["product", *sums, *maxima]
        ),
    )
    partial_aggs = events.groupBy("minute", "product", *keys).agg(
        expr("sum(delta) AS delta"), *map(expr, agg_exprs)
    )
    changes_sql = (
        "collect_list(if(minute IS NULL, NULL, struct(minute, delta))) AS stock_changes"
    )
    return collect_by(
        partial_aggs, keys, "count(product) AS product_count", changes_sql, *agg_exprs
    )


def stock_steps(weeks: DataFrame) -> DataFrame:
    """Explode ``stock_changes`` into one row per interval ``[from_minute, next_minute)``.

    Each interval has ``in_stock`` and ``ratio``, which is 0 when there are no products. Intervals
    are also split at the minutes in the optional array column ``cuts``. All other columns are
    preserved, and together they must uniquely identify each row of ``weeks``.
    """
    keys = _key_columns(weeks)
    steps = _with_steps(weeks).selectExpr(
        "*", "posexplode_outer(starts) AS (step, start)"
    )
    return _with_stock_levels(_select_step_columns(steps, keys), keys)


def timeline(weeks: DataFrame) -> DataFrame:
    """Return the :func:`stock_steps` intervals with ``demand`` computed from ``demand_knots``."""
    return (
        timeline_segments(weeks)
        .groupBy(
            *_key_columns(weeks), "from_minute", "next_minute", "in_stock", "ratio"
        )
        .agg(expr("sum(demand) AS demand"))
    )


def timeline_segments(weeks: DataFrame) -> DataFrame:
    """Split the :func:`timeline` intervals at demand knots into segments of length ``minutes``.

    A week's segments are derived from a single row, so a task that only aggregates them holds one
    week in memory at a time, regardless of partition size.
    """
    steps = _with_steps(weeks).withColumn("levels", _prefix_sums("steps.delta"))
    return (
        _split_demand_segments(steps)
        .filter("minutes > 0")
        .selectExpr(
            *_key_columns(weeks),
            *_INTERVAL_BOUNDS_SQL,
            "minutes",
            "demand",
            "get(levels, step) AS in_stock",
        )
        .selectExpr("*", _RATIO_SQL)
    )


def aggregate_weekly_totals(weeks: DataFrame) -> DataFrame:
    """Replace each row's array columns with aggregates over its :func:`timeline`."""
    return (
        timeline_segments(weeks)
        .groupBy(*_key_columns(weeks))
        .agg(
            expr("sum(ratio * demand) AS score"),
            expr("sum(in_stock * demand) AS demand_in_stock"),
            expr("sum(demand) AS demand_total"),
            expr("max(ratio) AS max_ratio"),
            expr(f"sum(ratio * minutes) / {MINUTES_PER_WEEK} AS mean_ratio"),
        )
    )


def encode_breakpoints_sql(minutes_sql: str, is_second: bool) -> str:
    """Return SQL that bit-packs one of two minute arrays so they can be sorted together.

    Each value stores the minute in bits 16 and up, the source array in bit 15 and the array index
    in the lower bits. Spark sorts these non-null integers several times faster than structs.
    """
    return f"transform({minutes_sql}, (at, i) -> coalesce((at << 16) + {is_second << 15} + i, 0))"


def _split_demand_segments(df: DataFrame) -> DataFrame:
    """Split ``demand_knots`` at the minutes in ``starts``, an ascending array beginning with 0.

    Returns one row per segment between adjacent breakpoints of either array, with the segment's
    ``demand`` and the index of the preceding start as ``step``. Each sum is computed directly,
    not as a difference of running totals, to preserve precision for shares as small as 1e-20.

    Sorting both arrays together gives each segment's knot and step without a search: a breakpoint
    encodes its ``index`` in its source array, and all remaining points before it must come from
    the other array.
    """
    starts = encode_breakpoints_sql("starts", False)
    knots = encode_breakpoints_sql("demand_knots.x", True)
    return (
        df.selectExpr("*", f"sort_array({starts} || {knots}) AS points")
        .selectExpr("*", "posexplode_outer(points) AS (earlier, point)")
        .selectExpr(
            "*",
            "point >> 16 AS minute",
            "getbit(point, 15) = 1 AS is_knot",
            "point & 32767 AS index",
            "if(is_knot, index, earlier - index - 1) AS knot",
            "earlier - knot - 1 AS step",
            "get(demand_knots.x, knot) AS x0",
            "get(demand_knots.y, knot) AS y0",
            f"coalesce(get(demand_knots.x, knot + 1), {MINUTES_PER_WEEK}) AS x1",
            "coalesce(get(demand_knots.y, knot + 1), y0) AS y1",
            "least(x1, get(starts, step + 1)) - minute AS minutes",
        )
        .selectExpr(
            *df.columns,
            "step",
            "minutes",
            "minutes * (y0 + (y1 - y0) * (minute + (minutes - 1) / 2 - x0) / (x1 - x0)) AS demand",
        )
    )


def _key_columns(weeks: DataFrame) -> list[str]:
    return [name for name in weeks.columns if name not in _ARRAY_COLUMNS]


def _with_steps(weeks: DataFrame) -> DataFrame:
    """Add sorted stock changes as ``steps``, with zero deltas at minute 0 and at all ``cuts``."""
    cuts_sql = "array_prepend(cuts, 0)" if "cuts" in weeks.columns else "array(0)"
    zero_deltas_sql = f"transform({cuts_sql}, minute -> struct(minute, 0L AS delta))"
    return weeks.selectExpr(
        "*",
        f"sort_array({zero_deltas_sql} || stock_changes) AS steps",
        "steps.minute AS starts",
    )


def _select_step_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *keys, "step", "get(steps, step).delta AS delta", *_INTERVAL_BOUNDS_SQL
    )


def _prefix_sums(array_sql: str) -> Column:
    """Return the inclusive prefix sums of an array. Each pass doubles the summed window."""
    return expr(
        f"""aggregate(sequence(0, int(log2(size({array_sql})))), {array_sql}, (sums, pass) ->
                transform(sums, (total, i) -> total + coalesce(get(sums, i - (1 << pass)), 0)))"""
    )


def _with_stock_levels(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_sql = (
        f"PARTITION BY {', '.join(keys)} ORDER BY step ROWS UNBOUNDED PRECEDING"
    )
    return (
        steps.selectExpr(
            "* EXCEPT (step, delta)", f"sum(delta) OVER ({window_sql}) AS in_stock"
        )
        .filter("from_minute < next_minute")
        .selectExpr("*", _RATIO_SQL)
    )
