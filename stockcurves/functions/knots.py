"""Column expressions over the ``x`` and ``y`` arrays of a packed curve."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stockcurves.schemas import MINUTES_PER_WEEK

# Spark orders NaN above infinity, so abs(value) < INFINITY holds if and only if value is finite.
INFINITY = "double('Infinity')"


def finite_or_null(array_col: str) -> Column:
    """Replace NaN and infinite array elements with null."""
    cleaned = (
        f"transform({array_col}, value -> if(abs(value) < {INFINITY}, value, NULL))"
    )
    return expr(f"if({_all_finite(array_col)}, {array_col}, {cleaned})")


def clean_knots() -> Column:
    """Return a struct of the ``x`` and ``y`` arrays, sorted by ``x`` with missing values dropped.

    Nearly all curves are already clean, and checking for that is cheaper than cleaning them.
    """
    knots = f"sort_array(filter(arrays_zip(x, y), knot -> abs(knot.y) < {INFINITY}))"
    return expr(f"""if(size(x) = size(y) AND x = sort_array(x) AND {_all_finite("y")},
               struct(x, y),
               struct({knots}.x AS x, {knots}.y AS y))""")


def stock_at(minute: str) -> str:
    """Build SQL for the stock level as of ``minute`` from cleaned ``knots``; null if unknown."""
    elapsed_knot_count = f"int(array_position(sort_array(knots.x || array({minute} + 1)), {minute} + 1)) - 1"
    return f"get(knots.y, {elapsed_knot_count} - 1)"


def stock_deltas() -> Column:
    """Return the change in stock at each of the cleaned ``knots``, with 0 for the first."""
    return expr(
        "transform(knots.y, (level, i) -> coalesce(level - get(knots.y, i - 1), 0))"
    )


def stock_transitions() -> Column:
    """Return the minutes at which the cleaned ``knots`` switch between in stock and out of stock.

    In stock means at least one whole unit. Each week's initial state is out of stock, so the first
    transition is always into stock, at minute 0 for a curve that starts in stock.
    """
    return expr(
        "filter(knots.x, (since, i) -> (knots.y[i] >= 1) != (i > 0 AND knots.y[i - 1] >= 1))"
    )


def in_stock_intervals() -> Column:
    """Build an array of in-stock intervals ``[from_minute, next_minute)`` from ``flips``."""
    return _alternating_intervals(first=0)


def stockout_stretches() -> Column:
    """Build an array of stockout intervals ``[from_minute, next_minute)`` from ``flips``."""
    return _alternating_intervals(first=-1)


def _alternating_intervals(first: int) -> Column:
    """Return every other interval, starting at index ``first``.

    Interval ``i`` starts at transition ``i``; interval -1 ends at the first transition.
    """
    return expr(
        f"""transform(
                filter(sequence({first}, size(flips), 2),
                       i -> i < size(flips) AND NOT get(flips, i + 1) <=> 0),
                i -> struct(coalesce(get(flips, i), 0) AS from_minute,
                            coalesce(get(flips, i + 1), {MINUTES_PER_WEEK}) AS next_minute))"""
    )


def _all_finite(array_col: str) -> str:
    """Build a SQL predicate that is true only if all elements are finite and non-null.

    Nulls fail the check because ``array_contains`` returns null if it finds a null and no match.
    """
    return f"(NOT array_contains({array_col}, -{INFINITY}) AND array_max({array_col}) < {INFINITY})"
