"""Validation rules for curve arrays, evaluated on the ``curve_type``, ``x`` and ``y`` columns.

Unsorted minutes, missing values inside the week and negative or fractional values are all valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stockcurves.functions.knots import INFINITY
from stockcurves.schemas import CONSUMPTION, INVENTORY, LAST_MINUTE

_DISTINCT_MINUTES = "array_size(array_except(x, array(NULL)))"

_IS_VALID_SQL = f"""coalesce(
    array_min(x) = 0 AND array_max(x) = {LAST_MINUTE}
    AND array_size(y) = array_size(x) AND {_DISTINCT_MINUTES} = array_size(x)
    AND (curve_type != '{CONSUMPTION}'
         OR forall(array(0, {LAST_MINUTE}),
                   edge -> abs(get(y, int(array_position(x, edge)) - 1)) < {INFINITY})),
    false)"""

_LIST_VIOLATIONS_SQL = f"""array_compact(array(
    if(array_min(x) <=> 0, NULL, 'bad_start'),
    if(array_max(x) <=> {LAST_MINUTE}, NULL, 'bad_end'),
    if(array_size(y) = array_size(x), NULL, 'length_mismatch'),
    if(array_size(array_compact(x)) = array_size(x), NULL, 'null_minute'),
    if(array_size(array_compact(x)) = {_DISTINCT_MINUTES}, NULL, 'repeated_minute')))"""


def has_known_type() -> Column:
    """Return whether ``curve_type`` exactly matches inventory or consumption. Never null."""
    return expr(
        f"curve_type IS NOT NULL AND curve_type IN ('{INVENTORY}', '{CONSUMPTION}')"
    )


def is_valid_curve() -> Column:
    """Return whether the curve passes every rule in :func:`rule_violations`. Never null."""
    return expr(_IS_VALID_SQL)


def rule_violations() -> Column:
    """Return the names of the rules that the curve violates, or an empty array if it is valid.

    ``null_list``        an array is null; all other checks are skipped
    ``bad_start``        the minimum minute is not 0
    ``bad_end``          the maximum minute is not 10079
    ``length_mismatch``  the arrays differ in length
    ``null_minute``      a minute is null
    ``repeated_minute``  a minute is duplicated
    ``open_end``         an otherwise valid consumption curve has no value at minute 0 or 10079,
                         so its demand cannot be interpolated
    """
    return expr(f"""CASE WHEN {_IS_VALID_SQL} THEN array()
                 WHEN x IS NULL OR y IS NULL THEN array('null_list')
                 WHEN size({_LIST_VIOLATIONS_SQL}) > 0 THEN {_LIST_VIOLATIONS_SQL}
                 ELSE array('open_end') END""")
