"""Simplify consumption curves to the fewest knots that satisfy an error bound."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from stockcurves.functions.vectorised import sent_with_tasks
from stockcurves.operators.balance import spread
from stockcurves.operators.location_weeks import scored_profiles
from stockcurves.schemas import LOCATION_WEEK

_CELLS_PER_BLOCK = 1 << 16
_ROUNDING_MARGIN = 1 - 1e-9


class _Knots(NamedTuple):
    """Flattened knots for a batch of curves, each with its curve's error bound and last index."""

    x: np.ndarray
    y: np.ndarray
    error: np.ndarray
    last: np.ndarray


def thin_consumption_curves(
    menu: DataFrame, curves: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Reduce each scored location-week's consumption curve to a minimal subset of its knots.

    Linear interpolation of the subset has an error of at most ``tolerance * peak`` at every minute.
    """
    select_knots_udf = arrow_udf(_select_minimal_knots, "array<int>")
    return (
        spread(scored_profiles(menu, curves), LOCATION_WEEK)
        .withColumn("peak", expr("greatest(abs(array_max(y)), abs(array_min(y)))"))
        .withColumn("kept", select_knots_udf("x", "y", col("peak") * tolerance))
        .selectExpr(
            *LOCATION_WEEK,
            "size(x) AS knots_before",
            "peak",
            "transform(kept, i -> x[i]) AS x",
            "transform(kept, i -> y[i]) AS y",
        )
    )


@sent_with_tasks
def _select_minimal_knots(xs: pa.Array, ys: pa.Array, errors: pa.Array) -> pa.Array:
    """Return the indexes of the fewest knots that approximate each curve within its error bound.

    They form the shortest path of valid segments from the first knot to the last (Imai and Iri,
    1988). Spark has no built-in for this, so a breadth-first search runs over the whole batch.
    """
    knot_counts = xs.value_lengths().to_numpy()
    last_indexes = np.cumsum(knot_counts) - 1
    first_indexes = last_indexes - knot_counts + 1
    knots = _Knots(
        x=xs.flatten().to_numpy(),
        y=ys.flatten().to_numpy(),
        error=np.repeat(errors.to_numpy() * _ROUNDING_MARGIN, knot_counts),
        last=np.repeat(last_indexes, knot_counts),
    )

    predecessors = np.full(len(knots.x), -1)
    frontier = first_indexes
    while len(frontier):
        discovered = []
        for sources, targets in _find_valid_segments(knots, frontier):
            unvisited = predecessors[targets] < 0
            predecessors[targets[unvisited]] = sources[unvisited]
            discovered.append(targets[unvisited])
        frontier = np.unique(np.concatenate(discovered))
        frontier = frontier[predecessors[knots.last[frontier]] < 0]

    keep_mask = np.zeros(len(knots.x), bool)
    current = last_indexes
    while len(current):
        keep_mask[current] = True
        current = predecessors[current][predecessors[current] >= 0]
    indexes = (np.arange(len(keep_mask)) - np.repeat(first_indexes, knot_counts))[
        keep_mask
    ]
    offsets = np.concatenate([[0], np.cumsum(keep_mask)[last_indexes]])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), indexes.astype(np.int32))


def _find_valid_segments(
    knots: _Knots, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield source and target indexes of valid segments from ``starts``, in blocks of distances.

    Interpolation error peaks at a knot, so a segment is valid if its slope lies within the bounds
    set by the intermediate knots. A start is pruned once its feasible slope range is empty.
    """
    x, y, error, last = knots
    low = np.full(len(starts), -np.inf)
    high = np.full(len(starts), np.inf)
    offset = 0
    while len(starts):
        block_width = max(1, min(offset + 4, _CELLS_PER_BLOCK // len(starts)))
        source = starts[:, None]
        target = np.minimum(
            source + offset + np.arange(1, block_width + 1), last[source]
        )
        dx = x[target] - x[source]
        slope = (y[target] - y[source]) / dx
        slope_tolerance = error[source] / dx
        lows = np.maximum(
            low[:, None], np.maximum.accumulate(slope - slope_tolerance, axis=1)
        )
        highs = np.minimum(
            high[:, None], np.minimum.accumulate(slope + slope_tolerance, axis=1)
        )
        rows, columns = np.nonzero(
            (lows <= slope) & (slope <= highs) | (target == source + 1)
        )
        yield starts[rows], target[rows, columns]
        active = (lows[:, -1] <= highs[:, -1]) & (target[:, -1] < last[starts])
        starts = starts[active]
        low = lows[active, -1]
        high = highs[active, -1]
        offset += block_width
