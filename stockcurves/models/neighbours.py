"""Approximate nearest neighbour search over location demand shapes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, posexplode_outer, row_number

from stockcurves.functions.vectorised import sent_with_tasks, to_matrix
from stockcurves.operators.balance import spread
from stockcurves.operators.ranking import with_positions
from stockcurves.schemas import HOURS_PER_WEEK
from stockcurves.workspace import checkpointed

_NUM_PROJECTIONS = 16
_MIN_ORDERINGS = 4
_MIN_BLOCKS = 4


def nearest_locations(
    shapes: DataFrame, count: int = 5, block_size: int = 1024, seed: int = 0
) -> DataFrame:
    """Find ``count`` approximate neighbours per ``location_shapes`` row, with exact distances.

    Locations are sorted into several random locality-sensitive orderings (Tao et al., 2009). Each
    ordering is split into equal-sized blocks, and locations are compared only within a block. No
    block exceeds ``block_size``, even if most shapes are identical. Every doubling of the fleet
    adds a split that may separate two neighbours, so one more ordering is added to compensate.
    """
    if block_size < 2 * (count + 1):
        raise ValueError(
            "a half-full block must hold a location and all its neighbours"
        )
    shapes = checkpointed(shapes.select("location", "shape"))
    num_blocks = block_count(shapes.count(), count, block_size)
    assignments = _assign_blocks(shapes, num_blocks, seed).join(shapes, "location")
    candidates = (
        spread(assignments, ["ordering", "block"])
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _nearest_in_block(block, count),
            "location string, neighbour string, distance double",
        )
    )
    distance_window = Window.partitionBy("location").orderBy("distance", "neighbour")
    return (
        candidates.repartition("location")
        .dropDuplicates(["location", "neighbour"])
        .withColumn("position", row_number().over(distance_window))
        .filter(col("position") <= count)
        .select("location", "position", "neighbour", "distance")
    )


def block_count(num_locations: int, count: int, block_size: int) -> int:
    """Return the number of blocks, capped so each holds a location and its ``count`` neighbours."""
    target_blocks = max(_MIN_BLOCKS, math.ceil(num_locations / block_size))
    return max(1, min(target_blocks, num_locations // (count + 1)))


def _assign_blocks(shapes: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Assign each location to a ``block`` in each ``ordering``."""
    orderings = _MIN_ORDERINGS + math.ceil(math.log2(num_blocks))
    encode = arrow_udf(
        lambda lists: _z_order_codes(lists, orderings, seed), "array<binary>"
    )
    codes = shapes.select(
        "location", posexplode_outer(encode("shape")).alias("ordering", "code")
    )
    return with_positions(codes, ["ordering"], ["code", "location"]).selectExpr(
        "location", "ordering", f"(position - 1) * {num_blocks} DIV group_size AS block"
    )


@sent_with_tasks
def _z_order_codes(lists: pa.Array, orderings: int, seed: int) -> pa.Array:
    """Interleave each shape's 16-bit random projections into one Z-order code per ordering."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(HOURS_PER_WEEK, orderings * _NUM_PROJECTIONS))
    shifts = rng.random(orderings * _NUM_PROJECTIONS)
    projections = (to_matrix(lists, HOURS_PER_WEEK) @ directions + shifts) % 1
    bits = np.unpackbits((projections * 0xFFFF).astype(">u2").view(np.uint8))
    codes = np.packbits(bits.reshape(-1, _NUM_PROJECTIONS, 16).transpose(0, 2, 1))
    codes = codes.reshape(len(lists), orderings, -1)
    return pa.array(
        [[code.tobytes() for code in row] for row in codes], pa.list_(pa.binary())
    )


@sent_with_tasks
def _nearest_in_block(block: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("location")
    shapes = to_matrix(block["shape"].combine_chunks(), HOURS_PER_WEEK)
    count = min(count, len(shapes) - 1)
    centred = shapes - shapes.mean(axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    neighbour_indices = np.argpartition(distance_scores, count, axis=1)[
        :, :count
    ].ravel()
    query_indices = np.repeat(np.arange(len(shapes)), count)
    return pa.table(
        {
            "location": block["location"].take(query_indices),
            "neighbour": block["location"].take(neighbour_indices),
            "distance": np.linalg.norm(
                shapes[query_indices] - shapes[neighbour_indices], axis=1
            ),
        }
    )
