"""A bounded-size Bloom filter that lets tasks discard most hashes before a join."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_CELLS = 1 << 22

# A hash's low bits select a 64-bit cell; the six-bit fields at these shifts select four bits in it.
_BIT_SHIFTS = (58, 52, 46, 40)


def build_bloom_filter(df: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from the well-mixed 64-bit hashes in ``column`` of a materialized table.

    The filter has no false negatives and uses at most 32 MB. Its false positive rate rises as it
    fills up.
    """
    n_cells = min(MAX_CELLS, 8 << df.count().bit_length())
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))")
        for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        df.groupBy(col(column).bitwiseAND(n_cells - 1).alias("cell"))
        .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned ``hashes`` that pass the filter."""
    probed_cells = cells.take(hashes.view(np.int64) & (len(cells) - 1))
    indices = np.flatnonzero(probed_cells)
    for shift in _BIT_SHIFTS:
        bit_positions = (hashes[indices] >> np.uint64(shift)) & np.uint64(63)
        indices = indices[(probed_cells[indices] >> bit_positions) & np.uint64(1) == 1]
    return indices
