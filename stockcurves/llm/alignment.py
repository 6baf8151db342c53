"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start index into this many low bits and its score into the rest.
_START_BITS = 30


class Alignment(NamedTuple):
    """An alignment score and the aligned word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align_smith_waterman(
    query: np.ndarray, passage: np.ndarray, counts: np.ndarray | bool = True
) -> Alignment:
    """Return the best local alignment between ``query`` and ``passage``.

    ``counts`` is a boolean mask over the query words; where it is false, a match scores zero.

    Only one row of the scoring matrix is stored. With a linear gap penalty, gaps along a row reduce
    to a cumulative maximum, so each row takes only a few vectorized operations.
    """
    match, mismatch, gap = (cost << _START_BITS for cost in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    gap_penalties = initial_row * gap
    row, best = initial_row, Alignment(0, 0, 0)
    for word, match_score in zip(query, np.broadcast_to(counts, len(query)) * match):
        diagonal = row[:-1] + np.where(passage == word, match_score, mismatch)
        row = np.maximum(initial_row, row + gap)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def score_upper_bound(query: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score by ignoring the query's word order."""
    word_scores = np.where(np.isin(passage, query), MATCH, max(MISMATCH, GAP))
    prefix_sums = np.concatenate([[0], word_scores.cumsum()])
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())
