"""Compute Lyndon arrays with phase one of Baier's suffix sorter (2016) and use them to find runs.

A *Lyndon word* is lexicographically smaller than all its proper suffixes. A *run* is a substring
that repeats its smallest period and cannot be extended in either direction. Some rotation of a
run's period is a Lyndon word, and under either the symbol order or its reverse it is the longest
one starting at its position (Bannai et al., 2017). The two Lyndon arrays therefore contain a root
of every run.

Both functions take a batch of concatenated texts, where text ``i`` is
``symbols[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np

_COMPARE_BATCH_SIZE = 1 << 20
_USUAL_PART = 128


class LyndonWords(NamedTuple):
    """The length of the longest Lyndon word starting at each position.

    For consecutive equal words, ``repeats`` holds their count at the first and 0 at the rest.
    """

    lengths: np.ndarray
    repeats: np.ndarray


class Runs(NamedTuple):
    """Runs sorted by start and period. Starts are offsets into the concatenated texts."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_repeats: int, min_length: int
) -> Runs:
    """Find all runs of at least ``min_length`` symbols and ``min_repeats`` (2 or more) periods.

    Such a run contains at least ``min_repeats - 1`` consecutive complete roots. Longest common
    extensions on both sides of those roots give its boundaries.

    No run contains a symbol that occurs fewer than ``min_repeats`` times overall. Texts are split
    before some of these symbols, so that the chunks of a very long text are grouped in parallel.
    """
    size = len(symbols)
    rare_positions = np.flatnonzero(np.bincount(symbols)[symbols] < min_repeats)
    offsets = np.union1d(
        offsets, rare_positions[_segment_starts(rare_positions // _USUAL_PART)]
    )
    both_orders = np.concatenate([symbols, symbols.max(initial=0) - symbols])
    words = lyndon_words(both_orders, np.concatenate([offsets[:-1], offsets + size]))
    roots = np.flatnonzero(words.repeats >= min_repeats - 1)
    periods = words.lengths[roots].astype(np.int64)
    starts = roots % max(size, 1)
    ends = starts + periods * words.repeats[roots]
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    starts -= _longest_common_extension(
        symbols, starts - 1, periods, starts - offsets[text_ids], step=-1
    )
    ends += _longest_common_extension(
        symbols, ends, periods, offsets[text_ids + 1] - ends, step=1
    )

    is_long_enough = ends - starts >= np.maximum(min_length, min_repeats * periods)
    # Deduplicate, since a run that reaches the end of its text has a root under both orders.
    starts, periods, ends = np.unique(
        np.stack([starts, periods, ends])[:, is_long_enough], axis=1
    )
    return Runs(starts, ends - starts, periods)


def lyndon_words(symbols: np.ndarray, offsets: np.ndarray) -> LyndonWords:
    """Compute the Lyndon array of each text. Symbols must be non-negative.

    Every position has a *context*, initially its own symbol, and positions with equal contexts form
    a group. Groups are processed in descending order. A member's context is then final, and is
    appended to that of the nearest preceding position in a lower group, which moves to a new group
    just above its old one. On completion, each context is the longest Lyndon word at its position.

    Each iteration is vectorized across texts, processing the highest remaining group of each.
    """
    # Prepend a sentinel to each text that sorts before all other symbols.
    sentinels = offsets[:-1] + np.arange(len(offsets) - 1)
    padded = np.insert(symbols.astype(np.int64) + 1, offsets[:-1], 0)
    is_sentinel = padded == 0
    lengths, repeats, previous, group_ids = _allocate_interleaved_arrays(
        len(padded) + 1
    )
    lengths[:], previous[1:] = 1, np.arange(len(padded))
    groups = _Groups(
        np.cumsum(is_sentinel) * (padded.max(initial=0) + 1) + padded, group_ids
    )

    max_ranks = sentinels + np.diff(offsets)
    while (is_active := max_ranks > sentinels).any():
        sentinels = sentinels[is_active]
        current_groups = groups.ending_at[max_ranks[is_active]].astype(int)
        max_ranks = current_groups - 1
        members = groups.members(current_groups)

        # Adjacent members are appended to the same parent position.
        leaders = np.flatnonzero(group_ids[previous[members]] != group_ids[members])
        repeat_counts = _segment_sizes(leaders, len(members))
        members = members[leaders]
        parents = previous[members].astype(int)
        repeats[members] = repeat_counts
        lengths[parents] = new_lengths = (
            lengths[parents] + repeat_counts * lengths[members]
        )
        previous[parents + new_lengths] = parents
        groups.lift(parents, repeat_counts)
    return LyndonWords(lengths[:-1][~is_sentinel], repeats[:-1][~is_sentinel])


class _Groups:
    """Groups of positions, ordered by context. A group's id is the lowest rank it covers.

    New groups write their members to an append-only log. Stale entries are filtered on read rather
    than updated. A position is re-appended at most once per member merged into its context.
    """

    def __init__(self, contexts: np.ndarray, group_ids: np.ndarray):
        self.of = group_ids
        self.ending_at, self._end, self._listed_at, self._listed = (
            _allocate_interleaved_arrays(len(contexts))
        )
        self._log = np.empty(2 * len(contexts), np.int32)
        self._logged = 0
        positions = np.argsort(contexts, kind="stable")
        starts = _segment_starts(contexts[positions])
        self._add(starts, starts, positions)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of ``groups``, in ascending order within each group."""
        counts = self._listed[groups]
        log_offsets = np.repeat(
            self._listed_at[groups] - counts.cumsum() + counts, counts
        )
        positions = self._log[log_offsets + np.arange(len(log_offsets))].astype(int)
        return positions[self.of[positions] == np.repeat(groups, counts)]

    def lift(self, positions: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move sorted ``positions`` to new groups at the top of their old ones, by repeat count."""
        old_groups = self.of[positions].astype(np.int64)
        sort_keys = old_groups << 32 | repeat_counts
        order = np.argsort(sort_keys, kind="stable")
        old_groups = old_groups[order]
        starts = _segment_starts(sort_keys[order])
        source_groups = old_groups[starts]
        new_groups = self._end[source_groups] - (
            np.searchsorted(old_groups, source_groups, side="right") - starts
        )
        first_splits = _segment_starts(source_groups)
        first_splits = first_splits[
            new_groups[first_splits] > source_groups[first_splits]
        ]
        self._set_ends(source_groups[first_splits], new_groups[first_splits])
        self._add(new_groups, starts, positions[order])

    def _add(
        self, groups: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> None:
        sizes = _segment_sizes(starts, len(positions))
        self.of[positions] = np.repeat(groups, sizes)
        self._listed_at[groups], self._listed[groups] = self._logged + starts, sizes
        self._log[self._logged : self._logged + len(positions)] = positions
        self._logged += len(positions)
        self._set_ends(groups, groups + sizes)

    def _set_ends(self, groups: np.ndarray, ends: np.ndarray) -> None:
        self._end[groups], self.ending_at[ends - 1] = ends, groups


def _allocate_interleaved_arrays(size: int) -> np.ndarray:
    """Allocate four interleaved arrays for cache locality, since random reads dominate the cost."""
    return np.zeros((size, 4), np.int32).T


def _segment_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each segment of consecutive equal values."""
    is_start = np.empty(len(values), bool)
    is_start[:1], is_start[1:] = True, values[1:] != values[:-1]
    return is_start.nonzero()[0]


def _segment_sizes(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts


def _longest_common_extension(
    symbols: np.ndarray,
    positions: np.ndarray,
    periods: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive symbols from ``positions`` that match one period back, up to ``limits``."""
    match_lengths = np.zeros(len(positions), np.int64)
    active = np.flatnonzero(limits)
    width = 1
    while len(active):
        distances = match_lengths[active, None] + np.arange(width)
        in_bounds = distances < limits[active, None]
        indices = positions[active, None] + step * distances * in_bounds
        lagged_indices = indices - step * periods[active, None]
        is_equal = in_bounds & (symbols[indices] == symbols[lagged_indices])
        all_equal = is_equal.all(axis=1)
        match_lengths[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        active = active[all_equal]
        width = min(2 * width, _COMPARE_BATCH_SIZE // (len(active) + 1) + 1)
    return match_lengths
