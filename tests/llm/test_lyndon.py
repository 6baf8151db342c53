"""Tests comparing Lyndon arrays and periodic runs with brute-force reference implementations."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcurves.llm.batches import sizes_to_offsets
from stockcurves.llm.lyndon import find_runs, lyndon_words

REPEAT_STRATEGY = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 6)
)
TEXT_STRATEGY = st.lists(REPEAT_STRATEGY, max_size=5).map(
    lambda parts: sum((unit * n for unit, n in parts), [])
)


def flatten_with_offsets(texts) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(itertools.chain(*texts), np.int32), sizes_to_offsets(
        list(map(len, texts))
    )


def reference_lyndon_array(text: list) -> list[int]:
    """Return each position's longest Lyndon word length: the distance to the next smaller suffix."""
    positions = range(len(text) + 1)
    return [
        next(j for j in positions[i + 1 :] if text[j:] < text[i:]) - i
        for i in positions[:-1]
    ]


def reference_runs(
    text: list, min_repeats: int = 4, min_length: int = 6
) -> list[tuple]:
    """Find runs by trying every period in ascending order, keeping the smallest for each span."""
    period_by_span = {}
    for period in range(1, len(text) // min_repeats + 1):
        start = 0
        for is_equal, group in itertools.groupby(
            a == b for a, b in zip(text, text[period:])
        ):
            size = len(list(group))
            if is_equal and size + period >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def assert_all_runs(texts, min_repeats: int, min_length: int) -> None:
    symbols, offsets = flatten_with_offsets(texts)
    expected = [
        (offset + start, length, period)
        for text, offset in zip(texts, offsets)
        for start, length, period in reference_runs(text, min_repeats, min_length)
    ]
    assert list(zip(*find_runs(symbols, offsets, min_repeats, min_length))) == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_lyndon_array_matches_reference_for_each_text(texts):
    expected = [length for text in texts for length in reference_lyndon_array(text)]
    assert lyndon_words(*flatten_with_offsets(texts)).lengths.tolist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=5), st.integers(2, 5), st.integers(0, 8))
def test_runs_match_brute_force_reference(texts, min_repeats, min_length):
    assert_all_runs(texts, min_repeats, min_length)


@pytest.mark.parametrize(("symbols", "length"), [(2, 12), (3, 7)])
def test_runs_match_reference_for_all_short_texts(symbols, length):
    texts = list(itertools.product(range(symbols), repeat=length))
    for min_repeats in [2, 4]:
        assert_all_runs(texts, min_repeats, 0)


def test_runs_match_reference_for_highly_repetitive_texts():
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = [i.bit_count() % 2 for i in range(512)]
    nested = (([0] * 6 + [1]) * 4 + [2]) * 5
    for min_repeats in [2, 3, 4]:
        assert_all_runs([fibonacci[-1], thue_morse, nested], min_repeats, 0)


def test_finds_long_single_symbol_runs():
    runs = find_runs(*flatten_with_offsets([[0] * 20_000 + [1] + [0] * 20_000]), 4, 6)
    assert list(zip(*runs)) == [(0, 20_000, 1), (20_001, 20_000, 1)]
