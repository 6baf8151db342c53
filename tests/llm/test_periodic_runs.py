"""Tests comparing periodic run detection in documents with a brute-force reference."""

import random
import re
from fractions import Fraction

import pytest

from stockcurves.llm.periodic_runs import periodic_runs
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_lyndon import reference_runs
from tests.plans import get_physical_plan


def reference_search(
    text: str | None, min_repeats: int = 4, min_words: int = 6
) -> tuple:
    """Return the word count, all runs, the run with the most repeats and the collapsed text."""
    segments = re.findall(r"(\s*)(\S+|\Z)", text or "", re.ASCII)
    words = [word for _, word in segments if word]
    runs = reference_runs(words, min_repeats, min_words)
    dropped_positions = {
        start + i for start, length, period in runs for i in range(period, length)
    }
    retained_segments = (
        "".join(segment)
        for i, segment in enumerate(segments)
        if i not in dropped_positions
    )
    strongest = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    return len(words), runs, strongest, "".join(retained_segments)


def generate_repetitive_text(seed: int) -> str:
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 4)):
        unit = rng.choices(["a", "A", "bé", "漢\xa0字"], k=rng.randint(1, 4))
        words = (
            (words + unit) * rng.randint(1, 5)
            if rng.random() < 0.4
            else words + unit * 5
        )
    return "".join(
        word + rng.choice([" ", " ", "\n", "\t\x0b "]) for word in words
    ).strip()


def as_tuples(runs_df) -> list[tuple]:
    rows = (
        (
            doc_id,
            n_words,
            [*map(tuple, runs)],
            strongest and tuple(strongest),
            collapsed,
        )
        for doc_id, n_words, runs, strongest, collapsed in runs_df.collect()
    )
    return sorted(rows, key=repr)


@pytest.mark.parametrize("limits", [(4, 6), (2, 0)])
def test_all_runs_are_found_and_collapsed(spark, limits):
    rows = [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT]
    rows += [(seed, generate_repetitive_text(seed)) for seed in range(300)]
    runs_df = periodic_runs(
        with_conflicting_columns(make_documents_df(spark, rows)), *limits
    )
    expected = [(doc_id, *reference_search(text, *limits)) for doc_id, text in rows]
    assert as_tuples(runs_df) == sorted(expected, key=repr)


def test_matches_hand_computed_example(spark):
    text = "Buy now now now now now now!\n" + "ha ho " * 4 + "ha  end"
    actual = as_tuples(periodic_runs(make_documents_df(spark, [(1, text)])))
    collapsed = "Buy now now now now now now!\nha ho  end"
    assert actual == [(1, 17, [(7, 9, 2)], (7, 9, 2), collapsed)]


def test_finds_long_period_run_at_end_of_large_document(spark):
    unit = " ".join(f"w{i}" for i in range(3000))
    text = " ".join([generate_text("before", 30_000), *[unit] * 40])
    (row,) = periodic_runs(make_documents_df(spark, [(1, text)])).collect()
    assert row.n_words == 150_000 and row.strongest == (30_000, 120_000, 3000)
    assert row.collapsed.endswith(unit) and row.collapsed.count("w2999") == 1


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    runs_df = periodic_runs(make_documents_df(spark, []))
    assert runs_df.collect() == []
    assert "Exchange" not in get_physical_plan(runs_df)
