"""Test detection of injected benchmark items, and alignment against a reference Smith-Waterman."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcurves.llm import documents as shared
from stockcurves.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    score_upper_bound,
    align_smith_waterman,
)
from stockcurves.llm.decontamination import (
    MatchRules,
    find_candidate_pairs,
    find_contaminated_passages,
    contamination_report,
    decontaminate,
    find_skipped_items,
)
from stockcurves.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(("item", item_id), 40) for item_id in range(8)
}


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def reference_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal_score = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(
                max(0, diagonal_score, prev_row[column + 1] + GAP, row[-1] + GAP)
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def perturb_text(text: str, edit_rate: float, seed: int) -> str:
    """Apply random word substitutions, deletions and insertions at the given rate."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["other", "", f"{word} more"]) if rng.random() < edit_rate else word
        for word in text.split()
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_matches_reference(item, passage):
    score, start, end = align_smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 9), max_size=25)] * 2)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_seeded_search_matches_brute_force_alignment(spark):
    inserts = [perturb_text(BENCHMARK_ITEMS[i % 8], i % 4 / 10, i) for i in range(24)]
    inserts += [
        " ".join(BENCHMARK_ITEMS[0].split()[5 : 5 + length]) for length in (6, 12, 13)
    ]
    inserts += [
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}",
        *[""] * 12,
    ]
    texts = [
        f"{generate_text(i, 30)} {insert} {generate_text(-i - 1, 30)}"
        for i, insert in enumerate(inserts)
    ]
    scores = {
        (doc_id, item_id): reference_alignment_score(item.split(), text.split())
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS.items()
    }
    min_score = MatchRules().least_score(40)
    expected = {pair: score for pair, score in scores.items() if score >= min_score}
    docs = make_documents_df(spark, enumerate(texts))
    matches = find_contaminated_passages(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    )
    assert {
        (row.doc_id, row.item_id): row.score for row in matches.collect()
    } == expected
    assert {doc_id for doc_id, _ in expected} == {*range(24), 26, 27}


def test_flags_frequent_leak_but_not_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", -1)
    boilerplate = "which of the following statements is true"
    items = [
        (item_id, f"{boilerplate} {text}") for item_id, text in BENCHMARK_ITEMS.items()
    ]
    leak = perturb_text(BENCHMARK_ITEMS[3], 0.2, 1)
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {boilerplate if i % 3 else leak} {generate_text(-i, 9)}",
        )
        for i in range(600)
    ]
    report = contamination_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert {row.doc_id: row.item_id for row in report} == {
        i: 3 if i % 3 == 0 else None for i in range(600)
    }


def test_detects_frequent_copies_with_different_edits(spark):
    def get_trigrams(words):
        return set(zip(words, words[1:], words[2:]))

    # Each synthetic copy has about 30% of its words replaced by a token unique to that copy.
    item = BENCHMARK_ITEMS[3].split()
    rng = random.Random(0)
    texts = [generate_text(i, 20) for i in range(1800)]
    expected = {}
    for i in range(0, len(texts), 3):
        edited_copy = " ".join(
            f"own{i}" if rng.random() < 0.3 else word for word in item
        )
        texts[i] += f" {edited_copy} {generate_text(-i, 9)}"
        score = reference_alignment_score(item, words := texts[i].split())
        if (
            score >= MatchRules().least_score(40)
            and len(get_trigrams(item) & get_trigrams(words)) >= 2
        ):
            expected[i, 3] = score
    docs = make_documents_df(spark, enumerate(texts))
    matches = find_contaminated_passages(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    ).collect()
    assert len(matches) == len(expected) > 570
    assert {(row.doc_id, row.item_id): row.score for row in matches} == expected


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    def generate_words(seed: object, count: int) -> str:
        return " ".join(
            f"w{n}" for n in random.Random(str(seed)).choices(range(5000), k=count)
        )

    boilerplate = "which of the following is"
    items = [
        (i, f"{boilerplate} {generate_words(('item', i), 20)}") for i in range(2000)
    ]
    rows = [
        (i, f"{generate_words(i, 30)} {boilerplate if i % 50 else items[i][1]} too")
        for i in range(1000)
    ]
    pairs = find_candidate_pairs(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert sorted(map(tuple, pairs)) == [(i, i) for i in range(0, 1000, 50)]


def test_ignores_common_phrases_but_flags_frequently_copied_excerpt(spark):
    instruction, proverb = (
        " ".join(f"{prefix}{n}" for n in range(15)) for prefix in ["do", "say"]
    )
    long_item = " ".join(f"long{n}" for n in range(5000))
    excerpt = " ".join(long_item.split()[2000:2030])
    items = [
        (i, f"{instruction} {generate_text(('asked', i), 4 + i)} q{i}")
        for i in range(100)
    ]
    items += [
        (100, f"{BENCHMARK_ITEMS[0]} {proverb} {BENCHMARK_ITEMS[1]}"),
        (101, long_item),
    ]
    inserts = [instruction, proverb, excerpt] * 50 + [
        items[i][1] for i in (0, 99, 100, 101)
    ]
    rows = [
        (i, f"{generate_text(i, 30)} {insert} end") for i, insert in enumerate(inserts)
    ]
    matches = find_contaminated_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    expected = [(i, 101) for i in range(2, 150, 3)] + [
        (150, 0),
        (151, 99),
        (152, 100),
        (153, 101),
    ]
    assert sorted(row[:2] for row in matches) == expected


def test_recall_of_heavily_edited_copies_against_brute_force(spark):
    items = {i: generate_text(("edited", i), 15 + 3 * i) for i in range(20)}
    texts = [
        f"{generate_text(i, 9)} {perturb_text(items[i % 20], 0.1 + i / 500, i)}"
        for i in range(200)
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, words in zip(items, map(str.split, items.values()))
        if reference_alignment_score(words, text.split())
        >= MatchRules().least_score(len(words))
    }
    docs = make_documents_df(spark, enumerate(texts))
    matches = find_contaminated_passages(
        docs, make_benchmark_df(spark, items.items())
    ).collect()
    assert {row[:2] for row in matches} <= expected
    assert len(matches) >= 0.97 * len(expected) > 170


def test_aligns_long_item_in_linear_memory():
    item = np.arange(5000)
    passage = np.arange(-70_000, 80_000)
    tracemalloc.start()
    assert score_upper_bound(item, passage) == MATCH * 5000
    assert align_smith_waterman(item[:50], passage) == (MATCH * 50, 70_000, 70_050)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 20 * passage.nbytes


def test_short_items_are_reported_as_skipped_or_optionally_matched_in_full(spark):
    benchmark = make_benchmark_df(
        spark, [(1, "Zebra crossing"), (2, "quux"), (3, None), (4, BENCHMARK_ITEMS[0])]
    )
    assert sorted(map(tuple, find_skipped_items(benchmark).collect())) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    docs = make_documents_df(
        spark, [(1, "a zebra, crossing here"), (2, "QUUX"), (3, "crossing a zebra")]
    )
    matches = find_contaminated_passages(
        docs, benchmark, MatchRules(min_item_words=1)
    ).collect()
    assert sorted(row[:2] for row in matches) == [(1, 1), (2, 2)]


def test_query_flags_sample_documents_containing_benchmark_items(spark, small_dir):
    texts, items = (
        dict(
            row[:2]
            for row in spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
        )
        for name in ["documents", "benchmark"]
    )
    leak_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    report = benchmark_contamination(spark, small_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(texts) and len(flagged_ids - leak_ids) <= len(leak_ids) / 10
    )
    assert leak_ids and all(
        row.similarity == 1 for row in report if row.doc_id in leak_ids
    )


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    uppercase_item = BENCHMARK_ITEMS[1].upper().replace(" ", " — ")
    leaks = [
        (None, BENCHMARK_ITEMS[0]),
        (-8, f"😀 {uppercase_item}!"),
        (5, f"{LONG_TEXT} {BENCHMARK_ITEMS[2]}"),
    ] * 2
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS + leaks))
    edge_case_items = [
        (None, None),
        (20, ""),
        (21, "Wort"),
        (22, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
    ]
    benchmark = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), *edge_case_items] * 2
    )

    report = contamination_report(docs, benchmark).collect()
    assert len(report) == len(EDGE_CASE_ROWS + leaks)
    assert sorted_tuples(row for row in report if row.contaminated) == sorted_tuples(
        2
        * [
            (None, True, 1, 0, 1.0, 0, len(BENCHMARK_ITEMS[0])),
            (-8, True, 1, 1, 1.0, 2, 2 + len(uppercase_item)),
            (5, True, 1, 2, 1.0, len(LONG_TEXT) + 1, len(leaks[2][1])),
        ]
    )
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted_tuples(row[:2] for row in clean_docs.collect()) == sorted_tuples(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS.items()), ([(1, BENCHMARK_ITEMS[0])], [])]
)
def test_no_contamination_when_either_table_is_empty(spark, rows, items):
    report = contamination_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert [row.contaminated for row in report.collect()] == [False] * len(rows)
