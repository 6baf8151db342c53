"""Tests that bucket boundaries match exhaustive search and batches fit the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from stockcurves.llm.packing import (
    fill_batches,
    optimal_boundaries,
    pack_documents,
    pack_lengths,
    padding_report,
)
from stockcurves.llm.queries import length_bucket_batches
from stockcurves.llm.tokens import token_counts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_token_store import make_reference_encoder


def padding(histogram, boundaries) -> int:
    return sum(
        count * (min(bound for bound in boundaries if bound >= length) - length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 12), st.integers(1, 10**9), min_size=1),
    st.integers(1, 4),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    max_length = max(histogram)
    candidates = (
        inner
        for size in range(n_buckets)
        for inner in combinations(range(1, max_length), size)
    )
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*inner, max_length]) for inner in candidates
    )


def test_packs_each_token_once_into_full_batches_within_budget(spark):
    rng = random.Random(0)
    rows = [
        (i, 7 if i % 3 == 0 else 1 + int(rng.lognormvariate(3, 1))) for i in range(900)
    ]
    lengths_df = spark.createDataFrame(
        [*rows, (-1, None), (-2, 0)], "doc_id long, n_tokens long"
    )
    limits = {"max_length": 64, "buckets": 4, "batch_tokens": 256}
    packed_df = pack_lengths(lengths_df, **limits)
    sequences = sorted(packed_df.collect())

    tokens_per_doc = Counter()
    batches = defaultdict(list)
    for row in sequences:
        assert (
            row.token_start == tokens_per_doc[row.doc_id]
            and row.n_tokens <= row.padded_length
        )
        tokens_per_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert tokens_per_doc == dict(rows)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * padded_length <= 256
        partial_batch_counts[padded_length] += len(batch_rows) < 256 // padded_length
    assert max(partial_batch_counts.values()) <= 1

    histogram = Counter(row.n_tokens for row in sequences)
    report = padding_report(packed_df).collect()
    min_padding = padding(histogram, optimal_boundaries(histogram, 4))
    assert sum(row.padding for row in report) == min_padding
    assert sum(row.batches for row in report) == len(batches)
    assert (
        sorted(pack_lengths(lengths_df.repartition(5), **limits).collect()) == sequences
    )


def test_padding_report_matches_hand_computed_example_with_duplicate_rows(spark):
    lengths_df = spark.createDataFrame(
        [(1, 2)] * 5 + [(2, 3), (3, 10)], "doc_id long, n_tokens long"
    )
    report_df = padding_report(
        pack_lengths(lengths_df, max_length=8, buckets=2, batch_tokens=8)
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 2, 6, 2, 12, 0),
        (1, 8, 2, 2, 11, 5),
    ]


def test_batches_are_filled_with_padded_ids(spark):
    tokens_df = spark.createDataFrame(
        [(1, [7, 8, 9, 2]), (2, [5, 2])], "doc_id long, ids array<int>"
    )
    lengths_df = tokens_df.selectExpr("doc_id", "size(ids) AS n_tokens")
    packed_df = pack_lengths(lengths_df, max_length=3, buckets=1, batch_tokens=9)
    (batch,) = fill_batches(packed_df, tokens_df, pad_id=0).collect()
    rows = sorted(zip(batch.lengths, batch.input_ids))
    assert rows == [(1, [2, 0, 0]), (2, [5, 2, 0]), (3, [7, 8, 9])]
    with pytest.raises(PySparkException, match="do not match"):
        fill_batches(packed_df, tokens_df.union(tokens_df), pad_id=0).collect()


def test_packs_edge_case_documents_without_truncation(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    packed = pack_documents(docs_df).collect()
    totals = Counter()
    for row in packed:
        totals[row.doc_id] += row.n_tokens
    expected_totals = token_counts(docs_df).groupBy("doc_id").sum("n_tokens").collect()
    assert sorted_tuples(totals.items()) == sorted_tuples(expected_totals)
    assert totals[-1] == totals[-2] == 1 and totals[-6] > 150_000
    assert len({(row.batch_id, row.slot) for row in packed}) == len(packed)


def test_query_matches_reference_tokenizer_and_minimizes_padding(spark, small_dir):
    encode = make_reference_encoder()
    packed = length_bucket_batches(spark, small_dir).collect()
    expected = [
        (row.doc_id, start, min(2048, n_tokens - start))
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
        for n_tokens in [len(encode(row.text)) + 1]
        for start in range(0, n_tokens, 2048)
    ]
    assert sorted(
        (row.doc_id, row.token_start, row.n_tokens) for row in packed
    ) == sorted(expected)
    histogram = Counter(row.n_tokens for row in packed)
    min_padding = padding(histogram, optimal_boundaries(histogram, 16))
    assert sum(row.padded_length - row.n_tokens for row in packed) == min_padding


def test_empty_input_produces_no_batches(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_documents(make_documents_df(spark, []), max_length=9, batch_tokens=8)
