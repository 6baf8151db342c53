"""Test exact deduplication by block ranking against a full-text comparison."""

import hashlib
import itertools
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stockcurves.llm import queries
from stockcurves.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    assign_dense_ranks,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.plans import settings

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def normalise_text(text: str | None) -> str:
    return re.sub(r"\s", "", text or "", flags=re.ASCII)


def reference_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_text(text)].append((-len(text or ""), doc_id is None, doc_id))
    return sorted_tuples(
        (doc_id, min(members)[2], len(members), rank == 0)
        for members in groups.values()
        for rank, (*_, doc_id) in enumerate(sorted(members))
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs span multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_assigns_dense_ranks_when_hot_key_spans_partitions(spark, many_tasks):
    values = (
        ["hot"] * 600
        + [f"{letter}{n % 50}" for letter in "aé😀" for n in range(130)]
        + [""]
    )
    rows = [(row_id, 0, value) for row_id, value in enumerate(values)]
    ranked_df = assign_dense_ranks(
        spark.createDataFrame(rows, "row long, position int, value string")
    )
    expected_ranks = {value: rank for rank, value in enumerate(sorted(set(values)))}
    assert [row.name for row in sorted(ranked_df.collect())] == [
        expected_ranks[value] for value in values
    ]


def test_identities_map_one_to_one_to_normalised_texts(spark, many_tasks):
    texts = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product("a😀 ", repeat=size)
    ]
    rows = list(enumerate(texts + ["a😀a a😀"] * 1500))
    actual = exact_duplicate_groups(
        make_documents_df(spark, rows), block_characters=2
    ).collect()
    assert sorted_tuples(
        [row[name] for name in DEDUP_COLUMNS] for row in actual
    ) == reference_duplicate_groups(rows)
    identity_text_pairs = {
        (row.identity, normalise_text(rows[row.doc_id][1])) for row in actual
    }
    assert (
        len(identity_text_pairs)
        == len(dict(identity_text_pairs))
        == len({text for _, text in identity_text_pairs})
    )


def test_handles_edge_case_rows_and_long_texts_with_different_suffixes(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT + "\n"),
        (2, LONG_TEXT + "."),
        (3, "Wo\xa0rt"),
        (None, "Wort"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'own' AS kept", "1 AS row"
    )
    actual = exact_duplicate_groups(docs, block_characters=100_000)
    assert actual.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "row",
        "identity",
        *DEDUP_COLUMNS[1:],
    ]
    assert sorted_tuples(
        actual.select(DEDUP_COLUMNS).collect()
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "a\tb\n"),
        (4, "c"),
        (4, "c"),
        (None, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_docs = drop_exact_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_docs.collect()) == [
        (2, "a  b"),
        (4, "c"),
        (5, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    actual = queries.exact_duplicate_groups(spark, small_dir).collect()
    assert sorted_tuples(row[:4] for row in actual) == reference_duplicate_groups(
        texts.items()
    )
    for row in actual:
        assert (
            row.text_sha256
            == hashlib.sha256(normalise_text(texts[row.doc_id]).encode()).hexdigest()
        )
