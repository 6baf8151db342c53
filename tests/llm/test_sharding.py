"""Test that the external shuffle is lossless, balanced, uniform and deterministic."""

import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stockcurves.llm.queries import shuffled_shards
from stockcurves.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.test_scale import PYTHON_OPERATOR_PATTERN, get_physical_plan, settings


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert (
        max(sizes.values(), default=0)
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def make_sequential_docs(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "string(id % 3) AS text")


def test_fisher_yates_expression_matches_reference_loop(spark):
    seed, size = col("id"), col("id") + 1
    draws = transform(
        sequence(lit(0), seed.cast("int")), lambda i: pmod(xxhash64(seed, i), i + 1)
    )
    for permutation, swap_indices in (
        spark.range(40).select(fisher_yates(size, seed), draws).collect()
    ):
        expected = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert permutation == expected


def test_shuffle_matches_two_pass_reference(spark):
    def spark_xxhash64(formats: str, *values: int) -> int:
        """Hash 32-bit (``i``) and 64-bit (``q``) integers like Spark: each hash seeds the next."""
        state = 42
        for fmt, value in zip(formats, values):
            state = xxh64_intdigest(struct.pack(f"<{fmt}", value), state)
        return state - (state >> 63 << 64)

    seed = 7
    buckets = [[] for _ in range(11)]
    expected_order = []
    for doc_hash, doc_id in sorted(
        (spark_xxhash64("iq", seed, doc_id), doc_id) for doc_id in range(1003)
    ):
        buckets[doc_hash % 11].append(doc_id)
    for bucket_id, bucket in enumerate(buckets):
        positions = list(range(len(bucket)))
        for i in range(len(bucket)):
            j = spark_xxhash64("qi", spark_xxhash64("iq", seed, bucket_id), i) % (i + 1)
            positions[i], positions[j] = positions[j], positions[i]
        expected_order += [doc_id for _, doc_id in sorted(zip(positions, bucket))]
    shuffled = shuffle_into_shards(
        make_sequential_docs(spark, 1003), 8, seed, bucket_rows=100
    ).collect()
    assert_balanced_and_contiguous(shuffled, 8)
    assert [
        row.doc_id for row in sorted(shuffled, key=lambda row: row[2:])
    ] == expected_order


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    assert len(permutation_counts) == 24
    assert sum((row["count"] - 1000) ** 2 / 1000 for row in permutation_counts) < 50


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_sequential_docs(spark, 5003)
    baseline = sorted(shuffle_into_shards(docs_df, 8, bucket_rows=100).collect())
    assert_balanced_and_contiguous(baseline, 8)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = shuffle_into_shards(docs_df.repartition(5), 8, bucket_rows=100)
        assert sorted(rerun_df.collect()) == baseline
    reseeded = sorted(
        shuffle_into_shards(docs_df, 8, seed=1, bucket_rows=100).collect()
    )
    positions = [
        [row.shard * 626 + row.slot for row in run] for run in (baseline, reseeded)
    ]
    assert np.abs(np.corrcoef([range(5003), *positions]) - np.eye(3)).max() < 0.06


def test_heavily_duplicated_row_is_spread_across_all_shards(spark):
    skewed_df = make_sequential_docs(spark, 6000).withColumn(
        "doc_id", expr("if(text = '0', NULL, doc_id)")
    )
    shuffled = shuffle_into_shards(skewed_df, 8, bucket_rows=100).collect()
    assert_balanced_and_contiguous(shuffled, 8)
    duplicate_counts = Counter(row.shard for row in shuffled if row.doc_id is None)
    assert all(200 < duplicate_counts[shard] < 300 for shard in range(8))
    rerun = shuffle_into_shards(skewed_df.repartition(3), 8, bucket_rows=100).collect()
    assert sorted_tuples(rerun) == sorted_tuples(shuffled)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        make_sequential_docs(spark, 3000), f"{tmp_path}/shards", 3, bucket_rows=50
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(1000))


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS + [(9, "copy")] * 200]
)
def test_edge_case_rows_are_preserved(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "a.b", create_map(lit(1), lit(2))
    )
    stale_slot_df = docs_df.withColumn("slot", lit("old"))
    written_df = write_shards(stale_slot_df, f"{tmp_path}/out", 8, bucket_rows=4)
    assert written_df.columns == [*docs_df.columns, "shard", "slot"]
    assert sorted_tuples(row[:-2] for row in written_df.collect()) == sorted_tuples(
        docs_df.collect()
    )
    assert_balanced_and_contiguous(written_df.collect(), 8)


def test_plan_has_one_exchange_and_no_python_operators(spark):
    plan = get_physical_plan(shuffle_into_shards(make_sequential_docs(spark, 5000), 8))
    assert not re.search(f"{PYTHON_OPERATOR_PATTERN}|rangepartitioning|Join", plan)
    assert plan.count("Exchange") == 1


def test_query_returns_metadata_for_every_written_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    rows = shuffled_shards(spark, small_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (
            doc.doc_id,
            len(doc.text.encode()) + 1,
            zlib.crc32(doc.text.encode()),
            "rows",
            None,
        )
        for doc in docs
    )
