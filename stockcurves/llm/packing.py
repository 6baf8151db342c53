"""Length-bucketed batching, with bucket boundaries chosen to minimise padding.

Every sequence is padded to its bucket's upper boundary. Boundaries are chosen by dynamic
programming over the length histogram, and each bucket is split into batches within a token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    call_function,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from stockcurves.errors import require_columns
from stockcurves.llm.batches import sizes_to_offsets
from stockcurves.llm.tokens import token_counts
from stockcurves.operators.ranking import with_positions
from stockcurves.workspace import checkpointed


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, **settings
) -> DataFrame:
    """Count each document's tokens and assign batches, passing ``settings`` to ``pack_lengths``.

    Every document ends with one EOS token, so a null or empty text is a sequence of length 1.
    """
    return pack_lengths(token_counts(docs, tokenizer_path), **settings)


def pack_lengths(
    lengths: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token to exactly one batch, given each document's ``doc_id`` and ``n_tokens``.

    Documents longer than ``max_length`` are split into several sequences. Returns one row per
    sequence: ``doc_id``, ``piece``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and its ``slot`` in the batch. A batch holds at most ``batch_tokens`` tokens,
    including padding, and only the last batch of a bucket may be partially filled. ``seed``
    determines which sequences share a batch.

    Rows with a null or non-positive length produce no sequences. Rows with null or duplicate ids
    are all packed, and empty input produces no batches. Other columns are ignored.
    """
    if not (1 <= max_length <= batch_tokens and buckets >= 1):
        raise ValueError(
            "packing needs a bucket, and room in a batch for the longest sequence"
        )
    sequences = checkpointed(_split_into_sequences(lengths, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]

    batch_sizes = batch_tokens // np.array(boundaries)
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    def get_for_bucket(values) -> Column:
        return lit([int(value) for value in values])[col("bucket")]

    lower_boundaries = F.filter(
        lit(boundaries), lambda boundary: boundary < col("n_tokens")
    )
    bucketed = sequences.withColumns(
        {
            "bucket": size(lower_boundaries),
            "draw": xxhash64(lit(seed), "doc_id", "piece"),
        }
    )
    index = col("position") - 1
    batch_size = get_for_bucket(batch_sizes)
    return with_positions(
        bucketed, ["bucket"], ["draw", "doc_id", "piece", "n_tokens", "row"]
    ).select(
        "doc_id",
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        get_for_bucket(boundaries).alias("padded_length"),
        (get_for_bucket(batch_offsets) + call_function("div", index, batch_size)).alias(
            "batch_id"
        ),
        (index % batch_size).cast("int").alias("slot"),
    )


def fill_batches(packed: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Return each ``batch_id`` with its padded ``input_ids`` and ``lengths``, ordered by slot.

    ``tokens`` has ``doc_id`` and ``ids``, as read from a token store. ``doc_id`` is the join key,
    so it must be unique and non-null. Raises an error if the join yields a malformed batch.
    """
    tokens = require_columns(tokens, ["doc_id", "ids"], "tokens")
    padded_sql = f"""slice(ids, int(token_start) + 1, n_tokens)
                 || array_repeat({pad_id}, padded_length - n_tokens)"""
    is_valid_sql = (
        "count(*) = max(slot) + 1 AND every(array_size(padded) <=> padded_length)"
    )
    return (
        packed.join(tokens, "doc_id", "left")
        .withColumn("padded", expr(padded_sql))
        .groupBy("batch_id")
        .agg(
            expr("sort_array(collect_list(struct(slot, n_tokens, padded))) AS rows"),
            expr(f"{is_valid_sql} AS is_whole"),
        )
        .filter(
            assert_true(
                "is_whole", "the tokens do not match the packed documents"
            ).isNull()
        )
        .selectExpr("batch_id", "rows.padded AS input_ids", "rows.n_tokens AS lengths")
    )


def padding_report(packed: DataFrame) -> DataFrame:
    """Count the sequences, batches, real tokens and padding tokens in each bucket."""
    return packed.groupBy("bucket", "padded_length").agg(
        F.count("*").alias("sequences"),
        count_if(col("slot") == 0).alias("batches"),
        F.sum("n_tokens").alias("tokens"),
        F.sum(col("padded_length") - col("n_tokens")).alias("padding"),
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` increasing boundaries that minimise padding for ``histogram``.

    Only observed lengths need to be considered. ``cost[k, j]`` is the minimum padded size of the
    ``j`` shortest lengths in ``k`` buckets, the last of which starts at index ``split[k, j]``.
    """
    lengths = sorted(histogram)
    prefix_counts = sizes_to_offsets([histogram[length] for length in lengths])
    buckets = min(buckets, len(lengths))
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    split = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidates = (
            cost[:-1, :end] + (prefix_counts[end] - prefix_counts[:end]) * length
        )
        cost[1:, end], split[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = split[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences of at most ``max_length``, which also bounds the histogram.

    ``row`` is only a tiebreaker, so that any number of duplicate rows can be spread across tasks.
    """
    return (
        require_columns(lengths, ["doc_id", "n_tokens"], "lengths")
        .filter("n_tokens > 0")
        .selectExpr(
            "doc_id",
            "n_tokens",
            f"posexplode(sequence(0L, n_tokens - 1L, {max_length}L)) AS (piece, token_start)",
        )
        .withColumn(
            "n_tokens", expr(f"int(least(n_tokens - token_start, {max_length}))")
        )
        .withColumn("row", monotonically_increasing_id())
    )
