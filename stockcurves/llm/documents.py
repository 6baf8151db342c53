"""Shared helpers for operators on document tables.

Decisions are computed on narrow tables and joined back to the documents on ``doc_key``, a composite
of the id and a hash of the text. This distinguishes rows even when ids are null or duplicated.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from stockcurves.errors import require_columns
from stockcurves.workspace import checkpointed

BROADCAST_BYTES = 64 << 20
KEY_BYTES = 64

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each batch is buffered off-heap several times, so Spark's default costs hundreds of megabytes
    per task. This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "3m")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    docs = require_columns(docs, ["doc_id", "text"], "documents")
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def doc_key() -> Column:
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and a non-null ``text`` column."""
    docs = require_columns(docs, ["doc_id", "text"], "documents")
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(side: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small; otherwise the join shuffles."""
    total_bytes = side.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(side) if total_bytes <= BROADCAST_BYTES else side


def join_on_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to a materialized ``doc_key`` table."""
    key_col = temp_column_name()
    keys = broadcast_if_small(keys.select(col("doc_key").alias(key_col)), KEY_BYTES)
    return docs.join(keys, doc_key() == col(key_col), how)


def deduplicate_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per ``doc_key`` marked ``kept``. ``decisions`` needs a row per document."""
    dropped_or_duplicate_keys = checkpointed(
        decisions.groupBy("doc_key")
        .agg(bool_or("kept").alias("stays"), count("*").alias("count"))
        .filter("NOT stays OR count > 1")
    )
    unique_docs = join_on_key(docs, dropped_or_duplicate_keys, "anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = temp_column_name()
    duplicate_docs = join_on_key(docs, duplicate_keys, "semi").withColumn(
        key_col, doc_key()
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))


def bounded_sample(rows: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows`` by hashing ``doc_id``."""
    n_buckets = 1 << 40
    bucket = pmod(xxhash64("doc_id", lit("sample")), lit(n_buckets))
    threshold = min(n_buckets, n_buckets * max_rows // max(total_rows, 1) + 1)
    return (
        rows.filter(bucket < threshold).orderBy(bucket, *rows.columns).limit(max_rows)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
