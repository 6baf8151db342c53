"""Join, aggregation and partitioning helpers for handling data skew and row fan-out."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from stockcurves.schemas import MINUTES_PER_WEEK
from stockcurves.workspace import checkpointed

KeyFilter = Callable[[DataFrame], DataFrame]

LISTED_KEYS, BROADCAST_KEYS = 1000, 500_000

_KEY_HASH = "_key_hash"

# Spark pads part file numbers to five digits. Beyond that, file names no longer sort in order.
_NUMBERED_FILES = 100_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later
    step relies on the join's partitioning. That rules out the common case of joining rows to an
    aggregate over the same keys. Adding a hash of the keys to the join key forces separate shuffles
    for the join, and gives long string keys a cheap sort prefix. Small sides are still broadcast.
    Except in an inner join, only ``left`` can be split.
    """
    key_hash = _hash_keys(keys)
    return (
        left.withColumn(_KEY_HASH, key_hash)
        .join(right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``lookup``, without fan-out on duplicate keys."""
    return skew_join(rows, lookup.select(*keys).distinct(), keys)


def make_key_filter(lookup: DataFrame, key: str) -> KeyFilter:
    """Build a filter like :func:`semi_join` that drops rows as early as the key count allows.

    A small key set becomes a pushed-down predicate, so Parquet can skip files and row groups. A
    larger one is broadcast, and the largest use a shuffle join. The result is the same each way.
    """
    keys = checkpointed(lookup.select(key).dropna().distinct())
    key_count = keys.count()
    if key_count <= LISTED_KEYS:
        matches_key = col(key).isin([row[key] for row in keys.collect()])
        return lambda rows: rows.filter(matches_key)
    keys = broadcast(keys) if key_count <= BROADCAST_KEYS else keys
    return lambda rows: skew_join(rows, keys, [key], "left_semi").select(rows.columns)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of up to ``max_group_size`` and larger groups (``None`` if none).

    Groups are counted eagerly, which costs an extra scan of ``rows``. Null is treated as a key.
    """
    keyed = rows.withColumn("_group", struct(*keys))
    hot_key_counts = rows.groupBy(*keys).count().filter(col("count") > max_group_size)
    hot_keys = checkpointed(hot_key_counts.select(struct(*keys).alias("_group")))
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = broadcast_if_small(hot_keys)
    normal_rows, hot_rows = (
        skew_join(keyed, hot_keys, ["_group"], how) for how in ["anti", "semi"]
    )
    return normal_rows.select(rows.columns), hot_rows.select(rows.columns)


def drop_rare_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, but shuffle only the keys of most unique rows.

    Each duplicate key sets a bit in a bounded Bloom filter, and only rows that match the filter
    are deduplicated. False positives do not affect the result. ``rows`` is scanned three times.
    """
    hashed = rows.withColumn(_KEY_HASH, _hash_keys(keys))
    word_index = expr(f"pmod({_KEY_HASH} >> 6, {BROADCAST_KEYS})")
    bit_index_sql = f"int({_KEY_HASH} & 63)"
    duplicate_keys = (
        rows.groupBy(*keys)
        .count()
        .filter("count > 1")
        .withColumn(_KEY_HASH, _hash_keys(keys))
    )
    bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or(1L << {bit_index_sql}) AS _bits")
    )
    with_bits = hashed.join(
        broadcast(checkpointed(bitmap)), word_index == col("_word"), "left"
    )
    maybe_duplicate = expr(f"getbit(_bits, {bit_index_sql}) <=> 1")
    deduplicated = (
        with_bits.filter(maybe_duplicate)
        .select(rows.columns)
        .dropDuplicates(list(keys))
    )
    return with_bits.filter(~maybe_duplicate).select(rows.columns).union(deduplicated)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    AQE would only switch to a broadcast join after it has already shuffled the other side.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_KEYS else rows


def collect_by(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and apply SQL ``aggregates`` over structs or arrays.

    Spark uses sort-based aggregation for these, so a leading key hash avoids comparing long
    strings. The caller must keep any arrays small.
    """
    grouped = rows.groupBy(_hash_keys(keys).alias(_KEY_HASH), *keys)
    return grouped.agg(*map(expr, aggregates)).drop(_KEY_HASH)


def merge_by_minute(rows: DataFrame, keys: Sequence[str], aggregate: str) -> DataFrame:
    """Aggregate to one row per week-level ``keys`` and minute ``x``, partitioned by ``keys``.

    ``rows`` is scanned twice. Its only other column is reduced by the SQL ``aggregate``, which must
    preserve the column name and also work on its own partial results. A week's rows are shuffled
    together, so their keys compress well. A week with more rows than minutes is pre-aggregated
    across the cluster first.
    """

    def aggregate_by_minute(subset: DataFrame) -> DataFrame:
        return collect_by(subset, [*keys, "x"], aggregate)

    normal_rows, hot_rows = split_hot_keys(rows, keys, MINUTES_PER_WEEK)
    return aggregate_by_minute(
        (
            normal_rows
            if hot_rows is None
            else normal_rows.unionByName(aggregate_by_minute(hot_rows))
        ).repartition(*keys)
    )


def spread(rows: DataFrame, keys: Sequence[str], *, at_least: int = 1) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a step with high fan-out.

    AQE sizes partitions by input bytes, so it would run a step that explodes one row into
    thousands on only a few tasks. If ``rows`` has just been grouped by exactly these ``keys``,
    Spark removes the shuffle and coalesces partitions anyway. A caller that knows the downstream
    workload can set a minimum partition count with ``at_least``.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(num_partitions, at_least), *keys)


def sort_globally(rows: DataFrame, keys: Sequence[str], *tiebreakers: str) -> DataFrame:
    """Like :func:`spread`, but range-partition and sort by ``keys``, then by ``tiebreakers``.

    Projections, filters and generators preserve this global order, as do output file names.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned = rows.repartitionByRange(
        min(num_partitions, _NUMBERED_FILES), *keys
    )
    return range_partitioned.sortWithinPartitions(*keys, *tiebreakers)


def _hash_keys(keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(keys)})")
