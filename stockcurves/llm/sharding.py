"""A seeded random order of all rows, cut into shards, by a two-pass external shuffle.

The first pass scatters the rows uniformly into small buckets by a seeded hash. The second shuffles
each bucket by Fisher and Yates's method. The buckets one after another are then a uniformly random
order (Rao, 1961; Sandelius, 1962), for which the rows cross the network once and are never sorted
as a whole. Only built-in functions are used.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    expr,
    first,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockcurves.errors import require_columns
from stockcurves.llm.documents import (
    KEY_BYTES,
    broadcast_if_small,
    get_shuffle_partitions,
)
from stockcurves.operators.balance import skew_join
from stockcurves.operators.ranking import with_positions
from stockcurves.workspace import checkpointed


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_rows: int = 1024,
) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` from 0. The shards' row counts are at most one apart.

    The order depends on the rows, ``seed`` and ``bucket_rows``, the expected size of a bucket, but
    not on how the input or the cluster is partitioned. The ``key`` columns alone are read first
    to count the buckets, so ``rows`` must give the same rows each time.

    No row is dropped or changed, whatever is null or empty. Rows with equal keys, null included,
    are scattered like any others, however many there are. Columns named ``shard`` or ``slot`` are
    replaced. With fewer rows than shards, some shards stay empty.
    """
    if shards < 1 or bucket_rows < 1:
        raise ValueError("shards and bucket_rows must be positive")
    total = require_columns(rows, key, "rows").count()
    buckets = max(1, -(-total // bucket_rows))
    tasks = min(get_shuffle_partitions(rows), buckets)

    carried = [
        field for field in rows.schema if field.name.lower() not in ("shard", "slot")
    ]
    hashable = [
        field for field in carried if "map<" not in field.dataType.simpleString()
    ]
    drawn = rows.select(
        xxhash64(lit(seed), *key).alias("draw"),
        xxhash64(*(_quoted_col(field.name) for field in hashable)).alias("content"),
        struct(*(_quoted_col(field.name) for field in carried)).alias("record"),
    )
    scattered = (
        _rehash_duplicates(drawn)
        .withColumn("bucket", pmod("draw", lit(buckets)))
        .withColumn("task", expr(f"int(bucket * {tasks} div {buckets})"))
    )
    return (
        _shuffle_buckets(scattered.repartitionById(tasks, "task"), seed)
        .withColumn("position", _partition_offset(scattered, tasks) + col("place"))
        .withColumn("shard", expr(f"int(position * {shards} div {max(total, 1)})"))
        .withColumn(
            "slot", expr(f"position - (shard * {total}L + {shards - 1}) div {shards}")
        )
        .select("record.*", "shard", "slot")
    )


def write_shards(rows: DataFrame, path: str, shards: int, **settings) -> DataFrame:
    """Write ``shuffle_into_shards`` to new Parquet folders ``shard=<n>``, and read them back.

    Taken in the order of their names, a shard's files hold its rows in the order of their slots.
    """
    shuffled = shuffle_into_shards(rows, shards, **settings)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = rows.sparkSession.read.schema(shuffled.schema).parquet(path)
    return written.select(*map(_quoted_col, shuffled.columns))


def fisher_yates(size: Column, seed: Column) -> Column:
    """A uniformly random arrangement of 0 to ``size - 1``, for a ``size`` of at least 1.

    This is the inside-out form: each new element takes a random place, and the one that stood there
    moves to the end. Every step copies the array, which suits sizes up to a few thousand.
    """

    def insert(order: Column, new: Column) -> Column:
        place = pmod(xxhash64(seed, new), new + 1).cast("int")
        return concat(
            F.slice(order, 1, place),
            array(new),
            F.slice(order, place + 2, new),
            F.slice(order, place + 1, 1),
        )

    steps = sequence(lit(0), (size - 1).cast("int"))
    return aggregate(steps, array().cast("array<int>"), insert)


def _rehash_duplicates(drawn: DataFrame) -> DataFrame:
    """Number the rows that share a draw, and let each draw again with its number."""
    shared = checkpointed(
        drawn.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if shared.isEmpty():
        return drawn
    shared = broadcast_if_small(shared, KEY_BYTES)
    twins = checkpointed(
        skew_join(drawn, shared, ["draw"]).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    redrawn = with_positions(twins, ["draw"], ["content", "row"]).withColumn(
        "draw", xxhash64("draw", "position")
    )
    return skew_join(drawn, shared, ["draw"], "anti").unionByName(
        redrawn.select(drawn.columns)
    )


def _partition_offset(scattered: DataFrame, tasks: int) -> Column:
    """The rows in all earlier tasks. This takes one count per task, however large the input is."""
    counts = dict(scattered.groupBy("task").count().collect())
    starts = [0, *accumulate(counts.get(task, 0) for task in range(tasks))]
    return from_json(lit(str(starts)), "array<long>")[col("task")]


def _shuffle_buckets(scattered: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``place`` in its task. A bucket's first row draws the order of them all."""
    in_task = Window.partitionBy("task").orderBy("bucket", "draw")
    bucket = Window.partitionBy("task", "bucket").orderBy("draw")
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    index = col("index")
    order = when(index == 0, fisher_yates(col("size"), xxhash64(lit(seed), "bucket")))
    return (
        scattered.withColumn("unshuffled", row_number().over(in_task) - 1)
        .withColumns(
            {"index": row_number().over(bucket) - 1, "size": count("*").over(whole)}
        )
        .withColumn(
            "place", col("unshuffled") - index + first(order).over(whole)[index]
        )
    )


def _quoted_col(name: str) -> Column:
    """The column with exactly this name, even if that holds dots."""
    return col("`" + name.replace("`", "``") + "`")
