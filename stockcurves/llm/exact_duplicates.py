"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and a single sort assigns each block its dense rank (its
``name``). Adjacent ranks are then paired and ranked again, halving each sequence until every text
is reduced to one value, its *identity*. No hashing is involved, so equal identities guarantee equal
texts, and identities are independent of row order and partitioning.

The text is materialized and shuffled once, and all later levels total about one narrow row per
block. Sorts are range-partitioned by row as well as value, so heavily duplicated values are spread
across tasks without skew.

Null texts are treated as empty, and all empty texts form one group. Every row counts, even if its
id is null or duplicated. Empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    spark_partition_id,
    struct,
)

from stockcurves.errors import require_columns
from stockcurves.llm.batches import release_memory
from stockcurves.llm.documents import doc_key, deduplicate_kept_docs, text_or_empty
from stockcurves.operators.balance import skew_join
from stockcurves.workspace import materialize

Batches = Iterator[pa.RecordBatch]
Normaliser = Callable[[Column], Column]

# Keep blocks short: Spark samples up to three million of them to pick range partition boundaries.
BLOCK_CHARACTERS = 256

_MAX_LEVELS = 64


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(replace, map(lit, " \t\n\v\f\r"), text)


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add ``identity``, ``keep_id``, ``group_size`` and ``kept`` to each row and drop its text.

    Texts are duplicates if they are identical after ``normalise``. Exactly one row per group is
    marked ``kept``: the one with the longest original text in code points, with ties broken by
    smallest id (nulls last). Other columns pass through, unless they use one of those four names.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    passthrough_cols = docs.drop(
        "text", "identity", "keep_id", "group_size", "kept"
    ).columns
    text = text_or_empty()
    doc_id = col("doc_id").cast("long")
    sort_key = struct(-length(text), doc_id.isNull(), doc_id.alias("doc_id"))
    passthrough = struct(*(docs[f"`{name}`"] for name in passthrough_cols))
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        coalesce(normalise(text), lit("")).alias("text"),
        struct(sort_key.alias("merit"), passthrough.alias("own")).alias("about"),
    )
    identities = _compute_text_identities(texts, block_characters)
    duplicate_groups = (
        identities.groupBy("identity")
        .agg(
            count("*").alias("size"),
            F.min(struct("about.merit", "row")).alias("keeper"),
        )
        .filter("size > 1")
    )
    return skew_join(identities, duplicate_groups, ["identity"], "left").selectExpr(
        "about.own.*",
        "identity",
        "coalesce(keeper.merit, about.merit).doc_id AS keep_id",
        "coalesce(size, 1) AS group_size",
        "size IS NULL OR keeper.row = row AS kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` keeps, preserving all columns."""
    keyed_docs = require_columns(docs, ["doc_id", "text"], "documents").withColumn(
        "doc_key", doc_key()
    )
    return deduplicate_kept_docs(docs, exact_duplicate_groups(keyed_docs, normalise))


def assign_dense_ranks(df: DataFrame) -> DataFrame:
    """Replace each ``value`` with its global dense rank, ``name``, backed by a materialized table.

    ``row`` and ``position`` break ties, so equal values may span partitions. Each task ranks its
    partition locally and emits one summary row with its distinct count and its first and last
    values. The summaries provide the offsets that convert local ranks to global ranks.
    """
    sorted_df = df.repartitionByRange("value", "row", "position").sortWithinPartitions(
        "value"
    )
    schema = df.selectExpr(
        "* EXCEPT (value)", "0L AS rank", "array(value) AS ends"
    ).schema
    ranked = sorted_df.mapInArrow(
        partial(_rank_values, schema.names), schema.toNullable()
    )
    ranked = materialize(ranked.withColumn("task", spark_partition_id()))

    task_window = Window.orderBy("task")
    overlaps_previous = lag(col("ends")[1]).over(task_window).eqNullSafe(col("ends")[0])
    offsets = (
        ranked.filter("row IS NULL")
        .withColumn("new_values", col("rank") - overlaps_previous.cast("long"))
        .select(
            "task",
            (F.sum("new_values").over(task_window) - col("rank")).alias("offset"),
        )
    )
    with_offsets = ranked.filter("row IS NOT NULL").join(broadcast(offsets), "task")
    return with_offsets.selectExpr(*df.drop("value").columns, "rank + offset AS name")


def _compute_text_identities(texts: DataFrame, block_characters: int) -> DataFrame:
    """Return each ``row`` with its ``about`` metadata and ``identity`` (final rank and level).

    ``width`` is the number of ranks a text has at a given level. The blocks are materialized
    because the sort reads them twice, and so that a task retry cannot assign different row ids.
    """
    text_blocks = regexp_extract_all("text", lit(f"(?s).{{1,{block_characters}}}"), 0)
    blocks = materialize(
        texts.select("row", "about", text_blocks.alias("blocks"))
        .selectExpr("row", "about", "size(blocks) AS width", "blocks")
        .selectExpr("row", "about", "width", "posexplode_outer(blocks)")
        .selectExpr(
            "row",
            "coalesce(pos, 0) AS position",
            "greatest(width, 1) AS width",
            "if(pos > 0, NULL, about) AS about",
            "coalesce(col, '') AS value",
        )
    )
    metadata = blocks.filter("position = 0").select("row", "about")
    max_width = blocks.agg(F.max("width")).first()[0] or 1
    levels = [assign_dense_ranks(blocks.drop("about"))]
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            assign_dense_ranks(_pair_adjacent_ranks(levels[-1].filter("width > 1")))
        )
    identities_by_level = (
        ranks.filter("width = 1").selectExpr(
            "row", f"name * {_MAX_LEVELS} + {level} AS identity"
        )
        for level, ranks in enumerate(levels)
    )
    return materialize(
        metadata.join(reduce(DataFrame.union, identities_by_level), "row")
    )


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ranks into one ``value``, padding an unpaired rank with -1."""
    left, right = (f"max(if(position % 2 = {parity}, name, -1))" for parity in (0, 1))
    return (
        ranks.groupBy("row", "width", expr("int(position DIV 2) AS pair"))
        .agg(expr(f"struct({left} AS left, {right} AS right) AS value"))
        .selectExpr(
            "row", "pair AS position", "int((width + 1) DIV 2) AS width", "value"
        )
    )


def _rank_values(columns: list[str], batches: Batches) -> Batches:
    """Assign zero-based dense ranks to sorted values, then emit a summary row.

    The summary has a null ``row``, the distinct count, and the first and last values in ``ends``.
    """
    first = last = None
    n_distinct = 1
    for batch in filter(len, batches):
        values, passthrough_cols = batch["value"], batch.drop_columns("value").columns
        if first is None:
            first = last = values.take([0])
        ranks = (
            n_distinct
            - 1
            + np.cumsum(_not_equal(values, pa.concat_arrays([last, values[:-1]])))
        )
        n_distinct, last = int(ranks[-1]) + 1, values[-1:]
        null_bounds = pa.nulls(len(batch), pa.list_(values.type))
        yield pa.record_batch([*passthrough_cols, ranks, null_bounds], columns)
    if first is not None:
        bounds = pa.ListArray.from_arrays([0, 2], pa.concat_arrays([first, last]))
        null_cols = (pa.nulls(1, column.type) for column in passthrough_cols)
        yield pa.record_batch([*null_cols, pa.array([n_distinct]), bounds], columns)
    release_memory()


def _not_equal(one: pa.Array, other: pa.Array) -> np.ndarray:
    if pa.types.is_struct(one.type):
        return np.any(list(map(_not_equal, one.flatten(), other.flatten())), axis=0)
    return pc.not_equal(one, other).to_numpy(zero_copy_only=False)
