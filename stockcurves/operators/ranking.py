"""Exact row numbers and running aggregates in groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stockcurves.operators.balance import split_hot_keys
from stockcurves.workspace import checkpointed

# Maximum number of rows from one group to sort in a single task.
MAX_ROWS_PER_TASK = 1_000_000


class RunningAggregate(NamedTuple):
    """``F.min``, ``F.max`` or ``F.sum`` of ``value`` over preceding rows (following if ``later``)."""

    aggregate: Callable[[Column], Column]
    value: Column
    later: bool = False

    def over(self, group_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*group_by).orderBy(
            *map(desc if self.later else asc, order_by)
        )
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merged(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, ignoring nulls."""
        if self.aggregate is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.aggregate](left, right)


def with_positions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    A window would sort each group in a single task. Instead, rows are range-partitioned and
    numbered within each partition, and offsets come from a window over one count per partition
    and group. ``order_by`` must be unique within a group; ``group_by`` may be empty.
    """
    numbered = _with_range_slices(df, group_by, order_by)
    group_window = Window.partitionBy(*(col("_slice")[name] for name in group_by))
    rows_before = F.sum("_rows").over(group_window.orderBy("_first")) - col("_rows")
    offsets = (
        numbered.groupBy("_slice")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_slice",
            (rows_before - col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return numbered.join(offsets, "_slice").select(
        *df.columns, (col("_row") + col("_offset")).alias("position"), "group_size"
    )


def with_running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the running aggregates ``aggs`` within each group; null where the window frame is empty.

    Group sizes are counted first, so ``df`` is read twice. Groups that fit in one task use a plain
    window, and larger ones are range-partitioned, with the same result. Ties in ``order_by`` are
    broken arbitrarily, but consistently across all ``aggs``.
    """
    regular_rows, hot_rows = split_hot_keys(df, group_by, MAX_ROWS_PER_TASK)
    regular_result = _running_within_partitions(regular_rows, group_by, order_by, aggs)
    if hot_rows is None:
        return regular_result
    return regular_result.union(
        _running_across_partitions(hot_rows, group_by, order_by, aggs)
    )


def _running_within_partitions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumn("_row", monotonically_increasing_id()).select(
        *df.columns,
        *(
            agg.over(group_by, [*order_by, "_row"]).alias(name)
            for name, agg in aggs.items()
        ),
    )


def _running_across_partitions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per slice and merge in the carry-over from the rest of its group."""
    sliced = _with_range_slices(df, group_by, order_by)
    partial_aggs = (agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    group_keys = [f"_slice.{name}" for name in group_by]
    carryover_columns = (
        agg._replace(value=col(name)).over(group_keys, ["_slice.partition"]).alias(name)
        for name, agg in aggs.items()
    )
    carryover = sliced.groupBy("_slice").agg(*partial_aggs)
    carryover = carryover.select("_slice", struct(*carryover_columns).alias("_carried"))
    return sliced.join(carryover, "_slice").select(
        *df.columns,
        *(
            agg.merged(agg.over(["_slice"], ["_row"]), col("_carried")[name]).alias(
                name
            )
            for name, agg in aggs.items()
        ),
    )


def _with_range_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition, adding an increasing ``_row`` id and a (group, partition) ``_slice`` key."""
    return checkpointed(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .select(
            "*",
            struct(*group_by, spark_partition_id().alias("partition")).alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        )
    )
