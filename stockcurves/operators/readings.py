"""Order-dependent operations on a shelf's stock readings.

Readings can be heavily skewed towards one shelf, so a shelf's full history is never sorted at once.
It is bucketed into periods, and windows partitioned by shelf see only one summary row per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
)

from stockcurves.functions.calendar import count_whole_periods
from stockcurves.operators.balance import skew_join
from stockcurves.operators.ranking import RunningAggregate, with_running
from stockcurves.schemas import (
    DATE,
    INT,
    LONG,
    MINUTES_PER_WEEK,
    SHELF,
    SHELF_WEEK,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

READING_ORDER = ["read_at", "reading_id"]
SHELF_PERIOD = ["period", *SHELF_WEEK]
PERIOD_SUMMARIES = build_schema(
    period=INT,
    location=STRING,
    product=STRING,
    week_start=DATE,
    closing=build_schema(read_at=TIMESTAMP_NTZ, reading_id=LONG, units=INT),
    first_stocked_at=TIMESTAMP_NTZ,
)


def latest_reading() -> Column:
    """Return an aggregate that selects the latest reading, breaking timestamp ties by id."""
    return expr("max(struct(read_at, reading_id, units))")


def previous_reading() -> RunningAggregate:
    """Return a running aggregate that selects the previous reading for each row."""
    return RunningAggregate(F.max, struct(*READING_ORDER, "units"))


def with_period(readings: DataFrame, period_minutes: int) -> DataFrame:
    """Add ``period``, the index of each reading's time bucket within its week."""
    return readings.withColumn("period", expr(f"int(x DIV {period_minutes})"))


def summarise_periods(readings: DataFrame) -> DataFrame:
    """Return the ``closing`` reading and first in-stock timestamp for each shelf and period.

    Partial summaries of a period can be combined with :func:`merge_summaries`.
    """
    return readings.groupBy(*SHELF_PERIOD).agg(
        latest_reading().alias("closing"),
        expr("min(read_at) FILTER (WHERE units >= 1) AS first_stocked_at"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per shelf and period."""
    return summaries.groupBy(*SHELF_PERIOD).agg(
        F.max("closing").alias("closing"),
        F.min("first_stocked_at").alias("first_stocked_at"),
    )


def period_context(summaries: DataFrame, is_new: Column) -> DataFrame:
    """Compute the state each period needs from the same shelf's earlier and later periods.

    ``opening_units`` comes from the last reading before the period, and ``stocked_later_at`` is the
    first in-stock timestamp after it. ``stock_changed`` and ``alerts_changed`` flag whether a
    summary matching ``is_new`` can affect the period's stock and alerts, respectively.
    """
    asc_window = Window.partitionBy(*SHELF).orderBy("week_start", "period")
    desc_window = Window.partitionBy(*SHELF).orderBy(desc("week_start"), desc("period"))
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_stocked = expr(
        "if(first_stocked_at IS NULL, NULL, struct(first_stocked_at, is_new))"
    )
    return (
        summaries.withColumn("is_new", is_new)
        .repartition(*SHELF)
        .groupBy(*SHELF_PERIOD)
        .agg(
            F.max(struct("closing", "is_new")).alias("last"),
            F.min(first_stocked).alias("stocked"),
            F.max("is_new").alias("is_new"),
        )
        .withColumn("before", lag("last").over(asc_window))
        .withColumn("after", F.min("stocked").over(following_window))
        .selectExpr(
            *SHELF_PERIOD,
            "before.closing.units AS opening_units",
            "after.first_stocked_at AS stocked_later_at",
            "greatest(is_new, before.is_new) AS stock_changed",
            "greatest(stock_changed, after.is_new) AS alerts_changed",
        )
    )


def empty_shelf_readings(readings: DataFrame, context: DataFrame) -> DataFrame:
    """Return the out-of-stock readings in the periods covered by ``context``.

    ``sold_out`` is true if the previous reading was in stock, and ``back_at`` is the time of the
    next in-stock reading. A skewed period (e.g. from a stuck clock) is split across tasks.
    Both inputs are read more than once.
    """
    running_aggs = {
        "previous": previous_reading(),
        "stocked_next_at": RunningAggregate(
            F.min, expr("if(units >= 1, read_at, NULL)"), later=True
        ),
    }
    joined = skew_join(readings, context, SHELF_PERIOD)
    return (
        with_running(joined, SHELF_PERIOD, READING_ORDER, running_aggs)
        .withColumns(
            {
                "sold_out": coalesce("previous.units", "opening_units", lit(0)) >= 1,
                "back_at": coalesce("stocked_next_at", "stocked_later_at"),
            }
        )
        .filter("units < 1")
        .selectExpr("reading_id", *SHELF, "read_at AS out_at", "back_at", "sold_out")
    )


def with_confirmation(
    purchases: DataFrame, readings: DataFrame, within_minutes: int
) -> DataFrame:
    """Add ``confirmed``: whether the shelf was read 0 to ``within_minutes`` after the purchase.

    This is a forward as-of join: purchases and readings are unioned and sorted per shelf and
    period, which avoids join fan-out. Readings near the start of a period are also replicated into
    the previous period. Both inputs are read more than once.
    """
    epoch = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    tolerance = f"INTERVAL {within_minutes} MINUTES"

    def to_period(timestamp: str) -> Column:
        return count_whole_periods(
            epoch, timestamp, max(within_minutes, MINUTES_PER_WEEK)
        )

    periods = sequence(to_period(f"(read_at - {tolerance})"), to_period("read_at"))
    read_times = (
        readings.select(*SHELF, "read_at")
        .dropna()
        .withColumn("period", explode(periods))
    )
    events = (
        purchases.withColumn("period", to_period("bought_at"))
        .selectExpr("*", "false AS is_reading")
        .unionByName(
            read_times.selectExpr(
                *SHELF, "period", "read_at AS bought_at", "true AS is_reading"
            ),
            allowMissingColumns=True,
        )
    )
    running_aggs = {
        "read_next_at": RunningAggregate(
            F.min, expr("if(is_reading, bought_at, NULL)"), True
        )
    }
    return (
        with_running(
            events, [*SHELF, "period"], ["bought_at", "is_reading"], running_aggs
        )
        .filter("NOT is_reading")
        .withColumn(
            "confirmed", expr(f"(read_next_at <= bought_at + {tolerance}) IS TRUE")
        )
        .select(*purchases.columns, "confirmed")
    )
