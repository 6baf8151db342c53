"""Compact stored readings for closed weeks, preserving stock levels at every point in time."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockcurves.operators.ranking import RunningAggregate, with_running
from stockcurves.operators.readings import READING_ORDER, previous_reading
from stockcurves.schemas import SHELF_WEEK
from stockcurves.sources.reading_table import ReadingTable
from stockcurves.workspace import checkpointed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """The ``weeks`` that a run compacted, and the superseded directories from earlier runs."""

    weeks: list[date]
    left_to_delete: list[str]


def compact_readings(
    table: ReadingTable, closed_after_days: int = 14
) -> CompactionResult:
    """Compact each uncompacted week that starts at least ``closed_after_days`` before the latest.

    Rerun to resume after an interruption. Late readings added to a compacted week are merged in by
    the next run, but readings previously dropped as unchanged are not restored.
    """
    weeks = table.weeks()
    closed_weeks = (
        week for week in weeks if max(weeks) - week >= timedelta(days=closed_after_days)
    )
    pending_weeks = sorted(week for week in closed_weeks if not weeks[week])
    if pending_weeks:
        table.replace_weeks(drop_unchanged_readings(table.read(pending_weeks)))
    stale_dirs = table.remove_replaced()
    log.info(
        "Compacted %d weeks; %d replaced folders of earlier runs remain",
        len(pending_weeks),
        len(stale_dirs),
    )
    return CompactionResult(pending_weeks, stale_dirs)


def drop_unchanged_readings(readings: DataFrame) -> DataFrame:
    """Keep the first and last reading per shelf and week, plus any where ``units`` changes.

    ``stands_for`` counts each retained reading plus those dropped after it. A shelf-week with too
    many readings for one task is split across tasks, even if they all share a timestamp.
    """
    reading_count = col("stands_for")
    running_aggs = {
        "previous": previous_reading(),
        "earlier": RunningAggregate(F.sum, reading_count),
        "later": RunningAggregate(F.sum, reading_count, later=True),
    }
    windowed_df = with_running(readings, SHELF_WEEK, READING_ORDER, running_aggs)
    retained_df = windowed_df.filter("NOT previous.units <=> units OR later IS NULL")
    retained_df = checkpointed(retained_df.select(*readings.columns, "earlier"))
    next_offset_agg = {
        "before_next": RunningAggregate(F.min, col("earlier"), later=True)
    }
    return (
        with_running(retained_df, SHELF_WEEK, ["earlier"], next_offset_agg)
        .withColumn(
            "stands_for",
            expr("coalesce(before_next - zeroifnull(earlier), stands_for)"),
        )
        .select(readings.columns)
    )
