"""Backfill a score table for all weeks. Runs can be interrupted at any point and resumed."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockcurves.operators.location_weeks import (
    location_weeks,
    filter_scorable,
    collect_distinct_weeks,
)
from stockcurves.operators.partial_scoring import prune_arrays_outside_weeks
from stockcurves.operators.scoring import score_location_weeks
from stockcurves.schemas import INT, SCORES, build_schema
from stockcurves.sources.folders import Folder
from stockcurves.sources.week_table import WeekTable
from stockcurves.workspace import checkpointed

log = logging.getLogger(__name__)

BACKFILLED_SCORES = build_schema(SCORES, run_number=INT)


class BackfillRun:
    """A single backfill run for the table at ``path``.

    All progress is stored with the table as empty marker files: one per run in ``_runs`` and one
    per completed week in ``_complete``. A week that was written but not marked complete is still
    ``pending`` and will be overwritten.
    """

    def __init__(self, menu: DataFrame, curves: DataFrame, path: str):
        spark = menu.sparkSession
        self.curves = curves
        self.table = WeekTable(spark, path, BACKFILLED_SCORES)
        runs_dir = self.table.folder / "_runs"
        self.number = max(map(int, runs_dir.find("*")), default=0) + 1
        runs_dir.mark(str(self.number))

        is_pending = ~col("week_start").isin(get_completed_weeks(spark, path))
        self.weeks = checkpointed(
            location_weeks(menu, prune_arrays_outside_weeks(curves, is_pending)).filter(
                is_pending
            )
        )
        self.pending = collect_distinct_weeks(filter_scorable(self.weeks))

    def finish(self, weeks_per_step: int = 8) -> None:
        """Process all pending weeks, oldest first. An interruption loses at most one step."""
        while self.pending:
            self.complete(self.pending[:weeks_per_step])

    def complete(self, weeks: Sequence[date]) -> None:
        self.write(weeks)
        self.record(weeks)

    def write(self, weeks: Sequence[date]) -> None:
        """Score ``weeks`` and overwrite them in the table."""
        in_weeks = col("week_start").isin(list(weeks))
        scores = score_location_weeks(
            self.weeks.filter(in_weeks), self.curves.filter(in_weeks)
        )
        self.table.replace_weeks(scores.withColumn("run_number", lit(self.number)))

    def record(self, weeks: Sequence[date]) -> None:
        """Mark written ``weeks`` as complete so that later runs skip them."""
        for week in weeks:
            self.table.folder.mark(f"_complete/{week.isoformat()}")
            log.info("Run %d completed the week of %s", self.number, week)
        self.pending = [week for week in self.pending if week not in weeks]


def get_completed_weeks(spark: SparkSession, path: str) -> list[date]:
    """Return the weeks marked complete in the table at ``path``."""
    return [
        date.fromisoformat(name)
        for name in (Folder(spark, path) / "_complete").find("*")
    ]


def backfill_scores(menu: DataFrame, curves: DataFrame, path: str) -> DataFrame:
    """Start or resume the backfill at ``path``, and return the finished table."""
    run = BackfillRun(menu, curves, path)
    run.finish()
    return run.table.read()
