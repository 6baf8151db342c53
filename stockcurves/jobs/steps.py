"""Run individual steps on unvalidated curves. Each step rejects invalid weeks independently."""

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from stockcurves.errors import DataFaultError
from stockcurves.operators import series, step_checks
from stockcurves.schemas import LOCATION_WEEK
from stockcurves.workspace import checkpointed, materialize

log = logging.getLogger(__name__)


class _Step(NamedTuple):
    name: str
    run: Callable[..., DataFrame]
    find_faults: Callable[..., DataFrame]
    value: str


_ALIGN = _Step("align", series.align_inventory, step_checks.alignment_faults, "y")
_INTERPOLATE = _Step(
    "interpolate",
    series.consumption_by_minute,
    step_checks.interpolation_faults,
    "demand",
)
_RATIO = _Step(
    "ratio", series.availability_by_minute, step_checks.ratio_faults, "ratio"
)


def run_steps(inventory: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run the align, interpolate and ratio steps and report each step's status per week.

    The status is either ``done``, with the output row count and value sum, or ``refused``, with the
    number of ``faulty_locations``. A rejected week is logged with its failed checks and does not
    block other weeks or steps. Rows with a null location or week are ignored.
    """
    inventory = materialize(inventory.dropna(subset=LOCATION_WEEK))
    profiles = materialize(profiles.dropna(subset=LOCATION_WEEK))
    weeks = (
        inventory.select("week_start").union(profiles.select("week_start")).distinct()
    )
    return (
        _run_step(_ALIGN, weeks, inventory)
        .union(_run_step(_INTERPOLATE, weeks, profiles))
        .union(_run_step(_RATIO, weeks, inventory, profiles))
    )


def _run_step(step: _Step, weeks: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Validate all weeks in one pass with the step's checks, then run it on the valid weeks."""
    faults = checkpointed(step.find_faults(*inputs))
    faults_by_week: dict[date, dict[str, int]] = {}
    for week, check, counts in sorted(
        faults.groupBy("week_start", "check").count().collect()
    ):
        faults_by_week.setdefault(week, {})[check] = counts
    for week, counts in faults_by_week.items():
        log.warning(
            "Refused by %s: %s",
            step.name,
            DataFaultError(f"the week of {week}", counts),
        )

    valid_inputs = (
        df.filter(~col("week_start").isin(list(faults_by_week))) for df in inputs
    )
    output_stats = (
        step.run(*valid_inputs)
        .groupBy("week_start")
        .agg(count("*").alias("yielded"), F.sum(step.value).alias("total"))
    )
    rejected_weeks = faults.groupBy("week_start").agg(
        countDistinct("location").alias("faulty")
    )
    return (
        weeks.join(output_stats, "week_start", "left")
        .join(rejected_weeks, "week_start", "left")
        .selectExpr(
            "week_start",
            f"'{step.name}' AS step",
            "if(faulty IS NULL, 'done', 'refused') AS status",
            "coalesce(faulty, 0) AS faulty_locations",
            "if(faulty IS NULL, coalesce(yielded, 0), NULL) AS row_count",
            "if(faulty IS NULL, coalesce(total, 0), NULL) AS value_sum",
        )
    )
