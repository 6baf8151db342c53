"""Publish scores by week, skipping any week that fails validation."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, count, count_if

from stockcurves.errors import DataFaultError
from stockcurves.operators.balance import skew_join
from stockcurves.operators.location_weeks import (
    FAULT_FLAGS,
    location_weeks,
    filter_quarantined,
)
from stockcurves.operators.scoring import score_location_weeks
from stockcurves.operators.validation import KEY_RULES, curve_key_violations
from stockcurves.sources.week_table import WeekTable
from stockcurves.workspace import checkpointed

log = logging.getLogger(__name__)


def publish_weeks(
    menu: DataFrame, curves: DataFrame, path: str, *, strict: bool = False
) -> DataFrame:
    """Write scores for valid weeks to the table at ``path`` and return a report on all weeks.

    A week fails if any of its location-weeks is quarantined or any of its curve ids violates a
    key rule. All validation runs before any write. A failed week is logged and does not block
    the others; with ``strict``, the first failure raises :class:`DataFaultError` instead.
    Previously published scores are deleted for any week that now has none.
    """
    weeks = checkpointed(location_weeks(menu, curves))
    validation = checkpointed(validate_weeks(menu, curves, weeks))
    validation_rows = sorted(validation.collect())
    valid_weeks = []
    for row in validation_rows:
        try:
            require_valid_week(row)
            valid_weeks.append(row.week_start)
        except DataFaultError as error:
            if strict:
                raise
            log.error("Not published: %s", error)

    table = WeekTable(menu.sparkSession, path)
    scores = score_location_weeks(
        weeks.filter(col("week_start").isin(valid_weeks)), curves
    )
    table.replace_weeks(scores, [row.week_start for row in validation_rows])
    write_stats = (
        table.read()
        .groupBy("week_start")
        .agg(count("*").alias("rows_written"), F.sum("score").alias("score_sum"))
    )
    return validation.join(write_stats, "week_start", "left").selectExpr(
        "week_start",
        "if(faulty_locations + faulty_ids > 0, 'failed', 'published') AS status",
        "faulty_locations",
        "faulty_ids",
        "coalesce(rows_written, 0) AS rows_written",
        "score_sum",
    )


def validate_weeks(menu: DataFrame, curves: DataFrame, weeks: DataFrame) -> DataFrame:
    """Count invalid locations, invalid ids and violations of each check per week of ``curves``."""
    violations = (
        curve_key_violations(menu, curves)
        .groupBy("curve_id")
        .agg(collect_set("rule").alias("rules"))
    )
    curve_weeks = (
        curves.select("curve_id", "week_start")
        .filter("week_start IS NOT NULL")
        .distinct()
    )
    return (
        skew_join(curve_weeks, violations, ["curve_id"], "left")
        .unionByName(filter_quarantined(weeks), allowMissingColumns=True)
        .groupBy("week_start")
        .agg(
            count("location").alias("faulty_locations"),
            count("rules").alias("faulty_ids"),
            *(count_if(flag).alias(flag) for flag in FAULT_FLAGS),
            *(
                count_if(array_contains("rules", rule)).alias(rule)
                for rule in KEY_RULES
            ),
        )
    )


def require_valid_week(week: Row) -> None:
    """Raise an error listing the failed checks, if any, in a row from :func:`validate_weeks`."""
    if faults := {
        check: week[check] for check in [*FAULT_FLAGS, *KEY_RULES] if week[check]
    }:
        raise DataFaultError(f"the week of {week.week_start}", faults)
