"""Run the scoring job on DataFrames, CSV files or database tables."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

from stockcurves.errors import DataFaultError
from stockcurves.operators.location_weeks import (
    FAULT_FLAGS,
    location_weeks,
    filter_quarantined,
)
from stockcurves.operators.profiling import count_locations_and_weeks
from stockcurves.operators.scoring import score_location_weeks
from stockcurves.operators.validation import curve_key_violations
from stockcurves.schemas import SCORES
from stockcurves.sources.csv_files import CsvInputs, CsvResult
from stockcurves.sources.database import ResultTable, StagedInputs
from stockcurves.sources.folders import ManagedFolder
from stockcurves.sources.text_curves import is_undecodable
from stockcurves.workspace import checkpointed, materialize, new_work_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """The scores and quarantined location-weeks of a validated input."""

    scores: DataFrame
    quarantined: DataFrame
    quarantined_count: int
    quarantine_path: str


@dataclass(frozen=True)
class JobSettings:
    """A job's source and sink (files or tables) and how it handles invalid data."""

    inputs: CsvInputs | StagedInputs
    result: CsvResult | ResultTable
    quarantine_path: str | None = None
    strict: bool = False


@dataclass(frozen=True)
class JobReport:
    """A job's input statistics and output locations.

    ``undecodable_curves`` counts curves with a missing or unparseable week or list. A curve with no
    week belongs to no location-week, so it is excluded from scoring without quarantining any.
    """

    locations: int
    weeks: int
    undecodable_curves: int
    quarantined_count: int
    quarantine_path: str
    output: str


def run_scoring(
    menu: DataFrame,
    curves: DataFrame,
    quarantine_path: str | None = None,
    *,
    strict: bool = False,
) -> ScoringRun:
    """Validate the input, quarantine invalid location-weeks with their reasons, and score the rest.

    The report is written to ``quarantine_path``, by default in the shared work folder. With
    ``strict``, any validation failure raises :class:`DataFaultError` after the report is written,
    as does a duplicate id that is missing from the other table.
    """
    weeks = checkpointed(location_weeks(menu, curves))
    quarantine_path = quarantine_path or new_work_path(menu.sparkSession, "quarantine")
    quarantined = materialize(filter_quarantined(weeks), quarantine_path)
    quarantined_count, *counts = quarantined.agg(
        F.count("*"), *map(count_if, FAULT_FLAGS)
    ).first()
    faults = {flag: count for flag, count in zip(FAULT_FLAGS, counts) if count}
    if strict:
        faults.update(
            curve_key_violations(menu, curves).groupBy("rule").count().collect()
        )
        if faults:
            raise DataFaultError("the input", faults)
    elif faults:
        log.warning(
            "Set %d location-weeks aside %s; see %s",
            quarantined_count,
            faults,
            quarantine_path,
        )
    scores = score_location_weeks(weeks, curves).select(*SCORES.names)
    return ScoringRun(scores, quarantined, quarantined_count, quarantine_path)


def run_job(spark: SparkSession, settings: JobSettings) -> JobReport:
    """Read, validate, score and write according to ``settings``.

    Scoring scans the curves more than once, so they are decoded into a temporary Parquet copy that
    is deleted when the job ends. A strict job also fails on any curve that cannot be decoded.
    """
    temp_folder = ManagedFolder(spark, new_work_path(spark, "decoded"))
    try:
        return _decode_and_score(spark, settings, temp_folder.path)
    finally:
        temp_folder.remove()


def score_database(
    spark: SparkSession,
    inputs: StagedInputs,
    result: ResultTable,
    name: str | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobReport | None:
    """Score the staging tables and atomically append the scores to the result table.

    If a run with this ``name`` has already completed, return ``None`` without reading the inputs.
    """
    name = result.run if name is None else name
    if name is not None and name in result.runs(spark):
        log.info("Skipped the run %s, which is complete", name)
        return None
    return run_job(
        spark, JobSettings(inputs, replace(result, run=name), quarantine_path, strict)
    )


def _decode_and_score(
    spark: SparkSession, settings: JobSettings, temp_path: str
) -> JobReport:
    observation = Observation()
    metric = F.count(when(is_undecodable(), 1)).alias("undecodable")
    with settings.inputs.reading(spark) as (menu, curves):
        menu = materialize(menu.drop("menu_date"), f"{temp_path}/menu")
        curves = materialize(curves.observe(observation, metric), f"{temp_path}/curves")
    if undecodable_count := observation.get["undecodable"]:
        if settings.strict:
            raise DataFaultError("the input", {"undecodable_curve": undecodable_count})
        log.warning("%d curves have an unreadable week or list", undecodable_count)
    location_count, week_count = count_locations_and_weeks(menu, curves)
    log.info("The input has %d locations and %d weeks", location_count, week_count)
    run = run_scoring(menu, curves, settings.quarantine_path, strict=settings.strict)
    output = settings.result.write(run.scores)
    log.info("Wrote the scores to %s", output)
    return JobReport(
        location_count,
        week_count,
        undecodable_count,
        run.quarantined_count,
        run.quarantine_path,
        output,
    )


def score_csv_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> JobReport:
    """Score ``menu.csv`` and ``curves.csv`` into ``<output_folder>/scores_<yyMMddHHmm>``."""
    return run_job(
        spark, JobSettings(CsvInputs(input_folder), CsvResult(output_folder))
    )
