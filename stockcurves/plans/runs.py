"""End-to-end batch jobs. Each reads back and returns its output."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockcurves.errors import AlreadyProvisionedError
from stockcurves.jobs import staging
from stockcurves.jobs.backfill import BackfillRun, backfill_scores
from stockcurves.jobs.compaction import compact_readings
from stockcurves.jobs.publishing import publish_weeks
from stockcurves.jobs.scoring import JobSettings, run_job
from stockcurves.jobs.steps import run_steps
from stockcurves.operators.attach import (
    split_consumption_curves,
    split_inventory_curves,
)
from stockcurves.schemas import TEXT_SCORES
from stockcurves.sources.csv_files import CsvInputs, CsvResult, read_csv
from stockcurves.sources.database import CatalogDatabase, ResultTable, StagedInputs
from stockcurves.sources.reading_table import ReadingTable
from stockcurves.sources.tables import read_inputs, read_table
from stockcurves.workspace import new_work_path

log = logging.getLogger(__name__)

_NUM_APPENDS = 8


def score_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inputs to CSV, score them and write a timestamped CSV result."""
    result = CsvResult(new_work_path(spark, "result"))
    report = run_job(spark, JobSettings(_export_csv(spark, data_dir), result))
    return read_csv(spark, report.output, TEXT_SCORES)


def provision_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a database from raw CSV, log the rejection of a rerun and audit the staged data."""
    csv_inputs = CsvInputs(new_work_path(spark, "csv"))
    csv_inputs.write_text(
        *(read_table(spark, data_dir, n) for n in ["menu_days", "curve_deliveries"])
    )
    schema = _generate_staging_schema_name()
    target = (
        CatalogDatabase(new_work_path(spark, "database")),
        schema,
        f"{schema}_results",
    )
    provisioned = staging.provision_database(spark, csv_inputs, *target)
    try:
        staging.provision_database(spark, csv_inputs, *target)
    except AlreadyProvisionedError as exc:
        log.info("The second run was refused: %s", exc)
    return staging.audit_staging(spark, provisioned.staging)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV inputs into staging tables, and list each staged curve with its menu rows."""
    return staging.read_staged_curves(
        spark, _stage_inputs(spark, data_dir, _generate_staging_schema_name())
    )


def score_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inputs, score them and write a result table in the same schema."""
    schema = _generate_staging_schema_name()
    staged_inputs = _stage_inputs(spark, data_dir, schema)
    result = ResultTable(staged_inputs.database, f"{schema}.scores")
    run_job(spark, JobSettings(staged_inputs, result))
    return result.read(spark)


def strict_weekly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the weeks whose data passes all validation checks."""
    return publish_weeks(
        *read_inputs(spark, data_dir), new_work_path(spark, "published")
    )


def score_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the older half of the weeks, simulate a failure in the next week, then resume."""
    menu, curves = read_inputs(spark, data_dir)
    path = new_work_path(spark, "backfill")
    first_run = BackfillRun(menu, curves, path)
    midpoint = len(first_run.pending) // 2
    first_run.write(first_run.pending[: midpoint + 1])
    first_run.record(first_run.pending[:midpoint])
    return backfill_scores(menu, curves, path)


def strict_step_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each step on unvalidated curves and report the weeks it processed or rejected."""
    inputs = read_inputs(spark, data_dir)
    return run_steps(split_inventory_curves(*inputs), split_consumption_curves(*inputs))


def compact_reading_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings in several batches, then prune and compact the table's closed weeks."""
    readings = read_table(spark, data_dir, "stock_readings")
    table = ReadingTable(spark, new_work_path(spark, "readings"))
    for batch_index in range(_NUM_APPENDS):
        table.append(
            readings.filter(f"pmod(reading_id, {_NUM_APPENDS}) = {batch_index}")
        )
    compact_readings(table)
    return table.read()


def _export_csv(spark: SparkSession, data_dir: str) -> CsvInputs:
    csv_inputs = CsvInputs(new_work_path(spark, "csv"))
    csv_inputs.write(*read_inputs(spark, data_dir))
    return csv_inputs


def _stage_inputs(spark: SparkSession, data_dir: str, schema: str) -> StagedInputs:
    database = CatalogDatabase(new_work_path(spark, "database"))
    staged_inputs = StagedInputs(database, f"{schema}.menu", f"{schema}.curves")
    staging.load_staging(spark, _export_csv(spark, data_dir), staged_inputs)
    return staged_inputs


def _generate_staging_schema_name() -> str:
    return f"staging_{uuid.uuid4().hex}"
