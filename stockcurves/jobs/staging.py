"""Load CSV inputs into staging tables and audit the staged data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from stockcurves.errors import AlreadyProvisionedError
from stockcurves.functions.knots import finite_or_null
from stockcurves.functions.lists import decode_list
from stockcurves.operators.balance import skew_join
from stockcurves.schemas import INVENTORY_ID, PROFILE_ID
from stockcurves.sources.appends import COMMIT_LOG_TABLE, beside
from stockcurves.sources.csv_files import CsvInputs
from stockcurves.sources.database import Database, StagedInputs
from stockcurves.sources.text_curves import is_undecodable

log = logging.getLogger(__name__)

INITIAL_LOAD_NAME = "provisioning"


@dataclass(frozen=True)
class ProvisioningResult:
    """A new database's staging tables and the number of undecodable curves in them."""

    staging: StagedInputs
    undecodable_curves: int


def provision_database(
    spark: SparkSession,
    files: CsvInputs,
    database: Database,
    staging_schema: str = "staging",
    result_schema: str = "results",
) -> ProvisioningResult:
    """Create the staging and result schemas in an empty database and load the CSV inputs.

    If either schema exists, raise :class:`AlreadyProvisionedError` without writing anything. The
    exception is an incomplete initial load, identified by an empty commit log, so that a failed
    run can be retried.
    """
    staging = StagedInputs(
        database, f"{staging_schema}.menu", f"{staging_schema}.curves"
    )
    existing = [
        name
        for name in [staging_schema, result_schema]
        if database.has_schema(spark, name)
    ]
    if existing and not _is_unfinished(spark, staging):
        raise AlreadyProvisionedError(
            f"the database already has {' and '.join(existing)}"
        )
    inputs = files.read_text(spark)
    database.create_ledger(spark, staging.menu_table)
    database.create_schema(spark, result_schema)
    with files.reporting_bad_records(spark):
        if not staging.append(*inputs, INITIAL_LOAD_NAME):
            raise AlreadyProvisionedError(
                "another job has provisioned the database meanwhile"
            )
    undecodable_count = staging.read(spark)[1].filter(is_undecodable()).count()
    log.info(
        "Staged %s; %d curves have an unreadable week or list",
        files.folder,
        undecodable_count,
    )
    return ProvisioningResult(staging, undecodable_count)


def audit_staging(spark: SparkSession, staging: StagedInputs) -> DataFrame:
    """Count the rows, nulls, exact distinct values and code points in each staged column."""
    menu, curves = staging.read_text(spark)
    return _audit_table(menu, "menu").union(_audit_table(curves, "curves"))


def load_staging(
    spark: SparkSession,
    files: CsvInputs,
    staging: StagedInputs,
    name: str | None = None,
) -> bool:
    """Append the CSV inputs to the staging tables, creating the tables if needed.

    The menu and curves become visible only once both are written, so a failed load can be retried.
    If a load with this ``name`` has already completed, it is skipped without opening the files, so
    retries are idempotent even if the previous outcome is unknown. Return whether rows were loaded.
    """
    loaded = False
    if name is None or name not in staging.loads(spark):
        with files.reading_text(spark) as inputs:
            loaded = staging.append(*inputs, name)
    if loaded:
        log.info(
            "Loaded %s into %s and %s",
            files.folder,
            staging.menu_table,
            staging.curves_table,
        )
    else:
        log.info("Skipped the load %s, which is complete", name)
    return loaded


def read_staged_curves(spark: SparkSession, staging: StagedInputs) -> DataFrame:
    """Read each staged curve with its decoded values and the count of referencing ``menu_rows``."""
    menu, curves = staging.read_text(spark)
    ref_counts = (
        menu.selectExpr(
            f"explode(array({INVENTORY_ID}, nullif({PROFILE_ID}, {INVENTORY_ID})))"
        )
        .groupBy(col("col").alias("curve_id"))
        .agg(count("*").alias("menu_rows"))
    )
    decoded = curves.withColumn("y", decode_list("y")).withColumn(
        "y", finite_or_null("y")
    )
    joined = skew_join(
        decoded.withColumnRenamed("x", "x_text"), ref_counts, ["curve_id"], "left"
    )
    return joined.fillna({"menu_rows": 0})


def _is_unfinished(spark: SparkSession, staging: StagedInputs) -> bool:
    database = staging.database
    commit_log = beside(staging.menu_table, COMMIT_LOG_TABLE)
    return (
        database.has_table(spark, commit_log)
        and database.read(spark, commit_log).isEmpty()
    )


def _audit_table(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column. Zero-count placeholder rows ensure an empty table is still reported."""
    stack_args = ", ".join(f"'{column}', string({column})" for column in df.columns)
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)"
    )
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(count * coalesce(length(value), 0)) AS characters"),
        )
    )
