"""Ingest CSV inputs, rejecting malformed records without failing the load."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockcurves.schemas import CURVES, INVENTORY_ID, MENU, STRING, build_schema
from stockcurves.sources.csv_files import STATUS_OK, CsvInputs, select_bad_records
from stockcurves.sources.folders import Folder
from stockcurves.sources.tables import read_inputs
from stockcurves.sources.text_curves import decode_curves

log = logging.getLogger(__name__)

REJECTED_RECORDS = build_schema(source=STRING, file=STRING, reason=STRING, text=STRING)


@dataclass(frozen=True)
class SalvageReport:
    """The output ``folder`` and the rejected record counts per source and per file."""

    folder: str
    rejected: dict[str, int]
    rejected_by_file: dict[str, int]


def salvage_csv(
    spark: SparkSession, files: CsvInputs | str, output_folder: str
) -> SalvageReport:
    """Write valid CSV records to typed tables and invalid ones to a rejected records table.

    ``output_folder`` receives ``menu_days`` and ``curves``, so it can be the input of any job, and
    ``rejected_records`` with the raw text and rejection reason. Each record is written to exactly
    one table. A rerun replaces the existing tables only after all three new ones are staged.
    """
    files = CsvInputs(files) if isinstance(files, str) else files
    records = files.records(spark)
    is_valid = col("status") == STATUS_OK
    tables = {
        "menu_days": records["menu"].filter(is_valid).select(*MENU.names),
        "curves": decode_curves(
            records["curves"].filter(is_valid).select(*CURVES.names)
        ),
        "rejected_records": select_bad_records(records).toDF(*REJECTED_RECORDS.names),
    }
    output = Folder(spark, output_folder)
    staging = output.staging()
    for name, df in tables.items():
        df.write.parquet((staging / name).path)
    for name in tables:
        output.publish(staging / name, f"{name}.parquet")

    by_source, by_file = dict.fromkeys(records, 0), {}
    rejected_counts = (
        read_rejected_records(spark, output.path).groupBy("source", "file").count()
    )
    for source, file, count in sorted(rejected_counts.collect()):
        log.warning("Rejected %d records of %s", count, file)
        by_source[source] += count
        by_file[file] = count
    log.info(
        "Wrote the tables of %s to %s; rejected %s",
        files.folder,
        output.path,
        by_source,
    )
    return SalvageReport(output.path, by_source, by_file)


def read_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected records that :func:`salvage_csv` wrote to ``folder``."""
    return spark.read.schema(REJECTED_RECORDS).parquet(
        f"{folder}/rejected_records.parquet"
    )


def summarize_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored ``records`` and the ``characters`` in their names by source, status and curve.

    Menu records are grouped by inventory curve. Rejected ones have a null curve and 0 characters.
    """
    menu, curves = read_inputs(spark, folder)
    name_length_expr = "length(concat_ws('', location, product))"
    return (
        read_rejected_records(spark, folder)
        .selectExpr(
            "source", "reason AS status", "bigint(NULL) AS curve_id", "0 AS characters"
        )
        .union(
            menu.selectExpr("'menu'", f"'{STATUS_OK}'", INVENTORY_ID, name_length_expr)
        )
        .union(
            curves.selectExpr(
                "'curves'", f"'{STATUS_OK}'", "curve_id", "length(curve_type)"
            )
        )
        .groupBy("source", "status", "curve_id")
        .agg(
            F.count("*").alias("records"),
            expr("sum(coalesce(characters, 0)) AS characters"),
        )
    )
