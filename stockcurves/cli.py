"""Run the jobs and queries from the command line."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockcurves import errors
from stockcurves.jobs import cleaning, lookups
from stockcurves.jobs.backfill import backfill_scores
from stockcurves.jobs.compaction import compact_readings
from stockcurves.jobs.corrections import IncrementalScorer
from stockcurves.jobs.export import export_series
from stockcurves.jobs.history import build_score_history
from stockcurves.jobs.publishing import publish_weeks
from stockcurves.jobs.salvage import salvage_csv
from stockcurves.jobs.scoring import JobSettings, run_job, score_database
from stockcurves.jobs.staging import load_staging, provision_database
from stockcurves.models.replay import replay_orders
from stockcurves.plans import all_queries
from stockcurves.session import build_session
from stockcurves.sources.csv_files import SCORE_COLUMN, CsvInputs, CsvResult
from stockcurves.sources.database import (
    CatalogDatabase,
    Database,
    JdbcDatabase,
    ResultTable,
    StagedInputs,
)
from stockcurves.sources.reading_table import ReadingTable
from stockcurves.sources.tables import read_inputs, read_table
from stockcurves.streaming import STREAM_JOBS

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]
ArgumentSet = Callable[[argparse.ArgumentParser], None]

_HANDLED_ERRORS = (
    errors.AlreadyProvisionedError,
    errors.DataFaultError,
    errors.InputChangedError,
    errors.MissingColumnsError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if the input is missing or fails an enforced validation check."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _stream
        and STREAM_JOBS[options.job].static_tables
        and not options.tables
    ):
        parser.error(f"the job {options.job} needs --tables")
    if options.run is _lookup and {options.location, options.week, options.export} == {
        None
    }:
        parser.error("a lookup of all scores needs --export")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockcurves").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options)
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _score_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a directory of CSV inputs, write a timestamped CSV result and print its path."""
    result = CsvResult(
        options.output_folder, options.name, score_column=options.score_column
    )
    settings = JobSettings(
        _csv_inputs(options), result, options.quarantine, options.strict
    )
    print(run_job(spark, settings).output)


def _salvage_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write valid CSV records as input tables and print the rejected record count per source."""
    report = salvage_csv(spark, _csv_inputs(options), options.output_folder)
    for source, count in report.rejected.items():
        print(source, count)


def _score_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a history table of published scores from a directory of timestamped results."""
    build_score_history(
        spark, options.result_folder, options.history, options.score_columns
    )


def _export_series(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the aligned stock and both per-minute series, each as globally sorted files."""
    export_series(*read_inputs(spark, options.tables), options.output)


def _provision(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the staging and result schemas in an empty database, and stage the CSV inputs."""
    schemas = options.staging_schema, options.result_schema
    provision_database(spark, _csv_inputs(options), _database(options), *schemas)


def _load_staging(spark: SparkSession, options: argparse.Namespace) -> None:
    """Atomically append a directory of CSV inputs to the staging tables."""
    load_staging(spark, _csv_inputs(options), _staged_inputs(options), options.name)


def _score_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the staging tables and atomically append to the result table."""
    inputs = _staged_inputs(options)
    result = ResultTable(inputs.database, options.result_table)
    score_database(
        spark, inputs, result, options.name, options.quarantine, options.strict
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish scores for the weeks that pass validation and print a status line per week."""
    inputs = read_inputs(spark, options.tables)
    status_df = publish_weeks(*inputs, options.output, strict=options.strict)
    for row in sorted(status_df.collect()):
        print(row.week_start, row.status, row.rows_written)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a score table for all weeks, resuming where any previous run stopped."""
    backfill_scores(*read_inputs(spark, options.tables), options.output)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the valid and repaired curves, plus a report of all malformed curves."""
    cleaning.write_repaired_curves(
        read_table(spark, options.tables, "curves"), options.output
    )


def _build_inputs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and write the menu and curve tables from raw readings and purchases."""
    feeds = [
        read_table(spark, options.tables, name)
        for name in ["stock_readings", "purchases"]
    ]
    cleaning.write_inputs_from_feeds(*feeds, options.output)


def _apply_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge deliveries into the stored curves and rescore the affected location-weeks."""
    menu, curves, deliveries = read_inputs(spark, options.tables, "curve_deliveries")
    scorer = IncrementalScorer(menu, options.job_folder)
    scorer.start_with(curves)
    scorer.apply(deliveries)
    if options.export:
        scorer.scores.read().write.parquet(options.export)


def _store_readings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the readings to a table partitioned by week."""
    ReadingTable(spark, options.output).append(
        read_table(spark, options.tables, "stock_readings")
    )


def _compact_readings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact stored readings for closed weeks and print the directories that can be deleted."""
    for path in compact_readings(ReadingTable(spark, options.table)).left_to_delete:
        print(path)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Simulate each restock plan in an orders table and write its score, waste and cost."""
    constraint_tables = ["shelf_capacities", "shelf_lives", "restock_terms"]
    tables = read_inputs(spark, options.tables, "purchases", *constraint_tables)
    replay_orders(spark.read.parquet(options.orders), *tables).write.parquet(
        options.output
    )


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print stored scores as JSON Lines, or bulk export them to a directory."""
    json_df = (
        lookups.scores_as_json(_lookup_scores(spark, options))
        .orderBy("position")
        .select("body")
    )
    if options.export:
        json_df.write.text(options.export)
    else:
        for row in json_df.toLocalIterator():
            print(row.body)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables from feed files in an input directory."""
    job_class = STREAM_JOBS[options.job]
    static_dfs = [
        read_table(spark, options.tables, name) for name in job_class.static_tables
    ]
    job = job_class(spark, options.job_folder, *static_dfs)
    if options.compact:
        job.compact()
    job.start(options.inbox, options.every, options.max_files).awaitTermination()
    if options.export:
        job.result().write.parquet(options.export)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and write its result as a new Parquet table."""
    all_queries()[options.name](spark, options.tables).write.parquet(options.output)


def _lookup_scores(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    path = options.result
    location = options.location
    week = options.week
    if location is not None and week is not None:
        return lookups.scores_by_location_week(
            spark, path, location, week, options.score_column
        )
    if location is not None:
        return lookups.scores_by_location(spark, path, location, options.score_column)
    if week is not None:
        return lookups.scores_by_week(spark, path, week, options.score_column)
    return lookups.read_scores(spark, path, options.score_column)


def _csv_inputs(options: argparse.Namespace) -> CsvInputs:
    return CsvInputs(
        options.input_folder,
        options.menu_file,
        options.curves_file,
        options.one_line_menu,
        options.one_line_curves,
    )


def _database(options: argparse.Namespace) -> Database:
    if not options.jdbc:
        return CatalogDatabase()
    jdbc_config = tomllib.loads(options.jdbc.read_text(encoding="utf-8"))
    return JdbcDatabase(jdbc_config.pop("url"), jdbc_config)


def _staged_inputs(options: argparse.Namespace) -> StagedInputs:
    return StagedInputs(_database(options), options.menu_table, options.curves_table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockcurves", description=__doc__)
    parser.add_argument(
        "--master", help="for example local[*]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *argument_sets: ArgumentSet
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_sets:
            add_arguments(subparser)
        return subparser

    score_csv = add_command(
        "score-csv", _score_csv, _add_csv_arguments, _add_validation_arguments
    )
    score_csv.add_argument("output_folder")
    score_csv.add_argument("--name", default=CsvResult.name)
    score_csv.add_argument("--score-column", default=SCORE_COLUMN)
    add_command("salvage-csv", _salvage_csv, _add_csv_arguments).add_argument(
        "output_folder"
    )

    history = add_command("score-history", _score_history)
    history.add_argument("result_folder", help="folder of time-stamped CSV results")
    history.add_argument("history", help="folder of the history table")
    history.add_argument(
        "--score-columns", nargs="+", default=[SCORE_COLUMN], metavar="HEADER"
    )

    provision = add_command(
        "provision", _provision, _add_csv_arguments, _add_database_arguments
    )
    provision.add_argument("--staging-schema", default="staging")
    provision.add_argument("--result-schema", default="results")
    add_command(
        "load-staging", _load_staging, _add_csv_arguments, _add_staging_arguments
    )
    score_db = add_command(
        "score-database",
        _score_database,
        _add_staging_arguments,
        _add_validation_arguments,
    )
    score_db.add_argument("--result-table", default=ResultTable.table)

    publish = add_command("publish", _publish, _add_table_arguments)
    publish.add_argument(
        "--strict", action="store_true", help="fail on the first faulty week"
    )
    add_command("backfill", _backfill, _add_table_arguments)
    add_command("export-series", _export_series, _add_table_arguments)
    add_command("repair", _repair, _add_table_arguments)
    add_command("build-inputs", _build_inputs, _add_table_arguments)
    add_command("store-readings", _store_readings, _add_table_arguments)
    add_command("compact-readings", _compact_readings).add_argument("table")
    replay = add_command("replay", _replay, _add_table_arguments)
    replay.add_argument(
        "--orders", required=True, help="Parquet table of restock orders"
    )

    deliveries = add_command("apply-deliveries", _apply_deliveries)
    deliveries.add_argument("tables", help="folder of Parquet input tables")
    _add_job_arguments(deliveries)

    lookup = add_command("lookup", _lookup)
    lookup.add_argument("result", help="a CSV result or a score table")
    lookup.add_argument("--location")
    lookup.add_argument("--week", help="the week's Monday as dd.MM.yyyy")
    lookup.add_argument(
        "--score-column", default=SCORE_COLUMN, help="its header in a CSV result"
    )
    lookup.add_argument(
        "--export", help="new folder for the lines, instead of printing them"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of Parquet files per feed"
    )
    _add_job_arguments(stream)
    stream.add_argument(
        "--tables", help="folder of the static tables that the job needs"
    )
    stream.add_argument(
        "--every", help="for example '5 minutes'; else stop when caught up"
    )
    stream.add_argument("--max-files", type=int, help="files per feed and batch")
    stream.add_argument(
        "--compact", action="store_true", help="first merge the job's small files"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    _add_table_arguments(query)
    return parser


def _add_table_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("tables", help="folder of Parquet input tables")
    command.add_argument("output", help="folder to write to")


def _add_csv_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("input_folder")
    command.add_argument("--menu-file", default=CsvInputs.menu_file)
    command.add_argument("--curves-file", default=CsvInputs.curves_file)
    for flag in ["--one-line-menu", "--one-line-curves"]:
        command.add_argument(
            flag, action="store_true", help="skip the scan for line breaks"
        )


def _add_database_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--jdbc",
        type=Path,
        help="TOML file with url, user and password; else Spark's catalog",
    )


def _add_staging_arguments(command: argparse.ArgumentParser) -> None:
    _add_database_arguments(command)
    command.add_argument("--menu-table", default=StagedInputs.menu_table)
    command.add_argument("--curves-table", default=StagedInputs.curves_table)
    command.add_argument(
        "--name", help="of this load or run, which is skipped once it is complete"
    )


def _add_validation_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="fail on any fault in the data"
    )
    command.add_argument(
        "--quarantine", help="new folder for the report of faulty location-weeks"
    )


def _add_job_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "job_folder", help="folder in which the job keeps its state between runs"
    )
    command.add_argument(
        "--export", help="new folder for a copy of the result at the end"
    )
