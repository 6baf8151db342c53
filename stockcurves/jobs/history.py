"""Consolidate timestamped results from repeated runs into a versioned score history table."""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, regexp_extract, split

from stockcurves.operators.history import score_versions
from stockcurves.schemas import INT, SCORE_HISTORY, STRING, TIMESTAMP_NTZ, build_schema
from stockcurves.sources.csv_files import (
    SCORE_COLUMN,
    TIMESTAMP_FORMAT,
    read_score_files,
)
from stockcurves.sources.folders import Folder
from stockcurves.sources.week_table import WeekTable

log = logging.getLogger(__name__)

_TIMESTAMP_PATTERN = r"_([0-9]{10})(?:\.csv)?$"
_RUNS_SCHEMA = build_schema(
    stamp=STRING, run=INT, run_time=TIMESTAMP_NTZ, next_run_time=TIMESTAMP_NTZ
)


def build_score_history(
    spark: SparkSession,
    result_folder: str,
    history_path: str,
    score_columns: Sequence[str] = (SCORE_COLUMN,),
) -> DataFrame:
    """Write all score versions in ``result_folder`` to a week-partitioned table and return it.

    The history is derived only from the folder contents, so the job is idempotent, independent of
    arrival order and safe to retry. Each result stores its scores in one of ``score_columns``. An
    empty result retracts all scores. Results with the same timestamp are treated as one run. A
    folder with no results raises ``FileNotFoundError``, since it would erase the history.
    """
    results = list_timestamped_results(spark, result_folder)
    if not results:
        raise FileNotFoundError(f"there is no time-stamped result in {result_folder}")
    published_scores = _read_published_scores(
        Folder(spark, result_folder), results, score_columns
    )
    history = WeekTable(spark, history_path, SCORE_HISTORY)
    history.replace_weeks(score_versions(published_scores), history.weeks())
    log.info(
        "Folded %d results of %s into %s", len(results), result_folder, history_path
    )
    return history.read()


def read_score_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Read the table written by :func:`build_score_history`."""
    if not Folder(spark, history_path).exists():
        raise FileNotFoundError(f"there is no history at {history_path}")
    return WeekTable(spark, history_path, SCORE_HISTORY).read()


def list_timestamped_results(
    spark: SparkSession, result_folder: str
) -> dict[str, datetime]:
    """Map the name of each ``<name>_<yyMMddHHmm>`` folder or ``.csv`` file to its run time."""
    results = {}
    for name in Folder(spark, result_folder).find("[!_.]*"):
        if match := re.search(_TIMESTAMP_PATTERN, name):
            try:
                results[name] = datetime.strptime(match[1], TIMESTAMP_FORMAT)
            except ValueError:
                log.warning(
                    "Passed over %s, whose name does not end in a real time", name
                )
    return results


def _read_published_scores(
    folder: Folder, results: Mapping[str, datetime], score_columns: Sequence[str]
) -> DataFrame:
    """Read the results in one scan per distinct header, deriving each row's run from its path.

    The runs table has at most one row per result, so it is small enough to broadcast.
    """
    run_times = sorted(set(results.values()))
    timestamps = [run_time.strftime(TIMESTAMP_FORMAT) for run_time in run_times]
    next_run_times = pa.array([*run_times[1:], None], pa.timestamp("us"))
    runs = pa.table(
        [timestamps, list(range(len(run_times))), run_times, next_run_times],
        names=_RUNS_SCHEMA.names,
    )

    depth = len(re.split("/+", folder.uri))
    timestamp = regexp_extract(split("file", "/+")[depth], _TIMESTAMP_PATTERN, 1)
    paths = [f"{folder.path}/{name}" for name in results]
    scores = read_score_files(folder.spark, paths, score_columns).withColumn(
        "stamp", timestamp
    )
    return scores.join(
        broadcast(folder.spark.createDataFrame(runs, _RUNS_SCHEMA)), "stamp"
    )
