"""Read and write menu, curves and scores as CSV, with upper-case headers and weeks as dd.MM.yyyy.

An input may be a single file or a folder of files. Both are read in parallel.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    from_csv,
    inline,
    isnotnull,
    left,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, StructType

from stockcurves.errors import BadRecordsError, MissingColumnsError, require_columns
from stockcurves.functions.calendar import format_day, parse_day
from stockcurves.schemas import (
    LOCATION_WEEK,
    LONG,
    MENU,
    SCORES,
    STRING,
    TEXT_CURVES,
    TEXT_SCORES,
)
from stockcurves.sources.csv_records import CsvRecords, read_records
from stockcurves.sources.folders import Folder
from stockcurves.sources.headers import column_name, with_headers
from stockcurves.sources.text_curves import decode_curves, encode_curves
from stockcurves.workspace import checkpointed

STATUS_OK = "ok"
SCORE_COLUMN = "SCORE"
TIMESTAMP_FORMAT = "%y%m%d%H%M"

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the field.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MAX_COLUMNS = 1 << 17
_READ_ERROR_MESSAGE = "Unreadable CSV record"
_SHOWN_RECORDS, _SHOWN_CHARACTERS = 5, 200


@dataclass(frozen=True)
class CsvInputs:
    """A folder with the two inputs of scoring. Lists are text like ``[0, 615, 10079]``.

    Any field may hold line breaks. Promising that the records of an input have one line each saves
    one scan of it, and makes a record that breaks all the same a bad one.
    """

    folder: str
    menu_file: str = "menu.csv"
    curves_file: str = "curves.csv"
    one_line_menu: bool = False
    one_line_curves: bool = False

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the menu and decoded curves. Raises if the folder, a file or a column is missing."""
        menu, text_curves = self.read_text(spark)
        return menu, decode_curves(text_curves)

    def read_text(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the menu and text-encoded curves. A bad record fails any action that reads it."""
        menu, curves = self.records(spark).values()
        return _require_valid_records(menu), _require_valid_records(curves)

    def records(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return all ``menu`` and ``curves`` records, valid or not. See :func:`parse_csv`."""
        _require_path(spark, self.folder)
        menu_path = f"{self.folder}/{self.menu_file}"
        curves_path = f"{self.folder}/{self.curves_file}"
        return {
            "menu": parse_csv(spark, [menu_path], MENU, self.one_line_menu),
            "curves": parse_csv(
                spark, [curves_path], TEXT_CURVES, self.one_line_curves
            ),
        }

    @contextmanager
    def reading(self, spark: SparkSession) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the same tables as :meth:`read`, reporting bad records hit inside the block."""
        with self.reading_text(spark) as (menu, text_curves):
            yield menu, decode_curves(text_curves)

    @contextmanager
    def reading_text(
        self, spark: SparkSession
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Like :meth:`reading`, but without decoding the curves."""
        records = self.records(spark)
        with self.reporting_bad_records(spark, records):
            yield _require_valid_records(records["menu"]), _require_valid_records(
                records["curves"]
            )

    @contextmanager
    def reporting_bad_records(
        self, spark: SparkSession, records: Mapping[str, DataFrame] | None = None
    ) -> Iterator[None]:
        """If the block fails on a bad record, raise a :class:`BadRecordsError` covering them all.

        Bad records are counted only on failure, so valid inputs are parsed just once. Pass the
        ``records`` that the block reads to avoid rescanning the files for multiline records.
        """
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            if _READ_ERROR_MESSAGE not in str(error):
                raise
            bad_records_df = checkpointed(
                select_bad_records(records or self.records(spark))
            )
            counts_df = bad_records_df.groupBy(
                concat_ws(" in ", "status", "source")
            ).count()
            examples_df = (
                bad_records_df.select(_format_record_error())
                .orderBy("described")
                .limit(_SHOWN_RECORDS)
            )
            examples = [row.described for row in examples_df.collect()]
            raise BadRecordsError(
                self.folder, dict(counts_df.collect()), examples
            ) from None

    def write(self, menu: DataFrame, curves: DataFrame) -> None:
        """Export both tables in full. Fails if either output already exists."""
        self.write_text(menu, encode_curves(curves))

    def write_text(self, menu: DataFrame, text_curves: DataFrame) -> None:
        """Like :meth:`write`, but for curves that are already text-encoded."""
        text_curves = require_columns(text_curves, TEXT_CURVES.names, "curves")
        write_csv(
            require_columns(menu, MENU.names, "menu"), f"{self.folder}/{self.menu_file}"
        )
        write_csv(text_curves, f"{self.folder}/{self.curves_file}")


@dataclass(frozen=True)
class CsvResult:
    """A folder of results named ``<name>_<yyMMddHHmm>``, using ``run_time`` or the current time."""

    folder: str
    name: str = "scores"
    run_time: datetime | None = None
    score_column: str = SCORE_COLUMN

    def write(self, scores: DataFrame) -> str:
        """Write the scores, creating the folder if needed, and return the output path.

        A rerun with the same timestamp replaces that result once the new one is fully written.
        Results with other timestamps are unaffected.
        """
        timestamp = (self.run_time or datetime.now()).strftime(TIMESTAMP_FORMAT)
        results_folder = Folder(scores.sparkSession, self.folder)
        staging_folder = results_folder.staging()
        write_scores_csv(scores, staging_folder.path, self.score_column)
        return results_folder.publish(staging_folder, f"{self.name}_{timestamp}").path


def write_scores_csv(
    scores: DataFrame, path: str, score_column: str = SCORE_COLUMN
) -> None:
    """Write scores sorted by location, then date. Part file names follow the sort order.

    A global sort samples its input first, so the checkpoint avoids computing the scores twice.
    """
    sorted_df = checkpointed(require_columns(scores, SCORES.names, "scores")).orderBy(
        *LOCATION_WEEK
    )
    formatted_df = sorted_df.withColumn("week_start", format_day("week_start"))
    write_csv(formatted_df.withColumnRenamed("score", score_column), path)


def read_scores_csv(
    spark: SparkSession, path: str, score_column: str = SCORE_COLUMN
) -> DataFrame:
    """Read scores written by :func:`write_scores_csv`, restoring their column types."""
    return read_score_files(spark, [path], [score_column]).drop("file")


def read_score_files(
    spark: SparkSession, paths: Sequence[str], score_columns: Sequence[str]
) -> DataFrame:
    """Read scores from several paths, adding the source ``file``. A bad record fails the read.

    Each file's scores come from the first of ``score_columns`` present in its header.
    """
    records = parse_csv(spark, paths, TEXT_SCORES, headed={"score": score_columns})
    return _require_valid_records(records, "file").withColumn(
        "week_start", parse_day("week_start")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder, with nulls as empty fields and empty strings as ``""``."""
    with_headers(df).write.options(header=True, **_DIALECT).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, one_line_records: bool = False
) -> DataFrame:
    """Read the columns of ``schema``, matched by header. A bad record fails the read."""
    return _require_valid_records(parse_csv(spark, [path], schema, one_line_records))


def parse_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    one_line_records: bool = False,
    headed: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse records into the columns of ``schema``, plus ``file``, raw ``text`` and ``status``.

    The status is the first match among ``bad_fields`` (field count differs from the header),
    ``bad_id`` (an ID is not a 64-bit integer), ``bad_number`` and ``ok``. Columns are resolved
    from each file's header, and ``headed`` maps a column to the header names to accept instead.
    """
    for path in paths:
        _require_path(spark, path)
    parsed_dfs = []
    for records in read_records(spark, paths, one_line_records):
        file_columns = [column_name(header) for header in records.headers]
        column_indices = {}
        for name in schema.names:
            aliases = map(column_name, (headed or {}).get(name, [name]))
            column_indices[name] = next(
                (
                    file_columns.index(alias)
                    for alias in aliases
                    if alias in file_columns
                ),
                None,
            )
        if missing := [name for name, index in column_indices.items() if index is None]:
            raise MissingColumnsError(
                f"the CSV header {','.join(records.headers)}", missing
            )
        parsed_dfs.append(_parse_records(records, schema, column_indices))
    if not parsed_dfs:
        raise MissingColumnsError(", ".join(paths), schema.names)
    return reduce(DataFrame.union, parsed_dfs)


def select_bad_records(records: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``source``, ``file``, ``status`` and raw ``text`` of each bad record."""
    labelled_dfs = (
        df.select(lit(source).alias("source"), "file", "status", "text")
        for source, df in records.items()
    )
    return reduce(DataFrame.union, labelled_dfs).filter(col("status") != STATUS_OK)


def _parse_records(
    records: CsvRecords, schema: StructType, column_indices: Mapping[str, int]
) -> DataFrame:
    field_names = [
        *(f"field_{index}" for index in range(len(records.headers))),
        "corrupt",
    ]
    # With the default nullValue, Spark also reads "" as null. A sentinel that never occurs in the
    # data ensures that only unquoted empty fields become null.
    options = {
        **_DIALECT,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "corrupt",
    }
    # Spark's parser raises above maxColumns, so substitute a short record with too many fields.
    options["maxColumns"] = str(_MAX_COLUMNS)
    exceeds_max_columns = f"octet_length(text) >= {_MAX_COLUMNS} AND regexp_count(text, ',') >= {_MAX_COLUMNS}"
    record = when(expr(exceeds_max_columns), "," * len(field_names)).otherwise(
        col("text")
    )
    parsed_record = from_csv(
        record, ", ".join(f"{name} string" for name in field_names), options
    )

    columns = []
    error_conditions = {"bad_id": lit(False), "bad_number": lit(False)}
    for field in schema:
        raw_value = col(field_names[column_indices[field.name]])
        columns.append(
            (value := _cast_field(raw_value, field.dataType)).alias(field.name)
        )
        if field.dataType != STRING:
            error_status = "bad_id" if field.dataType == LONG else "bad_number"
            error_conditions[error_status] |= (raw_value != "") & value.isNull()
    status = when(isnotnull("corrupt"), "bad_fields")
    for error_status, condition in error_conditions.items():
        status = status.when(condition, error_status)

    # The generator blocks predicate pushdown, which would reparse the record for each field filter.
    return records.rows.select("*", inline(array(parsed_record))).select(
        *columns, "file", "text", status.otherwise(STATUS_OK).alias("status")
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a field, accepting IDs exported as floats (``923.0``) without a lossy float conversion.

    IDs in scientific notation are rejected, because ``1.23457E+11`` has already lost precision.
    """
    if data_type == LONG:
        integer_text = regexp_replace(raw_value, r"(?<=\d)\.0*\s*\z", "")
        raw_value = when(raw_value.contains("."), integer_text).otherwise(raw_value)
    return raw_value.try_cast(data_type)


def _require_valid_records(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the parsed columns, failing on bad records in a filter that can't be pruned away."""
    failure = raise_error(
        concat(lit(f"{_READ_ERROR_MESSAGE}, "), _format_record_error())
    )
    valid_df = records.filter(when(col("status") == STATUS_OK, True).otherwise(failure))
    return valid_df.drop(*{"file", "text", "status"}.difference(keep_columns))


def _format_record_error() -> Column:
    text_preview = left("text", lit(_SHOWN_CHARACTERS))
    return format_string("%s in %s: %s", "status", "file", text_preview).alias(
        "described"
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no input at {path}")
