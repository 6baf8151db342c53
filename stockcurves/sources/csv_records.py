"""Read raw CSV records in parallel, even when fields contain line breaks.

In multiline mode, Spark's CSV reader processes each file in a single task. This module instead
reads files as splittable text. If no line of a file ends inside a quoted field, each line is one
record and no shuffle is needed.

Otherwise, whether a line starts inside quotes depends on all preceding lines. Each split computes
the quote state for both possible start states, and one summary row per split resolves which one
applies. In a well-formed file this is the parity of the preceding quotes. A stray quote in the
middle of a field does not open a quoted field, so it does not affect the rest of the file.
"""

import csv
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    last,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from stockcurves.operators.balance import skew_join, spread
from stockcurves.workspace import materialize

# A longer record is assumed to have an unclosed quote, and each of its lines becomes a record.
MAX_RECORD_LINES = 25_000

# A window partition buffers all lines of a split, so longer splits are subdivided.
MAX_SPLIT_LINES = 20_000

_REST_OF_QUOTED = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_FIELD = rf'(?:"{_REST_OF_QUOTED}|(?!")[^,]*+)'
_CLOSED_FROM_OUTSIDE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CLOSED_FROM_INSIDE = rf"\A{_REST_OF_QUOTED}(?:,{_FIELD})*+\z"

_SPLIT_KEY = ["file", "split"]


class CsvRecords(NamedTuple):
    """The source ``file`` and raw ``text`` of each record in files with the same ``headers``."""

    headers: list[str]
    rows: DataFrame


def read_records(
    spark: SparkSession, paths: Sequence[str], one_line_records: bool = False
) -> Iterator[CsvRecords]:
    """Yield records from files or folders, grouped by header, skipping blank and header lines.

    ``one_line_records`` assumes that no field contains a line break and that all files have the
    same header, and skips the scan that would check this.
    """
    lines = _select_lines_with_metadata(spark.read.text(list(paths)))
    while header_row := lines.filter("split = 0 AND text != ''").first():
        other_header_files, multiline_files = (
            ([], []) if one_line_records else _unusual_files(lines, header_row.text)
        )
        records = lines.filter(
            ~col("file").isin(other_header_files + multiline_files)
        ).drop("split")
        if multiline_files:
            lines_with_cr = _select_lines_with_metadata(
                spark.read.text(list(paths), lineSep="\n")
            )
            records = records.union(
                _merge_multiline_records(
                    lines_with_cr.filter(col("file").isin(multiline_files))
                )
            )
        headers = next(csv.reader([header_row.text]))
        yield CsvRecords(
            headers, records.filter(~col("text").isin("", header_row.text))
        )
        if not other_header_files:
            return
        lines = lines.filter(col("file").isin(other_header_files))


def _select_lines_with_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


def _ends_inside_quote(begins_inside: bool) -> Column:
    """Return whether the line in ``text`` ends inside a quoted field."""
    is_closed = col("text").rlike(
        _CLOSED_FROM_INSIDE if begins_inside else _CLOSED_FROM_OUTSIDE
    )
    return when(col("text").contains('"'), ~is_closed).otherwise(begins_inside)


def _unusual_files(lines: DataFrame, header: str) -> tuple[list[str], list[str]]:
    """Return the files without ``header``, and the files with it that have multiline records."""
    files = (
        lines.groupBy("file")
        .agg(
            bool_or(col("text") == header).alias("fits"),
            bool_or(_ends_inside_quote(begins_inside=False)).alias("broken"),
        )
        .filter("broken OR NOT fits")
        .collect()
    )
    return [row.file for row in files if not row.fits], [
        row.file for row in files if row.fits
    ]


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record into a single row.

    The lines are materialized after one scan, because a rescan might split the files differently.
    """
    lines = lines.select(
        "*",
        monotonically_increasing_id().alias("line"),
        _ends_inside_quote(begins_inside=False).alias("opens"),
        _ends_inside_quote(begins_inside=True).alias("stays_open"),
    ).withColumn(
        "split", expr(f"struct(split AS start, line DIV {MAX_SPLIT_LINES} AS part)")
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    lines = materialize(_with_quote_state(spread(lines, _SPLIT_KEY), split_window))

    # Safe to broadcast: there is one row per split, and Spark already holds a list of all splits.
    classified_df = (
        lines.join(broadcast(_compute_split_start_states(lines)), _SPLIT_KEY)
        .withColumn("continues", expr("if(split_continues, from_inside, from_outside)"))
        .withColumn("is_whole", expr("NOT continues AND NOT opens"))
    )
    latest_record_start = F.max(expr("if(continues, NULL, line)")).over(split_window)
    fragments_df = classified_df.filter("NOT is_whole").select(
        *_SPLIT_KEY,
        "line",
        "text",
        coalesce(latest_record_start, "earlier_start").alias("record"),
    )
    oversized_df = (
        fragments_df.groupBy("record").count().filter(col("count") > MAX_RECORD_LINES)
    )
    merged_df = (
        skew_join(fragments_df, oversized_df, ["record"], "left")
        .groupBy(expr("if(count IS NULL, record, line)"), "file")
        .agg(sort_array(collect_list(struct("split", "line", "text"))).alias("pieces"))
        .select("file", array_join("pieces.text", "\n").alias("text"))
    )
    records = classified_df.filter("is_whole").select("file", "text").union(merged_df)
    strip_trailing_cr_expr = (
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return records.withColumn("text", expr(strip_trailing_cr_expr))


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Return whether each split starts mid-record, and the last record start line before it."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        expr("max_by(if(from_outside, stays_open, opens), line) AS opens"),
        expr("max_by(if(from_inside, stays_open, opens), line) AS stays_open"),
        expr("max(if(from_outside, NULL, line)) AS start_from_outside"),
        expr("max(if(from_inside, NULL, line)) AS start_from_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    last_record_start = expr("if(from_outside, start_from_inside, start_from_outside)")
    return _with_quote_state(splits, file_window).select(
        *_SPLIT_KEY,
        col("from_outside").alias("split_continues"),
        last(last_record_start, ignorenulls=True)
        .over(_preceding_rows_window(file_window))
        .alias("earlier_start"),
    )


def _with_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each row starts inside quotes, for both possible start states of the window.

    A row is a line or a split. ``opens`` means it ends inside quotes if it starts outside, and
    ``stays_open`` means it ends inside if it starts inside. When the two are equal, the row resets
    the state regardless of earlier rows. After that, only the parity of the state toggles matters.
    """
    toggle_count = count(expr("if(opens AND NOT stays_open, 1, NULL)")).over(
        _preceding_rows_window(window)
    )
    reset_state = expr("if(opens = stays_open, int(opens) + reversals, NULL)")
    return (
        rows.withColumn("reversals", toggle_count)
        .withColumn(
            "settled",
            last(reset_state, ignorenulls=True).over(_preceding_rows_window(window)),
        )
        .selectExpr(
            *rows.columns,
            "(reversals + coalesce(settled, 0)) % 2 = 1 AS from_outside",
            "(reversals + coalesce(settled, 1)) % 2 = 1 AS from_inside",
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
