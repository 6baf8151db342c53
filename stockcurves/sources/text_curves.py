"""Convert curves to and from the text format used in files and databases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stockcurves.errors import require_columns
from stockcurves.functions.calendar import format_day, parse_day
from stockcurves.functions.knots import finite_or_null
from stockcurves.functions.lists import bracket_text, decode_list, decode_minutes
from stockcurves.schemas import CURVES


def decode_curves(text_curves: DataFrame) -> DataFrame:
    """Parse ``week_start``, ``x`` and ``y`` from strings, leaving other columns unchanged.

    Unparseable values become null instead of raising. A curve with a null array is malformed,
    and one with a null week is ignored by scoring. :func:`is_undecodable` detects both cases.
    """
    parsed_df = text_curves.withColumns(
        {
            "week_start": parse_day("week_start"),
            "x": decode_minutes("x"),
            "y": decode_list("y"),
        }
    )
    return parsed_df.withColumn("y", finite_or_null("y"))


def is_undecodable() -> Column:
    """Return a predicate matching decoded curves with a missing or unparseable week or array."""
    return expr("week_start IS NULL OR x IS NULL OR y IS NULL")


def encode_curves(curves: DataFrame) -> DataFrame:
    """Serialize ``week_start``, ``x`` and ``y`` to the text format used in files."""
    return require_columns(curves, CURVES.names, "curves").withColumns(
        {
            "week_start": format_day("week_start"),
            "x": bracket_text(col("x")),
            "y": bracket_text(finite_or_null("y")),
        }
    )
