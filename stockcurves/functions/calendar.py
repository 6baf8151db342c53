"""Date and time expressions for weeks, minute offsets and date strings.

Timestamps are timezone-naive wall-clock times, so every week has 10,080 minutes and nothing here
depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, regexp_replace, rlike, when

from stockcurves.schemas import LAST_MINUTE, MINUTES_PER_DAY, MINUTES_PER_HOUR

DAY_FORMAT = "dd.MM.yyyy"
_DAY_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"


def parse_day(text: Column | str) -> Column:
    """Parse a strict dd.MM.yyyy string, returning null for other formats and invalid dates."""
    iso_text = regexp_replace(text, _DAY_PATTERN, "$3-$2-$1")
    return when(rlike(text, lit(_DAY_PATTERN)), iso_text.try_cast("date"))


def format_day(day: Column | str) -> Column:
    """Format a date as dd.MM.yyyy."""
    return date_format(day, DAY_FORMAT)


def trunc_to_week(ts_col: str) -> Column:
    """Return the date of the Monday that starts the week containing ``ts_col``."""
    return expr(f"date_sub(date({ts_col}), weekday({ts_col}))")


def minute_of_week(ts_col: str) -> Column:
    """Return the number of whole minutes since Monday 00:00, from 0 to 10079."""
    return expr(f"""weekday({ts_col}) * {MINUTES_PER_DAY}
            + hour({ts_col}) * {MINUTES_PER_HOUR} + minute({ts_col})""")


def trunc_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return expr(
        f"CAST(date({ts_col}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts_col}))"
    )


def count_whole_periods(start: str, end: str, period_minutes: int) -> Column:
    """Count the complete periods of ``period_minutes`` between two timestamps.

    Avoids ``timestampdiff``, which uses the session time zone.
    """
    return expr(f"({end} - {start}) DIV INTERVAL {period_minutes} MINUTES")


def hour_index(minute: str) -> Column:
    """Convert a minute of the week to an hour of the week, from 0 to 167."""
    return expr(f"int({minute} DIV {MINUTES_PER_HOUR})")


def every(step_minutes: int) -> Column:
    """Return an array of the minutes of the week that are multiples of ``step_minutes``."""
    return expr(f"sequence(0, {LAST_MINUTE}, {step_minutes})")


def explode_interval_hours() -> Column:
    """Explode ``[from_minute, next_minute)`` into one row per hour of the week that it overlaps."""
    return expr(f"""explode(sequence(int(from_minute DIV {MINUTES_PER_HOUR}),
                             int((next_minute - 1) DIV {MINUTES_PER_HOUR})))""")
