"""Column expressions for comparing scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcurves.schemas import GOOD_SERVICE_THRESHOLD

DECIMALS = 9


def round_for_determinism(value: Column | str) -> Column:
    """Round a sum to remove floating-point differences caused by summation order."""
    return F.round(value, DECIMALS)


def meets_service_level(score: Column | str) -> Column:
    """Return whether a score meets the good-service threshold."""
    return round_for_determinism(score) >= GOOD_SERVICE_THRESHOLD
