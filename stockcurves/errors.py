"""Exceptions raised for invalid input."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A table is missing columns required by an operator."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{table} lacks the column(s) {', '.join(self.missing)}")


class DataFaultError(ValueError):
    """The data failed a validation check that the caller asked to enforce.

    ``faults`` maps the name of each failed check to its violation count.
    """

    def __init__(self, subject: str, faults: Mapping[str, int]):
        self.faults = dict(sorted(faults.items()))
        summary = ", ".join(
            f"{check} ({count})" for check, count in self.faults.items()
        )
        super().__init__(f"{subject} failed validation: {summary}")


class BadRecordsError(DataFaultError):
    """Input files contain unparseable records. ``examples`` holds a sample of them."""

    def __init__(
        self, subject: str, faults: Mapping[str, int], examples: Iterable[str]
    ):
        super().__init__(subject, faults)
        self.examples = list(examples)

    def __str__(self) -> str:
        return "\n  ".join([super().__str__(), *self.examples])


class AlreadyProvisionedError(RuntimeError):
    """The database to be provisioned is not empty."""


class InputChangedError(RuntimeError):
    """A concurrent load completed while a job was reading its tables. No result was written."""


class IncompleteWriteError(RuntimeError):
    """The database does not contain the rows written to it. None were made visible to readers."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Select ``columns`` from ``df``, raising if any are missing. Extra columns are ignored."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"{table} must be a Spark DataFrame, not {type(df).__name__}")
    columns = list(columns)
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df.select(*columns)
