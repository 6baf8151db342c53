"""Atomic appends that are idempotent by name.

An append first stages its rows where readers cannot see them. A final commit step publishes them to
all its tables and records its name in the *commit log* (``ledger``), a small table in the schema of
its first table. A failure before the commit leaves the tables unchanged, so it is safe to retry.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stockcurves.sources.headers import with_headers

COMMIT_LOG_TABLE = "completed_appends"
MAX_NAME_LENGTH = 200


def schema_name(table: str) -> str:
    """Return the schema part of ``schema.name``, or an empty string for an unqualified name."""
    return table.rpartition(".")[0]


def beside(table: str, name: str) -> str:
    """Qualify the table ``name`` with the schema of ``table``."""
    return ".".join(filter(None, [schema_name(table), name]))


@dataclass(frozen=True)
class AppendAttempt:
    """A single attempt to append ``rows`` to their tables, identified by a unique ``id``.

    A database may record staged row counts in ``counts`` to validate them at commit time.
    """

    rows: Mapping[str, DataFrame]
    name: str
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def target(self) -> str:
        """The first table. Append names are scoped to it, so a load and a run may share a name."""
        return next(iter(self.rows))

    @property
    def ledger(self) -> str:
        return beside(self.target, COMMIT_LOG_TABLE)

    @property
    def spark(self) -> SparkSession:
        return self.rows[self.target].sparkSession


class Database(ABC):
    """Base class for table storage backends. Tables are named ``name`` or ``schema.name``."""

    def append(
        self, table_dfs: Mapping[str, DataFrame], name: str | None = None
    ) -> bool:
        """Append each DataFrame to its table, creating missing tables and schemas.

        Returns false and changes nothing if an append with this ``name`` is already committed or
        a concurrent job commits it first. Without a name, every call appends its rows.
        """
        name = uuid.uuid4().hex if name is None else name
        if not 0 < len(name) <= MAX_NAME_LENGTH or name != name.strip():
            raise ValueError(
                f"a name has 1 to {MAX_NAME_LENGTH} characters and no outer spaces"
            )
        attempt = AppendAttempt(
            {table: with_headers(df) for table, df in table_dfs.items()}, name
        )
        if name in self.completed(attempt.spark, attempt.target):
            return False
        self.create_ledger(attempt.spark, attempt.target)
        for schema in {schema_name(table) for table in table_dfs} - {
            "",
            schema_name(attempt.target),
        }:
            self.create_schema(attempt.spark, schema)
        try:
            for table in table_dfs:
                self.write_hidden(attempt, table)
            return self.complete(attempt)
        finally:
            self.tidy(attempt)

    @abstractmethod
    def read(
        self, spark: SparkSession, table: str, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the full table. ``split_by`` lists integer columns that may partition the read."""

    @abstractmethod
    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists (case-insensitive)."""

    @abstractmethod
    def has_schema(self, spark: SparkSession, schema: str) -> bool:
        """Return whether the schema exists (case-insensitive)."""

    @abstractmethod
    def create_schema(self, spark: SparkSession, schema: str) -> None:
        """Create the schema if it does not exist."""

    @abstractmethod
    def create_ledger(self, spark: SparkSession, target: str) -> None:
        """Create the schema of the ``target`` table and its commit log if they do not exist."""

    @abstractmethod
    def completed(self, spark: SparkSession, target: str) -> list[str]:
        """Return the names of committed appends whose first table is ``target``, oldest first."""

    @abstractmethod
    def write_hidden(self, attempt: AppendAttempt, table: str) -> None:
        """Stage the attempt's rows for ``table`` without making them visible to readers."""

    @abstractmethod
    def complete(self, attempt: AppendAttempt) -> bool:
        """Commit the staged rows and record the name, unless another attempt already has."""

    def tidy(self, attempt: AppendAttempt) -> None:
        """Clean up anything the attempt created that is not needed by readers or retries."""
