"""Atomic appends to tables in the Spark catalog, which has no transactions.

Rows are written to a table ``<name>_attempts`` partitioned by attempt. Readers query ``<name>``, a
view of the partitions listed in the commit log. Inserting a single commit log row thus publishes
all tables of an append at once, including to plain SQL readers. Partitions of uncommitted attempts
are never scanned and may be dropped while no job is running.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from stockcurves.sources.appends import (
    COMMIT_LOG_TABLE,
    AppendAttempt,
    Database,
    beside,
    schema_name,
)
from stockcurves.sources.headers import with_column_names

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogDatabase(Database):
    """Tables in the session catalog. Missing schemas are created, under ``location`` if given.

    An externally created table is not replaced by a view. Its rows are inserted in one Spark write
    just before the commit is recorded, so a failure between the two can cause duplicates on retry.
    """

    location: str | None = None

    def read(
        self, spark: SparkSession, table: str, split_by: Sequence[str] = ()
    ) -> DataFrame:
        for name in [beside(table, COMMIT_LOG_TABLE), _attempts_table_name(table)]:
            if self.has_table(spark, name):
                spark.catalog.refreshTable(name)
        return with_column_names(spark.table(table))

    def has_table(self, spark: SparkSession, table: str) -> bool:
        return spark.catalog.tableExists(table)

    def has_schema(self, spark: SparkSession, schema: str) -> bool:
        return spark.catalog.databaseExists(schema)

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
        params = {"schema": schema}
        if self.location:
            statement += " LOCATION :folder"
            params["folder"] = f"{self.location}/{schema}"
        spark.sql(statement, params)

    def create_ledger(self, spark: SparkSession, target: str) -> None:
        if schema := schema_name(target):
            self.create_schema(spark, schema)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_quote_identifier(beside(target, COMMIT_LOG_TABLE))}
                (target STRING, name STRING, attempt STRING, completed_at TIMESTAMP)"""
        )

    def completed(self, spark: SparkSession, target: str) -> list[str]:
        return list(self._first_attempts(spark, target))

    def write_hidden(self, attempt: AppendAttempt, table: str) -> None:
        df = attempt.rows[table]
        attempts_table = _quote_identifier(_attempts_table_name(table))
        columns_ddl = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in df.dtypes
        )
        attempt.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {attempts_table} ({columns_ddl}) PARTITIONED BY (attempt STRING)"
        )
        attempt.spark.sql(
            f"INSERT INTO {attempts_table} PARTITION (attempt = '{attempt.id}') SELECT * FROM {{rows}}",
            rows=df,
        )

    def complete(self, attempt: AppendAttempt) -> bool:
        for table in attempt.rows:
            self._connect_readers(attempt, table)
        attempt.spark.sql(
            f"INSERT INTO {_quote_identifier(attempt.ledger)} VALUES (?, ?, ?, current_timestamp())",
            [attempt.target.lower(), attempt.name, attempt.id],
        )
        return (
            self._first_attempts(attempt.spark, attempt.target)[attempt.name]
            == attempt.id
        )

    def _connect_readers(self, attempt: AppendAttempt, table: str) -> None:
        """Create the view for readers. If two jobs commit the same name, the first commit wins.

        A scalar subquery lists the committed attempts, so Spark prunes partitions without a join.
        """
        spark = attempt.spark
        comment = f"The appends listed in {attempt.ledger.lower()}"
        if not self.has_table(spark, table):
            spark.sql(
                f"""CREATE VIEW IF NOT EXISTS {_quote_identifier(table)} COMMENT '{comment}' AS
                    SELECT * EXCEPT (attempt) FROM {_quote_identifier(_attempts_table_name(table))}
                    WHERE array_contains((
                        SELECT collect_list(first_attempt) FROM (
                            SELECT min_by(attempt, (completed_at, attempt)) AS first_attempt
                            FROM {_quote_identifier(attempt.ledger)} GROUP BY target, name)
                    ), attempt)"""
            )
        elif (existing_table := spark.catalog.getTable(table)).tableType != "VIEW":
            log.warning(
                "%s is a plain table, so a stop from here on may repeat its rows", table
            )
            spark.sql(
                f"""INSERT INTO {_quote_identifier(table)} BY NAME SELECT * EXCEPT (attempt)
                    FROM {_quote_identifier(_attempts_table_name(table))} WHERE attempt = '{attempt.id}'"""
            )
        elif existing_table.description != comment:
            raise ValueError(f"{table} is a view that does not follow {attempt.ledger}")

    def _first_attempts(self, spark: SparkSession, target: str) -> dict[str, str]:
        """Map each name to its first committed attempt. Collects only one row per append."""
        commit_log_table = beside(target, COMMIT_LOG_TABLE)
        attempt_by_name = {}
        if self.has_table(spark, commit_log_table):
            spark.catalog.refreshTable(commit_log_table)
            commits_df = spark.table(commit_log_table).filter(
                col("target") == target.lower()
            )
            commits_df = commits_df.select(
                unix_micros("completed_at"), "attempt", "name"
            )
            for commit in sorted(commits_df.collect()):
                attempt_by_name.setdefault(commit.name, commit.attempt)
        return attempt_by_name


def _attempts_table_name(table: str) -> str:
    return f"{table}_attempts"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"{name} is not a plain name")
    return ".".join(f"`{part}`" for part in name.split("."))
