"""JDBC source and sink for databases such as PostgreSQL.

Spark tasks commit independently, so they write to per-attempt staging tables. A single transaction
then logs the append's name and copies the rows into all target tables server-side. A killed job
leaves orphaned ``unfinished_*`` staging tables, which are never read and are safe to drop.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from stockcurves.errors import IncompleteWriteError
from stockcurves.sources.appends import (
    COMMIT_LOG_TABLE,
    MAX_NAME_LENGTH,
    AppendAttempt,
    Database,
    beside,
    schema_name,
)
from stockcurves.sources.headers import header_of, with_column_names
from stockcurves.workspace import checkpointed

Key = tuple[int | None, ...]

_PARTITION_COLUMN = "WRITTEN_PART"
_MAX_PARTITIONS = 1000
_MAX_WRITE_ATTEMPTS = 3
_SAMPLES_PER_TASK = 200

# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_VIOLATION = "23"


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """A database accessed over JDBC by at most ``connections`` concurrent tasks.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    rows_per_call: int = 5000

    def read(
        self, spark: SparkSession, table: str, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table in partitions of roughly equal size, even if ``split_by`` is skewed."""
        columns = [f'"{header_of(name)}"' for name in split_by]
        boundaries = self._quantiles(spark, table, columns) if columns else []
        predicates = range_predicates(columns, boundaries)
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )
        return with_column_names(df)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._transaction(spark) as txn:
            return txn.has_table(table)

    def has_schema(self, spark: SparkSession, schema: str) -> bool:
        with self._transaction(spark) as txn:
            return txn.has_schema(schema)

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        with self._transaction(spark) as txn:
            txn.create_schema(schema)

    def create_ledger(self, spark: SparkSession, target: str) -> None:
        with self._transaction(spark) as txn:
            if schema := schema_name(target):
                txn.create_schema(schema)
            if not txn.has_table(commit_log := beside(target, COMMIT_LOG_TABLE)):
                txn.update(
                    f"""CREATE TABLE {commit_log} (
                        target VARCHAR(300) NOT NULL, name VARCHAR({2 * MAX_NAME_LENGTH}) NOT NULL,
                        attempt CHAR(32), completed_at TIMESTAMP, PRIMARY KEY (target, name))"""
                )

    def completed(self, spark: SparkSession, target: str) -> list[str]:
        with self._transaction(spark) as txn:
            if not txn.has_table(commit_log := beside(target, COMMIT_LOG_TABLE)):
                return []
            query = (
                f"SELECT name FROM {commit_log} WHERE target = ? ORDER BY completed_at"
            )
            return [name for (name,) in txn.rows(query, target.lower())]

    def write_hidden(self, attempt: AppendAttempt, table: str) -> None:
        """Write to the staging table, rewriting any partition whose row count does not match.

        A task that is retried after committing writes duplicates. The input is checkpointed first
        so that the few writer tasks do not also have to compute it.
        """
        df = checkpointed(
            attempt.rows[table].withColumn(
                _PARTITION_COLUMN, spark_partition_id() % _MAX_PARTITIONS
            )
        )
        expected_counts = dict(df.groupBy(_PARTITION_COLUMN).count().collect())
        staging_table = _staging_table_name(attempt, table)
        pending_df = df
        attempt.counts[table] = sum(expected_counts.values())
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._write(pending_df, staging_table)
            with self._transaction(attempt.spark) as txn:
                query = f'SELECT "{_PARTITION_COLUMN}", COUNT(*) FROM {staging_table} GROUP BY "{_PARTITION_COLUMN}"'
                actual_counts = {
                    int(partition): int(count) for partition, count in txn.rows(query)
                }
                mismatched = [
                    partition
                    for partition, count in expected_counts.items()
                    if actual_counts.get(partition) != count
                ]
                if not mismatched:
                    return
                in_list = ", ".join(map(str, mismatched))
                txn.update(
                    f'DELETE FROM {staging_table} WHERE "{_PARTITION_COLUMN}" IN ({in_list})'
                )
            pending_df = df.filter(col(_PARTITION_COLUMN).isin(mismatched))
        raise IncompleteWriteError(f"the rows for {table} did not arrive exactly once")

    def complete(self, attempt: AppendAttempt) -> bool:
        """Commit the staged rows, or return ``False`` if this name was already committed.

        The commit log's primary key ensures that only one job with a given name succeeds. Row
        counts are checked again because a zombie task may still commit to a staging table.
        """
        for table, df in attempt.rows.items():
            self._write(df.limit(0), table)
        with self._transaction(attempt.spark) as txn:
            try:
                log_sql = (
                    f"INSERT INTO {attempt.ledger} VALUES (?, ?, ?, CURRENT_TIMESTAMP)"
                )
                txn.update(log_sql, attempt.target.lower(), attempt.name, attempt.id)
            except Py4JJavaError as error:
                if not str(error.java_exception.getSQLState()).startswith(
                    _CONSTRAINT_VIOLATION
                ):
                    raise
                txn.connection.rollback()
                return False
            for table, df in attempt.rows.items():
                source_columns = ", ".join(f'"{name}"' for name in df.columns)
                stored_names = txn.columns(table)
                target_columns = ", ".join(
                    f'"{stored_names[name]}"' for name in df.columns
                )
                staging_table = _staging_table_name(attempt, table)
                insert_sql = f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} FROM {staging_table}"
                if txn.update(insert_sql) != attempt.counts[table]:
                    raise IncompleteWriteError(
                        f"the rows for {table} changed after their check"
                    )
        return True

    def tidy(self, attempt: AppendAttempt) -> None:
        with self._transaction(attempt.spark) as txn:
            for table in attempt.rows:
                if txn.has_table(staging_table := _staging_table_name(attempt, table)):
                    txn.update(f"DROP TABLE {staging_table}")

    def _quantiles(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> list[Key]:
        """Estimate the boundary keys of equal-sized partitions from a server-side sample."""
        with self._transaction(spark) as txn:
            ((count,),) = txn.rows(f"SELECT COUNT(*) FROM {table}")
        stride = int(count) // (_SAMPLES_PER_TASK * self.connections) + 1
        key_columns = ", ".join(columns)
        numbered_sql = (
            f"SELECT {key_columns}, ROW_NUMBER() OVER () AS place FROM {table}"
        )
        sample_sql = f"(SELECT {key_columns} FROM ({numbered_sql}) numbered WHERE MOD(place, {stride}) = 0) drawn"
        sample = sorted(
            map(
                tuple,
                spark.read.jdbc(
                    self.url, sample_sql, properties=self._properties()
                ).collect(),
            ),
            key=lambda values: [(value is not None, value) for value in values],
        )
        indices = (
            len(sample) * task // self.connections for task in range(self.connections)
        )
        return list(dict.fromkeys(sample[index] for index in indices if sample))[1:]

    def _write(self, df: DataFrame, table: str) -> None:
        properties = {"numPartitions": str(self.connections), **self._properties()}
        df.write.jdbc(self.url, table, mode="append", properties=properties)

    def _properties(self) -> dict[str, str]:
        defaults = {"fetchsize": self.rows_per_call, "batchsize": self.rows_per_call}
        return {
            name: str(value) for name, value in {**defaults, **self.options}.items()
        }

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator["_Statements"]:
        """Open a transaction that commits on success and rolls back on error."""
        jvm = spark._jvm
        if driver := self.options.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Statements(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def range_predicates(columns: Sequence[str], boundaries: Sequence[Key]) -> list[str]:
    """Build SQL range predicates from ascending ``boundaries``. Each row matches exactly one.

    Keys are compared lexicographically with nulls first. If the first column is skewed toward
    one value or null, the next column splits those rows.
    """
    less_than = [
        "1 = 0",
        *(_less_than_predicate(columns, boundary) for boundary in boundaries),
        "1 = 1",
    ]
    return [f"NOT ({lower}) AND ({upper})" for lower, upper in pairwise(less_than)]


def _less_than_predicate(columns: Sequence[str], key: Key) -> str:
    """Build a null-safe ``columns < key`` predicate, so its negation matches all other rows."""
    if not columns:
        return "1 = 0"
    column = columns[0]
    tiebreaker = _less_than_predicate(columns[1:], key[1:])
    if key[0] is None:
        return f"{column} IS NULL AND ({tiebreaker})"
    value = int(key[0])
    return f"{column} IS NULL OR {column} < {value} OR {column} = {value} AND ({tiebreaker})"


def _staging_table_name(attempt: AppendAttempt, table: str) -> str:
    return beside(table, f"unfinished_{attempt.id}_{list(attempt.rows).index(table)}")


class _Statements:
    """Wrapper around a Java connection for statements that Spark's JDBC source does not support."""

    def __init__(self, connection):
        self.connection = connection

    def update(self, statement: str, *values: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._prepared(statement, values).executeLargeUpdate()

    def rows(self, query: str, *values: str) -> list[tuple[str, ...]]:
        result_set = self._prepared(query, values).executeQuery()
        return _fetch_string_rows(
            result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
        )

    def columns(self, table: str) -> dict[str, str]:
        """Map uppercase column names to the names as stored in the database."""
        result_set = self._prepared(
            f"SELECT * FROM {table} WHERE 1 = 0", ()
        ).executeQuery()
        metadata = result_set.getMetaData()
        names = map(metadata.getColumnName, range(1, metadata.getColumnCount() + 1))
        return {name.upper(): name for name in names}

    def has_schema(self, schema: str) -> bool:
        return bool(self._spellings(schema))

    def has_table(self, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        for stored_schema in self._spellings(schema or self.connection.getSchema()):
            tables = self.connection.getMetaData().getTables(
                None, stored_schema, "%", None
            )
            if any(
                _identifiers_match(stored_name, name)
                for (stored_name,) in _fetch_string_rows(tables, ["TABLE_NAME"])
            ):
                return True
        return False

    def create_schema(self, schema: str) -> None:
        if self.has_schema(schema):
            return
        if not re.fullmatch(r"[A-Za-z]\w*", schema):
            raise ValueError(
                f"only a schema with a plain name can be created, not {schema}"
            )
        self.update(f"CREATE SCHEMA {schema}")

    def _spellings(self, schema: str) -> list[str]:
        schemas = _fetch_string_rows(
            self.connection.getMetaData().getSchemas(), ["TABLE_SCHEM"]
        )
        return [
            stored_name
            for (stored_name,) in schemas
            if _identifiers_match(stored_name, schema)
        ]

    def _prepared(self, sql: str, values: Sequence[str]):
        statement = self.connection.prepareStatement(sql)
        for index, value in enumerate(values, start=1):
            statement.setString(index, value)
        return statement


def _fetch_string_rows(
    result_set, columns: Sequence[int | str]
) -> list[tuple[str, ...]]:
    with closing(result_set):
        return [
            tuple(map(result_set.getString, columns))
            for _ in iter(result_set.next, False)
        ]


def _identifiers_match(stored_name: str, requested_name: str) -> bool:
    return stored_name.lower() == requested_name.strip('"').lower()
