"""Append-only Parquet tables written in numbered batches, for merges and streaming.

Each batch is written to a new folder and is committed only once its marker file exists. A job that
fails midway therefore leaves the table unchanged, and replaying a batch is idempotent.
A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from stockcurves.schemas import BOOLEAN, LONG, STRING, build_schema
from stockcurves.sources.folders import Folder
from stockcurves.sources.tables import empty_table

Transform = Callable[[DataFrame], DataFrame]

COMPACTION_THRESHOLD = 50

_COMMIT_MARKER = "_COMMITTED"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class BatchLog:
    """An append-only log of the rows of all batches. Reads add a ``batch`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def batches(self) -> list[int]:
        """Return the IDs of the batches visible to readers, in ascending order."""
        return sorted(_list_committed_batches(self._current()))

    def last_batch(self) -> int | None:
        return max(self.batches(), default=None)

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Append a batch and return true, or return false if it or a later one is committed."""
        current_folder = self._current()
        if any(
            batch_id <= committed_id
            for committed_id in _list_committed_batches(current_folder)
        ):
            return False
        self._write(current_folder, batch_id, rows)
        return True

    def read(self) -> DataFrame:
        current_folder = self._current()
        output_schema = build_schema(self.schema, batch=LONG)
        if not (paths := _list_committed_batches(current_folder).values()):
            return empty_table(self.spark, output_schema)
        reader = self.spark.read.schema(build_schema(output_schema, attempt=STRING))
        return (
            reader.option("basePath", current_folder.path)
            .parquet(*paths)
            .select(*output_schema.names)
        )

    def compact(self, merge: Transform = _identity, when_over: int = 2) -> None:
        """Rewrite the table to a new folder, combining all batches but the last using ``merge``.

        The merged rows become a single batch. The last stays separate, as a stream may replay it.
        Does nothing with ``when_over`` batches or fewer. Superseded folders are no longer read.
        """
        batch_ids = self.batches()
        if len(batch_ids) <= max(when_over, 2):
            return
        df = self.read()
        is_last_batch = col("batch") == batch_ids[-1]
        merged_df = merge(df.filter(~is_last_batch)).hint(
            "rebalance", *self.partition_by
        )
        compacted_folder = (
            self.folder / f"compacted/{len(self._compactions()):09d}-{uuid.uuid4().hex}"
        )
        self._write(compacted_folder, batch_ids[-2], merged_df)
        self._write(compacted_folder, batch_ids[-1], df.filter(is_last_batch))
        compacted_folder.mark(_COMMIT_MARKER)

    def _write(self, folder: Folder, batch_id: int, rows: DataFrame) -> None:
        attempt_folder = folder / f"batch={batch_id}/attempt={uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(
            attempt_folder.path, partitionBy=self.partition_by
        )
        attempt_folder.mark(_COMMIT_MARKER)

    def _compactions(self) -> list[str]:
        return _find_committed_paths(self.folder, "compacted/*")

    def _current(self) -> Folder:
        compactions = self._compactions()
        return self.folder / compactions[-1] if compactions else self.folder


class KeyedTable:
    """A merge-on-read table of the latest row per key. Each batch holds only the changed keys.

    The log is compacted whenever it exceeds ``compact_after`` batches, which keeps read cost
    roughly proportional to the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self.log = BatchLog(
            spark, path, build_schema(schema, deleted=BOOLEAN), partition_by
        )

    def upsert(
        self, batch_id: int, rows: DataFrame, delete_where: str = "false"
    ) -> bool:
        """Upsert ``rows`` by key, deleting the keys whose row matches ``delete_where``.

        Skips the batch if ``batch_id`` is already committed. Returns whether it was applied.
        """
        applied = self.log.append(
            batch_id, rows.withColumn("deleted", expr(delete_where))
        )
        self.log.compact(self._current_rows, self.compact_after)
        return applied

    def read(self, key_filter: Transform = _identity) -> DataFrame:
        """Return the current rows. ``key_filter`` may drop keys before deduplication."""
        return self._current_rows(key_filter(self.log.read())).select(
            *self.schema.names
        )

    def _current_rows(self, versions_df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            name for name in self.log.schema.names if name not in self.key
        )
        return (
            versions_df.groupBy(*self.key)
            .agg(expr(f"max_by(struct({value_columns}), batch) AS latest"))
            .selectExpr(*self.key, "latest.*")
            .filter("NOT deleted")
        )


def _find_committed_paths(folder: Folder, pattern: str) -> list[str]:
    return [
        marker.removesuffix(f"/{_COMMIT_MARKER}")
        for marker in folder.find(f"{pattern}/{_COMMIT_MARKER}")
    ]


def _list_committed_batches(folder: Folder) -> dict[int, str]:
    """Map each committed batch ID to its path."""
    attempt_paths = _find_committed_paths(folder, "batch=*/attempt=*")
    batch_ids = (
        int(path.split("/")[0].removeprefix("batch=")) for path in attempt_paths
    )
    return {
        batch_id: f"{folder.path}/{path}"
        for batch_id, path in zip(batch_ids, attempt_paths)
    }
