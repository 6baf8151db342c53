"""Stock readings partitioned by week, with compaction that is safe for concurrent readers.

Each week consists of numbered parts, each published by a single rename. ``7-appended`` adds rows,
and ``7-compacted`` supersedes all parts up to and including 7. Concurrent writers are unsupported.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockcurves.operators.feeds import clean_readings
from stockcurves.schemas import DATE, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from stockcurves.sources.folders import Folder, ManagedFolder
from stockcurves.sources.tables import empty_table

STORED_READINGS = build_schema(
    reading_id=LONG,
    location=STRING,
    product=STRING,
    week_start=DATE,
    read_at=TIMESTAMP_NTZ,
    units=INT,
    stands_for=LONG,
)

_APPENDED, _COMPACTED = "appended", "compacted"


class ReadingTable:
    """A table of valid readings. ``stands_for`` counts a reading plus those compacted into it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: dict[str, ManagedFolder] = {}

    def append(self, readings: DataFrame) -> None:
        """Deduplicate and append the valid readings. They must not already be in the table."""
        deduplicated_df = clean_readings(readings).dropDuplicates(["reading_id"])
        self._add_parts(
            deduplicated_df.withColumn("stands_for", lit(1).cast(LONG)), _APPENDED
        )

    def replace_weeks(self, df: DataFrame) -> None:
        """Replace the week partitions present in ``df``. Replacement is atomic per week."""
        self._add_parts(df.hint("rebalance", "week_start"), _COMPACTED)

    def read(self, weeks: Sequence[date] | None = None) -> DataFrame:
        paths = [
            self._path(week, part)
            for week, parts in self._parts().items()
            for part in _current(parts)
            if weeks is None or week in weeks
        ]
        if not paths:
            return empty_table(self.spark, STORED_READINGS)
        return self.spark.read.schema(STORED_READINGS).parquet(*paths)

    def weeks(self) -> dict[date, bool]:
        """Map each week to whether it has been compacted since its last append."""
        return {
            week: parts[-1][1] == _COMPACTED for week, parts in self._parts().items()
        }

    def remove_replaced(self) -> list[str]:
        """Delete the superseded parts written by this instance and return the paths of the rest.

        The remaining superseded parts are never read again, but only their owner may delete them.
        """
        unowned_paths = []
        for week, parts in self._parts().items():
            for part in parts[: -len(_current(parts))]:
                path = self._path(week, part)
                if path in self._written:
                    self._written.pop(path).remove()
                else:
                    unowned_paths.append(path)
        return unowned_paths

    def _add_parts(self, df: DataFrame, kind: str) -> None:
        staging_dir = self.folder.staging()
        existing_parts = self._parts()
        output_df = df.select(*STORED_READINGS.names, col("week_start").alias("week"))
        output_df.write.partitionBy("week").parquet(staging_dir.path)
        for partition in staging_dir.find("week=*"):
            week = _parse_week_partition(partition)
            latest_number = existing_parts[week][-1][0] if week in existing_parts else 0
            path = self._path(week, (latest_number + (kind == _APPENDED), kind))
            self._written[path] = ManagedFolder(
                self.spark, path, staging_dir / partition
            )

    def _parts(self) -> dict[date, list[tuple[int, str]]]:
        """Return each week's parts as ``(number, kind)`` pairs, oldest first."""
        parts_by_week: dict[date, list[tuple[int, str]]] = {}
        for path in self.folder.find("week=*/[0-9]*-*"):
            partition, part_name = path.split("/")
            number, kind = part_name.split("-")
            parts_by_week.setdefault(_parse_week_partition(partition), []).append(
                (int(number), kind)
            )
        return {week: sorted(parts) for week, parts in parts_by_week.items()}

    def _path(self, week: date, part: tuple[int, str]) -> str:
        return f"{self.folder.path}/week={week}/{part[0]}-{part[1]}"


def _current(parts: list[tuple[int, str]]) -> list[tuple[int, str]]:
    compacted_indices = [
        index for index, (_, kind) in enumerate(parts) if kind == _COMPACTED
    ]
    return parts[max(compacted_indices, default=0) :]


def _parse_week_partition(partition: str) -> date:
    return date.fromisoformat(partition.removeprefix("week="))
