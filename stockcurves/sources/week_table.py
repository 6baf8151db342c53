"""A Parquet table partitioned by week, updated by adding or overwriting whole partitions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockcurves.schemas import SCORES
from stockcurves.sources.folders import OUTGOING, Folder
from stockcurves.sources.tables import empty_table

_WEEK_PARTITION_GLOB = "week_start=*"
_DATED_PARTITION_GLOB = "week_start=????-??-??"

# Write a Bloom filter on location for each row group, sized adaptively to its cardinality.
_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#location": "true",
    "parquet.bloom.filter.fpp#location": "0.001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#location": "14",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}


class WeekTable:
    """A weekly table in which a location lookup reads only the matching row groups and pages.

    Locations are hash-partitioned across files, so min/max statistics prune few row groups.
    Bloom filters prune them instead, and sorting by location enables page skipping within each.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType = SCORES):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def replace_weeks(self, df: DataFrame, weeks: Iterable[date] = ()) -> None:
        """Overwrite only the partitions present in ``df``, and drop any ``weeks`` absent from it.

        All partitions are staged before any is published, so a failed write is never visible.
        """
        staging_dir = self.folder.staging()
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", "location")
        sorted_df = rebalanced_df.sortWithinPartitions("week_start", "location")
        sorted_df.write.options(**_BLOOM_FILTERS).partitionBy("week_start").parquet(
            staging_dir.path
        )
        staged_partitions = staging_dir.find(_WEEK_PARTITION_GLOB)
        for partition in staged_partitions:
            self.folder.publish(staging_dir / partition, partition)
        for partition in {f"week_start={week}" for week in weeks}.difference(
            staged_partitions
        ):
            self.folder.withdraw(partition)

    def weeks(self) -> list[date]:
        """Return the weeks that have a partition, in ascending order."""
        partitions = self.folder.find(_DATED_PARTITION_GLOB) + (
            self.folder / OUTGOING
        ).find(_DATED_PARTITION_GLOB)
        return sorted(
            {date.fromisoformat(name.partition("=")[2]) for name in partitions}
        )

    def read(self) -> DataFrame:
        """Read all weeks, using the previous version of any whose overwrite was interrupted."""
        outgoing_dir = self.folder / OUTGOING
        partitions = self.folder.find(_WEEK_PARTITION_GLOB)
        df = self._rows(self.folder, partitions)
        if fallback_partitions := sorted(
            set(outgoing_dir.find(_WEEK_PARTITION_GLOB)).difference(partitions)
        ):
            df = df.union(self._rows(outgoing_dir, fallback_partitions))
        return df

    def _rows(self, folder: Folder, partitions: list[str]) -> DataFrame:
        if not partitions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", folder.path)
        return reader.parquet(
            *((folder / partition).path for partition in partitions)
        ).select(*self.schema.names)
