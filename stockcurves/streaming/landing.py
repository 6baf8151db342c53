"""Exactly-once ingestion of a feed into a table partitioned by week."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from stockcurves.operators.feeds import VALID_READING_CONDITION, with_week_and_minute
from stockcurves.schemas import (
    DATE,
    INT,
    READINGS,
    SHELF,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from stockcurves.sources.batch_tables import BatchLog

LANDED = "landed"
REJECTED = "rejected"


@dataclass(frozen=True)
class LandedBatch:
    """The valid, previously unseen ``rows`` of a batch, and all ``weeks`` present in the batch."""

    rows: DataFrame
    weeks: list[date]


class FeedLog(BatchLog):
    """A deduplicated feed with ``week_start`` and minute ``x``, partitioned by status and week.

    The first column of ``feed_schema`` is the id, and ``event_time_column`` holds the event time.
    ``status`` evaluates to ``landed`` for valid rows and to the rejection reason otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed_schema: StructType,
        event_time_column: str,
        status: Column,
    ):
        schema = build_schema(feed_schema, x=INT, status=STRING, week_start=DATE)
        super().__init__(spark, path, schema, ["status", "week_start"])
        self.id_column = feed_schema.names[0]
        self.moment = event_time_column
        self.status = status

    def add(self, batch_id: int, batch_df: DataFrame) -> LandedBatch:
        """Deduplicate the batch and append the rows that are not already in the log.

        A duplicate has the same shelf, week and ``received_at`` as its original, so only files
        that overlap the batch's time range are scanned.

        Names account for most of the row size. Rows are therefore shuffled and stored in shelf
        order, where the names compress very well, including when a reader shuffles by shelf.
        The range partitioning key includes the id to spread a hot shelf across partitions.
        """
        enriched_df = with_week_and_minute(batch_df, self.moment).withColumn(
            "status", self.status
        )
        weeks, *received_bounds = enriched_df.selectExpr(
            "sort_array(collect_set(week_start))",
            "string(min(received_at))",
            "string(max(received_at))",
        ).first()
        dedup_key = ["week_start", *SHELF, self.id_column]
        existing_keys_df = (
            self.read()
            .filter(col("week_start").isin(weeks) | isnull("week_start"))
            .filter(
                col("received_at").between(
                    *(lit(bound).cast(TIMESTAMP_NTZ) for bound in received_bounds)
                )
            )
            .select(*dedup_key, "batch")
        )
        dedup_window = Window.partitionBy(*dedup_key).orderBy(asc_nulls_last("batch"))
        new_df = (
            enriched_df.select(*self.schema.names)
            .sortWithinPartitions(*SHELF, "week_start")
            .unionByName(existing_keys_df, allowMissingColumns=True)
            .repartitionByRange(*dedup_key)
            .withColumn("copy", row_number().over(dedup_window))
            .filter("copy = 1 AND batch IS NULL")
        )
        self.append(batch_id, new_df)
        return LandedBatch(self.landed(weeks).filter(col("batch") == batch_id), weeks)

    def landed(self, weeks: list[date]) -> DataFrame:
        """Return the valid rows for ``weeks``, pruning the partitions of all other weeks."""
        return self.read().filter(
            (col("status") == LANDED) & col("week_start").isin(weeks)
        )


def reading_log(spark: SparkSession, path: str) -> FeedLog:
    """Return a log of stock readings that marks incomplete readings as ``rejected``."""
    status = when(expr(VALID_READING_CONDITION), LANDED).otherwise(REJECTED)
    return FeedLog(spark, path, READINGS, "read_at", status)
