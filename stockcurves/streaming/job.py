"""Shared streaming job infrastructure: file sources, checkpointing and replay of stored feeds."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from stockcurves.sources.batch_tables import BatchLog
from stockcurves.sources.folders import Folder
from stockcurves.sources.tables import TABLE_SCHEMAS


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    The input directory has one subdirectory of Parquet files for each of the job's ``feeds``.
    Any ``static_tables`` are passed to the constructor after ``folder``. A job restarted with
    the same ``folder`` resumes from its checkpoint. The tables and the checkpoint share batch
    ids, so keep or delete the folder as a whole.
    """

    feeds: tuple[str, ...]
    static_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.logs: list[BatchLog] = []

    def stream(self, *feeds: DataFrame) -> DataFrame:
        """Return the stream that :meth:`update` processes. Defaults to the job's only feed."""
        (feed,) = feeds
        return feed

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query. With no ``trigger_interval`` (e.g. ``"5 minutes"``), run until caught up."""
        options = {"recursiveFileLookup": True}
        if max_files_per_batch:
            options["maxFilesPerTrigger"] = max_files_per_batch
        feeds = [
            self.spark.readStream.load(
                f"{input_dir}/{feed}", "parquet", TABLE_SCHEMAS[feed], **options
            )
            for feed in self.feeds
        ]
        return (
            self.stream(*feeds)
            .writeStream.foreachBatch(self.update)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir).awaitTermination()

    def compact(self) -> None:
        """Compact the raw ``logs`` into a few large files. Run this only while the job is stopped.

        This rewrites the job's full history, so the user decides when it is worth the cost.
        Tables updated by merging are small, and the job compacts them automatically.
        """
        for log in self.logs:
            log.compact()


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], batches: int = 3
) -> DataFrame:
    """Rebuild a job's tables from stored feeds and return its result.

    Each feed is split into ``batches`` batches in storage order. The job stops after each batch
    and resumes from its checkpoint for the next.
    """
    input_dir = Folder(job.spark, f"{job.folder}/inbox")
    staging_dir = input_dir.staging()
    for feed in job.feeds:
        batched_df = _assign_batches(tables[feed], batches)
        batched_df.write.partitionBy("part").parquet((staging_dir / feed).path)
        (input_dir / feed).create()
    for batch_index in range(batches):
        for feed in job.feeds:
            if (batch_dir := staging_dir / f"{feed}/part={batch_index}").exists():
                (input_dir / feed).publish(batch_dir, f"part-{batch_index}")
        job.catch_up(input_dir.path)
    return job.result()


def _assign_batches(df: DataFrame, num_batches: int) -> DataFrame:
    numbered_df = df.withColumn("row", monotonically_increasing_id())
    boundaries = numbered_df.approxQuantile(
        "row", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((col("row") > boundary).cast("int") for boundary in boundaries), start=lit(0)
    )
    return numbered_df.withColumn("part", batch_index).drop("row")
