"""Incrementally update stored curves and their derived scores from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from stockcurves.errors import require_columns
from stockcurves.operators.attach import attach_curves
from stockcurves.operators.balance import skew_join
from stockcurves.operators.deliveries import (
    ACCEPTED,
    DECODED_DELIVERIES,
    decode_deliveries,
    merge_deliveries,
    get_latest_versions,
)
from stockcurves.operators.location_weeks import summarise_weeks
from stockcurves.operators.partial_scoring import (
    CurveReferenceIndex,
    affected_location_weeks,
    score_subset,
)
from stockcurves.operators.scoring import score_location_weeks
from stockcurves.schemas import CURVE_KEY, CURVES, LOCATION_WEEK, SCORES
from stockcurves.sources.batch_tables import BatchLog, KeyedTable

# Streaming batch ids start at 0, so the initial load uses an id that sorts before them.
INITIAL_BATCH = -1


class DeliveryLog(BatchLog):
    """A deduplicated log of decoded deliveries, partitioned by status.

    Partitions other than ``ok`` are the quarantine: they store the raw text by rejection reason.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DECODED_DELIVERIES, ["status"])

    def add(self, batch_id: int, deliveries: DataFrame) -> DataFrame:
        """Append the deliveries not already in the log and return those that were accepted."""
        id_range = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        existing_ids = (
            self.read()
            .select("delivery_id")
            .filter(col("delivery_id").between(*id_range))
        )
        self.append(
            batch_id,
            decode_deliveries(deliveries).join(
                existing_ids, "delivery_id", "left_anti"
            ),
        )
        return self.accepted().filter(col("batch") == batch_id)

    def accepted(self) -> DataFrame:
        return self.read().filter(col("status") == ACCEPTED).drop("raw")

    def rejected(self) -> DataFrame:
        return (
            self.read().filter(col("status") != ACCEPTED).drop("week_start", "x", "y")
        )


class CurveTable:
    """A merge-on-read table of initial curves, overridden by the latest valid delivery per id.

    A merge writes only its deliveries. The latest version is resolved at read time, so the result
    is independent of merge order, and an interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.initial = BatchLog(spark, f"{path}/initial", CURVES, ["week_start"])
        self.deliveries = DeliveryLog(spark, f"{path}/deliveries")

    def start_with(self, curves: DataFrame) -> None:
        """Store the initial curves. No-op if the table is already initialized."""
        self.initial.append(
            INITIAL_BATCH, require_columns(curves, CURVES.names, "curves")
        )

    def merge(self, deliveries: DataFrame, batch_id: int | None = None) -> None:
        """Upsert deliveries by curve id. Streams pass ``batch_id`` to make replays idempotent."""
        if batch_id is None:
            batch_id = max(self.deliveries.batches(), default=INITIAL_BATCH) + 1
        self.deliveries.add(batch_id, deliveries)

    def read(self) -> DataFrame:
        return merge_deliveries(self.initial.read(), self.deliveries.accepted())

    def all_versions(self) -> DataFrame:
        """Return all current and historical curve versions."""
        delivered_df = self.deliveries.accepted().select(CURVES.names)
        return self.initial.read().select(CURVES.names).union(delivered_df)


class IncrementalScorer:
    """Keeps a score table in sync with a curve table by rescoring only affected location-weeks."""

    def __init__(self, menu: DataFrame, path: str):
        spark = menu.sparkSession
        self.claims = CurveReferenceIndex(menu)
        self.curves = CurveTable(spark, f"{path}/curves")
        self.scores = KeyedTable(spark, f"{path}/scores", SCORES, LOCATION_WEEK)

    def start_with(self, curves: DataFrame) -> None:
        """Store the initial curves and their scores. No-op if both are already stored."""
        self.curves.start_with(curves)
        initial_df = self.curves.initial.read()
        weeks = summarise_weeks(attach_curves(self.claims.by_id, initial_df))
        self.scores.upsert(INITIAL_BATCH, score_location_weeks(weeks, initial_df))

    def apply(self, deliveries: DataFrame, batch_id: int | None = None) -> None:
        """Merge deliveries, then update, insert or delete the affected scores.

        Also processes deliveries that an earlier run merged but did not rescore.
        """
        last_scored_batch = self.scores.log.last_batch()
        if last_scored_batch is None:
            raise ValueError("the tables have not been started with any curves")
        self.curves.merge(deliveries, batch_id)
        changed_df = self.curves.deliveries.accepted().filter(
            col("batch") > last_scored_batch
        )
        affected_df = affected_location_weeks(
            self.claims, self.curves.all_versions(), changed_df
        )
        rescored_df = score_subset(self.claims, self.curves.read(), affected_df)
        self.scores.upsert(
            self.curves.deliveries.last_batch(), rescored_df, "score IS NULL"
        )

    def scores_with_delivery_counts(self) -> DataFrame:
        """Return each score with ``delivered_curves``, the count of its curves from deliveries."""
        delivered_df = get_latest_versions(self.curves.deliveries.accepted())
        counts = (
            skew_join(self.claims.by_id, delivered_df, CURVE_KEY)
            .groupBy(*LOCATION_WEEK)
            .agg(count("*").alias("delivered_curves"))
        )
        scores = self.scores.read()
        return scores.join(counts, LOCATION_WEEK, "left").fillna(
            {"delivered_curves": 0}
        )


def diff_scores(
    before_df: DataFrame, after_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Full outer join two score tables and label each location-week with its ``change`` type."""
    change_type = (
        when(isnull("old_score"), "inserted")
        .when(isnull("score"), "deleted")
        .when(F.abs(col("score") - col("old_score")) > tolerance, "updated")
        .otherwise("unchanged")
    )
    old_scores = before_df.withColumnRenamed("score", "old_score")
    return old_scores.join(after_df, LOCATION_WEEK, "full").withColumn(
        "change", change_type
    )
