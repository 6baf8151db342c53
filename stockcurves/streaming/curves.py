"""Streaming jobs for curves and curve deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockcurves.jobs.corrections import DeliveryLog, IncrementalScorer
from stockcurves.operators.balance import make_key_filter
from stockcurves.operators.deliveries import merge_latest_versions, get_latest_versions
from stockcurves.operators.partial_scoring import (
    CurveReferenceIndex,
    affected_location_weeks,
    score_subset,
)
from stockcurves.schemas import (
    CURVES,
    LOCATION_WEEK,
    LONG,
    SCORES,
    TIMESTAMP_NTZ,
    build_schema,
)
from stockcurves.sources.batch_tables import BatchLog, KeyedTable
from stockcurves.streaming.job import StreamJob


class WeeklyScores(StreamJob):
    """Maintain weekly scores over all curves received so far.

    A late curve can update or create a score, or delete one if the curve is malformed or has a
    duplicate id. Each batch rescores the location-weeks that reference its curve ids.
    """

    feeds = ("curves",)
    static_tables = ("menu_days",)

    def __init__(self, spark: SparkSession, folder: str, menu: DataFrame):
        super().__init__(spark, folder)
        self.claims = CurveReferenceIndex(menu)
        self.curves = BatchLog(spark, f"{folder}/curves", CURVES, ["week_start"])
        self.logs = [self.curves]
        schema = build_schema(SCORES, inventory_curves=LONG)
        self.scores = KeyedTable(spark, f"{folder}/scores", schema, LOCATION_WEEK)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.curves.append(
            batch_id, batch_df.sortWithinPartitions("week_start", "curve_id")
        )
        history_df = self.curves.read()
        affected = affected_location_weeks(
            self.claims, history_df, history_df.filter(col("batch") == batch_id)
        )
        rescored_df = score_subset(self.claims, history_df, affected)
        self.scores.upsert(batch_id, rescored_df, delete_where="score IS NULL")

    def result(self) -> DataFrame:
        return self.scores.read().select(*LOCATION_WEEK, "inventory_curves", "score")


class LatestCurves(StreamJob):
    """Decode deliveries and maintain the latest valid version of each curve."""

    feeds = ("curve_deliveries",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.deliveries = DeliveryLog(spark, f"{folder}/deliveries")
        self.logs = [self.deliveries]
        schema = build_schema(
            CURVES, delivery_id=LONG, delivered_at=TIMESTAMP_NTZ, versions=LONG
        )
        self.curves = KeyedTable(spark, f"{folder}/curves", schema, ["curve_id"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = self.deliveries.add(batch_id, batch_df)
        existing_df = self.curves.read(make_key_filter(deliveries_df, "curve_id"))
        self.curves.upsert(
            batch_id,
            merge_latest_versions(
                get_latest_versions(deliveries_df).unionByName(existing_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.curves.read().select(
            "curve_id", "delivery_id", "curve_type", "week_start", "x", "y", "versions"
        )


class DeliveryRescoring(StreamJob):
    """Update published scores as deliveries arrive, starting from the scores of ``curves``."""

    feeds = ("curve_deliveries",)
    static_tables = ("menu_days", "curves")

    def __init__(
        self, spark: SparkSession, folder: str, menu: DataFrame, curves: DataFrame
    ):
        super().__init__(spark, folder)
        self.keeper = IncrementalScorer(menu, folder)
        self.keeper.start_with(curves)
        self.logs = [self.keeper.curves.deliveries]

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keeper.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.keeper.scores_with_delivery_counts()
