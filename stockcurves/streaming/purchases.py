"""Streaming jobs for the purchases feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, make_dt_interval, when

from stockcurves.functions.calendar import trunc_to_hour, trunc_to_week
from stockcurves.operators.feeds import VALID_PURCHASE_CONDITION, clean_purchases
from stockcurves.operators.location_weeks import collect_distinct_weeks
from stockcurves.operators.readings import with_confirmation
from stockcurves.schemas import (
    DATE,
    LONG,
    MINUTES_PER_WEEK,
    PURCHASES,
    SHELF,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from stockcurves.sources.batch_tables import KeyedTable
from stockcurves.streaming.job import StreamJob
from stockcurves.streaming.landing import LANDED, REJECTED, FeedLog, reading_log

_WEEK = timedelta(weeks=1)


class HourlyDemand(StreamJob):
    """Maintain purchase counts and unit totals per location and clock hour.

    A purchase received more than ``max_delay_hours`` after it was made is marked ``too_late`` and
    excluded. Lateness depends only on ``bought_at`` and ``received_at``, not on processing time.
    """

    feeds = ("purchases",)

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 48):
        super().__init__(spark, folder)
        deadline = col("bought_at") + make_dt_interval(hours=lit(max_delay_hours))
        status = (
            when(~expr(VALID_PURCHASE_CONDITION), REJECTED)
            .when(col("received_at") > deadline, "too_late")
            .otherwise(LANDED)
        )
        self.purchases = FeedLog(
            spark, f"{folder}/purchases", PURCHASES, "bought_at", status
        )
        self.logs = [self.purchases]
        key_schema = build_schema(
            hour_start=TIMESTAMP_NTZ, location=STRING, week_start=DATE
        )
        schema = build_schema(key_schema, purchase_count=LONG, units=LONG)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, key_schema.names, ["week_start"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        landed_batch = self.purchases.add(batch_id, batch_df)
        increments_df = landed_batch.rows.groupBy(
            trunc_to_hour("bought_at").alias("hour_start"), "location", "week_start"
        ).agg(count("*").alias("new_purchases"), F.sum("quantity").alias("new_units"))
        existing_df = self.hours.read().filter(
            col("week_start").isin(landed_batch.weeks)
        )
        totals_df = increments_df.join(existing_df, self.hours.key, "left").selectExpr(
            *self.hours.key,
            "coalesce(purchase_count, 0) + new_purchases AS purchase_count",
            "coalesce(units, 0) + new_units AS units",
        )
        self.hours.upsert(batch_id, totals_df)

    def result(self) -> DataFrame:
        return self.hours.read().select(
            "location", "hour_start", "purchase_count", "units"
        )


class UnconfirmedPurchases(StreamJob):
    """Track purchases with no reading of the same shelf in the following ``within_minutes``.

    A purchase is inserted as soon as it arrives without a matching reading, and deleted when one
    arrives, however late. Either feed may lag the other by any amount.
    """

    feeds = ("purchases", "stock_readings")

    def __init__(self, spark: SparkSession, folder: str, within_minutes: int = 5):
        super().__init__(spark, folder)
        if not 0 < within_minutes <= MINUTES_PER_WEEK:
            raise ValueError("within_minutes must lie between one minute and one week")
        self.within_minutes = within_minutes
        self.readings = reading_log(spark, f"{folder}/readings")
        self.logs = [self.readings]
        key_schema = build_schema(purchase_id=LONG, week_start=DATE)
        schema = build_schema(
            key_schema, location=STRING, product=STRING, bought_at=TIMESTAMP_NTZ
        )
        self.listed = KeyedTable(
            spark, f"{folder}/listed", schema, key_schema.names, ["week_start"]
        )

    def stream(self, purchases: DataFrame, readings: DataFrame) -> DataFrame:
        return purchases.unionByName(readings, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings = self.readings.add(
            batch_id, batch_df.filter("reading_id IS NOT NULL")
        )
        confirmable_weeks = [
            *new_readings.weeks,
            *(week - _WEEK for week in new_readings.weeks),
        ]
        unconfirmed_df = self.listed.read().filter(
            col("week_start").isin(confirmable_weeks)
        )
        new_purchases_df = clean_purchases(
            batch_df.filter("purchase_id IS NOT NULL")
        ).select(unconfirmed_df.columns)
        candidates_df = unconfirmed_df.selectExpr("*", "true AS listed").union(
            new_purchases_df.selectExpr("*", "false AS listed")
        )

        purchase_weeks = collect_distinct_weeks(
            batch_df.select(trunc_to_week("bought_at").alias("week_start"))
        )
        stored_readings_df = self.readings.landed(
            [*purchase_weeks, *(week + _WEEK for week in purchase_weeks)]
        )
        readings_df = new_readings.rows.union(
            stored_readings_df.filter(col("batch") != batch_id)
        )
        checked_df = with_confirmation(candidates_df, readings_df, self.within_minutes)
        self.listed.upsert(
            batch_id, checked_df.filter("listed = confirmed"), delete_where="confirmed"
        )

    def result(self) -> DataFrame:
        return self.listed.read().select("purchase_id", *SHELF, "bought_at")
