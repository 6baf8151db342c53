"""Streaming jobs that consume fridge stock readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stockcurves.functions.calendar import trunc_to_week
from stockcurves.operators.attach import with_stock
from stockcurves.operators.balance import (
    broadcast_if_small,
    semi_join,
    make_key_filter,
    skew_join,
)
from stockcurves.operators.feeds import (
    VALID_READING_CONDITION,
    add_week_boundary_knots,
    readings_by_week,
)
from stockcurves.operators.location_weeks import (
    scored_weeks,
    collect_distinct_weeks,
    with_demand,
    filter_to_location_weeks,
)
from stockcurves.operators.readings import (
    PERIOD_SUMMARIES,
    empty_shelf_readings,
    merge_summaries,
    period_context,
    summarise_periods,
    with_period,
)
from stockcurves.operators.timeline import sum_stock_changes, aggregate_weekly_totals
from stockcurves.schemas import (
    DATE,
    INT,
    LOCATION_WEEK,
    LONG,
    MINUTES_PER_WEEK,
    PROFILE_ID,
    SCORES,
    SHELF,
    SHELF_WEEK,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from stockcurves.sources.batch_tables import COMPACTION_THRESHOLD, BatchLog, KeyedTable
from stockcurves.streaming.job import StreamJob
from stockcurves.streaming.landing import LANDED, reading_log
from stockcurves.workspace import checkpointed, materialize


class LandReadings(StreamJob):
    """Ingest each stock reading exactly once as a knot of its week, quarantining invalid ones."""

    feeds = ("stock_readings",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = reading_log(spark, f"{folder}/readings")
        self.logs = [self.readings]

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.readings.read().selectExpr(
            "reading_id",
            "status",
            *SHELF,
            *(
                f"if(status = '{LANDED}', {name}, NULL) AS {name}"
                for name in ["week_start", "x"]
            ),
            "units",
        )


class LiveAvailability(StreamJob):
    """Maintain each fridge's availability ratio as of its latest reading.

    The state holds only the latest reading of each shelf in its fridge's latest week. That week
    never decreases, so shelves last read before it are evicted. State size is therefore bounded
    by the current menus, regardless of how long the job runs.
    """

    feeds = ("stock_readings",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        shelf_schema = build_schema(
            location=STRING,
            product=STRING,
            read_at=TIMESTAMP_NTZ,
            reading_id=LONG,
            units=INT,
        )
        fridge_schema = build_schema(
            location=STRING,
            week_start=DATE,
            as_of=TIMESTAMP_NTZ,
            product_count=LONG,
            in_stock=LONG,
        )
        self.shelves = KeyedTable(spark, f"{folder}/shelves", shelf_schema, SHELF)
        self.fridges = KeyedTable(
            spark, f"{folder}/fridges", fridge_schema, ["location"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        shelves = checkpointed(
            self._latest_readings(batch_df.filter(VALID_READING_CONDITION))
        )
        fridges = (
            shelves.groupBy("location", trunc_to_week("read_at").alias("week_start"))
            .agg(
                F.max("read_at").alias("as_of"),
                count("*").alias("product_count"),
                expr("count_if(units >= 1) AS in_stock"),
            )
            .groupBy("location")
            .agg(
                expr(
                    "max(struct(week_start, as_of, product_count, in_stock)) AS latest_week"
                )
            )
            .select("location", "latest_week.*")
        )
        is_expired = "date(read_at) < week_start"
        changes = skew_join(shelves, fridges, ["location"]).filter(
            f"is_new OR {is_expired}"
        )
        self.shelves.upsert(batch_id, changes, delete_where=is_expired)
        self.fridges.upsert(batch_id, fridges)

    def _latest_readings(self, new_readings: DataFrame) -> DataFrame:
        """Return the latest reading per shelf for the batch's fridges, with an ``is_new`` flag."""
        stored_readings = self.shelves.read(make_key_filter(new_readings, "location"))
        return (
            new_readings.selectExpr(*stored_readings.columns, "true AS is_new")
            .union(stored_readings.selectExpr("*", "false"))
            .groupBy(*SHELF)
            .agg(expr("max(struct(read_at, reading_id, units, is_new)) AS latest"))
            .select(*SHELF, "latest.*")
        )

    def result(self) -> DataFrame:
        return self.fridges.read().withColumn("ratio", expr("in_stock / product_count"))


class ShelfHistory:
    """Reading history, with per-shelf weekly summaries that determine what to recompute."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = reading_log(spark, f"{folder}/readings")
        self.weeks = BatchLog(spark, f"{folder}/weeks", PERIOD_SUMMARIES)

    def add(self, batch_id: int, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append a batch and return its new readings and all weekly summaries for their locations."""
        new_readings = self.readings.add(batch_id, batch_df).rows
        self.weeks.append(
            batch_id, summarise_periods(with_period(new_readings, MINUTES_PER_WEEK))
        )
        self.weeks.compact(merge_summaries, COMPACTION_THRESHOLD)
        return new_readings, make_key_filter(new_readings, "location")(
            self.weeks.read()
        )


class StockoutAlerts(StreamJob):
    """Maintain one alert per stockout, closing it when the product is back in stock.

    Late readings are applied in event-time order. Only the shelf periods they can affect are
    recomputed, which may add, move or remove alerts. All other weeks use a weekly summary instead
    of per-period summaries. ``period_minutes`` must not change for the lifetime of ``folder``.
    Periods shorter than a week only help when a shelf sends many readings per period.
    """

    feeds = ("stock_readings",)

    def __init__(
        self, spark: SparkSession, folder: str, period_minutes: int = MINUTES_PER_WEEK
    ):
        super().__init__(spark, folder)
        self.period_minutes = period_minutes
        self.history = ShelfHistory(spark, folder)
        self.logs = [self.history.readings]
        self.periods = BatchLog(
            spark, f"{folder}/periods", PERIOD_SUMMARIES, ["week_start"]
        )
        alert_schema = build_schema(
            reading_id=LONG,
            location=STRING,
            product=STRING,
            out_at=TIMESTAMP_NTZ,
            back_at=TIMESTAMP_NTZ,
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", alert_schema, ["reading_id"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings, weekly_summaries = self.history.add(batch_id, batch_df)
        self.periods.append(
            batch_id, summarise_periods(with_period(new_readings, self.period_minutes))
        )
        self.periods.compact(merge_summaries, COMPACTION_THRESHOLD)
        is_new = col("batch") == batch_id
        affected_keys = period_context(weekly_summaries, is_new).filter(
            "alerts_changed"
        )
        affected_keys = checkpointed(affected_keys.select(*SHELF_WEEK))
        weeks = collect_distinct_weeks(affected_keys)

        period_summaries = self.periods.read().filter(col("week_start").isin(weeks))
        summaries = semi_join(period_summaries, affected_keys, SHELF_WEEK).unionByName(
            skew_join(weekly_summaries, affected_keys, SHELF_WEEK, "left_anti")
        )
        periods = checkpointed(
            period_context(summaries, is_new).filter("alerts_changed")
        )
        readings = with_period(self.history.readings.landed(weeks), self.period_minutes)
        candidates = empty_shelf_readings(readings, periods)
        self.alerts.upsert(batch_id, candidates, delete_where="NOT sold_out")

    def result(self) -> DataFrame:
        return self.alerts.read()


class ScoresFromReadings(StreamJob):
    """Maintain weekly scores, deriving stock levels directly from the readings received so far.

    ``menu`` and ``curves`` determine which location-weeks are scored and supply their demand. A
    reading updates its own week, and its shelf's next week if it sets that week's opening stock.
    """

    feeds = ("stock_readings",)
    static_tables = ("menu_days", "curves")

    def __init__(
        self, spark: SparkSession, folder: str, menu: DataFrame, curves: DataFrame
    ):
        super().__init__(spark, folder)
        self.curves = curves
        self.scored_weeks = materialize(scored_weeks(menu, curves))
        self.history = ShelfHistory(spark, folder)
        self.logs = [self.history.readings]
        score_schema = build_schema(SCORES, product_count=LONG)
        self.scores = KeyedTable(spark, f"{folder}/scores", score_schema, LOCATION_WEEK)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        _, weekly_summaries = self.history.add(batch_id, batch_df)
        context = period_context(weekly_summaries, col("batch") == batch_id)
        shelves = checkpointed(
            context.select(*SHELF_WEEK, "opening_units", "stock_changed")
        )
        affected_keys = checkpointed(
            shelves.filter("stock_changed").select(*LOCATION_WEEK).distinct()
        )
        weeks = collect_distinct_weeks(affected_keys)
        readings = filter_to_location_weeks(
            self.history.readings.landed(weeks), broadcast_if_small(affected_keys)
        )
        inventory = add_week_boundary_knots(
            readings_by_week(readings).join(shelves, SHELF_WEEK)
        )
        stock = sum_stock_changes(with_stock(inventory), LOCATION_WEEK)
        in_weeks = col("week_start").isin(weeks)
        weeks_to_score = filter_to_location_weeks(
            self.scored_weeks.filter(in_weeks), affected_keys
        )
        profile_filter = make_key_filter(
            weeks_to_score.selectExpr(f"{PROFILE_ID} AS curve_id"), "curve_id"
        )
        scored = with_demand(
            stock.join(weeks_to_score, LOCATION_WEEK),
            profile_filter(self.curves.filter(in_weeks)),
        )
        self.scores.upsert(batch_id, aggregate_weekly_totals(scored))

    def result(self) -> DataFrame:
        return self.scores.read().select(*LOCATION_WEEK, "product_count", "score")
