"""Replay stored tables through the streaming jobs in three batches, restarting after each."""

from pyspark.sql import DataFrame, SparkSession

from stockcurves.sources.tables import read_table
from stockcurves.streaming.curves import DeliveryRescoring, LatestCurves, WeeklyScores
from stockcurves.streaming.job import StreamJob, replay
from stockcurves.streaming.purchases import HourlyDemand, UnconfirmedPurchases
from stockcurves.streaming.readings import (
    LandReadings,
    LiveAvailability,
    ScoresFromReadings,
    StockoutAlerts,
)
from stockcurves.workspace import new_work_path


def stream_weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update scores as curves arrive, revising or retracting them on late data."""
    return _run_replay(WeeklyScores, spark, data_dir)


def stream_latest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming deliveries and keep the latest valid version of each curve."""
    return _run_replay(LatestCurves, spark, data_dir)


def stream_delivery_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update published scores as curve corrections arrive."""
    return _run_replay(DeliveryRescoring, spark, data_dir)


def stream_land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings exactly once, partitioned by week, and quarantine invalid rows."""
    return _run_replay(LandReadings, spark, data_dir)


def stream_live_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each location's current availability ratio from its stock readings."""
    return _run_replay(LiveAvailability, spark, data_dir)


def stream_score_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running weekly scores from readings without waiting for inventory curves."""
    return _run_replay(ScoresFromReadings, spark, data_dir)


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a product sells out and close it when the product is restocked."""
    return _run_replay(StockoutAlerts, spark, data_dir)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming purchases by location and hour."""
    return _run_replay(HourlyDemand, spark, data_dir)


def stream_unconfirmed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases with no subsequent stock reading, which indicate stale stock data."""
    return _run_replay(UnconfirmedPurchases, spark, data_dir)


def _run_replay(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    static_dfs = [read_table(spark, data_dir, name) for name in job_class.static_tables]
    job = job_class(spark, new_work_path(spark, "stream"), *static_dfs)
    return replay(job, {feed: read_table(spark, data_dir, feed) for feed in job.feeds})
