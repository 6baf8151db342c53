"""Low-cost approximate queries with stated error bounds, using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from stockcurves.operators import partial_scoring, sketches
from stockcurves.operators.scoring import weekly_scores
from stockcurves.sources.tables import read_inputs, read_table


def approx_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of locations, products, menu entries and curves."""
    return sketches.approx_input_profile(*read_inputs(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide score quantiles for each week."""
    return sketches.approx_score_quantiles(weekly_scores(*read_inputs(spark, data_dir)))


def approx_stockout_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of stockout duration for each food category."""
    return sketches.approx_stockout_durations(*read_inputs(spark, data_dir, "products"))


def approx_customers_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of customers affected by low availability."""
    return sketches.approx_customers_affected(
        *read_inputs(spark, data_dir, "purchases")
    )


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's best-selling products without exact counts for the whole catalogue."""
    return sketches.approx_popular_products(read_table(spark, data_dir, "purchases"))


def sampled_fleet_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's mean score from a random sample of locations."""
    return partial_scoring.sampled_fleet_score(*read_inputs(spark, data_dir))
