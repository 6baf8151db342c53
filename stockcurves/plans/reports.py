"""Reports on service shortfalls by location, time and product."""

from pyspark.sql import DataFrame, SparkSession

from stockcurves.operators import availability, purchases, reports, stockouts
from stockcurves.operators.scoring import weekly_scores
from stockcurves.sources.tables import read_inputs, read_table


def good_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scores and good-service locations by region and week, with subtotals and a total."""
    scores = weekly_scores(*read_inputs(spark, data_dir))
    return reports.good_service_rollup(scores, read_table(spark, data_dir, "sites"))


def worst_locations_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring locations for each week."""
    return reports.worst_locations_per_week(
        weekly_scores(*read_inputs(spark, data_dir))
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the location's previous-week score and four-week moving average."""
    return reports.score_trend(weekly_scores(*read_inputs(spark, data_dir)))


def poor_service_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive weeks below the good-service threshold for each location."""
    return reports.poor_service_streaks(weekly_scores(*read_inputs(spark, data_dir)))


def service_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet-wide service shortfalls by hour for each week."""
    return availability.service_by_hour_of_week(*read_inputs(spark, data_dir))


def availability_by_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report availability by cumulative demand share instead of by time."""
    return availability.availability_by_demand_share(*read_inputs(spark, data_dir))


def low_availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals when a location's availability was below the good-service threshold."""
    return availability.low_availability_spells(*read_inputs(spark, data_dir))


def stockout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout intervals with the demand during each interval."""
    return stockouts.stockout_intervals(*read_inputs(spark, data_dir))


def product_score_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute fleet-wide score loss to out-of-stock products."""
    return stockouts.product_score_loss(*read_inputs(spark, data_dir))


def restock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restock with the time of the subsequent stockout."""
    return stockouts.restock_cycles(*read_inputs(spark, data_dir))


def availability_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the location's availability and the product's stock level."""
    return purchases.availability_at_purchase(
        *read_inputs(spark, data_dir, "purchases")
    )


def stock_purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock decreases with purchases per shelf to find waste, theft and lost records."""
    return purchases.stock_purchase_reconciliation(
        *read_inputs(spark, data_dir, "purchases")
    )
