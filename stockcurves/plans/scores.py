"""The weekly service score and its variants."""

from pyspark.sql import DataFrame, SparkSession

from stockcurves.jobs.scoring import run_scoring
from stockcurves.models import corrected_profiles
from stockcurves.operators import scoring, weighted_scores
from stockcurves.sources.tables import read_inputs, read_table


def weekly_service_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand-weighted availability for each location and week."""
    return run_scoring(*read_inputs(spark, data_dir)).scores


def normalized_service_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores normalized by total demand, along with time-averaged availability."""
    return scoring.normalized_scores(*read_inputs(spark, data_dir))


def score_with_earlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores, forward-filling each location's missing consumption curves."""
    return scoring.scores_with_earlier_profile(*read_inputs(spark, data_dir))


def daily_menu_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scores using only the products on each day's menu."""
    return weighted_scores.daily_menu_scores(*read_inputs(spark, data_dir))


def popularity_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores weighted by units sold, penalizing stockouts of best sellers more."""
    return weighted_scores.popularity_weighted_scores(
        *read_inputs(spark, data_dir, "purchases")
    )


def category_demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by location, food category and hour of the week."""
    purchases = read_table(spark, data_dir, "purchases")
    products = read_table(spark, data_dir, "products")
    return weighted_scores.category_demand_profiles(purchases, products)


def category_service_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each food category against its own demand, so off-peak stockouts have little impact."""
    return weighted_scores.category_scores(
        *read_inputs(spark, data_dir, "purchases", "products")
    )


def stockout_corrected_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's typical demand, downweighting periods of low availability."""
    return corrected_profiles.stockout_corrected_profiles(*read_inputs(spark, data_dir))
