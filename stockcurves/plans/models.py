"""Demand modelling, forecasting and restock planning based on historical data."""

from pyspark.sql import DataFrame, SparkSession

from stockcurves.models import forecasts, restocking, substitution
from stockcurves.models.clusters import cluster_shapes
from stockcurves.models.lost_sales import estimate_lost_sales
from stockcurves.models.neighbours import nearest_locations
from stockcurves.models.replay import replay_orders
from stockcurves.models.shapes import location_shapes, weekly_shapes
from stockcurves.models.stockout_risk import stockout_risk
from stockcurves.models.substitute_shares import substitute_shares
from stockcurves.models.unconstrained_demand import unconstrained_demand
from stockcurves.operators.scoring import weekly_scores
from stockcurves.operators.stockouts import stockout_demand
from stockcurves.sources.tables import read_inputs, read_table
from stockcurves.workspace import checkpointed, new_work_path


def similar_demand_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours by demand pattern."""
    return nearest_locations(
        location_shapes(weekly_shapes(*read_inputs(spark, data_dir)))
    )


def demand_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to one of five weekly demand clusters and write the centroids."""
    shapes = location_shapes(weekly_shapes(*read_inputs(spark, data_dir)))
    return cluster_shapes(shapes, new_work_path(spark, "cluster-means")).locations


def unconstrained_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand by hour of the day, assuming full availability."""
    return unconstrained_demand(*read_inputs(spark, data_dir, "purchases"))


def forecast_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's hourly demand from prior weeks."""
    return forecasts.forecast_demand_profile(
        weekly_shapes(*read_inputs(spark, data_dir))
    )


def forecast_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's unit sales per product and location from prior weeks."""
    tables = read_inputs(spark, data_dir, "purchases", "products", "sites")
    return forecasts.forecast_product_units(*tables)


def forecast_service_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's score for each location from prior weeks."""
    scores = weekly_scores(*read_inputs(spark, data_dir))
    return forecasts.forecast_service_score(
        scores, read_table(spark, data_dir, "sites")
    )


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a product in stock at 10:00 sells out the same day."""
    return stockout_risk(*read_inputs(spark, data_dir))


def restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the times and quantities of extra restocks that most improve the expected score."""
    return restocking.restock_plan(
        *read_inputs(spark, data_dir, "purchases", "products")
    )


def restock_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the weekly score, waste and cost of each proposed restock plan."""
    constraint_tables = ["shelf_capacities", "shelf_lives", "restock_terms"]
    tables = read_inputs(spark, data_dir, "purchases", *constraint_tables)
    return replay_orders(read_table(spark, data_dir, "restock_orders"), *tables)


def substitution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate panel members' substitution probabilities when their usual product is sold out."""
    return substitute_shares(*read_inputs(spark, data_dir, "member_visits"))


def substitution_gap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each product's lost sales shift to substitutes, and its stockout weight."""
    return _estimate_substitution_effects(
        spark, data_dir, stockout_demand(*read_inputs(spark, data_dir))
    )


def substitution_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base scores and adjusted scores that penalize stockouts with good substitutes less."""
    menu, curves = read_inputs(spark, data_dir)
    scores = weekly_scores(menu, curves)
    stockouts = checkpointed(stockout_demand(menu, curves))
    effects = _estimate_substitution_effects(spark, data_dir, stockouts)
    return substitution.substitution_adjusted_scores(scores, stockouts, effects)


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost to stockouts per location, product and week."""
    return estimate_lost_sales(*read_inputs(spark, data_dir, "purchases", "products"))


def _estimate_substitution_effects(
    spark: SparkSession, data_dir: str, stockouts: DataFrame
) -> DataFrame:
    purchases, visits, products = (
        read_table(spark, data_dir, name)
        for name in ["purchases", "member_visits", "products"]
    )
    choices = substitution.customer_choices(purchases, visits)
    return substitution.substitution_effects(stockouts, choices, products)
