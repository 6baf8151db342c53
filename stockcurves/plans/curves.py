"""Curve table maintenance: building, repairing, upserting and simplifying curves."""

from pyspark.sql import DataFrame, SparkSession

from stockcurves.functions.knots import finite_or_null
from stockcurves.jobs import cleaning
from stockcurves.jobs.corrections import CurveTable, IncrementalScorer, diff_scores
from stockcurves.operators import curve_edits, feeds, thinning
from stockcurves.operators.scoring import score_details
from stockcurves.schemas import LOCATION_WEEK
from stockcurves.sources.tables import read_inputs, read_table
from stockcurves.workspace import new_work_path


def inventory_curves_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly inventory curves from raw stock readings."""
    return feeds.inventory_curves_from_readings(
        read_table(spark, data_dir, "stock_readings")
    )


def consumption_curves_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each location's weekly consumption curve from its purchases."""
    return feeds.consumption_curves_from_purchases(
        read_table(spark, data_dir, "purchases")
    )


def score_from_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write menu and curve tables from readings and purchases, then score them."""
    readings = read_table(spark, data_dir, "stock_readings")
    purchases = read_table(spark, data_dir, "purchases")
    inputs = cleaning.write_inputs_from_feeds(
        readings, purchases, new_work_path(spark, "inputs")
    )
    return score_details(*inputs).select(*LOCATION_WEEK, "product_count", "score")


def repair_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned curve table and report the repair outcome for each malformed curve."""
    curves = read_table(spark, data_dir, "curves")
    return cleaning.write_repaired_curves(curves, new_work_path(spark, "repair")).drop(
        "broken_rules"
    )


def decode_curve_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text curve deliveries into typed rows, rejecting invalid ones with a reason."""
    deliveries = read_table(spark, data_dir, "curve_deliveries")
    decoded = cleaning.write_decoded_deliveries(
        deliveries, new_work_path(spark, "deliveries")
    )
    return decoded.select(
        "delivery_id", "curve_id", "curve_type", "status", "week_start", "x", "y"
    )


def merge_curve_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid delivery for each curve ID and return the updated curve table."""
    table = CurveTable(spark, new_work_path(spark, "curves"))
    table.start_with(read_table(spark, data_dir, "curves"))
    table.merge(read_table(spark, data_dir, "curve_deliveries"))
    return table.read().withColumn("y", finite_or_null("y"))


def rescore_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored scores before and after deliveries, recomputing only the affected scores."""
    menu, curves = read_inputs(spark, data_dir)
    scorer = IncrementalScorer(menu, new_work_path(spark, "rescoring"))
    scorer.start_with(curves)
    previous_scores = scorer.scores.read()
    scorer.apply(read_table(spark, data_dir, "curve_deliveries"))
    return diff_scores(previous_scores, scorer.scores.read())


def drop_unchanged_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress inventory curves by keeping only the knots where stock changes."""
    return curve_edits.drop_unchanged_knots(read_table(spark, data_dir, "curves"))


def thin_consumption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify consumption curves to the fewest knots that keep the error within 2% of the peak."""
    return thinning.thin_consumption_curves(*read_inputs(spark, data_dir))
