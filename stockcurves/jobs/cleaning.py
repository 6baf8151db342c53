"""Jobs that clean raw or malformed input for scoring and record the rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockcurves.operators.curve_edits import cleaned_curves, repair_curves
from stockcurves.operators.deliveries import ACCEPTED, decode_deliveries
from stockcurves.operators.feeds import inputs_from_feeds
from stockcurves.workspace import checkpointed, materialize


def write_repaired_curves(curves: DataFrame, output_dir: str) -> DataFrame:
    """Write all malformed curves to ``report``, and the valid and repaired curves to ``curves``.

    Returns the report.
    """
    report = materialize(repair_curves(curves), f"{output_dir}/report")
    cleaned_curves(curves, report).write.parquet(f"{output_dir}/curves")
    return report


def write_decoded_deliveries(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write ``accepted`` deliveries as typed curves and ``rejected`` ones as raw text with a reason.

    Returns the union of both.
    """
    decoded_df = checkpointed(decode_deliveries(deliveries))
    is_accepted = col("status") == ACCEPTED
    accepted_df = decoded_df.filter(is_accepted).drop("raw")
    rejected_df = decoded_df.filter(~is_accepted).drop("week_start", "x", "y")
    return materialize(accepted_df, f"{output_dir}/accepted").unionByName(
        materialize(rejected_df, f"{output_dir}/rejected"), allowMissingColumns=True
    )


def write_inputs_from_feeds(
    readings: DataFrame, purchases: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write menu and curve tables built from the raw feeds, in the layout ``read_inputs`` expects."""
    menu, curves = inputs_from_feeds(readings, purchases)
    return materialize(menu, f"{output_dir}/menu_days.parquet"), materialize(
        curves, f"{output_dir}/curves.parquet"
    )
