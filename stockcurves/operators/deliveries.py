"""Decode and upsert late-arriving or corrected curves that are delivered as text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from stockcurves.errors import require_columns
from stockcurves.functions.shape import has_known_type, is_valid_curve
from stockcurves.operators.balance import skew_join
from stockcurves.schemas import (
    CURVES,
    DELIVERIES,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from stockcurves.sources.text_curves import decode_curves

ACCEPTED = "ok"
DECODED_DELIVERIES = build_schema(
    CURVES,
    delivery_id=LONG,
    delivered_at=TIMESTAMP_NTZ,
    status=STRING,
    raw=build_schema(week_start=STRING, x=STRING, y=STRING),
)


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery, with its ``status`` and either its parsed curve or ``raw`` text.

    ``status`` is the first match among ``bad_key`` (null id or unknown type), ``bad_week``,
    ``bad_list`` (unparseable text), ``bad_shape`` (a fractional minute or a shape rule violation)
    and ``ok``.
    """
    text_columns = ["week_start", "x", "y"]
    deduplicated = require_columns(
        deliveries, DELIVERIES.names, "deliveries"
    ).dropDuplicates(["delivery_id"])
    status = (
        when(isnull("curve_id") | ~has_known_type(), "bad_key")
        .when(isnull("week_start"), "bad_week")
        .when(isnull("x") | isnull("y"), "bad_list")
        .when(~is_valid_curve(), "bad_shape")
        .otherwise(ACCEPTED)
    )
    return (
        decode_curves(deduplicated.withColumn("raw", struct(*text_columns)))
        .withColumn("status", status)
        .selectExpr(
            "delivery_id",
            "delivered_at",
            "curve_id",
            "curve_type",
            "status",
            *(
                f"if(status = '{ACCEPTED}', {name}, NULL) AS {name}"
                for name in text_columns
            ),
            f"if(status = '{ACCEPTED}', NULL, raw) AS raw",
        )
    )


def get_latest_versions(decoded: DataFrame) -> DataFrame:
    """Return the latest accepted delivery for each curve id, with its count of ``versions``.

    ``decoded`` must have one row per delivery. Timestamp ties go to the highest delivery id.
    """
    return merge_latest_versions(
        decoded.filter(col("status") == ACCEPTED).withColumn("versions", lit(1))
    )


def merge_latest_versions(versions: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_versions` results computed from disjoint sets of deliveries."""
    latest_values = (
        expr(f"max_by({name}, struct(delivered_at, delivery_id)) AS {name}")
        for name in [
            "delivery_id",
            "delivered_at",
            "curve_type",
            "week_start",
            "x",
            "y",
        ]
    )
    return versions.groupBy("curve_id").agg(
        *latest_values, F.sum("versions").alias("versions")
    )


def merge_deliveries(curves: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert the latest accepted version of each delivered curve, replacing all rows with its id.

    ``delivery_id`` is null for unchanged rows.
    """
    accepted = decoded.filter(col("status") == ACCEPTED)
    curves = require_columns(curves, CURVES.names, "curves")
    unchanged = skew_join(
        curves, accepted.select("curve_id").distinct(), ["curve_id"], "left_anti"
    )
    latest = get_latest_versions(accepted).drop("delivered_at", "versions")
    return unchanged.unionByName(latest, allowMissingColumns=True)
