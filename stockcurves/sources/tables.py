"""Readers for input tables, stored as ``<name>.parquet`` files or directories under one root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockcurves import schemas
from stockcurves.errors import require_columns

TABLE_SCHEMAS = {
    "menu_days": schemas.MENU,
    "curves": schemas.CURVES,
    "curve_deliveries": schemas.DELIVERIES,
    "stock_readings": schemas.READINGS,
    "purchases": schemas.PURCHASES,
    "products": schemas.PRODUCTS,
    "sites": schemas.SITES,
    "shelf_capacities": schemas.CAPACITIES,
    "shelf_lives": schemas.SHELF_LIVES,
    "restock_terms": schemas.RESTOCK_TERMS,
    "restock_orders": schemas.ORDERS,
    "member_visits": schemas.MEMBER_VISITS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema.

    The file schema is validated first, because reading with the declared schema would silently
    fill a missing column with nulls.
    """
    schema = TABLE_SCHEMAS[name]
    df = require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), schema.names, name
    )
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    return df.select(*(df[field.name].cast(field.dataType) for field in schema))


def read_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    """Read the two scoring inputs, menu and curves, followed by any ``extra_tables``."""
    return [
        read_table(spark, data_dir, name)
        for name in ["menu_days", "curves", *extra_tables]
    ]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, as a placeholder for an unwritten table."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
