"""Enrich rows with attributes from the product catalogue and the site register.

Both dimension tables grow with the fleet, so Spark broadcasts them only while they are small enough.
"""

from pyspark.sql import DataFrame

from stockcurves.errors import require_columns
from stockcurves.operators.balance import skew_join

UNKNOWN = "unknown"


def with_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` by exact match on product name, defaulting to ``unknown``."""
    return with_product_attributes(rows, products, "category")


def with_product_attributes(
    rows: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join product ``attributes``, filling null strings with ``unknown``."""
    lookup = require_columns(products, ["product", *attributes], "products")
    return skew_join(rows, lookup, ["product"], "left").fillna(
        UNKNOWN, subset=attributes
    )


def with_site_attributes(
    rows: DataFrame, sites: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join site ``attributes`` on location, filling null strings with ``unknown``."""
    lookup = require_columns(sites, ["location", *attributes], "sites")
    return skew_join(rows, lookup, ["location"], "left").fillna(
        UNKNOWN, subset=attributes
    )
