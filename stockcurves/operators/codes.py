"""Encode names as integers for rows that pass through many shuffles."""

from pyspark.sql import DataFrame

from stockcurves.operators.balance import broadcast_if_small, skew_join
from stockcurves.operators.ranking import with_positions
from stockcurves.workspace import checkpointed


class OrdinalEncoder:
    """Map each distinct name in a ``column`` of ``rows`` to an order-preserving integer code."""

    def __init__(self, rows: DataFrame, column: str):
        names = checkpointed(rows.selectExpr(f"{column} AS name").dropna().distinct())
        codes = with_positions(names, [], ["name"]).selectExpr(
            "name", "position AS code"
        )
        self._table = broadcast_if_small(checkpointed(codes))

    def encode(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the names in ``column`` with their codes. Unknown names become null."""
        return self._replace(rows, column, "name", "code")

    def decode(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the codes in ``column`` with their names."""
        return self._replace(rows, column, "code", "name")

    def _replace(
        self, rows: DataFrame, column: str, from_column: str, to_column: str
    ) -> DataFrame:
        lookup = self._table.selectExpr(
            f"{from_column} AS {column}", f"{to_column} AS _replacement"
        )
        replaced = skew_join(rows, lookup, [column], "left").drop(column)
        return replaced.withColumnRenamed("_replacement", column).select(rows.columns)
