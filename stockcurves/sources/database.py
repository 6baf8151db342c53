"""Staging and result tables in the Spark catalog or a JDBC database."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockcurves.errors import InputChangedError, require_columns
from stockcurves.functions.lists import brackets_to_braces
from stockcurves.schemas import INVENTORY_ID, MENU, PROFILE_ID, SCORES, TEXT_CURVES
from stockcurves.sources.appends import Database
from stockcurves.sources.catalog import CatalogDatabase
from stockcurves.sources.jdbc import JdbcDatabase
from stockcurves.sources.text_curves import decode_curves

__all__ = ["CatalogDatabase", "Database", "JdbcDatabase", "ResultTable", "StagedInputs"]


@dataclass(frozen=True)
class StagedInputs:
    """The two inputs of scoring as staging tables. Lists are text like ``{0,615,10079}``."""

    database: Database
    menu_table: str = "staging.menu"
    curves_table: str = "staging.curves"

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the menu and decoded curves."""
        menu, text_curves = self.read_text(spark)
        return menu, decode_curves(text_curves)

    @contextmanager
    def reading(self, spark: SparkSession) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the same tables as :meth:`read`, raising if a load commits during the block.

        Tasks read at different times, so a concurrent load may be visible to only some of them.
        """
        initial_loads = self.loads(spark)
        yield self.read(spark)
        if self.loads(spark) != initial_loads:
            raise InputChangedError(
                f"{self.menu_table} was loaded while being read; run again"
            )

    def read_text(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the menu and text-encoded curves."""
        menu = self.database.read(spark, self.menu_table, [INVENTORY_ID, PROFILE_ID])
        curves = self.database.read(spark, self.curves_table, ["curve_id"])
        return (
            require_columns(menu, MENU.names, self.menu_table),
            require_columns(curves, TEXT_CURVES.names, self.curves_table),
        )

    def append(
        self, menu: DataFrame, text_curves: DataFrame, load_name: str | None = None
    ) -> bool:
        """Atomically append all rows to both tables, including duplicates and unparseable text.

        Only the list columns are normalized, and only their brackets, spaces and null literals.
        Returns false if a load named ``load_name`` is already committed.
        """
        text_curves = require_columns(
            text_curves, TEXT_CURVES.names, "curves"
        ).withColumns({"x": brackets_to_braces("x"), "y": brackets_to_braces("y")})
        menu = require_columns(menu, MENU.names, "menu")
        return self.database.append(
            {self.menu_table: menu, self.curves_table: text_curves}, load_name
        )

    def loads(self, spark: SparkSession) -> list[str]:
        """Return the names of committed loads, oldest first."""
        return self.database.completed(spark, self.menu_table)


@dataclass(frozen=True)
class ResultTable:
    """An append-only table of scores.

    Every write appends all its rows, unless ``run`` names a run that is already committed.
    """

    database: Database
    table: str = "results.scores"
    run: str | None = None

    def write(self, scores: DataFrame) -> str:
        """Atomically append the scores, creating the table if needed, and return its name."""
        scores = require_columns(scores, SCORES.names, "scores")
        self.database.append({self.table: scores}, self.run)
        return self.table

    def read(self, spark: SparkSession) -> DataFrame:
        return require_columns(
            self.database.read(spark, self.table), SCORES.names, self.table
        )

    def runs(self, spark: SparkSession) -> list[str]:
        """Return the names of committed runs, oldest first."""
        return self.database.completed(spark, self.table)
