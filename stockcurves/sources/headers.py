"""Map column names to and from file and database headers (upper case, ``DATE`` for menu_date)."""

from pyspark.sql import DataFrame


def header_of(column: str) -> str:
    return "DATE" if column == "menu_date" else column.upper()


def column_name(header: str) -> str:
    name = header.removeprefix("\N{BYTE ORDER MARK}").lower()
    return "menu_date" if name == "date" else name


def with_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*map(header_of, df.columns))


def with_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(column_name, df.columns))
