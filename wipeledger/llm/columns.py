"""Helpers for reading text columns and adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for null IDs, so that they sort last.
MAX_ID = 2**63 - 1


def whole_text(column: str) -> Column:
    """Read a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
