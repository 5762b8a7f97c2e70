"""Exact percentiles computed from value counts, so that no task holds all of a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.operators.sequences import Sum, with_window_measures


def rank_values(df: DataFrame, group_by: Sequence[str], value_column: str) -> DataFrame:
    """Return each distinct value per group with its `occurrences`, the row count `below` it and `group_size`."""
    value_counts = df.groupBy(*group_by, value_column).agg(
        F.count("*").alias("occurrences")
    )
    weight = F.col("occurrences")
    return with_window_measures(
        value_counts,
        group_by,
        [value_column],
        below=Sum(weight),
        group_size=Sum(weight, whole_key=True),
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate `rank_values` output to the value at rank ceil(percent * n / 100), without interpolation."""
    reaches_rank = (F.col("below") + F.col("occurrences")) * 100 >= F.col(
        "group_size"
    ) * percent
    return F.min(F.when(reaches_rank, F.col(value_column)))
