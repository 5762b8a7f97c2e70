"""Partitioning helpers used before expensive parsing and before writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.session import get_parallelism


def repartition_small_scan(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan whose splits would leave at least half the cores idle. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores, *columns)


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows, so each output directory gets few files and skewed ones are split across tasks."""
    return df.repartitionByRange(
        get_parallelism(df.sparkSession), *columns
    ).sortWithinPartitions(*columns)


def explode_numbered(
    df: DataFrame, items: Column, position_column: str, item_column: str
) -> DataFrame:
    """Explode an array into one row per item, with the item's 1-based position."""
    exploded = df.select("*", F.posexplode(items).alias(position_column, item_column))
    return exploded.withColumn(position_column, F.col(position_column) + 1)
