"""Deduplication by key, with map-side reduction of hot keys before any shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(F.min_by, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(F.max_by, df, keys, order_by)


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch, before a shuffle would send them all to one task."""

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    return df.filter(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(key)
    )


def _deduplicate_by_key(
    agg_func: Callable, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
