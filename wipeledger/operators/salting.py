"""Add group aggregates to each row when groups are too large for a window, which uses one task per key.

Partial aggregation reduces a hot key to one row per task before the shuffle. Rows are salted for the join back, and
aggregates are replicated only for the salt values present, so small groups incur no extra cost.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.session import get_parallelism

SALT = "salt"
SALTS_PER_TASK = 4


def with_group_totals(
    rows: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Compute `aggregates` per `key`, filter or extend the groups with `refine`, and join them back to `rows`.

    The result keeps the SALT column and is partitioned by key and salt. `rows` is read twice, and its key
    must not be null.
    """
    rows = add_salt(rows, spread_by)
    return join_salted_groups(
        rows, refine(aggregate_salted_groups(rows, key, *aggregates)), key
    )


def add_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add the SALT column by hashing `spread_by`, which must vary within a key to distribute its rows."""
    num_salts = SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    return rows.withColumn(
        SALT, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )


def aggregate_salted_groups(
    salted_rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, collecting its distinct salt values into the SALT column."""
    return salted_rows.groupBy(key).agg(F.collect_set(SALT).alias(SALT), *aggregates)


def join_salted_groups(
    salted_rows: DataFrame, groups: DataFrame, key: str
) -> DataFrame:
    """Join salted rows on key and salt to groups derived from `aggregate_salted_groups`."""
    return salted_rows.join(groups.withColumn(SALT, F.explode(SALT)), [key, SALT])


@contextmanager
def held_in_place(salted_rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Partition and cache stored rows so repeated `join_salted_groups` calls on `key` shuffle only the groups.

    If an executor is lost, its partitions are reread from storage.
    """
    partitioned = salted_rows.repartition(
        get_parallelism(salted_rows.sparkSession), key, SALT
    )
    cached = partitioned.sortWithinPartitions(key, SALT).persist()
    try:
        # The planner only sees the partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
