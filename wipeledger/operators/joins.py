"""An equi-join that handles skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.session import materialize, get_parallelism

BROADCAST_SETTING = "spark.wipeledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64
MAX_HOT_KEYS = 10_000


def estimate_broadcast_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the broadcast size of `columns` in bytes."""
    return F.zeroifnull(
        F.sum(F.octet_length(F.struct(*columns).cast("string")) + ROW_OVERHEAD_BYTES)
    ).alias("bytes")


class Lookup:
    """The lookup side of a join, with few rows per key, materialized and sized once.

    A small lookup is broadcast. Otherwise the left side's hot keys are salted,
    and only the matching lookup rows are replicated for each salt. If `rows` is already materialized,
    pass its `size` from `estimate_broadcast_bytes` to use it as is.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], size: int | None = None):
        if size is None:
            rows = materialize(rows)
            [[size]] = rows.agg(estimate_broadcast_bytes("*")).collect()
        self.rows, self.on = rows, list(on)
        self.is_small = size <= int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    def join(
        self,
        left: DataFrame,
        how: str = "inner",
        *,
        spread_by: Sequence[str],
        condition: Column | None = None,
    ) -> DataFrame:
        """Run an `inner`, `left`, `semi` or `anti` join. `spread_by` is hashed to salt left rows that share a key."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"Repeating the lookup's rows would falsify a {how} join")
        if self.is_small:
            right, join_keys = F.broadcast(self.rows), self.on
        else:
            left, right = self._salted(left, spread_by)
            join_keys = [*self.on, "_piece"]
        right_aliases = {key: f"_lookup_{key}" for key in join_keys}
        join_conditions = [
            F.col(key) == F.col(right_aliases[key]) for key in join_keys
        ] + ([] if condition is None else [condition])
        return left.join(
            right.withColumnsRenamed(right_aliases), join_conditions, how
        ).drop("_piece", *right_aliases.values())

    def _salted(
        self, left: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        # A salt bucket holds a quarter of a task's share of rows. Keys outside the MAX_HOT_KEYS largest use one
        # bucket; each of them holds under 1/MAX_HOT_KEYS of the rows.
        key_counts = materialize(
            left.groupBy(F.xxhash64(*self.on).alias("_hash")).count()
        )
        bucket_size = (key_counts.agg(F.sum("count")).collect()[0][0] or 0) // (
            4 * get_parallelism(left.sparkSession)
        ) + 1
        top_keys = (
            key_counts.filter(F.col("count") > bucket_size)
            .orderBy(F.desc("count"), "_hash")
            .limit(MAX_HOT_KEYS)
        )
        hot_keys = F.broadcast(
            top_keys.select(
                "_hash", F.ceil(F.col("count") / bucket_size).alias("_pieces")
            )
        )

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.withColumn("_hash", F.xxhash64(*self.on)).join(
                hot_keys, "_hash", "left"
            )
            return joined.withColumn("_piece", salt).drop("_hash", "_pieces")

        num_buckets = F.coalesce("_pieces", F.lit(1))
        salted_left = with_salt(left, F.pmod(F.xxhash64(*spread_by), num_buckets))
        return salted_left, with_salt(
            self.rows, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `left`, which may have hot keys, to a `Lookup` of `right`."""
    return Lookup(right, on).join(left, how, spread_by=spread_by)
