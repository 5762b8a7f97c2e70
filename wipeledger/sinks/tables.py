"""Parquet tables with atomic commits. Reads are plain scans; writes rewrite only the affected partitions."""

from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wipeledger.operators.joins import Lookup, estimate_broadcast_bytes, join_skewed
from wipeledger.operators.layout import cluster_by_range
from wipeledger.session import create_local_df, materialize, get_parallelism
from wipeledger.sinks.versions import (
    VERSION,
    WriteMode,
    VersionedFolder,
    compute_checksum,
)

SHARD = "shard"


class Table:
    """A table that supports full overwrites, partition overwrites and appends.

    `partition_by` lists the partition columns. `cluster_by` sorts rows within partitions to enable
    data skipping on Parquet statistics, and splits large partitions across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)

    def exists(self) -> bool:
        return "schema" in self.folder.newest_note()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given date or numeric partition values.

        Later writes are not visible in the returned DataFrame.
        """
        metadata = self.folder.newest_note()
        if "schema" not in metadata:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        schema = StructType.fromJson(metadata["schema"])
        columns = [f"`{name}`" for name in schema.fieldNames() if name != SHARD]
        reader = self.spark.read.schema(schema.add(VERSION, "string")).option(
            "basePath", self.folder.path
        )
        paths = self.folder.current_paths(partitions)
        return (
            reader.parquet(*paths) if paths else create_local_df(self.spark, [], schema)
        ).select(*columns)

    def unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the `rows` whose `key` is not yet in the table, joining on the key column alone first."""
        if not self.exists():
            return rows
        existing_keys = (
            self.read().select(key).join(rows.select(key).distinct(), key, "semi")
        )
        return join_skewed(rows, existing_keys, [key], "anti", spread_by=[key])

    def replace(self, rows: DataFrame) -> Self:
        return self._write(rows, WriteMode.REPLACE)

    def replace_partitions(self, rows: DataFrame) -> Self:
        """Overwrite only the partitions present in `rows`."""
        return self._write(rows, WriteMode.REPLACE_PARTITIONS)

    def append(self, rows: DataFrame, **metadata) -> Self:
        """Append rows and store `metadata` with the new version."""
        return self._write(rows, WriteMode.ADD, **metadata)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the streaming micro-batch with this ID has been committed."""
        return batch_id <= self.folder.newest_note().get("batch_id", -1)

    def append_batch(self, rows: DataFrame, batch_id: int, **metadata) -> Self:
        """Append a streaming micro-batch idempotently, skipping replays of committed batches."""
        return (
            self
            if self.has_batch(batch_id)
            else self.append(rows, batch_id=batch_id, **metadata)
        )

    def _write(self, rows: DataFrame, mode: WriteMode, **metadata) -> Self:
        if self.cluster_by:
            rows = cluster_by_range(rows, *self.partition_by, *self.cluster_by)
        write = rows.write.partitionBy(*self.partition_by).parquet
        self.folder.publish(
            write, mode=mode, schema=rows.schema.jsonValue(), **metadata
        )
        return self


class KeyedTable(Table):
    """A table in which an upsert replaces all rows with a matching key.

    Partitioned by `shard`, a date or number derived from the key; null values get their own partition.
    Defaults to hash buckets of the key, with the bucket count fixed to the shuffle partition count at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        shard: Column | None = None,
    ):
        super().__init__(spark, path, partition_by=[SHARD])
        self.key = list(key)
        self._buckets = self.folder.newest_note().get("buckets") or get_parallelism(
            spark
        )
        self._shard = (
            F.pmod(F.xxhash64(*key), F.lit(self._buckets)) if shard is None else shard
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return stored rows whose keys appear in `rows`, scanning only the relevant partitions."""
        keys = materialize(rows.select(*self.key, self._shard.alias(SHARD)))
        key_bytes_by_shard = dict(
            keys.groupBy(SHARD).agg(estimate_broadcast_bytes(*self.key)).collect()
        )
        return self._stored(
            key_bytes_by_shard,
            self._keys_of(keys, sum(key_bytes_by_shard.values())),
            "semi",
        )

    def upsert(self, rows: DataFrame) -> Self:
        """Insert `rows`, replacing existing rows with the same keys. Unchanged partitions are not rewritten."""
        if not self.exists():
            return self.replace(rows)
        rows = materialize(rows)
        if not (incoming_summaries := self._summaries(rows)):
            return self
        keys = self._keys_of(
            rows, sum(summary.bytes for summary in incoming_summaries.values())
        )
        existing_summaries = self._summaries(
            self._stored(incoming_summaries, keys, "semi").select(*rows.columns)
        )
        if changed_shards := [
            shard
            for shard, summary in incoming_summaries.items()
            if summary != existing_summaries.get(shard)
        ]:
            retained_rows = self._stored(changed_shards, keys, "anti")
            in_changed_shard = F.when(
                self._shard.isNull(), None in changed_shards
            ).otherwise(self._shard.isin(changed_shards))
            self.replace_partitions(
                retained_rows.unionByName(rows.filter(in_changed_shard))
            )
        return self

    def _keys_of(self, materialized_rows: DataFrame, size_bytes: int) -> Lookup:
        return Lookup(
            materialized_rows.select(F.struct(*self.key).alias("_key")),
            ["_key"],
            size_bytes,
        )

    def _stored(self, shards: Collection, keys: Lookup, how: str) -> DataFrame:
        temp_cols = {"_key": F.struct(*self.key), "_content": _serialize_row()}
        return keys.join(
            self.read(shards).withColumns(temp_cols), how, spread_by=["_content"]
        ).drop(*temp_cols)

    def _summaries(self, rows: DataFrame) -> dict[object, Row]:
        """Return the row `checksum` and estimated key size in `bytes` for each partition."""
        return dict(
            rows.groupBy(self._shard)
            .agg(
                F.struct(
                    compute_checksum(_serialize_row()),
                    estimate_broadcast_bytes(*self.key),
                )
            )
            .collect()
        )

    def _write(self, rows: DataFrame, mode: WriteMode, **metadata) -> Self:
        sharded = rows.withColumn(SHARD, self._shard).hint("rebalance", SHARD)
        return super()._write(sharded, mode, buckets=self._buckets, **metadata)


def _serialize_row() -> Column:
    """Serialize the entire row to JSON so it can be hashed even if it contains map columns."""
    return F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any table written by a job."""
    return Table(spark, path).read()
