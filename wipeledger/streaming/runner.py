"""File stream sources and base classes for resumable, checkpointed streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wipeledger.functions.times import month_start
from wipeledger.operators.dedup import deduplicate_locally
from wipeledger.operators.layout import repartition_small_scan
from wipeledger.session import new_scratch_path, run_concurrently, get_parallelism
from wipeledger.sinks.files import HadoopFileSystem
from wipeledger.sinks.tables import KeyedTable, Table
from wipeledger.sources.tables import SCHEMAS, load, table_path

BATCH_BYTES_PER_CORE = 128 * 2**20
CATCH_UP_BATCHES = 3

_STATE_STORE = "spark.sql.streaming.stateStore"


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of `table`.

    Each micro-batch is capped at BATCH_BYTES_PER_CORE per core, or `max_batch_bytes` if that is smaller.
    """
    default_max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger",
        min(default_max_bytes, max_batch_bytes or default_max_bytes),
    )
    return reader.parquet(source_dir)


def read_table_as_stream(
    spark: SparkSession, data_dir: str, table: str, work_dir: str
) -> DataFrame:
    """Stream a stored table in several micro-batches.

    A directory is read in place; a single file is first split into smaller files under `work_dir`.
    """
    source_path = base_path = table_path(data_dir, table)
    if not HadoopFileSystem(spark, source_path).is_folder(source_path):
        _stage_new_rows(load(spark, data_dir, table), source_path, work_dir)
        source_path = f"{work_dir}/copy-*"
        base_path = work_dir
    # Allow half a batch of headroom, because files cannot be split across micro-batches.
    return read_file_stream(
        spark,
        source_path,
        table,
        int(
            HadoopFileSystem(spark, base_path).size_of(base_path)
            / (CATCH_UP_BATCHES - 0.5)
        ),
    )


def _stage_new_rows(df: DataFrame, source_path: str, work_dir: str) -> None:
    """Split the source into one file per core per micro-batch. If it changed since staging, add only its new rows."""
    spark = df.sparkSession
    source_fs = HadoopFileSystem(spark, source_path)
    work_fs = HadoopFileSystem(spark, work_dir)
    copy_path = f"{work_dir}/copy-{source_fs.modified_at(source_path)}-{source_fs.size_of(source_path)}"
    if work_fs.exists(copy_path):
        return
    rows_per_file = math.ceil(
        df.count() / (CATCH_UP_BATCHES * spark.sparkContext.defaultParallelism)
    )
    with work_fs.staging_folder() as staging_dir:
        existing_paths = [
            f"{work_dir}/{name}"
            for name in work_fs.names_in(work_dir)
            if name.startswith("copy-")
        ]
        new_rows_df = (
            df.exceptAll(spark.read.parquet(*existing_paths))
            if existing_paths
            else repartition_small_scan(df, "_metadata.row_index")
        )
        new_rows_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir}/rows"
        )
        work_fs.move(f"{staging_dir}/rows", copy_path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, however late duplicates arrive. Only the keys are kept in state.

    Streaming deduplication has no map-side step, so each task deduplicates locally before
    the shuffle. Otherwise, all duplicates of a hot key would be shuffled to a single task.
    """
    return deduplicate_locally(stream_df, key).dropDuplicates([key])


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across writes. Partitions on a lost executor are recomputed from the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def append_to_tables(
    batch: DataFrame, batch_id: int, dfs_by_table: dict[Table, DataFrame]
) -> None:
    """Append DataFrames derived from a `cached` micro-batch to their target tables.

    The first write materializes the cache, so its DataFrame must scan the whole batch. It runs before the others,
    because concurrent writes on a cold cache may compute the same partition more than once.
    """
    first_table, *other_tables = dfs_by_table
    if first_table.has_batch(batch_id):
        # State is committed only when the batch is evaluated, so force an action even if a replay writes nothing.
        batch.count()
    else:
        first_table.append_batch(dfs_by_table[first_table], batch_id)
    run_concurrently(
        batch.sparkSession,
        *[
            partial(table.append_batch, dfs_by_table[table], batch_id)
            for table in other_tables
        ],
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under `output`, with results independent of arrival order.

    No watermark is set, because late rows must not be dropped. Progress is checkpointed and
    `write_batch` is idempotent, so restarting a stopped job resumes it.
    """

    source_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = output or new_scratch_path(spark)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or runs every `trigger_interval`, e.g. `1 minute`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        with _configure_state_store(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/checkpoint"
            )

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process new rows in the job's source table and return the result."""
        stream_df = read_table_as_stream(
            self.spark, data_dir, self.source_table, f"{self.output}/replay"
        )
        self.start(stream_df).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """Upserts the groups updated by each micro-batch into the table `output/table_name`.

    If the key has a `time_column`, the table is partitioned by its month, so a batch rewrites only recent partitions.
    """

    output_mode = "update"
    table_name: str
    key: tuple[str, ...]
    time_column: str | None = None

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        partition_month = (
            month_start(F.col(self.time_column)) if self.time_column else None
        )
        self.table = KeyedTable(
            spark, f"{self.output}/{self.table_name}", self.key, partition_month
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _configure_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store and shuffle defaults for any configs that are unset.

    RocksDB keeps state on disk, as it grows with the number of keys. A query copies these settings when it starts.
    """
    defaults = {
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    missing_configs = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_configs.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_configs:
            spark.conf.unset(name)
