"""Reads directories of individual files into the input table schemas, so any job can consume them."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.session import create_local_df
from wipeledger.sinks.files import HadoopFileSystem


def read_response_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 XML files as successful API responses.

    The response ID comes from a `<number>.xml` file name, and the job ID from a `control_id=<number>` directory.
    """
    return _read_text_files(spark, path, "*.xml").select(
        _file_id().alias("response_id"),
        _control_id().alias("control_id"),
        F.col("modified_at").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("content").alias("body"),
    )


def read_unit_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the single-unit XML files in a results directory."""
    return _read_text_files(spark, path, "*.xml").select(
        "file_name", "modified_at", "content"
    )


def read_raw_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy raw export files."""
    files = _read_text_files(spark, path, "*.xml")
    return files.select(
        _file_id().alias("file_id"),
        _control_id().alias("control_id"),
        "file_name",
        "content",
    )


def read_control_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON control files, one per job."""
    files = _read_text_files(spark, path, "*.json")
    return files.select(
        _file_id().alias("control_id"), F.col("content").alias("control_json")
    )


def _read_text_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    scanned_files = files.select(
        "path", F.unix_millis("modificationTime").alias("millis"), "content"
    )
    return scanned_files.union(_list_empty_files(files, path)).select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.timestamp_add("MILLISECOND", F.col("millis"), epoch).alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def _list_empty_files(files: DataFrame, directory: str) -> DataFrame:
    """Find zero-byte files, which Spark lists but never scans, without reading any file content."""
    spark = files.sparkSession
    listed_paths = create_local_df(
        spark,
        [(unquote(uri).replace(":///", ":/", 1),) for uri in files.inputFiles()],
        "path string",
    )
    fs = HadoopFileSystem(spark, directory)
    unscanned_paths = listed_paths.join(files.select("path"), "path", "anti").collect()
    rows = [(path, fs.modified_at(path), b"") for [path] in unscanned_paths]
    return create_local_df(spark, rows, "path string, millis bigint, content binary")


def _file_id() -> Column:
    """Parse the ID from a numeric file name, falling back to a hash of the path."""
    return F.coalesce(
        F.regexp_extract("file_name", r"\A(\d+)\.\w+\z", 1).try_cast("bigint"),
        F.xxhash64("path"),
    )


def _control_id() -> Column:
    return F.coalesce(
        F.regexp_extract("path", r"/control_id=(\d+)/", 1).try_cast("bigint"), F.lit(0)
    )
