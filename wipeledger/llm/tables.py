"""Read the corpus tables and split their labels into training and holdout sets.

documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality, toxic), benchmark (item_id, text),
pages (page_id, url, html) and conversations (conv_id, turn, role, text) are stored at `<data_dir>/<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.operators.layout import repartition_small_scan
from wipeledger.sources.tables import table_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, whose labels are never used for training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `label_col` from the labels table as (doc_id, label), excluding the holdout fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )
