"""Parses the single-unit XML files in a results directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.arrays import last_value_per_path
from wipeledger.functions.text_udf import limit_arrow_batch_size
from wipeledger.functions.xml_columns import xml_outline
from wipeledger.operators.layout import repartition_small_scan
from wipeledger.operators.units import ROOT_TAG, UNIT_FIELDS, UNIT_TAG


def parse_unit_files(files: DataFrame) -> DataFrame:
    """Add each unit's `tags` in document order and the 27 declared fields as string columns.

    `tags` is null if the file is malformed or does not contain exactly one unit.
    Empty elements become '' and missing elements become null; repeated elements use the last value.
    """
    root = F.col("_root")
    unit = F.get(root["children"], 0)
    is_valid = (
        (root["tag"] == ROOT_TAG)
        & (F.size(root["children"]) == 1)
        & (unit["tag"] == UNIT_TAG)
    )

    def to_entry(element: Column) -> Column:
        return F.struct(
            element["tag"].alias("path"),
            F.coalesce(element["text"], F.lit("")).alias("value"),
        )

    limit_arrow_batch_size(files.sparkSession)
    parsed = (
        repartition_small_scan(files)
        .withColumn("_root", xml_outline(F.col("content"), depth=3))
        .withColumn(
            "_entries", F.when(is_valid, F.transform(unit["children"], to_entry))
        )
        .withColumn("_texts", last_value_per_path(F.col("_entries")))
    )
    field_columns = [F.col("_texts")[field].alias(field) for field in UNIT_FIELDS]
    return parsed.select(
        *files.columns, F.col("_entries.path").alias("tags"), *field_columns
    )
