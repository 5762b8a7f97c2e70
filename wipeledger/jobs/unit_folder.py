"""Jobs that validate, compact and upsert into a results folder of the fixed-format export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.fields import fingerprint
from wipeledger.functions.values import state_to_result
from wipeledger.jobs.exports import quarantine_and_drop_rejects
from wipeledger.operators.dedup import keep_first, keep_last
from wipeledger.operators.export_rules import ExportRules
from wipeledger.operators.layout import explode_numbered
from wipeledger.operators.units import (
    UNIT_FIELDS,
    file_name,
    unit_document,
    unit_from_fields,
)
from wipeledger.session import materialize, new_scratch_path, run_concurrently
from wipeledger.sinks.tables import KeyedTable, Table
from wipeledger.sources.reports import parse_valid_reports
from wipeledger.sources.tables import load
from wipeledger.sources.unit_files import parse_unit_files

FILE_COLUMNS = ["file_name", "modified_at", "content"]


def validate(files: DataFrame, output: str) -> DataFrame:
    """Label each file with its first failed check, or `ok`, and write invalid files to `output/quarantine`."""
    tags = F.col("tags")
    expected_tags = F.lit(UNIT_FIELDS)
    verdict = (
        F.when(tags.isNull(), "unreadable")
        .when(tags != expected_tags, "wrong_fields")
        .when(F.col("RESULT") != state_to_result(F.col("STATUS")), "wrong_result")
        .when(
            F.col("file_name") != file_name(F.col("SERIAL_NUMBER"), F.col("RESULT")),
            "wrong_name",
        )
        .otherwise("ok")
    )
    validated = parse_unit_files(files).select(
        "file_name",
        verdict.alias("verdict"),
        F.array_size(F.array_except(expected_tags, tags)).alias("missing_fields"),
        F.array_size(F.filter(tags, lambda tag: ~tag.isin(UNIT_FIELDS))).alias(
            "unknown_fields"
        ),
        "content",
    )
    is_invalid = F.col("verdict") != "ok"
    results = materialize(
        validated.withColumn("content", F.when(is_invalid, F.col("content")))
    )
    Table(files.sparkSession, f"{output}/quarantine").replace(
        results.filter(is_invalid)
    )
    return results.drop("content")


def compact(files: DataFrame, output: str) -> DataFrame:
    """Compact the readable files into a few large files in `output/units`, and return the written rows.

    The output is partitioned by result: `Pass`, `Fail`, or `Other` for anything else. Unreadable files
    are written to `output/quarantine`.
    """
    spark = files.sparkSession
    is_unreadable = F.col("tags").isNull()
    parsed = materialize(
        parse_unit_files(files).withColumn(
            "content", F.when(is_unreadable, F.col("content"))
        )
    )
    result_group = F.when(
        F.col("RESULT").isin("Pass", "Fail"), F.col("RESULT")
    ).otherwise("Other")
    units = (
        parsed.filter(~is_unreadable)
        .drop("tags", "content")
        .withColumn("result_group", result_group)
    )
    table = Table(spark, f"{output}/units", partition_by=["result_group"])
    run_concurrently(
        spark,
        lambda: table.replace(units.hint("rebalance", "result_group")),
        lambda: Table(spark, f"{output}/quarantine").replace(
            parsed.filter(is_unreadable).select(*files.columns)
        ),
    )
    return table.read().drop("result_group")


def upsert_units(
    files: DataFrame,
    reports: DataFrame,
    output: str,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Upsert units from `reports` into the table `output/folder`, initializing it from `files` if it does not exist.

    Units are matched on file name and written in a single atomic commit.
    Returns each file with its `action`: `inserted`, `replaced` or `kept`.
    """
    spark = files.sparkSession
    folder_table = KeyedTable(spark, f"{output}/folder", ["file_name"])
    latest_units = materialize(_get_latest_units(reports, output, strict, rules))
    if not folder_table.exists():
        folder_table.replace(files.select(*FILE_COLUMNS))
    existing_files = folder_table.read().select(
        "file_name", F.lit(True).alias("existed")
    )
    folder_table.upsert(
        latest_units.select("file_name", "received_at", unit_document()).toDF(
            *FILE_COLUMNS
        )
    )
    action = (
        F.when(F.isnull("report_id"), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    return existing_files.join(latest_units, "file_name", "full").select(
        "file_name",
        action.alias("action"),
        "report_id",
        "erasure_no",
        "TIMESTAMP",
        "STATUS",
    )


def _get_latest_units(
    reports: DataFrame, output: str, strict: bool, rules: ExportRules
) -> DataFrame:
    """Return the latest unit per file name. Deduplicating by fingerprint first also handles duplicate reports."""
    order_by = ["received_at", "report_id", "erasure_no"]
    fields = F.col("fields")
    validated = rules.judge_reports(F.array("report"), F.lit(True))
    numbered = explode_numbered(
        parse_valid_reports(reports), validated, "erasure_no", "record"
    ).select(*order_by, "record.*")
    records = quarantine_and_drop_rejects(numbered, order_by[1:], output, strict, rules)
    units = records.select(
        *order_by,
        fingerprint(fields).alias("fingerprint"),
        *unit_from_fields(fields, rules.null_text),
    )
    return keep_last(
        keep_first(units, ["fingerprint"], order_by).drop("fingerprint"),
        ["file_name"],
        order_by,
    )


def validate_unit_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate unit files against the fixed format so that invalid ones do not reach downstream consumers.

    Returns one row per file. Its `verdict` is `unreadable`, `wrong_fields`, `wrong_result`, `wrong_name` or `ok`.
    """
    return validate(
        load(spark, data_dir, "unit_files"), output or new_scratch_path(spark)
    )


def compact_unit_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact a results folder's single-unit files into a few large files to reduce storage and read costs.

    Returns one row per readable file, with its name, modification time and 27 fields.
    """
    return compact(
        load(spark, data_dir, "unit_files"), output or new_scratch_path(spark)
    )


def upsert_unit_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Upsert new reports into a results folder, replacing only files with a matching serial number and result.

    Returns one row per file after the upsert, with the source report and erasure for inserted or replaced files.
    """
    files = load(spark, data_dir, "unit_files")
    reports = load(spark, data_dir, "reports")
    return upsert_units(
        files, reports, output or new_scratch_path(spark), strict, rules
    )
