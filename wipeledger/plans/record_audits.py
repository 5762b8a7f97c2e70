"""Audits of the record archive and the unit files exported from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.arrays import get_matching_labels
from wipeledger.functions.times import month_start, seconds_between
from wipeledger.functions.values import (
    has_imei_format,
    is_placeholder,
    passes_luhn_check,
)
from wipeledger.operators.sequences import (
    row_index,
    key_row_count,
    with_window_measures,
)
from wipeledger.operators.units import archive_file_name
from wipeledger.sources.archive import SITE_COLUMNS, deduplicate_erasures, view
from wipeledger.sources.tables import load

CLOCK_TOLERANCE_SECONDS = 1
SAMPLE_ONE_IN = 20


def audit_device_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose identifiers cannot prove that a specific device was erased.

    Returns one row per archive row and issue: a missing document id or serial, the placeholder serial, or an IMEI
    that is malformed, has an invalid check digit or differs from the serial.
    """
    serial, imei = F.col("serial"), F.col("imei")
    records = load(spark, data_dir, "erasure_records")
    identifiers = view(
        records, "record_id", "document_id", "serial", "target_serial", "imei"
    ).withColumns(
        {"well_formed": has_imei_format(imei), "checks_out": passes_luhn_check(imei)}
    )
    well_formed = F.col("well_formed")
    issues = get_matching_labels(
        no_document_id=F.isnull("document_id"),
        no_serial=serial.isNull(),
        placeholder=is_placeholder(serial),
        imei_format=~well_formed,
        imei_check_digit=well_formed & ~F.col("checks_out"),
        imei_differs=well_formed & (serial != imei) & has_imei_format(serial),
    )
    return identifiers.select(
        "record_id", F.explode(issues).alias("issue"), "target_serial", "imei"
    )


def audit_erasure_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with invalid or inconsistent timestamps and durations.

    Returns one row per archive row and issue: an unparseable start, end or duration, an end before the start, or a
    duration that differs from the wall-clock time by more than a second.
    """
    records = view(
        load(spark, data_dir, "erasure_records"),
        "record_id",
        "started",
        "ended",
        "seconds",
    )
    timings = records.withColumn(
        "clock_seconds", seconds_between(F.col("started"), F.col("ended"))
    )
    clock_seconds = F.col("clock_seconds")
    elapsed_seconds = F.col("seconds")
    issues = get_matching_labels(
        bad_start=F.isnull("started"),
        bad_end=F.isnull("ended"),
        bad_elapsed=elapsed_seconds.isNull(),
        ends_before_start=clock_seconds < 0,
        elapsed_differs=(clock_seconds >= 0)
        & (F.abs(clock_seconds - elapsed_seconds) > CLOCK_TOLERANCE_SECONDS),
    )
    return timings.select(
        "record_id",
        F.explode(issues).alias("issue"),
        clock_seconds,
        elapsed_seconds.alias("elapsed_seconds"),
    )


def audit_sample_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a 5 percent sample of documents with successful erasures for manual audit, stratified by site and month.

    Returns one row per sampled document. Documents are ranked by the SHA-256 hash of their id, so the sample is
    reproducible.
    """
    stratum_columns = [*SITE_COLUMNS, "month"]
    records = view(
        load(spark, data_dir, "erasure_records"),
        *SITE_COLUMNS,
        "started",
        "document_id",
        "passed"
    )
    documents = (
        records.filter("passed")
        .select(
            *SITE_COLUMNS, month_start(F.col("started")).alias("month"), "document_id"
        )
        .dropna(subset=["month", "document_id"])
        .distinct()
        .withColumn("lot", F.unhex(F.sha2("document_id", 256)))
    )
    ranked = with_window_measures(
        documents,
        stratum_columns,
        ["lot"],
        ahead=row_index(),
        population=key_row_count(),
    )
    sampled = ranked.filter(F.col("ahead") * SAMPLE_ONE_IN < F.col("population"))
    return sampled.select(
        *stratum_columns,
        "document_id",
        (F.col("ahead") + 1).cast("int").alias("draw_no"),
        "population"
    )


def overwritten_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the fixed export overwrites by keeping one unit per serial and result.

    Returns one row per file name shared by multiple distinct records, with their distinct document, device and
    location counts.
    """
    columns = [
        "target_serial",
        "erasure_state",
        "document_id",
        "system_serial",
        "r_location",
    ]
    erasures = deduplicate_erasures(load(spark, data_dir, "erasure_records"), *columns)
    files = erasures.groupBy(archive_file_name()).agg(
        F.max("record_id").alias("kept_record_id"),
        (F.count("*") - 1).alias("overwritten"),
        F.count_distinct("document_id").alias("documents"),
        F.count_distinct("system_serial").alias("devices"),
        F.count_distinct("r_location").alias("locations"),
    )
    return files.filter(F.col("overwritten") > 0)


def reconcile_units_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the unit files in the results folder with the archive.

    Returns one row per file name in either source. A file is `missing`, an `orphan` without records, `stale` if a
    record was loaded after it was written, or `current`. Reloaded rows are not deduplicated.
    """
    expected_files = (
        load(spark, data_dir, "erasure_records")
        .groupBy(archive_file_name())
        .agg(F.count("*").alias("records"), F.max("loaded_at").alias("last_loaded_at"))
    )
    actual_files = load(spark, data_dir, "unit_files").select(
        "file_name", "modified_at"
    )
    status = (
        F.when(F.isnull("modified_at"), "missing")
        .when(F.isnull("records"), "orphan")
        .when(F.col("modified_at") < F.col("last_loaded_at"), "stale")
        .otherwise("current")
    )
    return expected_files.join(actual_files, "file_name", "full").select(
        "file_name",
        status.alias("status"),
        F.zeroifnull("records").alias("records"),
        "last_loaded_at",
        "modified_at",
    )
