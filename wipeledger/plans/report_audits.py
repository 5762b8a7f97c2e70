"""Compliance checks on reports: unerased disks, revisions and signatures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipeledger.errors import InputError
from wipeledger.functions.fields import (
    FIELD_PATHS,
    fingerprint,
    empty_field_map,
    get_field_paths,
    select_fields,
)
from wipeledger.functions.values import is_pass
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.layout import explode_numbered, repartition_small_scan
from wipeledger.operators.records import (
    REPEATED_SECTIONS,
    SINGLE_SECTIONS,
    explode_records,
    has_untyped_disk,
    report_field,
)
from wipeledger.operators.sequences import lag_non_null, with_window_measures
from wipeledger.operators.units import SOURCE_COLUMNS
from wipeledger.session import materialize
from wipeledger.sources.reports import (
    deduplicate_reports,
    filter_valid_reports,
    parse_reports,
    parse_values,
    extract_report_fields,
    get_section_paths,
)
from wipeledger.sources.tables import load

ARRIVAL_ORDER = ["received_at", "report_id"]


def unerased_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disks that may still hold data because their report has no successful erasure for them.

    Returns one row per such disk. Erasures are matched to disks by serial; `attempts` counts the matches.
    """
    disk_columns = ["disk_type", "disk_serial", "disk_capacity"]
    required_paths = get_field_paths(
        "document_id", "target_serial", "erasure_state", *disk_columns
    )
    reports = extract_report_fields(load(spark, data_dir, "reports"), required_paths)
    sections = reports.select(
        "report_id",
        report_field(F.col("report"), "document_id"),
        "report.disk",
        "report.erasure",
    )
    items = explode_numbered(
        sections.withColumn("disks", F.size("disk")),
        F.concat("disk", "erasure"),
        "disk_no",
        "item",
    )
    item = F.col("item")
    disks_and_erasures = items.select(
        "report_id",
        "disk_no",
        "document_id",
        *select_fields(item, *disk_columns, "target_serial", "erasure_state"),
        (F.col("disk_no") <= F.col("disks")).alias("is_disk"),
    )

    # Match disks to erasures by serial. Each window is limited to one report, whose rows are already colocated.
    serial_window = Window.partitionBy(
        "report_id", F.coalesce("disk_serial", "target_serial")
    )
    is_erased = F.bool_or(
        F.isnotnull("target_serial") & is_pass(F.col("erasure_state"))
    ).over(serial_window)
    attempt_count = F.count("target_serial").over(serial_window).cast("int")
    flagged = disks_and_erasures.withColumns(
        {"attempts": attempt_count, "erased": is_erased}
    )
    unerased = flagged.filter(F.col("is_disk") & ~F.col("erased"))
    return unerased.select(
        "report_id", "disk_no", "document_id", *disk_columns, "attempts"
    )


def audit_unit_inputs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find erasures whose unit would contain `None` or `nan`, or whose disk could not be matched.

    Returns one row per erasure and required `path` that is `empty` or `absent`. `disk.type` is required for every
    disk in a multi-disk report. If `strict` is set, any such row raises `InputError`.
    """
    required_paths = get_field_paths("document_id", *SOURCE_COLUMNS)
    disk_type_path = FIELD_PATHS["disk_type"]
    reports = extract_report_fields(
        load(spark, data_dir, "reports"), [*required_paths, disk_type_path]
    )
    fields, path = F.col("fields"), F.col("path")
    null_paths = F.filter(
        F.lit(required_paths), lambda field_path: fields[field_path].isNull()
    )
    missing_paths = F.array_compact(
        F.array_append(null_paths, F.when(F.col("untyped"), disk_type_path))
    )
    gap_type = F.when(
        (path != disk_type_path) & F.map_contains_key(fields, path), "empty"
    ).otherwise("absent")
    records = explode_records(
        reports.withColumn("untyped", has_untyped_disk(F.col("report")))
    )
    gaps = records.withColumn("path", F.explode(missing_paths)).select(
        "report_id", "erasure_no", path, gap_type.alias("gap")
    )
    if strict and (first_gap := gaps.first()):
        raise InputError(
            f"In report {first_gap.report_id}, {first_gap.path} is {first_gap.gap}"
        )
    return gaps


def document_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level changes between consecutive uploads of each document.

    Returns one row per revision and field that was added, removed or changed since the previous report. The first
    pass extracts only document ids, so only reports of revised documents are fully parsed.
    """
    reports = load(spark, data_dir, "reports")
    document_id = report_field(F.col("report"), "document_id")
    uploads = (
        extract_report_fields(reports, get_field_paths("document_id"))
        .select(*ARRIVAL_ORDER, document_id)
        .dropna()
    )
    revisions = with_window_measures(
        uploads,
        ["document_id"],
        ARRIVAL_ORDER,
        previous_report_id=lag_non_null(F.col("report_id")),
    ).dropna()
    revision_report_ids = revisions.select(
        F.struct("report_id", "document_id", "previous_report_id").alias("revision"),
        F.posexplode(F.array("previous_report_id", "report_id")).alias(
            "side", "report_id"
        ),
    )
    parsed_reports = parse_reports(
        deduplicate_reports(reports.select("report_id", "report_xml")).join(
            revision_report_ids, "report_id"
        )
    )
    pairs = parsed_reports.groupBy("revision").agg(
        F.min_by("report", "side").alias("old"), F.max_by("report", "side").alias("new")
    )

    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change")
    )
    return pairs.select(
        "revision", F.inline(_diff_reports(F.col("old"), F.col("new")))
    ).select(
        "revision.report_id",
        "item_no",
        "path",
        "revision.document_id",
        "revision.previous_report_id",
        change_type,
        old,
        new,
    )


def _diff_reports(old: Column, new: Column) -> Column:
    """Diff two reports into an array of (item_no, path, old_value, new_value), matching items by position."""

    def diff_item(item_no: Column, before: Column, after: Column) -> Column:
        def diff_field(path: Column, old_value: Column, new_value: Column) -> Column:
            columns = [
                item_no.alias("item_no"),
                path.alias("path"),
                old_value.alias("old_value"),
                new_value.alias("new_value"),
            ]
            return F.when(~old_value.eqNullSafe(new_value), F.struct(*columns))

        return F.map_values(
            F.map_zip_with(
                F.coalesce(before, empty_field_map()),
                F.coalesce(after, empty_field_map()),
                diff_field,
            )
        )

    def diff_repeated_section(before: Column, after: Column) -> Column:
        pairs = F.arrays_zip(before.alias("before"), after.alias("after"))
        return F.flatten(
            F.transform(
                pairs,
                lambda pair, index: diff_item(index + 1, pair["before"], pair["after"]),
            )
        )

    single_diffs = [
        diff_item(F.lit(0), old[section], new[section]) for section in SINGLE_SECTIONS
    ]
    repeated_diffs = [
        diff_repeated_section(old[section], new[section])
        for section in REPEATED_SECTIONS
    ]
    return F.array_compact(F.concat(*single_diffs, *repeated_diffs))


def verify_report_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each report's integrity value for consistency with its content.

    The tool re-signs on every edit, so reports sharing an integrity value must have the same content. This check
    uses no signing key, so it cannot authenticate a report seen only once. The `verdict` is the
    first that applies:

    - `unsigned`: the document log has no integrity value;
    - `bad_signature`: the log's last integrity value is not valid Base64;
    - `altered`: an earlier report, `first_report_id`, has the same value but different content;
    - `other_document`: the document id recorded by the service differs from the report's, ignoring case;
    - `unverified`: no other report has that value, so there is nothing to compare;
    - `consistent`: the content matches the first report with that value.
    """
    description_path = ".".join(get_section_paths(spark)["description"]).lower()
    log_prefix = f"{description_path}.document_log."
    values = F.col("report")
    content = F.transform_values(
        values,
        lambda path, texts: F.when(
            ~path.startswith(log_prefix), F.array_join(texts, "\0")
        ),
    )
    extracted = filter_valid_reports(
        parse_values(repartition_small_scan(load(spark, data_dir, "reports")))
    ).select(
        *ARRIVAL_ORDER,
        "report_uuid",
        F.try_element_at(values[f"{description_path}.document_id"], F.lit(-1)).alias(
            "document_id"
        ),
        F.try_element_at(values[f"{log_prefix}log_entry.integrity"], F.lit(-1)).alias(
            "integrity"
        ),
        fingerprint(content).alias("content"),
    )
    signatures = materialize(deduplicate_reports(extracted))
    signature_stats = signatures.groupBy("integrity").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "content")).alias("first"),
        F.count("*").alias("uses"),
    )
    joined = join_skewed(
        signatures,
        signature_stats.filter(F.col("uses") > 1),
        ["integrity"],
        "left",
        spread_by=["report_id"],
    )
    integrity = F.col("integrity")
    verdict = (
        F.when(integrity.isNull(), "unsigned")
        .when(
            ~integrity.rlike(r"\A[A-Za-z0-9+/]+={0,2}\z")
            | (F.length(integrity) % 4 != 0),
            "bad_signature",
        )
        .when(F.col("content") != F.col("first.content"), "altered")
        .when(F.lower("report_uuid") != F.lower("document_id"), "other_document")
        .when(F.isnull("first"), "unverified")
        .otherwise("consistent")
    )
    first_report_id = F.nullif(F.col("first.report_id"), F.col("report_id")).alias(
        "first_report_id"
    )
    return joined.select(
        "report_id",
        "document_id",
        "integrity",
        verdict.alias("verdict"),
        first_report_id,
    )
