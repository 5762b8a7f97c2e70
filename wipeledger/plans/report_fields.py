"""Standalone queries for each stage of transforming a report into erasure records."""

from collections import Counter
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions import xml_tree
from wipeledger.functions.fields import (
    TRUNCATED_PATHS,
    FIELD_PATHS,
    capped,
    fingerprint,
    get_field_paths,
    select_fields,
)
from wipeledger.functions.text_udf import read_text
from wipeledger.operators.dedup import keep_first
from wipeledger.operators.layout import explode_numbered, repartition_small_scan
from wipeledger.operators.records import (
    match_disk_group,
    group_disks_by_type,
    explode_fields,
    explode_records,
)
from wipeledger.operators.wide import column_name, discover_paths, widen
from wipeledger.session import materialize
from wipeledger.sources.reports import (
    parse_valid_reports,
    deduplicate_reports,
    parse_reports_with,
    extract_report_fields,
    parse_distinct_reports,
)
from wipeledger.sources.tables import load


def normalise_node_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map generic node names to the tags used in field paths, flagging invalid names.

    Returns one row per generic tag and name, with its node count. `renamed` is false if the name cannot be
    converted to a valid tag.
    """

    def count_names(report: Element) -> list[tuple]:
        name_counts = Counter(
            (tag, node.get("name"))
            for tag in xml_tree.GENERIC_TAGS
            for node in report.iter(tag)
        )
        return [
            (tag, name, count)
            for (tag, name), count in name_counts.items()
            if name is not None
        ]

    reports = repartition_small_scan(load(spark, data_dir, "reports"))
    parsed = parse_reports_with(
        reports, count_names, "array<struct<tag:string,raw_name:string,nodes:int>>"
    )
    names = deduplicate_reports(parsed.select("report_id", "report")).select(
        F.inline("report")
    )
    node_counts = names.groupBy("tag", "raw_name").agg(F.sum("nodes").alias("nodes"))
    return node_counts.withColumn(
        "implied", read_text(F.col("raw_name"), xml_tree.tag_for_name, "string")
    ).select(
        "tag",
        "raw_name",
        F.coalesce("implied", "tag").alias("new_tag"),
        F.isnotnull("implied").alias("renamed"),
        "nodes",
    )


def flatten_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all report fields into rows so they can be queried without parsing XML.

    Returns one row per report, section, item and path. Erasures and disks are numbered from 1; other sections use
    item number 0.
    """
    return explode_fields(
        parse_distinct_reports(load(spark, data_dir, "reports")).select(
            "report_id", "report"
        )
    )


def build_erasure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the erasure records that the exports are based on, in long format.

    Returns one row per report, erasure and path. Empty fields have a null value; missing fields have no row.
    """
    records = explode_records(parse_distinct_reports(load(spark, data_dir, "reports")))
    return records.select(
        "report_id", "erasure_no", F.explode("fields").alias("path", "value")
    )


def build_wide_records(
    spark: SparkSession, data_dir: str, repeats_only: bool = False
) -> DataFrame:
    """Pivot the cleaned erasure records of all reports into a wide table with one column per field path.

    Records are deduplicated, keeping the first. Unless `repeats_only` is set, records without a document ID are
    dropped and length-limited user fields are truncated. Columns are ordered by the first occurrence of their
    path and named like `erasure__target__serial`.
    """
    order_cols = ["report_id", "erasure_no"]
    fields = F.col("fields")
    parsed = parse_valid_reports(load(spark, data_dir, "reports"))
    records = explode_records(parsed).select(
        *order_cols, fields, fingerprint(fields).alias("fingerprint")
    )
    cleaned = keep_first(records, ["fingerprint"], order_cols).drop("fingerprint")
    if not repeats_only:
        with_document_id = cleaned.filter(
            fields[FIELD_PATHS["document_id"]].isNotNull()
        )
        cleaned = with_document_id.withColumn(
            "fields", F.transform_values(fields, capped)
        )
    cleaned = materialize(cleaned)
    paths = discover_paths(cleaned, order_cols)
    return (
        widen(cleaned, paths)
        .drop("other_fields")
        .toDF(*order_cols, *map(column_name, paths))
    )


def match_erasure_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the disk matched to each erasure, since matching by type can select a disk other than the target.

    Returns one row per erasure, with the `rule` that applied. `other_serial` flags a mismatch between the disk and
    target serials.
    """
    reports = extract_report_fields(
        load(spark, data_dir, "reports"),
        ["disk", *get_field_paths("target_type", "target_serial")],
    )
    disk_count = F.col("disks")
    erasure = F.col("erasure")
    match = F.col("match")
    with_disk_groups = reports.withColumns(
        {
            "disks": F.size("report.disk"),
            "groups": group_disks_by_type(F.col("report.disk")),
        }
    )
    erasures = explode_numbered(
        with_disk_groups, F.col("report.erasure"), "erasure_no", "erasure"
    )
    rule = (
        F.when(disk_count == 0, "no_disk")
        .when(disk_count == 1, "only_disk")
        .when(
            ~F.map_contains_key(erasure, FIELD_PATHS["target_type"]), "no_target_type"
        )
        .when(match.isNotNull(), "matched")
        .otherwise("unmatched")
    )
    is_serial_mismatch = (
        match["fields"][FIELD_PATHS["disk_serial"]]
        != erasure[FIELD_PATHS["target_serial"]]
    )
    return erasures.withColumn(
        "match", match_disk_group(erasure, F.col("groups"), disk_count)
    ).select(
        "report_id",
        "erasure_no",
        rule.alias("rule"),
        "disks",
        F.coalesce(match["disks"], F.lit(0)).alias("attached"),
        *select_fields(match["fields"], "disk_type", "disk_serial", "disk_capacity"),
        match["fields"]["disk.vendor"].alias("disk_vendor"),
        F.coalesce(is_serial_mismatch, F.lit(False)).alias("other_serial"),
    )


def truncate_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the effect of the 4000-character limit on each report's user fields.

    Returns one row per report and user field. `listed` indicates whether the limit applies, and `removed` is the
    number of characters truncated.
    """
    reports = extract_report_fields(load(spark, data_dir, "reports"), ["user_data"])
    path, text = F.col("path"), F.col("text")
    truncated = capped(path, text)
    return reports.select(
        "report_id", F.explode("report.user_data").alias("path", "text")
    ).select(
        "report_id",
        "path",
        path.isin(TRUNCATED_PATHS).alias("listed"),
        truncated.alias("value"),
        F.coalesce(F.length(text) - F.length(truncated), F.lit(0)).alias("removed"),
    )
