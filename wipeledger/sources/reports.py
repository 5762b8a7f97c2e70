"""Parses report XML into a `report` column with one field map per section, erasure and disk.

Callers specify the sections or paths they need, so only those are extracted and shuffled.
"""

from collections.abc import Callable, Iterable, Sequence
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions import xml_tree
from wipeledger.functions.text_udf import limit_arrow_batch_size, read_text
from wipeledger.operators.layout import repartition_small_scan
from wipeledger.operators.records import (
    REPEATED_SECTIONS,
    SINGLE_SECTIONS,
    report_field,
)

REPORT_TAG = "report"
ALL_SECTIONS = SINGLE_SECTIONS + REPEATED_SECTIONS
PREFIX_SETTING = "spark.wipeledger.sectionPrefix"

SECTIONS_SCHEMA = ",".join(
    [f"{section}:map<string,string>" for section in SINGLE_SECTIONS]
    + [f"{section}:array<map<string,string>>" for section in REPEATED_SECTIONS]
)


def get_section_paths(spark: SparkSession) -> dict[str, tuple[str, ...]]:
    """Return the tag path from the report root to each section.

    Some services add a vendor prefix to these tags (`acme_data/acme_hardware_report`);
    configure it with PREFIX_SETTING.
    """
    vendor = spark.conf.get(PREFIX_SETTING, "")
    data_tag, prefix = (
        (f"{vendor}_data", f"{vendor}_") if vendor else ("report_data", "")
    )
    return {
        "description": (data_tag, "description"),
        "hardware": (data_tag, f"{prefix}hardware_report"),
        "software": (data_tag, f"{prefix}software_report"),
        "user_data": ("user_data",),
        "erasure": (data_tag, f"{prefix}erasure_report", "erasures"),
        "disk": (data_tag, f"{prefix}hardware_report", "disks"),
    }


def extract_section_leaves(
    report: Element, section: str, tag_path: Sequence[str]
) -> list[list[xml_tree.Leaf]]:
    """Return one list of leaves per erasure or disk, or a single list for a non-repeated section."""
    nodes = [
        node for parent in xml_tree.find_by_path(report, tag_path) for node in parent
    ]
    if section == "hardware":
        nodes = [node for node in nodes if xml_tree.resolve_tag(node) != "disks"]
    items = nodes if section in REPEATED_SECTIONS else [nodes]
    return [xml_tree.leaves(item, f"{section}.") for item in items]


def build_section_reader(
    spark: SparkSession, projection: Iterable[str]
) -> Callable[[Element], dict]:
    """Build a function that extracts the sections and paths in `projection`, leaving other sections empty."""
    projection = set(projection)
    required_sections = {path.partition(".")[0] for path in projection}
    section_paths = {
        section: tag_path
        for section, tag_path in get_section_paths(spark).items()
        if section in required_sections
    }

    def read_sections(report: Element) -> dict:
        sections = dict.fromkeys(ALL_SECTIONS, ())
        for section, tag_path in section_paths.items():
            items = [
                xml_tree.resolve_values_by_path(leaves)
                for leaves in extract_section_leaves(report, section, tag_path)
            ]
            if section not in projection:
                items = [
                    {path: value for path, value in item.items() if path in projection}
                    for item in items
                ]
            sections[section] = items if section in REPEATED_SECTIONS else items[0]
        return sections

    return read_sections


def parse_reports_with(
    reports: DataFrame, reader: Callable[[Element], object], return_type: str
) -> DataFrame:
    """Parse `report_xml` and add the output of `reader` as `report`, or an error code as `fault`.

    The error codes are `empty`, `malformed` and `not_a_report`.
    """

    def parse_document(text: str) -> tuple:
        root, _ = xml_tree.parse(text)
        if root is None:
            return ("malformed" if text else "empty"), None
        return (
            (None, reader(root)) if root.tag == REPORT_TAG else ("not_a_report", None)
        )

    limit_arrow_batch_size(reports.sparkSession)
    text = F.coalesce("report_xml", F.lit(""))
    parsed = reports.withColumn(
        "_parsed",
        read_text(text, parse_document, f"struct<fault:string,report:{return_type}>"),
    )
    return parsed.select(*reports.columns, "_parsed.*")


def parse_reports(
    reports: DataFrame, projection: Sequence[str] = ALL_SECTIONS
) -> DataFrame:
    """Add the requested fields to each row as `report`, or an error code as `fault`."""
    return parse_reports_with(
        reports,
        build_section_reader(reports.sparkSession, projection),
        f"struct<{SECTIONS_SCHEMA}>",
    )


def parse_values(reports: DataFrame, paths: set[str] | None = None) -> DataFrame:
    """Like `parse_reports`, but `report` maps each full path below the root to all its non-empty values."""

    def read_values(report: Element) -> dict:
        leaves = [
            leaf
            for leaf in xml_tree.leaves(report)
            if leaf[1] and (paths is None or leaf[0] in paths)
        ]
        return xml_tree.group_values_by_path(leaves)

    return parse_reports_with(reports, read_values, "map<string,array<string>>")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate on `report_id`; redelivered reports are exact duplicates."""
    return reports.dropDuplicates(["report_id"])


def filter_valid_reports(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed rows without their raw XML."""
    return parsed.filter(F.col("fault").isNull()).drop("fault", "report_xml")


def parse_valid_reports(
    reports: DataFrame, projection: Sequence[str] = ALL_SECTIONS
) -> DataFrame:
    """Parse well-formed reports, including duplicates, for jobs that deduplicate in a later shuffle."""
    return filter_valid_reports(
        parse_reports(repartition_small_scan(reports), projection)
    )


def parse_distinct_reports(reports: DataFrame) -> DataFrame:
    """Return deduplicated, well-formed reports with all fields parsed."""
    return filter_valid_reports(parse_reports(deduplicate_reports(reports)))


def extract_report_fields(reports: DataFrame, projection: Sequence[str]) -> DataFrame:
    """Return deduplicated, well-formed reports with only the requested fields.

    Deduplication runs after parsing, so those fields are shuffled instead of the raw XML.
    """
    return deduplicate_reports(parse_valid_reports(reports, projection))


def rejection_reason() -> Column:
    """Return the row's parse error, `no_document_id` if that ID is missing, or null if the row is valid."""
    is_missing_id = report_field(F.col("report"), "document_id").isNull()
    return F.coalesce("fault", F.when(is_missing_id, "no_document_id"))


def mark_rejects(parsed: DataFrame, reason: Column) -> DataFrame:
    """Replace `fault` with `reason`, retaining the raw XML only for rows that will be quarantined."""
    flagged = parsed.withColumn("reason", reason).drop("fault")
    return flagged.withColumn(
        "report_xml", F.when(F.col("reason").isNotNull(), F.col("report_xml"))
    )


def select_rejects(flagged: DataFrame) -> DataFrame:
    """Select the rows that `mark_rejects` flagged for quarantine."""
    return flagged.filter(F.col("reason").isNotNull()).select(
        "report_id", "received_at", "reason", "report_xml"
    )
