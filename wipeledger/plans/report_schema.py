"""Queries for report field profiling, schema drift and values lost during flattening."""

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions import xml_tree
from wipeledger.functions.fields import FIELD_PATHS
from wipeledger.operators.layout import repartition_small_scan
from wipeledger.operators.records import (
    REPEATED_SECTIONS,
    explode_records,
    section_items,
)
from wipeledger.operators.sequences import (
    lead_non_null,
    lag_non_null,
    with_window_measures,
)
from wipeledger.session import materialize
from wipeledger.sources.reports import (
    parse_valid_reports,
    deduplicate_reports,
    parse_reports_with,
    extract_section_leaves,
    build_section_reader,
    get_section_paths,
    parse_distinct_reports,
)
from wipeledger.sources.tables import load

# Sentinel path that no real field uses. Adding it to every record or report gives the total count in the same pass.
TOTAL = ""


def shadowed_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values missing from all exports because multiple leaf nodes have the same path.

    Returns one row per report, section, item and colliding path, with the retained value and all candidates.
    """
    section_paths = get_section_paths(spark)

    def find_path_collisions(report: Element) -> list[tuple]:
        collisions = []
        for section, section_path in section_paths.items():
            for item_no, leaves in enumerate(
                extract_section_leaves(report, section, section_path),
                int(section in REPEATED_SECTIONS),
            ):
                resolved = xml_tree.resolve_values_by_path(leaves)
                if len(resolved) < len(leaves):
                    values_by_path = xml_tree.group_values_by_path(leaves).items()
                    collisions += [
                        (section, item_no, path, resolved[path], texts)
                        for path, texts in values_by_path
                        if len(texts) > 1
                    ]
        return collisions

    schema = "array<struct<section:string,item_no:int,path:string,kept_value:string,texts:array<string>>>"
    parsed = parse_reports_with(
        repartition_small_scan(load(spark, data_dir, "reports")),
        find_path_collisions,
        schema,
    )
    with_collisions = deduplicate_reports(
        parsed.filter(F.size("report") > 0).select("report_id", "report")
    )
    return with_collisions.select("report_id", F.inline("report")).select(
        "report_id",
        "section",
        "item_no",
        "path",
        F.size("texts").alias("leaves"),
        "kept_value",
        F.array_join("texts", "#").alias("all_values"),
        F.size(F.array_except(F.array_compact("texts"), F.array("kept_value"))).alias(
            "lost_values"
        ),
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute the filled, empty and absent counts and the maximum value length for each path in `fields`."""
    with_total = F.map_concat("fields", F.create_map(F.lit(TOTAL), F.lit("")))
    field_values = records.select(
        "report_id", F.explode(with_total).alias("path", "value")
    )
    profile = materialize(
        field_values.groupBy("path").agg(
            F.count("value").alias("filled"),
            F.count_if(F.isnull("value")).alias("empty"),
            F.max(F.length("value")).alias("max_length"),
            F.min("report_id").alias("first_report_id"),
        )
    )
    record_count = profile.filter(F.col("path") == TOTAL).select("filled").scalar()
    absent_count = (record_count - F.col("filled") - F.col("empty")).alias("absent")
    column_stats = profile.filter(F.col("path") != TOTAL)
    return column_stats.select(
        "path", "filled", "empty", absent_count, "max_length", "first_report_id"
    )


def discover_record_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness and width before creating a table of all erasure records.

    Returns one row per path that occurs in any record.
    """
    return profile_columns(
        explode_records(parse_distinct_reports(load(spark, data_dir, "reports")))
    )


def field_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect report schema drift between consecutive versions of the erasure tool.

    Returns one row per version and path that `appeared` or `vanished`. Versions are sorted numerically by major,
    minor and patch.
    """
    version = F.col("product_version")
    reports = parse_valid_reports(
        load(spark, data_dir, "reports").filter(
            version.rlike(r"\A\d{1,9}(\.\d{1,9}){2}\z")
        )
    )
    paths = F.array_distinct(
        F.flatten(F.transform(section_items(F.col("report"))["fields"], F.map_keys))
    )
    report_paths = deduplicate_reports(
        reports.select("report_id", version, paths.alias("paths"))
    )
    version_paths = report_paths.select(
        version, F.explode(F.array_append("paths", TOTAL)).alias("path")
    )
    path_counts = materialize(
        version_paths.groupBy(version, "path").agg(F.count("*").alias("reports_with"))
    )

    totals = path_counts.filter(F.col("path") == TOTAL).select(
        version,
        F.col("reports_with").alias("reports"),
        F.split(version, r"\.").cast("array<int>").alias("numbers"),
    )
    release_order = ["numbers", "product_version"]
    versions = with_window_measures(
        totals,
        [],
        release_order,
        previous=lag_non_null(version),
        next=lead_non_null(version),
    )

    # Compare each path with the previous and next versions; it is a change if the adjacent version lacks it.
    comparisons = F.array(
        F.struct(
            version.alias("later"),
            F.col("previous").alias("earlier"),
            F.lit("appeared").alias("change"),
        ),
        F.struct(
            F.col("next").alias("later"),
            version.alias("earlier"),
            F.lit("vanished").alias("change"),
        ),
    )
    candidates = (
        path_counts.filter(F.col("path") != TOTAL)
        .join(versions, "product_version")
        .select("*", F.inline(comparisons))
    )
    change_details = F.struct(
        "change",
        "reports_with",
        (F.col("reports_with") / F.col("reports")).alias("share"),
    )
    return (
        candidates.dropna(subset=["later", "earlier"])
        .groupBy("later", "earlier", "path")
        .agg(F.count("*").alias("sides"), F.min(change_details).alias("finding"))
        .filter(F.col("sides") == 1)
        .select("later", "path", "earlier", "finding.*")
        .withColumnsRenamed({"later": "product_version", "earlier": "previous_version"})
    )


def installed_program_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all programs installed on erased devices; a flattened record retains only one.

    Returns one row per operating system and program name.
    """
    program_path = (
        *get_section_paths(spark)["software"],
        "operating_system",
        "programs",
        "program",
    )
    read_os_fields = build_section_reader(spark, [FIELD_PATHS["os_name"]])

    def read_programs(report: Element) -> tuple:
        nodes = xml_tree.find_by_path(report, program_path)
        programs = [
            {xml_tree.resolve_tag(child): child.text or None for child in node}
            for node in nodes
        ]
        return read_os_fields(report)["software"].get(FIELD_PATHS["os_name"]), programs

    schema = "struct<os_name:string,programs:array<struct<name:string,version:string>>>"
    parsed = parse_reports_with(
        repartition_small_scan(load(spark, data_dir, "reports")), read_programs, schema
    )
    with_programs = deduplicate_reports(
        parsed.select("report_id", "report.*").filter(F.size("programs") > 0)
    )
    programs = with_programs.select(
        "report_id", "os_name", F.inline("programs")
    ).dropna(subset=["name"])
    return programs.groupBy("os_name", F.col("name").alias("program_name")).agg(
        F.count("*").alias("entries"),
        F.count_distinct("report_id").alias("reports"),
        F.count_distinct("version").alias("versions"),
    )
