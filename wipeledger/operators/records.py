"""Convert parsed reports to erasure records. All transformations are row-local and need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.arrays import group_by_key, let
from wipeledger.functions.fields import FIELD_PATHS, empty_field_map
from wipeledger.operators.layout import explode_numbered

SINGLE_SECTIONS = ("description", "hardware", "software", "user_data")
REPEATED_SECTIONS = ("erasure", "disk")


def report_field(report: Column, name: str) -> Column:
    """Return a report-level field by column name, or null if it is empty or absent."""
    path = FIELD_PATHS[name]
    return report[path.partition(".")[0]][path].alias(name)


def section_items(report: Column) -> Column:
    """Convert a report to an array of (section, item_no, fields), numbering erasures and disks from 1."""

    def build_item(section: str, item_no: Column, fields: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            item_no.alias("item_no"),
            fields.alias("fields"),
        )

    def build_numbered_items(section: str) -> Column:
        return F.transform(
            report[section],
            lambda fields, index: build_item(section, index + 1, fields),
        )

    single_items = F.array(
        *[build_item(section, F.lit(0), report[section]) for section in SINGLE_SECTIONS]
    )
    return F.concat(single_items, *map(build_numbered_items, REPEATED_SECTIONS))


def explode_fields(reports: DataFrame) -> DataFrame:
    """Explode each `report` into one row per field, with section, item_no, path and value."""
    passthrough_columns = [name for name in reports.columns if name != "report"]
    items = reports.select(
        *passthrough_columns, F.inline(section_items(F.col("report")))
    )
    return items.select(
        *passthrough_columns,
        "section",
        "item_no",
        F.explode("fields").alias("path", "value")
    )


def group_disks_by_type(disks: Column) -> Column:
    """Merge a report's disks by type into a map of join key to (disks, fields), shared by all its erasures.

    For disks of the same type, later values overwrite earlier ones per path, even when the later value is null.
    """

    def merge_fields(earlier: Column, later: Column) -> Column:
        return F.map_zip_with(
            earlier,
            later,
            lambda path, old, new: F.when(
                F.map_contains_key(later, path), new
            ).otherwise(old),
        )

    def merge_group(_: Column, group: Column) -> Column:
        merged = F.aggregate(F.slice(group, 2, F.size(group)), group[0], merge_fields)
        return F.struct(F.size(group).alias("disks"), merged.alias("fields"))

    return F.transform_values(
        group_by_key(
            disks, lambda disk: _disk_join_key(disk, "disk_type", F.size(disks))
        ),
        merge_group,
    )


def match_disk_group(erasure: Column, groups: Column, disk_count: Column) -> Column:
    """Return the `group_disks_by_type` entry that matches an erasure, or null if there is none."""
    return F.try_element_at(groups, _disk_join_key(erasure, "target_type", disk_count))


def _disk_join_key(fields: Column, type_field: str, disk_count: Column) -> Column:
    """Return the join key for disks and erasures: a constant for single-disk reports, otherwise the type.

    Empty types match each other. An absent type yields null, which never matches.
    """
    path = FIELD_PATHS[type_field]
    return F.when(disk_count == 1, "").when(
        F.map_contains_key(fields, path), F.coalesce(fields[path], F.lit(""))
    )


def has_untyped_disk(report: Column) -> Column:
    """Check whether a report has multiple disks and at least one has no type field to match on."""
    all_typed = F.forall(
        report["disk"], lambda disk: F.map_contains_key(disk, FIELD_PATHS["disk_type"])
    )
    return (F.size(report["disk"]) > 1) & ~all_typed


def records_of(report: Column) -> Column:
    """Build one field map per erasure, combining erasure, matched disk and report-level fields."""

    def build_record(erasure: Column, groups: Column) -> Column:
        disk = F.coalesce(
            match_disk_group(erasure, groups, F.size(report["disk"]))["fields"],
            empty_field_map(),
        )
        leading_sections = [report["description"], report["hardware"]]
        trailing_sections = [report["software"], report["user_data"]]
        return F.map_concat(erasure, *leading_sections, disk, *trailing_sections)

    return let(
        group_disks_by_type(report["disk"]),
        lambda groups: F.transform(
            report["erasure"], lambda erasure: build_record(erasure, groups)
        ),
    )


def flatten_report_records(reports: Column) -> Column:
    """Flatten an array of reports into an array of erasure records, in document order."""
    return F.flatten(F.transform(reports, records_of))


def explode_records(reports: DataFrame) -> DataFrame:
    """Explode each `report` into one row per erasure, with `erasure_no` and the record's `fields`."""
    return explode_numbered(
        reports, records_of(F.col("report")), "erasure_no", "fields"
    ).drop("report")
