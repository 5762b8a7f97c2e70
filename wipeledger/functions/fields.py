"""Expressions on a record's fields, stored as a map from lowercase dotted path to string value.

An empty field is a path with a null value; a missing field has no path in the map.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wipeledger.functions.digests import array_digest

EMPTY_MARKER = "None"
MISSING_MARKER = "nan"
# Placeholders for (empty, missing) fields in each output mode; None omits the element.
NULL_MARKERS_BY_MODE = {
    "markers": (EMPTY_MARKER, MISSING_MARKER),
    "empty": ("", ""),
    "omit": (None, None),
}

# Maps column name to field path for fields that have a dedicated column in the record archive.
FIELD_PATHS = {
    "document_id": "description.document_id",
    "log_date": "description.document_log.log_entry.date",
    "product_version": "description.document_log.log_entry.author.product_version",
    "verified": "description.description_entries.verified",
    "erasure_timestamp": "erasure.timestamp",
    "start_time": "erasure.start_time",
    "end_time": "erasure.end_time",
    "elapsed_time": "erasure.elapsed_time",
    "erasure_standard_name": "erasure.erasure_standard_name",
    "erasure_state": "erasure.state",
    "failure_message": "erasure.erasure_details.failure.message",
    "target_type": "erasure.target.type",
    "target_capacity": "erasure.target.capacity",
    "target_serial": "erasure.target.serial",
    "manufacturer": "hardware.system.manufacturer",
    "model": "hardware.system.model",
    "internal_model": "hardware.system.internal_model",
    "device_color": "hardware.system.device_color",
    "imei": "hardware.system.imei",
    "system_serial": "hardware.system.serial",
    "find_my_iphone": "hardware.system.find_my_iphone",
    "mdm_status": "hardware.system.mdm_status",
    "battery_serial": "hardware.mobile_battery.battery_serial",
    "battery_cycles": "hardware.mobile_battery.battery_cycles",
    "battery_capacity_design": "hardware.mobile_battery.battery_capacity_design",
    "battery_capacity_current": "hardware.mobile_battery.battery_capacity_current",
    "battery_capacity_health_level": "hardware.mobile_battery.battery_capacity_health_level",
    "battery_temperature": "hardware.mobile_battery.battery_temperature",
    "disk_type": "disk.type",
    "disk_serial": "disk.serial",
    "disk_capacity": "disk.capacity",
    "os_name": "software.operating_system.name",
    "os_version": "software.operating_system.version",
    "r_location": "user_data.fields.r_location",
    "r_place": "user_data.fields.r_place",
    "r_region": "user_data.fields.r_region",
    "r_country": "user_data.fields.r_country",
    "r_process": "user_data.fields.r_process",
    "r_workstation": "user_data.fields.r_workstation",
    "technician_name": "user_data.fields.technician_name",
    "comments": "user_data.fields.comments",
}

MAX_TEXT_LENGTH = 4000

# User fields that are truncated to MAX_TEXT_LENGTH characters.
TRUNCATED_USER_FIELDS = (
    "batterycharging",
    "comments",
    "country",
    "device_identifier",
    "imei_2",
    "imei_3",
    "oppo_device_imeicache_1",
    "oppo_device_imeicache_2",
    "persist_sys_show_device_imei_1",
    "persist_sys_updater_imei_1",
    "persist_sys_updater_imei_2",
    "r_counter",
    "r_country",
    "r_erasure",
    "r_esim",
    "r_fmip",
    "r_frp",
    "r_location",
    "r_mdm",
    "r_place",
    "r_process",
    "r_region",
    "r_workstation",
    "ro_config_hw_imei_sv_enable_1",
    "ro_config_hw_imei_sv_show_two_2",
    "ro_imei_match_status_3",
    "ro_product_imeisv_3",
    "technician_name",
)
TRUNCATED_PATHS = [f"user_data.fields.{name}" for name in TRUNCATED_USER_FIELDS]


def get_field_paths(*names: str) -> list[str]:
    """Return the field paths for the given column names."""
    return [FIELD_PATHS[name] for name in names]


def select_fields(fields: Column, *names: str) -> list[Column]:
    """Extract the named fields as columns, with null for empty or missing fields."""
    return [fields[FIELD_PATHS[name]].alias(name) for name in names]


def empty_field_map() -> Column:
    """Return an empty field map."""
    return F.create_map().cast("map<string,string>")


def format_field(fields: Column, path: str, null_text: str = "markers") -> Column:
    """Format a field for export. By default, an empty field becomes `None` and a missing field becomes `nan`."""
    empty_marker, missing_marker = NULL_MARKERS_BY_MODE[null_text]
    return F.coalesce(
        fields[path],
        F.when(F.map_contains_key(fields, path), empty_marker).otherwise(
            missing_marker
        ),
    )


def align_to_paths(fields: Column, paths: Column) -> Column:
    """Reorder `fields` to start with all of `paths`, filling missing paths with null."""
    return F.map_zip_with(
        F.map_from_arrays(paths, paths), fields, lambda _, __, value: value
    )


def format_all_fields(
    fields: Column, paths: Column, null_text: str = "markers"
) -> Column:
    """Map each of `paths`, in order, to its `format_field` value. `paths` must include all of the record's paths."""

    def fill_nulls(field_map: Column, fill_value: str) -> Column:
        return F.transform_values(
            field_map, lambda _, text: F.coalesce(text, F.lit(fill_value))
        )

    empty_marker, missing_marker = NULL_MARKERS_BY_MODE[null_text]
    if empty_marker is None:
        return F.map_filter(
            align_to_paths(fields, paths), lambda _, text: text.isNotNull()
        )
    return fill_nulls(
        align_to_paths(fill_nulls(fields, empty_marker), paths), missing_marker
    )


def count_non_null_fields(fields: Column) -> Column:
    """Count the fields with a non-null value."""
    return F.size(F.array_compact(F.map_values(fields)))


def fingerprint(fields: Column) -> Column:
    """Hash a record's paths and values regardless of order, treating empty and missing fields as equal."""
    entries = F.transform_values(
        fields, lambda path, value: F.concat(path, F.lit("\0"), value)
    )
    return array_digest(F.sort_array(F.map_values(entries)))


def truncate_text(text: Column) -> Column:
    """Truncate `text` to MAX_TEXT_LENGTH code points."""
    return text.substr(1, MAX_TEXT_LENGTH)


def capped(path: Column, value: Column) -> Column:
    """Return `value`, truncated to MAX_TEXT_LENGTH if `path` is in TRUNCATED_PATHS."""
    return F.when(path.isin(TRUNCATED_PATHS), truncate_text(value)).otherwise(value)
