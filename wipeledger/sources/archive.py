"""Views of the record archive, which stores one flat row of string fields per erasure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.arrays import last_value_per_path
from wipeledger.functions.digests import row_digest
from wipeledger.functions.fields import FIELD_PATHS, select_fields
from wipeledger.functions.times import duration_seconds, local_time, utc_time
from wipeledger.functions.values import (
    strip_imei_marker,
    is_pass,
    state_to_result,
    whole_number,
)
from wipeledger.operators.dedup import keep_last

CONTENT_COLUMNS = [*FIELD_PATHS, "other_fields"]
SITE_COLUMNS = ["r_location", "r_place"]

_ENTRIES_SCHEMA = "array<struct<path:string,value:string>>"

# Typed columns derived from the archive's strings and selected by name; null if parsing fails.
_DERIVED_COLUMNS = {
    "serial": lambda: F.nullif(strip_imei_marker(F.col("target_serial")), F.lit("")),
    "passed": lambda: is_pass(F.col("erasure_state")),
    "result": lambda: state_to_result(F.col("erasure_state")),
    "erased_at": lambda: utc_time(F.col("erasure_timestamp")),
    "started": lambda: local_time(F.col("start_time")),
    "ended": lambda: local_time(F.col("end_time")),
    "seconds": lambda: duration_seconds(F.col("elapsed_time")),
    "capacity_bytes": lambda: whole_number(F.col("target_capacity")),
    "fingerprint": lambda: row_digest(
        list(FIELD_PATHS), ["other_fields.path", "other_fields.value"]
    ),
}


def view(records: DataFrame, *columns: str) -> DataFrame:
    """Select stored and derived columns by name.

    - `serial`: the target serial without its IMEI marker, or null if that is empty;
    - `passed`, `result`: whether the erasure succeeded, as a boolean and as `Pass` or `Fail`;
    - `erased_at`: the erasure timestamp in UTC; `started`, `ended`: the local start and end times;
    - `seconds`, `capacity_bytes`: the elapsed time and the target capacity as numbers;
    - `fingerprint`: a content hash that excludes `record_id` and `loaded_at`.
    """
    return records.select(
        *[
            _DERIVED_COLUMNS[name]().alias(name) if name in _DERIVED_COLUMNS else name
            for name in columns
        ]
    )


def deduplicate_erasures(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows reloaded by overlapping runs, returning the lowest `record_id` and the given `view` columns.

    Rows are compared by fingerprint, so only the requested columns are shuffled.
    """
    grouped = view(records, "record_id", "fingerprint", *columns).groupBy(
        "fingerprint", *columns
    )
    return grouped.agg(F.min("record_id").alias("record_id")).select(
        "record_id", *columns
    )


def get_timed_passes(records: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated successful erasures with non-null `seconds`."""
    passes = records.filter(is_pass(F.col("erasure_state")))
    return deduplicate_erasures(passes, "seconds", *columns).dropna(subset=["seconds"])


def get_serial_attempts(records: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated erasures with non-null `serial` and `erased_at`."""
    return deduplicate_erasures(records, "serial", "erased_at", *columns).dropna(
        subset=["serial", "erased_at"]
    )


def get_latest_battery_readings(records: DataFrame, *, need_cycles: bool) -> DataFrame:
    """Return the latest valid reading per battery, with `health` as a percentage of design capacity."""
    current_capacity = whole_number(F.col("battery_capacity_current"))
    design_capacity = whole_number(F.col("battery_capacity_design"))
    readings = records.filter(
        F.col("battery_serial").isNotNull()
        & (current_capacity > 0)
        & (design_capacity > 0)
    ).select(
        "battery_serial",
        "record_id",
        "manufacturer",
        "model",
        whole_number(F.col("battery_cycles")).alias("cycles"),
        F.try_divide(current_capacity.cast("double") * 100, design_capacity).alias(
            "health"
        ),
    )
    valid_readings = readings.dropna(subset=["cycles"]) if need_cycles else readings
    return keep_last(valid_readings, ["battery_serial"], ["record_id"]).drop(
        "record_id"
    )


def alias_columns_by_path() -> list[Column]:
    """Return the archive columns aliased to their field paths, with `other_fields` as a map."""
    other_entries = F.filter(
        F.coalesce("other_fields", F.array().cast(_ENTRIES_SCHEMA)),
        lambda entry: entry["path"].isNotNull(),
    )
    columns = [F.col(name).alias(path) for name, path in FIELD_PATHS.items()]
    return [*columns, last_value_per_path(other_entries).alias("other_fields")]


def fields_to_columns(fields: Column) -> list[Column]:
    """Convert a field map to the archive's content columns."""
    other_fields = F.map_filter(
        fields, lambda path, _: ~path.isin(list(FIELD_PATHS.values()))
    )
    return [
        *select_fields(fields, *FIELD_PATHS),
        F.map_entries(other_fields).cast(_ENTRIES_SCHEMA).alias("other_fields"),
    ]
