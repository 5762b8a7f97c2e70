"""Parses legacy raw export files, which resemble XML but have multiple roots and no escaping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.arrays import last_value_per_path, let
from wipeledger.functions.fields import MISSING_MARKER, EMPTY_MARKER
from wipeledger.functions.times import stamped_time
from wipeledger.operators.layout import explode_numbered, repartition_small_scan

# In these patterns, LF is the only line terminator and a dot also matches LF. An unclosed unit consumes
# the rest of the file and captures '', which avoids repeated scans for its closing tag.
_UNIT_PATTERN = r"(?dms)^<UNIT>(?:(\n.*?)^</UNIT>$|\n.*)"
_FIELD_PATTERN = r"(?dms)^  <(([^<>\n]+)>.*?)</\2>"
_UNIT_TAG_PATTERN = r"(?dm)^</?UNIT>$"


def parse_raw_units(files: DataFrame) -> DataFrame:
    """Return one row per complete unit in each file, with `exported_at`, `unit_no` and `fields`."""
    timestamp_str = F.regexp_extract("file_name", r"(\d{14})\.xml\z", 1)
    timestamped_files = repartition_small_scan(files).withColumn(
        "exported_at", stamped_time(timestamp_str)
    )
    complete_units = F.array_remove(
        F.regexp_extract_all(_normalize_line_endings(), F.lit(_UNIT_PATTERN), 1), ""
    )
    units = explode_numbered(timestamped_files, complete_units, "unit_no", "unit")
    return units.select(
        "file_id",
        "control_id",
        "exported_at",
        "unit_no",
        _fields(F.col("unit")).alias("fields"),
    )


def find_incomplete_files(files: DataFrame) -> DataFrame:
    """Return blank or truncated files, with `problem` set to `empty` or `unfinished_unit`."""
    last_tag = F.try_element_at(
        F.regexp_extract_all(_normalize_line_endings(), F.lit(_UNIT_TAG_PATTERN), 0),
        F.lit(-1),
    )
    error = F.when(~F.col("content").rlike(r"\S"), "empty").when(
        last_tag == "<UNIT>", "unfinished_unit"
    )
    return files.select(
        "file_id", "control_id", "file_name", error.alias("problem")
    ).dropna(subset=["problem"])


def _normalize_line_endings() -> Column:
    return F.replace("content", F.lit("\r\n"), F.lit("\n"))


def _fields(unit: Column) -> Column:
    def parse_entry(field: Column) -> Column:
        return let(
            F.substring_index(field, ">", 1),
            lambda path: F.struct(
                path.alias("path"), F.substr(field, F.length(path) + 2).alias("value")
            ),
        )

    raw_fields = last_value_per_path(
        F.transform(F.regexp_extract_all(unit, F.lit(_FIELD_PATTERN), 1), parse_entry)
    )
    present_fields = F.map_filter(raw_fields, lambda _, value: value != MISSING_MARKER)
    return F.transform_values(
        present_fields, lambda _, value: F.when(~value.isin(EMPTY_MARKER, ""), value)
    )
