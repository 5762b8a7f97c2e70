"""Parsing and validation of erasure record values: serials, results, numbers and failure reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_imei_marker(target_serial: Column) -> Column:
    """Remove any `IMEI:` marker from the serial."""
    return F.replace(target_serial, F.lit("IMEI:"), F.lit(""))


def is_pass(state: Column) -> Column:
    """Return true only for the exact state `Successful`; a null state counts as a failure."""
    return state.eqNullSafe("Successful")


def state_to_result(state: Column) -> Column:
    """Map an erasure state to `Pass` or `Fail`."""
    return F.when(is_pass(state), "Pass").otherwise("Fail")


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def is_placeholder(identifier: Column) -> Column:
    """Check for the all-zero value that a workstation writes when it cannot read an identifier."""
    return identifier.rlike(r"\A0+\z")


def has_imei_format(identifier: Column) -> Column:
    """Check whether the identifier is exactly 15 ASCII digits."""
    return identifier.rlike(r"\A\d{15}\z")


def passes_luhn_check(imei: Column) -> Column:
    """Check whether a 15-digit IMEI has a valid Luhn check digit."""
    doubled = F.translate(imei, "0123456789", "0246813579")
    ascii_codes = [
        F.ascii((imei if position % 2 else doubled).substr(position, 1))
        for position in range(1, 16)
    ]
    return (sum(ascii_codes) - len(ascii_codes) * ord("0")) % 10 == 0


def normalize_failure_message(message: Column) -> Column:
    """Lowercase a failure message, mask its numbers and normalize whitespace; return null if the result is empty."""
    masked = F.regexp_replace(F.lower(message), r"\d+", "#")
    return F.nullif(F.trim(F.regexp_replace(masked, r"[ \t\r\n]+", " ")), F.lit(""))
