"""SHA-256 digests for comparing wide rows by a 32-byte hash."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# These bytes never occur in valid UTF-8, so input strings cannot collide with a separator or the null marker.
_FIELD_SEPARATOR = "cast(X'FF' AS string)"
_ITEM_SEPARATOR = "cast(X'FE' AS string)"
_NULL_MARKER = "cast(X'FD' AS string)"


def array_digest(strings: Column) -> Column:
    """Return an order-sensitive hash of a string array, ignoring null elements."""
    return _sha256(F.call_function("concat_ws", F.expr(_FIELD_SEPARATOR), strings))


def row_digest(string_cols: Sequence[str], array_cols: Sequence[str]) -> Column:
    """Hash the given string and string array columns, treating null and empty values as distinct."""
    array_exprs = [
        f"concat(size({col}), ':', array_join({col}, {_ITEM_SEPARATOR}, {_NULL_MARKER}))"
        for col in array_cols
    ]
    concat_args = ", ".join(
        f"coalesce({expr}, {_NULL_MARKER})" for expr in (*string_cols, *array_exprs)
    )
    return _sha256(F.expr(f"concat_ws({_FIELD_SEPARATOR}, {concat_args})"))


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
