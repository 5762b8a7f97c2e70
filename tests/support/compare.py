"""Helpers for comparing query results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from xml.etree import ElementTree

import duckdb
from pyspark.sql import DataFrame, SparkSession

from wipeledger.sinks.versions import VersionedFolder


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(
        tuples,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual = rows(df)
    expected = sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted


def list_published_files(
    spark: SparkSession, folder: str, pattern: str = "**/part-*"
) -> list[Path]:
    """List the currently published data files in a versioned folder."""
    return sorted(
        file
        for path in VersionedFolder(spark, folder).current_paths()
        for file in Path(path).glob(pattern)
    )


def read_exported_units(files: Iterable[Path]) -> list[ElementTree.Element]:
    """Read UNIT elements from XML exports, asserting that each file is a well-formed DATAWIPE document of units."""
    roots = [ElementTree.parse(file).getroot() for file in files]
    assert all(
        root.tag == "DATAWIPE" and {unit.tag for unit in root} == {"UNIT"}
        for root in roots
    )
    return [unit for root in roots for unit in root]


def get_unit_fields(unit: ElementTree.Element) -> list[tuple[str, str]]:
    return [(field.tag, field.text or "") for field in unit]
