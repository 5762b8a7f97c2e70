"""Parses saved search and export requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.times import local_time
from wipeledger.functions.xml_columns import children_named, xml_outline

OPERATORS = ("eq", "gt", "gte")
DATE_PATH = "report.report_date"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `searches`, `columns` and delimiters, with any validation error in `problem`.

    A search is a (path, operator, value) struct with a lowercase path. Dates are normalized to the
    format `2024-03-09 17:05:00`, so lexicographic order matches chronological order.
    """
    root, exports = F.col("_root"), F.col("_exports")
    searches = children_named(exports, "search")["attributes"]
    paths = children_named(children_named(exports, "reportColumns"), "columnPath")[
        "text"
    ]
    options = F.get(children_named(exports, "csv-options"), 0)["attributes"]
    validation_error = (
        F.when(root.isNull(), "not well-formed XML")
        .when(
            (root["tag"] != "request") | (F.size(exports) == 0), "not an export request"
        )
        .otherwise(
            F.get(F.array_compact(F.transform(searches, _search_validation_error)), 0)
        )
    )
    parsed = requests.withColumn("_root", xml_outline(F.col("request_xml"), depth=4))
    return parsed.withColumn(
        "_exports", children_named(F.array(root), "export-report")
    ).select(
        *requests.columns,
        validation_error.alias("problem"),
        F.transform(searches, _search).alias("searches"),
        F.transform(paths, lambda path: F.coalesce(path, F.lit(""))).alias("columns"),
        _default_if_empty(options["delimiter"], ",").alias("delimiter"),
        _default_if_empty(options["subDelimiter"], "#").alias("sub_delimiter"),
    )


def search(path: Column, operator: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), operator.alias("operator"), value.alias("value")
    )


def _search(attributes: Column) -> Column:
    return search(
        F.lower(attributes["path"]),
        attributes["operator"],
        _normalize_search_value(attributes),
    )


def _normalize_search_value(attributes: Column) -> Column:
    value = attributes["value"]
    return F.when(
        attributes["datatype"] == "date", F.translate(value, "T", " ")
    ).otherwise(value)


def _search_validation_error(attributes: Column) -> Column:
    def is_missing_or_invalid(name: str, *allowed: str) -> Column:
        return attributes[name].isNull() | ~attributes[name].isin(*allowed)

    is_date = attributes["datatype"] == "date"
    return (
        F.when(
            attributes["path"].isNull() | attributes["value"].isNull(),
            "search without path or value",
        )
        .when(is_missing_or_invalid("conjunction", "true"), "unsupported conjunction")
        .when(is_missing_or_invalid("operator", *OPERATORS), "unknown operator")
        .when(is_missing_or_invalid("datatype", "string", "date"), "unknown datatype")
        .when(
            is_date & (F.lower(attributes["path"]) != DATE_PATH),
            "date search on a text path",
        )
        .when(
            is_date & local_time(_normalize_search_value(attributes)).isNull(),
            "unreadable date",
        )
    )


def _default_if_empty(value: Column, default: str) -> Column:
    return F.when(value != "", value).otherwise(default)
