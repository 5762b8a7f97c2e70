"""Jobs that run saved requests: search the reports and export the requested paths as delimited files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.operators.layout import repartition_small_scan
from wipeledger.operators.search import match_requests, searchable_values
from wipeledger.session import (
    create_local_df,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from wipeledger.sinks.delimited import format_delimited_line, publish_lines
from wipeledger.sinks.tables import Table
from wipeledger.sources.reports import filter_valid_reports, parse_values
from wipeledger.sources.saved_requests import parse_requests
from wipeledger.sources.tables import load

MATCH_KEY = ["request_id", "report_id"]


def search(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the distinct pairs of a valid request and a report that satisfies all its search conditions."""
    valid_requests = (
        _load_parsed_requests(requests)
        .filter(F.col("problem").isNull())
        .select("request_id", "searches")
    )
    return (
        _match_reports(valid_requests, F.col("searches.path"), reports)
        .select(*MATCH_KEY)
        .distinct()
    )


def export_delimited(requests: DataFrame, reports: DataFrame, output: str) -> DataFrame:
    """Write one directory of delimited files per request to `output/exports`, and return the exported lines.

    Each line has one field per requested path, with multiple values joined by the request's
    sub-delimiter. Invalid requests are written to `output/quarantine` with their validation error.
    """
    spark = requests.sparkSession
    parsed = _load_parsed_requests(requests)
    exportable = parsed.filter(F.col("problem").isNull() & (F.size("columns") > 0))
    normalized = exportable.withColumn("columns", F.transform("columns", F.lower)).drop(
        "request_xml", "problem"
    )

    def format_field(path: Column) -> Column:
        return F.call_function(
            "concat_ws", F.col("sub_delimiter"), F.col("values")[path]
        )

    matches = _match_reports(normalized, F.concat("searches.path", "columns"), reports)
    line = format_delimited_line(
        F.transform("columns", format_field), F.col("delimiter")
    )
    lines = materialize(matches.select(*MATCH_KEY, line.alias("line")))
    headers = dict(
        exportable.select(
            "request_id", format_delimited_line(F.col("columns"), F.col("delimiter"))
        ).collect()
    )
    invalid_requests = parsed.dropna(subset=["problem"]).select(
        "request_id", "problem", "request_xml"
    )
    run_concurrently(
        spark,
        lambda: publish_lines(lines, headers, f"{output}/exports", *MATCH_KEY),
        lambda: Table(spark, f"{output}/quarantine").replace(
            invalid_requests.coalesce(1)
        ),
    )
    return lines.distinct()


def _load_parsed_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and collect them to the driver; they are configuration and do not grow with report volume."""
    parsed = parse_requests(requests)
    return create_local_df(
        requests.sparkSession,
        [row.asDict(True).values() for row in parsed.collect()],
        parsed.schema,
    )


def _match_reports(requests: DataFrame, paths: Column, reports: DataFrame) -> DataFrame:
    """Match reports to requests, parsing only the requested `paths`. Duplicate reports yield duplicate matches."""
    requested_paths = {
        path for [row_paths] in requests.select(paths).collect() for path in row_paths
    }
    parsed = filter_valid_reports(
        parse_values(repartition_small_scan(reports), requested_paths)
    )
    return match_requests(
        parsed.select("report_id", searchable_values().alias("values")), requests
    )


def search_reports_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches over all reports in one pass.

    Returns one row per valid request and report that satisfies all its conditions. A condition is satisfied if any
    value at its path matches.
    """
    return search(
        load(spark, data_dir, "export_requests"), load(spark, data_dir, "reports")
    )


def export_request_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the delimited files defined by the saved requests.

    Returns one row per matching report for each request that specifies columns, with the `line` that was written.
    """
    requests = load(spark, data_dir, "export_requests")
    reports = load(spark, data_dir, "reports")
    return export_delimited(requests, reports, output or new_scratch_path(spark))
