"""Jobs that validate, split and recover raw responses from the report service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.fields import get_field_paths
from wipeledger.functions.times import month_start
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.records import report_field
from wipeledger.session import materialize, new_scratch_path
from wipeledger.sinks.tables import KeyedTable, Table
from wipeledger.sources.responses import (
    ORIGIN,
    explode_reports,
    parse_responses,
    rejected_responses,
    require_no_rejects,
)
from wipeledger.sources.tables import load


def get_quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that accumulates rejected responses across runs, one row per `response_id`."""
    return KeyedTable(spark, path, ["response_id"], month_start(F.col("fetched_at")))


def classify_responses(
    responses: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Return each response's outcome and report count, and upsert rejects into `output/quarantine`.

    With `strict`, any rejected response raises `InputError` and nothing is written.
    """
    classified = materialize(
        parse_responses(responses, wanted=()).withColumn("reports", F.size("reports"))
    )
    if strict:
        require_no_rejects(classified)
    get_quarantine_table(responses.sparkSession, f"{output}/quarantine").upsert(
        rejected_responses(classified)
    )
    return classified.select("response_id", "control_id", "outcome", "reports")


def split_into_reports(responses: DataFrame, output: str) -> DataFrame:
    """Write one row per report in the usable responses, with its source metadata and XML, to `output/reports`."""
    field_paths = get_field_paths(
        "document_id", "comments", "erasure_state", "disk_type"
    )
    report = F.col("report")
    reports = explode_reports(
        parse_responses(responses, field_paths, keep_xml=True)
    ).select(
        *ORIGIN,
        "report_no",
        report_field(report, "document_id"),
        report_field(report, "comments"),
        F.size(report["erasure"]).alias("erasures"),
        F.size(report["disk"]).alias("disks"),
        report["xml"].alias("report_xml"),
    )
    stored = Table(responses.sparkSession, f"{output}/reports").replace(reports).read()
    return stored.drop("control_id", "fetched_at", "report_xml")


def recover_reports(responses: DataFrame, output: str) -> DataFrame:
    """Write the complete reports that precede the parse error in each malformed response to `output/reports`.

    `delivered_elsewhere` indicates whether a usable response contains the same document.
    """
    parsed = parse_responses(
        responses, get_field_paths("document_id", "erasure_state"), salvage=True
    )
    response_reports = materialize(parsed.select(*ORIGIN, "reports", "salvaged"))
    report = F.col("report")
    document_id = report_field(report, "document_id")
    recovered = explode_reports(response_reports, "salvaged").select(
        *ORIGIN,
        "report_no",
        document_id,
        F.size(report["erasure"]).alias("erasures"),
        report["xml"].alias("report_xml"),
    )
    delivered = (
        explode_reports(response_reports)
        .select(document_id)
        .distinct()
        .withColumn("delivered_elsewhere", F.lit(True))
    )
    flagged = join_skewed(
        recovered,
        delivered,
        ["document_id"],
        "left",
        spread_by=["response_id", "report_no"],
    )
    table = Table(responses.sparkSession, f"{output}/reports").replace(
        flagged.fillna({"delivered_elsewhere": False})
    )
    return table.read().select(
        "response_id", "report_no", "document_id", "erasures", "delivered_elsewhere"
    )


def triage_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Classify raw responses as usable, empty, failed or malformed, and quarantine rejects for auditing.

    Returns one row per response, with its `outcome` and report count.
    """
    return classify_responses(
        load(spark, data_dir, "api_responses"),
        output or new_scratch_path(spark),
        strict,
    )


def scan_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split usable responses into reports that can be stored and processed independently.

    Returns one row per report, numbered within its response. Only direct children of the XML root count as reports.
    """
    return split_into_reports(
        load(spark, data_dir, "api_responses"), output or new_scratch_path(spark)
    )


def salvage_broken_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover complete reports from truncated or corrupt responses, and flag whether each was delivered elsewhere.

    Returns one row per recovered report.
    """
    return recover_reports(
        load(spark, data_dir, "api_responses"), output or new_scratch_path(spark)
    )
