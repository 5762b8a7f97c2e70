"""Streaming jobs that extract erasure records, maintain the document register and route incoming reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.fields import (
    count_non_null_fields,
    get_field_paths,
    select_fields,
)
from wipeledger.operators.records import explode_records, report_field
from wipeledger.operators.search import SITE_PATHS, SiteSearch
from wipeledger.sinks.tables import Table
from wipeledger.sources.archive import SITE_COLUMNS
from wipeledger.sources.controls import parse_controls
from wipeledger.sources.reports import (
    mark_rejects,
    parse_reports,
    rejection_reason,
    select_rejects,
)
from wipeledger.sources.tables import load
from wipeledger.streaming.runner import (
    AggregateJob,
    StreamJob,
    append_to_tables,
    cached,
    deduplicate_stream,
)


class RecordStream(StreamJob):
    """Appends each report's erasure records once and quarantines reports without a document ID."""

    source_table = "reports"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.records = Table(spark, f"{self.output}/records")
        self.quarantine = Table(spark, f"{self.output}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return mark_rejects(
            parse_reports(deduplicate_stream(stream, "report_id")), rejection_reason()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as reports:
            records = explode_records(
                reports.filter(F.isnull("reason")).drop("reason", "report_xml")
            )
            append_to_tables(
                reports,
                batch_id,
                {self.quarantine: select_rejects(reports), self.records: records},
            )

    def result(self) -> DataFrame:
        fields = F.col("fields")
        field_columns = select_fields(
            fields,
            "document_id",
            "target_serial",
            "erasure_state",
            "start_time",
            "disk_serial",
            *SITE_COLUMNS,
        )
        non_null_count = count_non_null_fields(fields).alias("filled_fields")
        return self.records.read().select(
            "report_id", "erasure_no", "report_date", *field_columns, non_null_count
        )


class DocumentRegister(AggregateJob):
    """Maintains one row per document, with its first and latest report."""

    source_table = "reports"
    table_name = "register"
    key = ("document_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        report = F.col("report")
        parsed = parse_reports(
            stream, get_field_paths("document_id", "erasure_state")
        ).select(
            "received_at",
            "report_id",
            report_field(report, "document_id"),
            F.size(report["erasure"]).alias("erasures"),
        )
        sort_key = F.struct("received_at", "report_id", "erasures")
        return (
            deduplicate_stream(parsed.dropna(subset=["document_id"]), "report_id")
            .groupBy("document_id")
            .agg(
                F.min(sort_key)["report_id"].alias("first_report_id"),
                F.min("received_at").alias("first_received_at"),
                F.max(sort_key)["report_id"].alias("latest_report_id"),
                F.max(sort_key)["erasures"].alias("latest_erasures"),
                F.count("*").alias("reports"),
            )
        )


class ReportRouter(StreamJob):
    """Appends each report to every matching job's partition; unmatched and invalid reports go to separate tables."""

    source_table = "reports"

    def __init__(self, controls: DataFrame, output: str | None = None):
        super().__init__(controls.sparkSession, output)
        self.search = SiteSearch(parse_controls(controls))
        self.routed = Table(
            self.spark,
            f"{self.output}/routed",
            partition_by=["control_id"],
            cluster_by=["report_id"],
        )
        self.unrouted = Table(self.spark, f"{self.output}/unrouted")
        self.quarantine = Table(self.spark, f"{self.output}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_reports(deduplicate_stream(stream, "report_id"), SITE_PATHS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumnRenamed("fault", "reason")) as reports:
            joined = self.search.match(reports.filter(F.isnull("reason")), "left")
            route = F.coalesce("mode", F.lit("unrouted"))
            valid_reports = joined.withColumn("route", route).drop(
                "report", "reason", "mode", "since"
            )
            outputs_by_table = {
                self.quarantine: select_rejects(reports),
                self.routed: valid_reports.filter(F.isnotnull("control_id")),
                self.unrouted: valid_reports.filter(F.isnull("control_id")),
            }
            append_to_tables(reports, batch_id, outputs_by_table)

    def result(self) -> DataFrame:
        reports = self.routed.read().unionByName(self.unrouted.read())
        return reports.select("report_id", "control_id", "route", "results_path")


def stream_report_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append erasure records from incoming reports, without duplicates.

    Returns one row per record from reports that have a document ID.
    """
    return RecordStream(spark, output).catch_up(data_dir)


def stream_document_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest report for each document.

    Returns one row per document, with its first and latest report by arrival time.
    """
    return DocumentRegister(spark, output).catch_up(data_dir)


def stream_route_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out a single report stream to all jobs, so they do not have to pull reports individually.

    Returns one row per report and matching job; unmatched reports have the route `unrouted`.
    """
    return ReportRouter(load(spark, data_dir, "job_controls"), output).catch_up(
        data_dir
    )
