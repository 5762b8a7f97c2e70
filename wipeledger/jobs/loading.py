"""Jobs that load reports, service responses and legacy exports into persistent tables."""

from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.fields import (
    FIELD_PATHS,
    count_non_null_fields,
    fingerprint,
    select_fields,
)
from wipeledger.functions.times import month_start, timestamp_ntz_literal
from wipeledger.jobs.responses import get_quarantine_table
from wipeledger.operators.dedup import keep_first, deduplicate_locally
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.layout import cluster_by_range, repartition_small_scan
from wipeledger.operators.records import explode_records, report_field
from wipeledger.operators.search import SITE_PATHS
from wipeledger.operators.wide import widen
from wipeledger.session import materialize, new_scratch_path, run_concurrently
from wipeledger.sinks.tables import KeyedTable, Table
from wipeledger.sources.archive import SITE_COLUMNS, alias_columns_by_path
from wipeledger.sources.raw_files import find_incomplete_files, parse_raw_units
from wipeledger.sources.reports import (
    deduplicate_reports,
    parse_reports,
    parse_distinct_reports,
)
from wipeledger.sources.responses import (
    explode_reports,
    parse_responses,
    rejected_responses,
)
from wipeledger.sources.tables import load

RECORD_POSITION_COLUMNS = ["response_id", "report_no", "erasure_no"]
RECORD_LINEAGE_COLUMNS = ["fetched_at", *RECORD_POSITION_COLUMNS]


class ReportStore:
    """Reports partitioned by day and sorted by site, so that a query for one site can skip other sites' data."""

    def __init__(self, spark: SparkSession, path: str):
        self.reports = Table(spark, f"{path}/reports", partition_by=["report_day"])
        self.quarantine = Table(spark, f"{path}/quarantine")

    def land(self, reports: DataFrame) -> Self:
        """Append new reports, quarantining documents that are not well-formed reports.

        Duplicates share the same day, site and id, so a single shuffle both clusters and deduplicates the reports.
        """
        new_reports = self.quarantine.unseen(
            self.reports.unseen(repartition_small_scan(reports), "report_id"),
            "report_id",
        )
        validated = materialize(
            parse_reports(
                deduplicate_locally(new_reports, "report_id"), SITE_PATHS
            ).select(
                *reports.columns,
                F.coalesce("fault", F.lit("stored")).alias("status"),
                F.col("report_date").cast("date").alias("report_day"),
                *[report_field(F.col("report"), name) for name in SITE_COLUMNS],
            )
        )
        is_valid = F.col("status") == "stored"
        cluster_columns = ["report_day", *SITE_COLUMNS, "report_id"]
        run_concurrently(
            reports.sparkSession,
            lambda: self.reports.append(
                cluster_by_range(
                    validated.filter(is_valid), *cluster_columns
                ).dropDuplicates(cluster_columns)
            ),
            lambda: self.quarantine.append(
                deduplicate_reports(validated.filter(~is_valid))
            ),
        )
        return self

    def pull(self, location: str, place: str, since: datetime) -> DataFrame:
        """Return one site's stored reports dated at or after `since`."""
        is_recent = (F.col("report_day") >= since.date()) & (
            F.col("report_date") >= timestamp_ntz_literal(since)
        )
        return self.reports.read().filter(
            is_recent & (F.col("r_location") == location) & (F.col("r_place") == place)
        )

    def inventory(self) -> DataFrame:
        """Return one row per landed report, whether stored or quarantined."""
        all_reports = self.reports.read().unionByName(self.quarantine.read())
        return all_reports.select(
            "report_id",
            "status",
            "report_day",
            *SITE_COLUMNS,
            F.length("report_xml").alias("xml_length"),
        )


class RecordLoader:
    """Loads overlapping responses into a deduplicated table of erasure records.

    A run marks its responses as loaded only after all other writes complete, and every earlier
    step is idempotent, so an interrupted load can be resumed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = KeyedTable(spark, f"{path}/records", ["fingerprint"])
        self.bad_responses = get_quarantine_table(spark, f"{path}/quarantine/responses")
        month = month_start(F.col("fetched_at"))
        self.without_id = KeyedTable(
            spark, f"{path}/quarantine/records", RECORD_POSITION_COLUMNS, month
        )
        self.progress = Table(spark, f"{path}/progress")

    def catch_up(self, responses: DataFrame) -> Self:
        """Load responses not yet marked as loaded, in one batch per calendar month, oldest first."""
        fetched_at = F.col("fetched_at")
        pending = materialize(
            self.progress.unseen(
                responses.select("response_id", "fetched_at"), "response_id"
            )
        )
        month_ranges = (
            pending.groupBy(month_start(fetched_at))
            .agg(F.min(fetched_at), F.max(fetched_at))
            .collect()
        )
        has_history = self.progress.exists()
        for _, start, end in sorted(month_ranges):
            in_range = fetched_at.between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
            batch = responses.filter(in_range)
            self._load(
                self.progress.unseen(batch, "response_id") if has_history else batch
            )
            self.progress.append(pending.filter(in_range))
        if not self.records.exists():
            self._load(responses.limit(0))
        return self

    def _load(self, responses: DataFrame) -> None:
        parsed = materialize(parse_responses(responses))
        records = explode_records(explode_reports(parsed)).select(
            "*", *select_fields(F.col("fields"), "document_id")
        )
        valid_records = records.dropna(subset=["document_id"]).withColumn(
            "fingerprint", fingerprint(F.col("fields"))
        )
        earliest_records = keep_first(
            valid_records, ["fingerprint"], RECORD_LINEAGE_COLUMNS
        )
        run_concurrently(
            responses.sparkSession,
            lambda: self._store(earliest_records),
            lambda: self.bad_responses.upsert(rejected_responses(parsed)),
            lambda: self.without_id.upsert(
                records.filter(F.col("document_id").isNull())
            ),
        )

    def _store(self, records: DataFrame) -> None:
        """Append new records, and update the lineage of stored ones if a late response has an earlier occurrence."""
        if not self.records.exists():
            self.records.append(records)
            return
        records = materialize(records)
        lineage = F.struct(*RECORD_LINEAGE_COLUMNS)
        existing = self.records.matching(records).select(
            "fingerprint", lineage.alias("held_origin")
        )
        joined = join_skewed(
            records,
            existing,
            ["fingerprint"],
            "left",
            spread_by=RECORD_POSITION_COLUMNS,
        )
        self.records.append(joined.filter(F.isnull("held_origin")).drop("held_origin"))
        self.records.upsert(
            joined.filter(lineage < F.col("held_origin")).drop("held_origin")
        )


def import_raw_files(files: DataFrame, output: str) -> DataFrame:
    """Write the files' complete units to `output/units`, and return one row per unit and field.

    Files that are empty or end in a truncated unit are listed in `output/incomplete_files`.
    """
    spark = files.sparkSession
    units_table, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/units").replace(parse_raw_units(files)),
        lambda: Table(spark, f"{output}/incomplete_files").replace(
            find_incomplete_files(files)
        ),
    )
    return units_table.read().select(
        "file_id", "unit_no", F.explode("fields").alias("path", "value"), "exported_at"
    )


def union_sources(
    archive: DataFrame, raw_files: DataFrame, reports: DataFrame, output: str
) -> DataFrame:
    """Write the records of all three sources to `output/records`, every field under its path.

    The archive's usual paths are columns; any other field is in the map `other_fields`.
    """

    def build_lineage_columns(
        source: str, source_id: str, item_no: Column
    ) -> list[Column]:
        return [
            F.lit(source).alias("source"),
            F.col(source_id).alias("source_id"),
            item_no.alias("item_no"),
        ]

    archive_records = repartition_small_scan(archive, "record_id").select(
        *build_lineage_columns("archive", "record_id", F.lit(1)),
        *alias_columns_by_path(),
    )
    raw_records = parse_raw_units(raw_files).select(
        *build_lineage_columns("raw_file", "file_id", F.col("unit_no")), "fields"
    )
    records = explode_records(parse_distinct_reports(reports))
    report_records = records.select(
        *build_lineage_columns("report", "report_id", F.col("erasure_no")), "fields"
    )
    all_records = archive_records.unionByName(
        widen(raw_records.unionByName(report_records), list(FIELD_PATHS.values()))
    )
    return Table(archive.sparkSession, f"{output}/records").replace(all_records).read()


def land_reports_by_site_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store incoming reports by day and site for efficient per-site reads, and quarantine invalid ones.

    Returns one row per report id in the store. Its `status` is `stored`, `empty`, `malformed` or `not_a_report`.
    """
    return (
        ReportStore(spark, output or new_scratch_path(spark))
        .land(load(spark, data_dir, "reports"))
        .inventory()
    )


def load_records_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append records from new responses to a persistent table, skipping those already loaded.

    Returns one row per stored record, with the lineage of its first occurrence. An edited document adds records but
    never deletes any.
    """
    loader = RecordLoader(spark, output or new_scratch_path(spark)).catch_up(
        load(spark, data_dir, "api_responses")
    )
    fields = F.col("fields")
    return loader.records.read().select(
        *RECORD_POSITION_COLUMNS,
        "fetched_at",
        *select_fields(fields, "document_id", "target_serial", "erasure_state"),
        count_non_null_fields(fields).alias("filled_fields"),
    )


def import_raw_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover the data in legacy raw exports, which are not well-formed XML.

    Returns one row per file, unit and field. `None` is parsed as an empty field and `nan` as a missing one.
    """
    return import_raw_files(
        load(spark, data_dir, "raw_export_files"), output or new_scratch_path(spark)
    )


def union_record_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union all erasure records from the archive, legacy raw exports and reports into one table.

    Returns one row per record, with its `source` and a few key fields. Records are not deduplicated.
    """
    sources = [
        load(spark, data_dir, table)
        for table in ("erasure_records", "raw_export_files", "reports")
    ]
    standard_fields = [
        "document_id",
        "target_serial",
        "erasure_state",
        "disk_capacity",
        "r_location",
    ]
    extra_paths = [
        "hardware.system.market_name",
        "hardware.system.wifi_mac",
        "user_data.fields.imei_2",
    ]
    return union_sources(*sources, output or new_scratch_path(spark)).select(
        "source",
        "source_id",
        "item_no",
        *[F.col(f"`{FIELD_PATHS[name]}`").alias(name) for name in standard_fields],
        *[
            F.col("other_fields")[path].alias(path.rpartition(".")[2])
            for path in extra_paths
        ],
    )
