"""Registry of all queries that run on a folder of input tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from wipeledger.jobs import (
    archive,
    checked_export,
    control_jobs,
    exports,
    loading,
    response_archive,
    responses,
    saved_requests,
    schedule,
    unit_folder,
)
from wipeledger.models import (
    battery_grades,
    durations,
    failure_groups,
    failure_risk,
    station_speed,
)
from wipeledger.plans import (
    batteries,
    coverage,
    devices,
    estimates,
    pulls,
    record_audits,
    report_audits,
    report_fields,
    report_schema,
    sites,
    swapped_parts,
    workstations,
)
from wipeledger.streaming import alerts, reports, totals

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        archive.clean_record_archive,
        archive.type_archived_erasures,
        archive.merge_revised_documents,
        control_jobs.parse_job_controls,
        control_jobs.search_reports_since,
        control_jobs.run_control_jobs,
        control_jobs.export_responses_by_control,
        schedule.run_scheduled_exports,
        checked_export.export_checked_records,
        response_archive.archive_landed_responses,
        exports.export_unit_files,
        exports.export_raw_files,
        exports.convert_raw_files_to_units,
        exports.rebuild_units_from_archive,
        loading.land_reports_by_site_day,
        loading.load_records_incrementally,
        loading.import_raw_export_files,
        loading.union_record_sources,
        responses.triage_responses,
        responses.scan_report_files,
        responses.salvage_broken_responses,
        saved_requests.search_reports_by_request,
        saved_requests.export_request_csv,
        unit_folder.validate_unit_files,
        unit_folder.compact_unit_folder,
        unit_folder.upsert_unit_folder,
        batteries.battery_health_by_model,
        batteries.fit_battery_wear,
        coverage.unserved_sites,
        coverage.suggest_control_bounds,
        devices.device_latest_status,
        devices.devices_on_hold,
        devices.device_result_history,
        devices.returned_device_flows,
        devices.prior_erasure_lookup,
        estimates.approx_distinct_devices,
        estimates.approx_duration_quantiles,
        estimates.approx_frequent_identifiers,
        estimates.approx_field_cardinality,
        estimates.approx_known_serials,
        pulls.preview_first_records,
        pulls.repull_overlap,
        pulls.pull_outages,
        pulls.report_arrival_lag,
        record_audits.audit_device_identifiers,
        record_audits.audit_erasure_timing,
        record_audits.audit_sample_by_site,
        record_audits.overwritten_units,
        record_audits.reconcile_units_with_archive,
        report_audits.unerased_disks,
        report_audits.audit_unit_inputs,
        report_audits.document_revision_changes,
        report_audits.verify_report_signatures,
        report_fields.normalise_node_names,
        report_fields.flatten_report_fields,
        report_fields.build_erasure_records,
        report_fields.build_wide_records,
        report_fields.match_erasure_disks,
        report_fields.truncate_user_fields,
        report_schema.shadowed_field_values,
        report_schema.discover_record_columns,
        report_schema.field_drift_by_version,
        report_schema.installed_program_counts,
        sites.site_daily_results,
        sites.region_result_rollup,
        sites.top_failure_reasons,
        sites.first_pass_yield,
        sites.duration_percentiles,
        swapped_parts.device_identity_groups,
        swapped_parts.trace_swapped_parts,
        workstations.workstation_sessions,
        workstations.workstation_peak_load,
        workstations.failure_rate_alerts,
        battery_grades.cluster_battery_grades,
        durations.predict_erasure_duration,
        durations.flag_suspicious_erasures,
        failure_groups.group_failure_messages,
        failure_risk.predict_erasure_failure,
        station_speed.station_speed_effects,
        alerts.stream_failure_streaks,
        alerts.stream_overdue_retries,
        reports.stream_report_records,
        reports.stream_document_register,
        reports.stream_route_reports,
        totals.stream_unit_upserts,
        totals.stream_response_health,
        totals.stream_site_hourly_results,
    )
}


def load_equivalent_sql(query: Query) -> str | None:
    """Load the query's equivalent DuckDB SQL from the `.sql` file next to its module, or return None if there is none.

    Each file may use the views defined in `sources/archive_views.sql`.
    """
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    views_sql = (resources.files("wipeledger.sources") / "archive_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
