"""Device lifecycle by serial: status, holds, history and returns.

The data is heavily skewed toward the placeholder serial, so these queries avoid standard windows
partitioned by serial.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.fields import FIELD_PATHS, get_field_paths
from wipeledger.functions.times import SECONDS_PER_DAY, seconds_between, utc_time
from wipeledger.functions.values import strip_imei_marker, is_placeholder
from wipeledger.operators.layout import explode_numbered
from wipeledger.operators.sequences import (
    as_of_join,
    lead_non_null,
    lag_non_null,
    row_index,
    key_row_count,
    with_window_measures,
)
from wipeledger.session import new_scratch_path
from wipeledger.sinks.tables import Table
from wipeledger.sources.archive import SITE_COLUMNS, get_serial_attempts, view
from wipeledger.sources.reports import extract_report_fields
from wipeledger.sources.tables import load

SERIAL_KEY = ["serial"]
TIME_ORDER = ["erased_at", "record_id"]


def device_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the current erasure status of each serial.

    Returns one row per serial with its latest attempt by erasure time and totals over all attempts. Ties go to
    the highest record id.
    """
    detail_columns = ["document_id", "model", *SITE_COLUMNS]
    attempts = get_serial_attempts(
        load(spark, data_dir, "erasure_records"), "result", *detail_columns
    )
    attempt_struct = F.struct(
        "record_id", "result", F.col("erased_at").alias("last_at"), *detail_columns
    )
    serials = attempts.groupBy("serial").agg(
        F.max_by(attempt_struct, F.struct(*TIME_ORDER)).alias("latest"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("result") == "Pass").alias("passes"),
        F.min("erased_at").alias("first_at"),
    )
    return serials.select("serial", "latest.*", "attempts", "passes", "first_at")


def devices_on_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices to block from release because their latest record shows an owner lock, MDM enrollment or failure.

    Returns one row per such serial, with the first applicable `reason` in that order. `blocked_attempts` and
    `held_since` cover the records after its last record with no hold reason.
    """
    records = load(spark, data_dir, "erasure_records")
    reason = (
        F.when(F.col("find_my_iphone") == "On", "owner_lock")
        .when(F.col("mdm_status") == "Enrolled", "managed")
        .when(~F.col("passed"), "failed")
    )
    attempts = get_serial_attempts(
        records, "find_my_iphone", "mdm_status", "passed", "r_location"
    ).select("serial", *TIME_ORDER, reason.alias("reason"), "r_location")
    flagged = with_window_measures(
        attempts,
        SERIAL_KEY,
        TIME_ORDER,
        cleared=lead_non_null(F.when(F.isnull("reason"), True)),
    )
    holds = (
        flagged.filter(F.isnotnull("reason") & F.isnull("cleared"))
        .groupBy("serial")
        .agg(
            F.max_by(
                F.struct("record_id", "reason", "r_location"), F.struct(*TIME_ORDER)
            ).alias("last"),
            F.count("*").alias("blocked_attempts"),
            F.min("erased_at").alias("held_since"),
        )
    )
    return holds.select("serial", "last.*", "blocked_attempts", "held_since")


def build_result_periods(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of result and location per serial. Only the current period has a null `valid_to`."""
    state = F.struct("result", "r_location")
    attempts = get_serial_attempts(records, "result", "r_location")
    with_previous = with_window_measures(
        attempts,
        SERIAL_KEY,
        TIME_ORDER,
        before=lag_non_null(state),
        place=row_index(),
        total=key_row_count(),
    )
    period_starts = with_previous.filter(~state.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    periods = with_window_measures(
        period_starts,
        SERIAL_KEY,
        ["place"],
        earlier=row_index(),
        next=lead_non_null(F.struct("erased_at", "place")),
    )
    return periods.select(
        "serial",
        (F.col("earlier") + 1).alias("period_no"),
        "result",
        "r_location",
        F.col("erased_at").alias("valid_from"),
        F.col("next.erased_at").alias("valid_to"),
        (F.coalesce("next.place", "total") - F.col("place")).alias("records"),
    )


def device_result_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each serial's result and location history for point-in-time queries.

    Returns one row per serial and period of unchanged result and location. A period ends when the next begins.
    """
    history = Table(spark, f"{output or new_scratch_path(spark)}/history")
    return history.replace(
        build_result_periods(load(spark, data_dir, "erasure_records"))
    ).read()


def returned_device_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how erased devices move between locations before being erased again.

    Returns one row per location pair. A device return is a pass whose serial's next attempt is at least a day later.
    Placeholder and "N/A" serials are excluded because they do not identify a single device.
    """
    serial = F.col("serial")
    attempts = get_serial_attempts(
        load(spark, data_dir, "erasure_records"), "passed", "r_location"
    )
    device_attempts = attempts.filter((serial != "N/A") & ~is_placeholder(serial))
    with_previous = with_window_measures(
        device_attempts,
        SERIAL_KEY,
        TIME_ORDER,
        before=lag_non_null(F.struct("passed", "erased_at", "r_location")),
    )
    gap_seconds = seconds_between(F.col("before.erased_at"), F.col("erased_at"))
    return (
        with_previous.filter(F.col("before.passed") & (gap_seconds >= SECONDS_PER_DAY))
        .groupBy(
            F.col("before.r_location").alias("from_location"),
            F.col("r_location").alias("to_location"),
        )
        .agg(
            F.count("*").alias("returns"),
            F.count_distinct(serial).alias("serials"),
            (F.avg(gap_seconds) / SECONDS_PER_DAY).alias("mean_days"),
        )
    )


def prior_erasure_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the previous erasure and its outcome for each newly reported device.

    Returns one row per reported erasure, with the latest strictly earlier archive record for its serial, if any.
    """
    reports = extract_report_fields(
        load(spark, data_dir, "reports"),
        get_field_paths("target_serial", "erasure_timestamp"),
    )
    erasure = F.col("erasure")
    reported = explode_numbered(
        reports, F.col("report.erasure"), "erasure_no", "erasure"
    ).select(
        F.col("report_id").alias("id"),
        "erasure_no",
        strip_imei_marker(erasure[FIELD_PATHS["target_serial"]]).alias("serial"),
        utc_time(erasure[FIELD_PATHS["erasure_timestamp"]]).alias("erased_at"),
    )
    records = load(spark, data_dir, "erasure_records").withColumnRenamed(
        "record_id", "id"
    )
    archived = view(records, "id", "serial", "erased_at", "erasure_state", "r_location")
    return as_of_join(reported, archived, "serial", "erased_at", "id").select(
        F.col("id").alias("report_id"),
        "erasure_no",
        "serial",
        "erased_at",
        F.col("match.id").alias("prior_record_id"),
        F.col("match.erased_at").alias("prior_at"),
        F.col("match.erasure_state").alias("prior_state"),
        F.col("match.r_location").alias("prior_location"),
    )
