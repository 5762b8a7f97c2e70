"""Workstation utilisation metrics and failure rate alerts.

Erasures are pre-aggregated into time buckets, so window partition sizes are bounded by the
time range regardless of how many erasures a workstation has.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipeledger.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from wipeledger.session import materialize
from wipeledger.sources.archive import deduplicate_erasures
from wipeledger.sources.tables import load

STATION_COLUMN = "r_workstation"
SESSION_GAP_SECONDS = 1800
MAX_ERASURE_SECONDS = 7 * SECONDS_PER_DAY
BASELINE_DAYS = 28
MIN_FAILURES = 3
MIN_BASELINE_ERASURES = 10
ALERT_FACTOR = 2


def _read_station_erasures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    erasures = deduplicate_erasures(
        load(spark, data_dir, "erasure_records"), STATION_COLUMN, "started", *columns
    )
    return erasures.dropna(subset=[STATION_COLUMN, "started"])


def workstation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize erasures by workstation and count the technicians in each session.

    Returns one row per session. A new session begins when consecutive start times are more than 30 minutes apart.
    """
    # Buckets are as wide as the session gap, so starts in the same bucket always belong to the same session.
    time_bucket = F.floor(
        seconds_between(timestamp_ntz_literal(datetime.min), F.col("started"))
        / SESSION_GAP_SECONDS
    )
    erasures = _read_station_erasures(spark, data_dir, "passed", "technician_name")
    bucket_stats = materialize(
        erasures.groupBy(
            STATION_COLUMN, time_bucket.alias("slot"), "technician_name"
        ).agg(
            F.min("started").alias("first_start"),
            F.max("started").alias("last_start"),
            F.count("*").alias("erasures"),
            F.count_if("passed").alias("passed"),
        )
    )
    start_bounds = [
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    ]
    window = Window.partitionBy(STATION_COLUMN).orderBy("slot")
    gap_seconds = seconds_between(
        F.lag("last_start").over(window), F.col("first_start")
    )
    sessions = (
        bucket_stats.groupBy(STATION_COLUMN, "slot")
        .agg(*start_bounds)
        .withColumn("opens", F.coalesce(gap_seconds > SESSION_GAP_SECONDS, F.lit(True)))
        .select(
            STATION_COLUMN,
            "slot",
            F.count_if("opens").over(window).cast("int").alias("session_no"),
        )
    )
    return (
        bucket_stats.join(sessions, [STATION_COLUMN, "slot"])
        .groupBy(STATION_COLUMN, "session_no")
        .agg(
            *start_bounds,
            F.sum("erasures").alias("erasures"),
            F.sum("passed").alias("passed"),
            F.count_distinct("technician_name").alias("technicians"),
        )
    )


def workstation_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak erasure concurrency and busy time for each workstation.

    Returns one row per workstation and day. An erasure counts towards every day it spans. Durations over seven days
    are treated as clock errors and excluded.
    """
    started = F.col("started")
    ended = F.col("ended")
    second = F.col("second")
    concurrency = F.col("running")
    has_valid_duration = seconds_between(started, ended).between(1, MAX_ERASURE_SECONDS)
    days = F.sequence(
        started.cast("date"), (ended - F.expr("INTERVAL 1 SECOND")).cast("date")
    )
    erasure_days = (
        _read_station_erasures(spark, data_dir, "ended")
        .filter(has_valid_duration)
        .withColumn("day", F.explode(days))
    )

    midnight = F.col("day").cast("timestamp_ntz")
    events = F.create_map(
        *[F.lit(1), F.greatest(seconds_between(midnight, started), F.lit(0))],
        *[F.lit(-1), F.least(seconds_between(midnight, ended), F.lit(SECONDS_PER_DAY))],
    )
    deltas = (
        erasure_days.select(
            STATION_COLUMN, "day", F.explode(events).alias("step", "second")
        )
        .groupBy(STATION_COLUMN, "day", second)
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
        )
    )
    window = Window.partitionBy(STATION_COLUMN, "day").orderBy(second)
    intervals = deltas.withColumns(
        {
            "running": F.sum("change").over(window),
            "length": F.zeroifnull(F.lead(second).over(window) - second),
        }
    )
    return intervals.groupBy(STATION_COLUMN, "day").agg(
        F.sum("starts").alias("erasures"),
        F.max(concurrency).alias("peak"),
        F.sum(F.when(concurrency > 0, F.col("length"))).alias("busy_seconds"),
        F.sum(concurrency * F.col("length")).alias("erasure_seconds"),
    )


def failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag potentially faulty workstations by their daily failure rate.

    Returns one row per workstation and day with at least three failures and more than twice the baseline failure
    rate. The baseline covers all workstations over the preceding 28 days.
    """
    daily_counts = materialize(
        _read_station_erasures(spark, data_dir, "passed")
        .groupBy(STATION_COLUMN, F.col("started").cast("date").alias("day"))
        .agg(
            F.count("*").alias("erasures"), F.count_if(~F.col("passed")).alias("failed")
        )
    )
    following_days = F.sequence(F.date_add("day", 1), F.date_add("day", BASELINE_DAYS))
    baselines = (
        daily_counts.groupBy("day")
        .agg(F.sum("erasures").alias("erasures"), F.sum("failed").alias("failed"))
        .withColumn("day", F.explode(following_days))
        .groupBy("day")
        .agg(
            F.sum("erasures").alias("base_erasures"),
            F.sum("failed").alias("base_failed"),
        )
    )
    erasures, failed, base_erasures, base_failed = map(
        F.col, ["erasures", "failed", "base_erasures", "base_failed"]
    )
    meets_min_counts = (failed >= MIN_FAILURES) & (
        base_erasures >= MIN_BASELINE_ERASURES
    )
    decimal_type = "decimal(19,0)"
    exceeds_threshold = (
        failed.cast(decimal_type) * base_erasures
        > (ALERT_FACTOR * base_failed).cast(decimal_type) * erasures
    )
    alerts = daily_counts.join(baselines, "day").filter(
        meets_min_counts & exceeds_threshold
    )
    rates = [
        (failed / erasures).alias("failure_rate"),
        (base_failed / base_erasures).alias("base_rate"),
    ]
    return alerts.select(
        STATION_COLUMN, "day", erasures, failed, base_erasures, base_failed, *rates
    )
