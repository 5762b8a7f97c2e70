"""Throughput, yield, failure and duration metrics for site operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.values import normalize_failure_message, is_pass
from wipeledger.operators.percentiles import percentile, rank_values
from wipeledger.operators.sequences import Sum, row_index, with_window_measures
from wipeledger.session import materialize, new_scratch_path
from wipeledger.sinks.tables import Table
from wipeledger.sources.archive import (
    SITE_COLUMNS,
    deduplicate_erasures,
    get_serial_attempts,
    get_timed_passes,
)
from wipeledger.sources.tables import load

TOP_REASONS = 3


def site_daily_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily erasure counts and pass rates by site, and overwrite those days' table partitions.

    Returns one row per site and local start date; the date is null if it cannot be parsed. Records without a
    document ID are excluded.
    """
    records = load(spark, data_dir, "erasure_records").dropna(subset=["document_id"])
    erasures = deduplicate_erasures(
        records, *SITE_COLUMNS, "started", "passed", "serial", "r_workstation"
    )
    pass_count = F.count_if("passed")
    summary = materialize(
        erasures.groupBy(*SITE_COLUMNS, F.col("started").cast("date").alias("day")).agg(
            F.count("*").alias("erasures"),
            pass_count.alias("passed"),
            (F.count("*") - pass_count).alias("failed"),
            (pass_count / F.count("*")).alias("pass_rate"),
            F.count_distinct("serial").alias("serials"),
            F.count_distinct("r_workstation").alias("workstations"),
        )
    )
    path = f"{output or new_scratch_path(spark)}/site_days"
    Table(
        spark, path, partition_by=["day"], cluster_by=SITE_COLUMNS
    ).replace_partitions(summary)
    return summary


def region_result_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up erasure totals at every level of the organisation.

    Returns one row per place (`level` 4), location, country and region, plus a grand total (`level` 0).
    `erased_gb` includes only successful erasures.
    """
    hierarchy = ["r_region", "r_country", *SITE_COLUMNS]
    records = load(spark, data_dir, "erasure_records")
    erasures = deduplicate_erasures(
        records, *hierarchy, "document_id", "passed", "capacity_bytes"
    )
    erased_bytes = F.sum(
        F.when(F.col("passed"), F.col("capacity_bytes").cast("decimal(28,0)"))
    )
    totals = erasures.rollup(*hierarchy).agg(
        (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level"),
        F.count("*").alias("erasures"),
        F.count_if("passed").alias("passed"),
        F.count_distinct("document_id").alias("documents"),
        F.coalesce(erased_bytes.cast("double") / 1e9, F.lit(0.0)).alias("erased_gb"),
    )
    return totals.select(
        "level", *hierarchy, "erasures", "passed", "documents", "erased_gb"
    )


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent failure reasons for each model.

    Returns up to three rows per manufacturer and model. Messages that differ only in numbers, case or whitespace
    are grouped as one reason.
    """
    model_cols = ["manufacturer", "model"]
    failures = load(spark, data_dir, "erasure_records").filter(
        ~is_pass(F.col("erasure_state"))
    )
    reason = F.coalesce(
        normalize_failure_message(F.col("failure_message")), F.lit("(none)")
    ).alias("reason")
    reason_counts = (
        deduplicate_erasures(failures, *model_cols, "failure_message")
        .groupBy(*model_cols, reason)
        .agg(F.count("*").alias("failures"), (-F.count("*")).alias("rarity"))
    )
    total_failures = Sum(F.col("failures"), whole_key=True)
    ranked = with_window_measures(
        reason_counts,
        model_cols,
        ["rarity", "reason"],
        ahead=row_index(),
        total=total_failures,
    )
    return ranked.filter(F.col("ahead") < TOP_REASONS).select(
        *model_cols,
        (F.col("ahead") + 1).cast("int").alias("rank"),
        "reason",
        "failures",
        (F.col("failures") / F.col("total")).alias("share"),
    )


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pass yield to measure rework at each site.

    Returns one row per site, counting serials that passed on the first attempt, passed later at any site, or never
    passed. Each serial is attributed to the site of its first attempt.
    """
    attempts = get_serial_attempts(
        load(spark, data_dir, "erasure_records"), *SITE_COLUMNS, "passed"
    )
    indexed_attempts = with_window_measures(
        attempts, ["serial"], ["erased_at", "record_id"], earlier=row_index()
    )
    serials = indexed_attempts.groupBy("serial").agg(
        F.min_by(F.struct(*SITE_COLUMNS), "earlier").alias("site"),
        F.min(F.when(F.col("passed"), F.col("earlier") + 1)).alias("needed"),
    )
    attempts_to_pass = F.col("needed")
    return (
        serials.select("site.*", attempts_to_pass)
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.count("*").alias("serials"),
            F.count_if(attempts_to_pass == 1).alias("first_pass"),
            F.count_if(attempts_to_pass > 1).alias("later_pass"),
            F.count_if(attempts_to_pass.isNull()).alias("never_passed"),
            (F.count_if(attempts_to_pass == 1) / F.count("*")).alias("first_pass_rate"),
            F.avg(attempts_to_pass).alias("mean_attempts"),
        )
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles of successful erasures for capacity planning.

    Returns one row per standard, media type and capacity. Percentiles are observed durations and are never
    interpolated.
    """
    group_cols = ["erasure_standard_name", "target_type", "capacity_bytes"]
    durations = rank_values(
        get_timed_passes(load(spark, data_dir, "erasure_records"), *group_cols),
        group_cols,
        "seconds",
    )
    return durations.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("erasures"),
        (F.sum(F.col("seconds") * F.col("occurrences")) / F.sum("occurrences")).alias(
            "mean_seconds"
        ),
        *[
            percentile("seconds", percent).alias(f"p{percent}")
            for percent in (50, 90, 99)
        ],
        F.max("seconds").alias("max_seconds"),
    )
