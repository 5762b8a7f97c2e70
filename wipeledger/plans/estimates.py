"""Approximate queries using mergeable sketches, for cases where exact results do not justify a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.fields import FIELD_PATHS, get_field_paths
from wipeledger.functions.times import month_start
from wipeledger.operators.bloom import build_bloom_filter, probe_bloom_filter
from wipeledger.operators.records import explode_fields
from wipeledger.session import new_scratch_path, get_parallelism
from wipeledger.sinks.tables import Table
from wipeledger.sources.archive import view
from wipeledger.sources.reports import extract_report_fields, parse_distinct_reports
from wipeledger.sources.tables import load

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

IDENTIFIER_COLUMNS = [
    "target_serial",
    "disk_serial",
    "imei",
    "system_serial",
    "battery_serial",
]
# The sketch's count error is at most about 0.01 percent of the rows. A 0.075 percent threshold therefore
# includes every value with a frequency of at least 0.1 percent, and none below 0.05 percent.
FREQUENT_SHARE = 0.00075
MAX_TRACKED_VALUES = 20_000
MAX_REPORTED_VALUES = 2000


def approx_distinct_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable HyperLogLog sketches and use them to estimate distinct devices per location and month.

    Returns one row per group in each `scope`: `location_month`, `location`, `month` and `all`. The error is about 1
    percent.
    """
    records = view(
        load(spark, data_dir, "erasure_records"), "r_location", "started", "serial"
    )
    sketches = (
        records.dropna(subset=["started", "serial"])
        .groupBy("r_location", month_start(F.col("started")).alias("month"))
        .agg(F.hll_sketch_agg("serial", REGISTER_BITS).alias("sketch"))
    )
    return estimate_distinct_serials(
        Table(spark, f"{output or new_scratch_path(spark)}/sketches")
        .replace(sketches)
        .read()
    )


def estimate_distinct_serials(sketches: DataFrame) -> DataFrame:
    """Estimate distinct serials over a cube of location and month, using only the stored sketches."""
    scope = F.get(
        F.lit(["location_month", "location", "month", "all"]),
        F.grouping_id().cast("int"),
    )
    distinct_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    totals = sketches.cube("r_location", "month").agg(
        scope.alias("scope"), distinct_count.alias("serials")
    )
    return totals.select("scope", "r_location", "month", "serials")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 durations of successful erasures for dashboards, without a full sort.

    Returns one row per location and standard. Reloaded rows are not deduplicated, which avoids a shuffle.
    """
    group_columns = ["r_location", "erasure_standard_name"]
    percentiles = (50, 95, 99)
    records = view(
        load(spark, data_dir, "erasure_records"), *group_columns, "passed", "seconds"
    )
    quantiles = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    successful_erasures = records.filter("passed").dropna(subset=["seconds"])
    return successful_erasures.groupBy(*group_columns).agg(
        F.count("*").alias("erasures"), *quantile_columns
    )


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find default and cloned identifiers, which appear on too many records to belong to one device.

    Returns one row per identifier column and value making up roughly 0.1 percent or more of its non-null values.
    Reloaded rows are not deduplicated.
    """
    values = (
        load(spark, data_dir, "erasure_records")
        .unpivot([], IDENTIFIER_COLUMNS, "field", "value")
        .dropna()
    )
    sketch = F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES})").alias(
        "sketch"
    )
    # Merge sketches in two stages so that no single task receives one from every input split.
    bucket = (F.spark_partition_id() % get_parallelism(spark)).alias("lane")
    partial_sketches = (
        values.select("*", bucket)
        .groupBy("field", "lane")
        .agg(sketch, F.count("*").alias("total"))
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}), {MAX_REPORTED_VALUES})"
    )
    merged = partial_sketches.groupBy("field").agg(
        top_k.alias("top"), F.sum("total").alias("total")
    )
    candidates = merged.select(
        "field", F.inline("top").alias("value", "occurrences"), "total"
    )
    return candidates.filter(F.col("occurrences") >= F.col("total") * FREQUENT_SHARE)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each report field to distinguish identifiers, codes and constants.

    Returns one row per path; `filled` is the exact non-null count.
    """
    fields = explode_fields(
        parse_distinct_reports(load(spark, data_dir, "reports")).select("report")
    )
    distinct_count = F.hll_sketch_estimate(F.hll_sketch_agg("value", REGISTER_BITS))
    return fields.groupBy("path").agg(
        F.count("value").alias("filled"), distinct_count.alias("distinct_values")
    )


def approx_known_serials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify devices as new or possibly returning, using a stored Bloom filter instead of joining the archive.

    Returns one row per reported serial. `maybe_known` has no false negatives.
    """
    archived = view(load(spark, data_dir, "erasure_records"), "serial").dropna()
    bloom_table = Table(
        spark, f"{output or new_scratch_path(spark)}/known_serials"
    ).replace(build_bloom_filter(archived, "serial"))
    return screen_serials(load(spark, data_dir, "reports"), bloom_table.read())


def screen_serials(reports: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count erasures per reported serial and add `maybe_known`, using only the stored Bloom filter."""
    erasures = extract_report_fields(reports, get_field_paths("target_serial")).select(
        F.explode("report.erasure").alias("erasure")
    )
    serials = view(
        erasures.select(
            F.col("erasure")[FIELD_PATHS["target_serial"]].alias("target_serial")
        ),
        "serial",
    )
    erasure_counts = (
        serials.dropna().groupBy("serial").agg(F.count("*").alias("erasures"))
    )
    return probe_bloom_filter(erasure_counts, "serial", bloom_filter, "maybe_known")
