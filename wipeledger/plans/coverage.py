"""Export job coverage: sites with unexported reports, and date bounds that can be advanced."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.times import seconds_between
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.search import SITE_PATHS, SiteSearch
from wipeledger.session import materialize
from wipeledger.sources.controls import parse_controls
from wipeledger.sources.reports import extract_report_fields
from wipeledger.sources.tables import load

SITE_COLUMNS = ["report_location", "report_place"]


def unserved_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites with reports that no job exports.

    `similar_control_id` is the lowest valid control id whose site matches, ignoring case and surrounding spaces.
    If set, the cause is a spelling mismatch, a date bound or a missing date; otherwise the site has no job.
    """
    controls = materialize(parse_controls(load(spark, data_dir, "job_controls")))
    routed = SiteSearch(controls).match(
        extract_report_fields(load(spark, data_dir, "reports"), SITE_PATHS), "left"
    )
    unmatched_sites = (
        routed.filter(F.isnull("control_id"))
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.isnull("report_date")).alias("undated"),
            F.max("report_date").alias("newest_date"),
        )
    )
    valid_controls = controls.filter(F.col("status") == "valid")
    control_lookup = valid_controls.groupBy(_normalize_site()).agg(
        F.min("control_id").alias("similar_control_id")
    )
    return (
        unmatched_sites.select("*", _normalize_site())
        .join(control_lookup, "site", "left")
        .drop("site")
    )


def suggest_control_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a later date bound for each job, allowing for the maximum arrival delay seen at its site.

    The bound is the job's latest arrival time minus that delay. `skipped` counts the reports, all
    already exported, that the next run would no longer fetch. Returns one row per valid control;
    controls without reports keep their current bound.
    """
    search = SiteSearch(parse_controls(load(spark, data_dir, "job_controls")))
    reports = extract_report_fields(
        search.recent(load(spark, data_dir, "reports")), SITE_PATHS
    )
    matched_reports = materialize(
        search.match(reports).select(
            "control_id", "since", "report_id", "report_date", "received_at"
        )
    )
    max_delay = F.greatest(
        F.max(seconds_between(F.col("report_date"), F.col("received_at"))), F.lit(0)
    )
    watermark = F.greatest(
        "since", F.max("received_at") - F.make_dt_interval(secs=max_delay)
    )
    bounds = matched_reports.groupBy("control_id", "since").agg(
        max_delay.alias("longest_delay"), watermark.alias("suggested_since")
    )
    suggestions = (
        join_skewed(
            matched_reports, bounds, ["control_id", "since"], spread_by=["report_id"]
        )
        .groupBy(*bounds.columns)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("report_date") < F.col("suggested_since")).alias(
                "skipped"
            ),
        )
    )
    jobs = search.controls.select("control_id", "since").join(
        suggestions, ["control_id", "since"], "left"
    )
    return jobs.withColumn(
        "suggested_since", F.coalesce("suggested_since", "since")
    ).fillna(0, ["reports", "skipped"])


def _normalize_site() -> Column:
    return F.array(*[F.lower(F.trim(name)) for name in SITE_COLUMNS]).alias("site")
