"""Streaming jobs that maintain running aggregates and upsert only the keys updated by each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.times import hour_start
from wipeledger.operators.dedup import keep_last
from wipeledger.operators.units import FILLED_FIELDS, all_unit_fields, unit_from_archive
from wipeledger.sources.archive import SITE_COLUMNS, view
from wipeledger.sources.responses import is_rejected, parse_responses
from wipeledger.streaming.runner import AggregateJob, deduplicate_stream


class UnitUpserts(AggregateJob):
    """Upserts the 27-field unit record with the highest record ID per serial number and result."""

    source_table = "erasure_records"
    table_name = "units"
    key = ("SERIAL_NUMBER", "RESULT")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        units_df = stream_df.select("record_id", *unit_from_archive()).drop("file_name")
        return keep_last(units_df, self.key, ["record_id"]).select(
            "record_id", *all_unit_fields()
        )

    def result(self) -> DataFrame:
        non_key_fields = [field for field in FILLED_FIELDS if field not in self.key]
        return self.table.read().select(*self.key, "record_id", *non_key_fields)


class ResponseHealth(AggregateJob):
    """Counts each job's API pulls per day by outcome."""

    source_table = "api_responses"
    table_name = "pull_days"
    key = ("control_id", "day")
    time_column = "day"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        outcomes = ("ok", "no_reports", "failed", "malformed")
        pulls_df = parse_responses(stream_df, wanted=()).withColumn(
            "day", F.col("fetched_at").cast("date")
        )
        return pulls_df.groupBy(*self.key).agg(
            F.count("*").alias("pulls"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ],
            F.sum(F.size("reports")).alias("reports"),
            F.max(F.when(~is_rejected(), F.col("fetched_at"))).alias("last_good_at"),
        )


class SiteHourlyResults(AggregateJob):
    """Counts each site's distinct erasures per UTC hour."""

    source_table = "erasure_records"
    table_name = "site_hours"
    key = (*SITE_COLUMNS, "hour_start")
    time_column = "hour_start"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = view(
            stream_df, "fingerprint", *SITE_COLUMNS, "erased_at", "passed"
        ).dropna(subset=["erased_at"])
        erasures_df = deduplicate_stream(timestamped_df, "fingerprint").withColumn(
            "hour_start", hour_start(F.col("erased_at"))
        )
        return erasures_df.groupBy(*self.key).agg(
            F.count("*").alias("erasures"),
            F.count_if("passed").alias("passed"),
            F.count_if(~F.col("passed")).alias("failed"),
        )


def stream_unit_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the fixed-schema unit records without a full re-export.

    Returns one row per serial number and result, from the highest record ID seen.
    """
    return UnitUpserts(spark, output).catch_up(data_dir)


def stream_response_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor API response health for each job.

    Returns one row per job and day, with pull counts by outcome and the time of the last successful pull.
    """
    return ResponseHealth(spark, output).catch_up(data_dir)


def stream_site_hourly_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain pass and fail counts per site for a live dashboard.

    Returns one row per site and UTC hour of erasure. Reloaded records are deduplicated, and
    late-arriving records update the counts for their hour.
    """
    return SiteHourlyResults(spark, output).catch_up(data_dir)
