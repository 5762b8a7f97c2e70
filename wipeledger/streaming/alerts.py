"""Alerts that depend on the event-time order of erasures, which late-arriving records can change.

Keyed state would hold the full history of a hot key (workstation or serial) in one task. Instead, these jobs
append attempts to a table partitioned by day, and each micro-batch reads only the affected partitions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipeledger.functions.times import (
    SECONDS_PER_DAY,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from wipeledger.operators.joins import Lookup, join_skewed
from wipeledger.operators.sequences import (
    as_of_join,
    lag_non_null,
    with_window_measures,
)
from wipeledger.session import materialize, run_concurrently
from wipeledger.sinks.tables import KeyedTable, Table
from wipeledger.sources.archive import view
from wipeledger.streaming.runner import StreamJob

STATION_COLUMN = "r_workstation"
MIN_STREAK_LENGTH = 3
RETRY_WINDOW_SECONDS = SECONDS_PER_DAY


def _get_attempts_by_key(key: str, records: DataFrame) -> DataFrame:
    attempts = view(
        records, "record_id", "fingerprint", key, "erased_at", "passed"
    ).dropna(subset=[key, "erased_at"])
    return attempts.withColumn("day", F.col("erased_at").cast("date"))


def _get_attempts_table(spark: SparkSession, output: str, key: str) -> Table:
    return Table(
        spark, f"{output}/attempts", partition_by=["day"], cluster_by=[key, "record_id"]
    )


def _expand_dates(days: set[date], *offsets: int) -> list[date]:
    return sorted(
        {
            day + timedelta(offset)
            for day in days - {date.min, date.max}
            for offset in offsets
        }
        | days
    )


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts on all columns except `record_id`, keeping the lowest ID."""
    return attempts.groupBy(*attempts.drop("record_id").columns).agg(
        F.min("record_id").alias("record_id")
    )


class FailureStreaks(StreamJob):
    """Maintains an alert for each streak of three or more consecutive failures on a workstation."""

    source_table = "erasure_records"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.attempts = _get_attempts_table(spark, self.output, STATION_COLUMN)
        self.station_days = Table(
            spark, f"{self.output}/station_days", partition_by=["month"]
        )
        first_month = month_start(F.col("first_at"))
        self.alerts = KeyedTable(
            spark,
            f"{self.output}/alerts",
            [STATION_COLUMN, "first_record_id"],
            first_month,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _get_attempts_by_key(STATION_COLUMN, stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_attempts = materialize(
            _deduplicate_attempts(batch).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
        )
        station_days = new_attempts.groupBy("batch_id", STATION_COLUMN, "day").agg(
            F.bool_or("passed").alias("has_pass")
        )
        days_by_month = station_days.withColumn(
            "month", month_start(F.col("day"))
        ).hint("rebalance", "month")
        *_, first_day = run_concurrently(
            batch.sparkSession,
            lambda: self.attempts.append_batch(new_attempts, batch_id),
            lambda: self.station_days.append_batch(days_by_month, batch_id),
            lambda: new_attempts.agg(F.min("day")).first()[0],
        )
        self.alerts.upsert(
            self._changed_alerts(self._touched_stretches(batch_id, first_day), batch_id)
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def _touched_stretches(self, batch_id: int, first_day: date | None) -> DataFrame:
        """Read each workstation's attempts for its days in this batch, extended both ways to the nearest day with a pass.

        The affected days are looked up in the small `station_days` table. Older month partitions are needed only
        when a workstation has had no pass since the month before the batch.
        """
        station_days = self.station_days.read()
        is_recent = F.col("month") >= F.add_months(month_start(F.lit(first_day)), -1)
        affected_keys = Lookup(
            self._touched_days(station_days.filter(is_recent), batch_id),
            [STATION_COLUMN, "day"],
        )
        days, needs_lookback = affected_keys.rows.agg(
            F.collect_set("day"), F.bool_or("is_open")
        ).first()
        if needs_lookback and not station_days.filter(~is_recent).isEmpty():
            affected_keys = Lookup(
                self._touched_days(station_days, batch_id), [STATION_COLUMN, "day"]
            )
            days = affected_keys.rows.agg(F.collect_set("day")).first()[0]
        return affected_keys.join(
            self.attempts.read(days), "semi", spread_by=["record_id"]
        ).drop("day")

    @staticmethod
    def _touched_days(station_days: DataFrame, batch_id: int) -> DataFrame:
        """Return each workstation's days in this batch, extended both ways to the nearest day with a pass.

        `is_open` flags a workstation's earliest input day if an affected streak may have started before it.
        """
        is_new = F.bool_or(F.col("batch_id") == batch_id)
        has_pass = F.bool_or("has_pass")
        daily_flags = station_days.groupBy(STATION_COLUMN, "day").agg(
            F.when(is_new, True).when(has_pass, False).alias("spreads")
        )
        propagates = F.col("spreads")
        station_window = Window.partitionBy(STATION_COLUMN).orderBy("day")
        forward_fill, backward_fill = (
            F.last(propagates, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            for window in (station_window, station_window.orderBy(F.desc("day")))
        )
        needs_lookback = (
            F.row_number().over(station_window) == 1
        ) & ~propagates.eqNullSafe(False)
        flagged = daily_flags.withColumns(
            {
                "is_touched": propagates | forward_fill | backward_fill,
                "is_open": needs_lookback,
            }
        )
        return flagged.filter("is_touched").select(STATION_COLUMN, "day", "is_open")

    def _changed_alerts(self, attempts: DataFrame, batch_id: int) -> DataFrame:
        """Return streaks that differ before and after the batch, which excludes those truncated by the date range."""
        snapshot_labels = F.when(
            F.col("batch_id") < batch_id, F.lit(["before", "now"])
        ).otherwise(F.lit(["now"]))
        snapshots = _deduplicate_attempts(
            attempts.withColumn("moment", F.explode(snapshot_labels)).drop("batch_id")
        )
        previous, current = (
            F.max(F.when(F.col("moment") == label, F.col("streak")))
            for label in ("before", "now")
        )
        return (
            self._streaks(snapshots.drop("fingerprint"))
            .groupBy(STATION_COLUMN, "first_record_id")
            .agg(previous.alias("before"), current.alias("now"))
            .filter(~F.col("now").eqNullSafe(F.col("before")))
            .withColumn("streak", F.coalesce("now", "before"))
            .select(
                STATION_COLUMN,
                "first_record_id",
                "streak.*",
                F.isnull("now").alias("withdrawn"),
            )
        )

    @staticmethod
    def _streaks(attempts: DataFrame) -> DataFrame:
        """Find streaks of at least MIN_STREAK_LENGTH failures, each grouped with the pass that ends it, if any."""
        passed = F.col("passed")
        order_by = ["erased_at", "record_id"]
        with_run_ids = with_window_measures(
            attempts,
            ["moment", STATION_COLUMN],
            order_by,
            run=lag_non_null(F.when(passed, F.col("record_id"))),
        )
        streak = F.struct(
            F.min("erased_at").alias("first_at"),
            F.max(F.when(~passed, F.col("erased_at"))).alias("last_at"),
            F.count_if(~passed).alias("failures"),
            F.bool_or(passed).alias("ended"),
        )
        first_record_id = F.min_by("record_id", F.struct(*order_by)).alias(
            "first_record_id"
        )
        runs = with_run_ids.groupBy("moment", STATION_COLUMN, "run").agg(
            first_record_id, streak.alias("streak")
        )
        return runs.filter(F.col("streak.failures") >= MIN_STREAK_LENGTH)


class OverdueRetries(StreamJob):
    """Tracks each failure until its serial passes (`recovered`) or 24 hours elapse (`overdue`).

    Elapsed time is measured against a watermark, the latest erasure time seen. Unresolved failures are `waiting`.
    """

    source_table = "erasure_records"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.attempts = _get_attempts_table(spark, self.output, "serial")
        failure_week = F.trunc(F.col("failed_at").cast("date"), "week")
        self.failures = KeyedTable(
            spark, f"{self.output}/failures", ["fingerprint"], failure_week
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _get_attempts_by_key("serial", stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_attempts = materialize(_deduplicate_attempts(batch))
        days, previous_watermark, watermark = self._log(new_attempts, batch_id)

        # A failure's status can change if its serial has a new attempt within a day of it, or if it was `waiting`.
        erased_at = F.col("erased_at")
        retry_window = F.make_dt_interval(secs=F.lit(RETRY_WINDOW_SECONDS))
        was_waiting = erased_at >= previous_watermark - retry_window
        candidates = self.attempts.read(_expand_dates(days, -1, 1))
        batch_serials = new_attempts.select(
            "serial", F.lit(True).alias("in_batch")
        ).distinct()
        flagged = join_skewed(
            candidates, batch_serials, ["serial"], "left", spread_by=["record_id"]
        )
        affected_attempts = materialize(
            _deduplicate_attempts(flagged.filter(F.col("in_batch") | was_waiting))
        )

        failures = affected_attempts.filter(
            ~F.col("passed") & F.col("day").isin(_expand_dates(days, -1))
        )
        passes = affected_attempts.filter("passed").select(
            "serial", erased_at, "record_id"
        )
        with_next_pass = as_of_join(
            failures, passes, "serial", "erased_at", "record_id", after=True
        )
        self.failures.upsert(self._judge(with_next_pass, watermark))

    def result(self) -> DataFrame:
        return self.failures.read().drop("fingerprint")

    def _log(
        self, new_attempts: DataFrame, batch_id: int
    ) -> tuple[set[date], Column, Column]:
        """Append a batch and return (affected days, previous watermark, new watermark).

        The affected days are those in the batch plus the day of the previous watermark.
        """
        days, max_event_time = new_attempts.agg(
            F.collect_set("day"), F.max("erased_at").cast("string")
        ).first()
        previous_watermark = self.attempts.folder.newest_note().get("clock")
        watermark = max(
            filter(None, [previous_watermark, max_event_time]), default=None
        )
        self.attempts.append_batch(
            new_attempts, batch_id, clock_before=previous_watermark, clock=watermark
        )
        # On replay, the manifest still holds the watermarks from the batch's original commit.
        manifest = self.attempts.folder.newest_note()
        if manifest["clock_before"]:
            days.append(date.fromisoformat(manifest["clock_before"].split()[0]))
        return (
            set(days),
            timestamp_ntz_literal(manifest["clock_before"]),
            timestamp_ntz_literal(manifest["clock"]),
        )

    @staticmethod
    def _judge(failures: DataFrame, watermark: Column) -> DataFrame:
        failed_at = F.col("erased_at")
        next_pass_at = F.col("match.erased_at")
        is_recovered = seconds_between(failed_at, next_pass_at) <= RETRY_WINDOW_SECONDS
        is_expired = seconds_between(failed_at, watermark) > RETRY_WINDOW_SECONDS
        return failures.select(
            "fingerprint",
            "record_id",
            "serial",
            failed_at.alias("failed_at"),
            F.when(is_recovered, next_pass_at).alias("passed_at"),
            F.when(is_recovered, "recovered")
            .when(is_expired, "overdue")
            .otherwise("waiting")
            .alias("status"),
        )


def stream_failure_streaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect consecutive failures on a workstation, which can indicate a broken cable or port.

    Returns one row per streak of three or more failures; `ended` is true once a pass follows.
    """
    return FailureStreaks(spark, output).catch_up(data_dir)


def stream_overdue_retries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track failed erasures to detect devices that are overdue for a retry.

    Returns one row per failure: `recovered` if its serial passed within 24 hours, otherwise `overdue` or `waiting`.
    """
    return OverdueRetries(spark, output).catch_up(data_dir)
