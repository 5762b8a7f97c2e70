"""A per-control export that cleans and validates every record, and reports the reason for each exclusion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.jobs.control_jobs import usable_controls
from wipeledger.jobs.exports import (
    ARRIVAL_ORDER,
    to_raw_xml_rows,
    explode_fixed_units,
    apply_export_rules,
    explode_raw_units,
    quarantine_rejected_records,
)
from wipeledger.jobs.responses import get_quarantine_table
from wipeledger.operators.dedup import keep_last
from wipeledger.operators.export_rules import ExportRules
from wipeledger.operators.salting import with_group_totals
from wipeledger.operators.units import FILLED_FIELDS
from wipeledger.session import materialize, new_scratch_path, run_concurrently
from wipeledger.sinks.results import UNIT_KEY, ResultsRoot
from wipeledger.sinks.versions import compute_checksum
from wipeledger.sources.responses import ORIGIN, parse_responses
from wipeledger.sources.tables import load

CHECKED_EXPORT_RULES = ExportRules(clean=True, check_inputs=True, null_text="empty")


def export_checked(
    controls: DataFrame,
    responses: DataFrame,
    output: str,
    strict: bool = False,
    rules: ExportRules = CHECKED_EXPORT_RULES,
) -> DataFrame:
    """Export each response's records to its control's results folder, and return every record's outcome in `fate`.

    A record is a `repeat` within its response, rejected by `rules`, `overwritten` by a later fixed unit with the same
    name, or `exported`, with its `file_name` and the total `text_length` of its fields. Rejected records go to
    `output/quarantine/records`. Invalid responses, and responses for invalid or unknown controls, go to
    `output/quarantine/responses`. With `strict`, a failed input check raises `InputError` and nothing is written.
    """
    spark = responses.sparkSession
    validated_controls = usable_controls(controls)
    status = F.coalesce("status", F.lit("unknown"))
    joined = responses.join(
        F.broadcast(validated_controls.select("control_id", "mode", "status")),
        "control_id",
        "left",
    )
    control_rejection = F.when(
        status != "valid",
        F.struct(F.concat(F.lit("control: "), status).alias("reason"), "body"),
    )
    to_parse = joined.withColumns(
        {
            "unserved": control_rejection,
            "body": F.when(status == "valid", F.col("body")),
        }
    )
    validated_responses = materialize(
        apply_export_rules(parse_responses(to_parse), F.col("mode") == "fixed", rules)
    )
    quarantine_rejected_records(
        validated_responses, f"{output}/quarantine/records", strict, rules
    )

    rejection_columns = [
        F.coalesce(f"unserved.{name}", name).alias(name) for name in ("reason", "body")
    ]
    invalid_responses = validated_responses.select(
        *ORIGIN, "status_code", *rejection_columns
    ).dropna(subset=["reason"])
    fixed_units = explode_fixed_units(validated_responses)
    raw_units = explode_raw_units(validated_responses)

    def publish_results() -> None:
        runs = raw_units.groupBy("control_id").agg(
            compute_checksum("response_id", F.map_entries("texts"))
        )
        runs = dict(
            runs.union(
                fixed_units.select("control_id", F.lit("fixed")).distinct()
            ).collect()
        )
        latest_units = keep_last(fixed_units, UNIT_KEY, ARRIVAL_ORDER)
        raw_xml = to_raw_xml_rows(raw_units, ["control_id"])
        ResultsRoot(spark, output).deliver(
            validated_controls.collect(), latest_units, raw_xml, runs
        )

    quarantine = get_quarantine_table(spark, f"{output}/quarantine/responses")
    run_concurrently(
        spark, publish_results, lambda: quarantine.upsert(invalid_responses)
    )
    return _build_record_outcomes(validated_responses, fixed_units, raw_units)


def _build_record_outcomes(
    responses: DataFrame, fixed_units: DataFrame, raw_units: DataFrame
) -> DataFrame:
    def select_outcomes(
        units: DataFrame, texts: Column, is_latest: Column
    ) -> DataFrame:
        length = F.length(F.array_join(texts, "")).cast("bigint")
        return units.select(
            *record_key,
            F.when(is_latest, "exported").otherwise("overwritten").alias("fate"),
            F.when(is_latest, F.col("file_name")).alias("file_name"),
            F.when(is_latest, length).alias("text_length"),
        )

    record_key = ["response_id", "record_no", "control_id"]
    arrival_order = F.struct(*ARRIVAL_ORDER)
    keyed_units = fixed_units.withColumn("name", F.struct(*UNIT_KEY))
    with_latest_arrival = with_group_totals(
        keyed_units, "name", F.max(arrival_order).alias("last"), spread_by=record_key
    )
    return (
        select_outcomes(
            with_latest_arrival, F.array(*FILLED_FIELDS), arrival_order == F.col("last")
        )
        .union(select_outcomes(raw_units, F.map_values("texts"), F.lit(True)))
        .unionByName(
            responses.select("*", F.inline("left_out")).select(*record_key, "fate"),
            allowMissingColumns=True,
        )
    )


def export_checked_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    rules: ExportRules = CHECKED_EXPORT_RULES,
) -> DataFrame:
    """Export records that pass validation, writing nulls as empty strings, and report why the rest were excluded.

    Returns one row per record in the usable responses of valid controls. See `export_checked` for the outcomes.
    """
    controls = load(spark, data_dir, "job_controls")
    responses = load(spark, data_dir, "api_responses")
    return export_checked(
        controls, responses, output or new_scratch_path(spark), strict, rules
    )
