"""The two XML exports: fixed units with 27 fields, and raw units with every field of a record."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.arrays import let
from wipeledger.functions.fields import format_all_fields, get_field_paths
from wipeledger.functions.times import format_file_timestamp
from wipeledger.jobs.responses import get_quarantine_table
from wipeledger.operators import units
from wipeledger.operators.dedup import keep_last
from wipeledger.operators.export_rules import (
    REJECTIONS,
    ExportRules,
    mark_repeats,
    require_inputs,
)
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.layout import explode_numbered
from wipeledger.session import materialize, new_scratch_path, run_concurrently
from wipeledger.sinks.results import UNIT_KEY, UnitLedger
from wipeledger.sinks.tables import KeyedTable, Table
from wipeledger.sinks.versions import WriteMode, VersionedFolder
from wipeledger.sinks.xml_files import attribute, elements, write_units
from wipeledger.sources.archive import deduplicate_erasures
from wipeledger.sources.raw_files import parse_raw_units
from wipeledger.sources.responses import (
    ORIGIN,
    parse_responses,
    rejected_responses,
    require_no_rejects,
)
from wipeledger.sources.tables import load

ARRIVAL_ORDER = ["fetched_at", "response_id", "record_no"]
RAW_UNIT_KEY = ["response_id", "file_name", "unit_no"]


def export_fixed(
    responses: DataFrame,
    output: str,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Upsert each job's latest unit per serial and result into `output/units`, and return all stored units.

    Duplicate records within a response are dropped, keeping the first. Units from earlier runs are retained unless
    replaced by a unit with the same name. Invalid responses go to `output/quarantine`, and records rejected by `rules`
    go to `output/rejected_records`. With `strict`, an invalid response or a failed input check raises `InputError`
    instead, and nothing is written.
    """
    validated = _validate_responses(responses, True, output, strict, rules)
    stored_units, _ = run_concurrently(
        responses.sparkSession,
        lambda: _publish_units(
            keep_last(explode_fixed_units(validated), UNIT_KEY, ARRIVAL_ORDER), output
        ),
        lambda: _quarantine_responses(validated, output),
    )
    return stored_units.select(*UNIT_KEY, *units.all_unit_fields())


def export_raw(
    responses: DataFrame,
    output: str,
    folder_per_response: bool = False,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Append the distinct records of each unexported response to `output/units`; return one row per unit and column.

    All units of a response have the same columns, in order of first appearance. Every unit has its
    response id and file name as attributes, which distinguishes responses fetched in the same second
    even though a job's responses share large files. `folder_per_response` writes a separate file per
    response instead. Invalid input is handled as in `export_fixed`. The initial run does not shuffle records.
    """
    validated = _validate_responses(responses, False, output, strict, rules)
    partition_by = (
        ["control_id", "response_id"] if folder_per_response else ["control_id"]
    )
    run_concurrently(
        responses.sparkSession,
        lambda: _append_raw_units(validated, partition_by, output),
        lambda: _quarantine_responses(validated, output),
    )
    unit_fields = explode_raw_units(validated).select(
        *RAW_UNIT_KEY, F.posexplode("texts").alias("column_no", "path", "text")
    )
    return unit_fields.withColumn("column_no", F.col("column_no") + 1)


def convert_raw_files(
    files: DataFrame,
    output: str,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Export each job's raw files as in `export_fixed` and return their units. `rules` apply to each unit separately."""
    order_by = ["exported_at", "file_id", "unit_no"]
    validated = parse_raw_units(files).select(
        "control_id", *order_by, F.inline(rules.judge(F.array("fields"), F.lit(True)))
    )
    unit_columns = units.unit_from_fields(F.col("fields"), rules.null_text)
    candidates = quarantine_and_drop_rejects(
        validated, order_by[1:], output, strict, rules
    ).select("control_id", *order_by, *unit_columns)
    latest_units = materialize(keep_last(candidates, UNIT_KEY, order_by))
    _publish_units(latest_units, output)
    return latest_units.select(
        *UNIT_KEY, "file_id", "unit_no", *units.all_unit_fields()
    )


def rebuild_units(
    records: DataFrame,
    output: str,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Overwrite `output/units` with one XML document per serial and result, partitioned by result."""
    input_columns = ["document_id", *units.SOURCE_COLUMNS]
    fields = F.map_from_arrays(
        F.lit(get_field_paths(*input_columns)), F.array(*input_columns)
    )
    outcome = rules.judge(F.array(fields), F.lit(True))[0]["fate"]
    validated = deduplicate_erasures(records, *input_columns).withColumn(
        "fate", outcome
    )
    valid_records = quarantine_and_drop_rejects(
        validated, ["record_id"], output, strict, rules
    )
    candidates = valid_records.select(
        "record_id", *units.unit_from_archive(rules.null_text)
    )
    documents = keep_last(candidates, ["file_name"], ["record_id"]).select(
        "file_name", "record_id", units.unit_document().alias("unit_xml"), "RESULT"
    )
    table = Table(records.sparkSession, f"{output}/units", partition_by=["RESULT"])
    return table.replace(documents).read().drop("RESULT")


def apply_export_rules(
    parsed: DataFrame, is_fixed: Column, rules: ExportRules
) -> DataFrame:
    """Convert each parsed response's reports to `fixed` or `raw` units, with excluded records in `left_out`."""

    def add_record_no(record: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("record_no"),
            record["fate"].alias("fate"),
            record["fields"].alias("fields"),
        )

    def to_fixed_unit(record: Column) -> Column:
        unit_columns = units.unit_from_fields(record["fields"], rules.null_text)
        return F.struct(record["record_no"].alias("record_no"), *unit_columns)

    def to_raw_unit(record: Column, columns: Column) -> Column:
        texts = format_all_fields(rules.cut(record["fields"]), columns, rules.null_text)
        return F.struct(record["record_no"].alias("record_no"), texts.alias("texts"))

    def to_excluded_record(record: Column) -> Column:
        return record.withField(
            "fields", F.when(record["fate"].isin(REJECTIONS), record["fields"])
        )

    records = F.transform(
        mark_repeats(rules.judge_reports(F.col("reports"), is_fixed)), add_record_no
    )
    paths = F.array_distinct(F.flatten(F.transform("records.fields", F.map_keys)))
    valid_records = F.filter("records", lambda record: record["fate"].isNull())
    output_columns = {
        "fixed": F.when(is_fixed, F.transform(valid_records, to_fixed_unit)),
        "raw": F.when(
            ~is_fixed,
            let(
                paths,
                lambda columns: F.transform(
                    valid_records, lambda record: to_raw_unit(record, columns)
                ),
            ),
        ),
        "left_out": F.transform(
            F.filter("records", lambda record: record["fate"].isNotNull()),
            to_excluded_record,
        ),
    }
    return (
        parsed.withColumn("records", records)
        .withColumns(output_columns)
        .drop("reports", "records")
    )


def explode_fixed_units(responses: DataFrame) -> DataFrame:
    """Return one row per fixed unit in the validated responses, before deduplication by unit key."""
    return responses.select(*ORIGIN, F.inline("fixed"))


def explode_raw_units(responses: DataFrame) -> DataFrame:
    """Return one row per raw unit in the validated responses, with its `texts` keyed by path."""
    file_name = F.format_string(
        f"{units.ROOT_TAG}_rawExport_%s.xml", format_file_timestamp(F.col("fetched_at"))
    )
    exploded = explode_numbered(responses, F.col("raw"), "unit_no", "unit")
    return exploded.select(
        "control_id", "response_id", file_name.alias("file_name"), "unit_no", "unit.*"
    )


def to_raw_xml_rows(raw_units: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert the output of `explode_raw_units` to the format expected by the XML writer."""
    xml_rows = raw_units.select(
        *partition_by, *map(attribute, RAW_UNIT_KEY), elements(F.col("texts"))
    )
    return xml_rows.sortWithinPartitions(*partition_by, "_response_id", "_unit_no")


def quarantine_rejected_records(
    responses: DataFrame, path: str, strict: bool, rules: ExportRules
) -> None:
    """Upsert the responses' rejected records into the table at `path`. With `strict`, a failed input check raises."""
    if rules.can_reject:
        rejected = responses.select(*ORIGIN, F.inline("left_out")).filter(
            F.col("fate").isin(REJECTIONS)
        )
        _upsert_rejects(rejected, ["response_id", "record_no"], path, strict)


def quarantine_and_drop_rejects(
    records: DataFrame,
    key: Sequence[str],
    output: str,
    strict: bool,
    rules: ExportRules,
) -> DataFrame:
    """Return records with a null `fate` and upsert the rest into `output/rejected_records`, unless `strict` raises."""
    if not rules.can_reject:
        return records
    records = materialize(records)
    _upsert_rejects(
        records.dropna(subset=["fate"]).dropDuplicates(key),
        key,
        f"{output}/rejected_records",
        strict,
    )
    return records.filter(F.isnull("fate"))


def _upsert_rejects(
    rejected: DataFrame, key: Sequence[str], path: str, strict: bool
) -> None:
    if strict:
        require_inputs(rejected)
    KeyedTable(rejected.sparkSession, path, key).upsert(rejected)


def _validate_responses(
    responses: DataFrame, is_fixed: bool, output: str, strict: bool, rules: ExportRules
) -> DataFrame:
    validated = materialize(
        apply_export_rules(parse_responses(responses), F.lit(is_fixed), rules)
    )
    if strict:
        require_no_rejects(validated)
    quarantine_rejected_records(validated, f"{output}/rejected_records", strict, rules)
    return validated


def _quarantine_responses(responses: DataFrame, output: str) -> None:
    get_quarantine_table(responses.sparkSession, f"{output}/quarantine").upsert(
        rejected_responses(responses)
    )


def _publish_units(latest_units: DataFrame, output: str) -> DataFrame:
    """Upsert units into the ledger, rewrite the files of jobs whose units changed, and return all units."""
    spark = latest_units.sparkSession
    ledger = UnitLedger(spark, output).upsert(
        latest_units.select(*UNIT_KEY, *units.FILLED_FIELDS)
    )
    folder = VersionedFolder(spark, f"{output}/units")
    checksums = ledger.checksums()
    published_checksums = folder.newest_note().get("checksums", {})
    if stale_jobs := [
        job
        for job, checksum in checksums.items()
        if published_checksums.get(str(job)) != checksum
    ]:
        folder.publish(
            partial(ledger.write_xml, stale_jobs),
            mode=WriteMode.REPLACE_PARTITIONS,
            checksums=checksums,
        )
    return ledger.read()


def _append_raw_units(
    responses: DataFrame, partition_by: Sequence[str], output: str
) -> None:
    """Publish the units of new responses, along with a manifest of those responses so that later runs skip them."""
    spark = responses.sparkSession
    folder = VersionedFolder(spark, f"{output}/units")
    manifests = folder.newest_note().get("answer_lists", [])
    new_manifest = f"exported_answers/{uuid.uuid4().hex}"
    new_responses = responses.filter(F.size("raw") > 0)
    if manifests:
        exported = spark.read.parquet(*[f"{output}/{name}" for name in manifests])
        duplicates = exported.join(new_responses.select(ORIGIN), ORIGIN, "semi")
        new_responses = join_skewed(
            new_responses, duplicates, ORIGIN, "anti", spread_by=["response_id"]
        )

    def write(path: str) -> None:
        run_concurrently(
            spark,
            lambda: write_units(
                to_raw_xml_rows(explode_raw_units(new_responses), partition_by),
                partition_by,
                path,
            ),
            lambda: new_responses.select(ORIGIN)
            .hint("rebalance")
            .write.parquet(f"{output}/{new_manifest}"),
        )

    if not new_responses.isEmpty():
        folder.publish(
            write, mode=WriteMode.ADD, answer_lists=[*manifests, new_manifest]
        )


def export_unit_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Write the fixed export of the landed responses, regardless of each job's configured format.

    Returns one row per job and unit file name, with the 27 fields of the most recently fetched unit.
    """
    return export_fixed(
        load(spark, data_dir, "api_responses"),
        output or new_scratch_path(spark),
        strict,
        rules,
    )


def export_raw_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder_per_response: bool = False,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Write the raw export of the landed responses, for consumers that need every field.

    Returns one row per response, unit and column, with the text written to the XML. See `export_raw` for the layout.
    """
    responses = load(spark, data_dir, "api_responses")
    return export_raw(
        responses, output or new_scratch_path(spark), folder_per_response, strict, rules
    )


def convert_raw_files_to_units(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Convert legacy raw files to units so that a job can migrate to the fixed format without refetching.

    Returns one row per job and unit file name, keeping the latest unit by the export timestamp in the raw file's name.
    """
    return convert_raw_files(
        load(spark, data_dir, "raw_export_files"),
        output or new_scratch_path(spark),
        strict,
        rules,
    )


def rebuild_units_from_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    rules: ExportRules = ExportRules(),
) -> DataFrame:
    """Restore a lost results folder from the archive, as one XML document per unit file.

    Returns one row per file name, built from the deduplicated record with the highest id.
    """
    return rebuild_units(
        load(spark, data_dir, "erasure_records"),
        output or new_scratch_path(spark),
        strict,
        rules,
    )
