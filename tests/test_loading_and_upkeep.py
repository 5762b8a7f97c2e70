"""Tests for the output, failure recovery and idempotency of the loading and maintenance jobs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import plain_model
from tests.support.build import create_df, make_report, report_xml, make_response
from tests.support.compare import rows
from wipeledger.jobs import loading, responses, unit_folder
from wipeledger.jobs.response_archive import ResponseArchive
from wipeledger.sinks.tables import Table, read_table
from wipeledger.sources.folders import read_response_folder, read_unit_folder
from wipeledger.sources.tables import load


def test_recovered_reports_are_loadable(spark, output):
    complete_xml = report_xml("kept", fields={"comments": "a & b\r"})
    responses.recover_reports(
        create_df(
            spark,
            "api_responses",
            [make_response(1, body=f"<root>{complete_xml}{complete_xml[:-3]}")],
        ),
        output,
    )
    [(recovered_xml,)] = rows(Table(spark, f"{output}/reports").read(), "report_xml")
    recovered, original = (
        plain_model.Report(plain_model.parse_xml_root(text))
        for text in (recovered_xml, complete_xml)
    )
    assert recovered.records == original.records


@pytest.mark.parametrize("stopped_table", ["output/records", "output/progress"])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, output, stop_at, stopped_table
):
    def make_monthly_response(response_id: int, month: int, *document_ids: str) -> dict:
        return make_response(
            response_id,
            *map(report_xml, document_ids),
            fetched_at=datetime(2024, month, 1),
        )

    responses_df = create_df(
        spark,
        "api_responses",
        [
            make_monthly_response(1, 7, "a", None),
            make_monthly_response(2, 8, "a", "b", None),
            make_monthly_response(3, 8) | {"status_code": 500},
        ],
    )
    with stop_at(stopped_table, after=1):
        loading.RecordLoader(spark, output).catch_up(responses_df)
    loader = loading.RecordLoader(spark, output).catch_up(responses_df)
    assert rows(loader.records.read(), "response_id", "document_id") == [
        (1, "a"),
        (2, "b"),
    ]
    assert rows(loader.without_id.read(), "response_id", "report_no") == [
        (1, 2),
        (2, 3),
    ]
    assert rows(loader.bad_responses.read(), "response_id", "reason") == [
        (3, "status 500")
    ]


def test_incremental_load_reads_only_new_responses_and_accepts_new_fields(
    spark, output
):
    first_response = make_response(1, report_xml("a"))
    loader = loading.RecordLoader(spark, output).catch_up(
        create_df(spark, "api_responses", [first_response])
    )
    files_before = sorted(Path(output).rglob("*"))
    loader.catch_up(create_df(spark, "api_responses", [first_response]))
    assert sorted(Path(output).rglob("*")) == files_before

    modified_response = make_response(1, report_xml("must not be read"))
    late_response = make_response(
        2,
        report_xml("a"),
        report_xml("a", fields={"novel": "x"}),
        fetched_at=datetime(2024, 8, 1),
    )
    records_df = loader.catch_up(
        create_df(spark, "api_responses", [modified_response, late_response])
    ).records.read()
    assert rows(
        records_df.select("document_id", F.col("fields")["user_data.fields.novel"])
    ) == [("a", None), ("a", "x")]


def test_load_skips_processed_response_and_reattributes_record_to_late_arrival(
    spark, output
):
    def make_daily_response(day: int, *document_ids: str) -> dict:
        return make_response(
            day, *map(report_xml, document_ids), fetched_at=datetime(2024, 8, day)
        )

    loader = loading.RecordLoader(spark, output).catch_up(
        create_df(spark, "api_responses", [make_daily_response(15, "a", "b")])
    )
    loader.catch_up(
        create_df(
            spark,
            "api_responses",
            [
                make_daily_response(1, "a"),
                make_daily_response(15, "must not be read"),
                make_daily_response(30, "b", "c"),
            ],
        )
    )
    assert rows(loader.records.read(), "document_id", "response_id") == [
        ("a", 1),
        ("b", 15),
        ("c", 30),
    ]


def test_response_archive_deduplicates_reports_and_restores_bodies_after_interruption(
    spark, output, stop_at
):
    # Synthetic bodies that are hard to split: other encodings, look-alike tags and no whitespace between reports.
    complex_report = "<report a='>'>é🙂<![CDATA[</report>]]><report/>\r\n</report >"
    empty_report = "<report/>"
    prefix = "\ufeff<?xml version='1.0' encoding='ISO-8859-1'?><root><!-- <report> -->"
    bodies = [
        f"{prefix}{complex_report}{empty_report}&amp;<x>{complex_report}</x>{complex_report}</root>\n",
        None,
        "",
        f"<root>{complex_report}",
    ]
    bodies.append(f"<r>{empty_report}<report>n</report></r>")
    responses_df = create_df(
        spark,
        "api_responses",
        [
            make_response(response_id, body=body)
            for response_id, body in enumerate(bodies)
        ],
    )
    archive = ResponseArchive(spark, output).add(responses_df.filter("response_id < 4"))
    with stop_at("/responses"):
        archive.add(responses_df)
    assert rows(archive.restore()) == rows(responses_df.filter("response_id < 4"))
    assert rows(archive.add(responses_df).add(responses_df).restore()) == rows(
        responses_df
    )
    assert rows(archive.texts.read(), "text") == sorted(
        [(complex_report,), (empty_report,), ("<report>n</report>",)]
    )
    assert rows(archive.savings()) == [
        (0, 3, 2, len(complex_report)),
        (4, 2, 1, len(empty_report)),
    ]


def test_folder_validation_reports_zero_byte_files(spark, tmp_path, output):
    (folder := tmp_path / "unit files").mkdir()
    (folder / "100% empty.xml").touch()
    (folder / "50% cut.xml").write_text("<DATAWIPE>")
    verdicts = rows(
        unit_folder.validate(read_unit_folder(spark, str(folder)), output),
        "file_name",
        "verdict",
    )
    assert verdicts == [("100% empty.xml", "unreadable"), ("50% cut.xml", "unreadable")]


def test_import_reports_empty_and_truncated_raw_files(spark, output):
    unit = "<UNIT>\r\n  <a>1</a>\r\n</UNIT>\r\n"
    contents = [unit, "", unit + unit[:-4], "<UNIT>"]
    files = [
        {"file_id": n, "control_id": 1, "file_name": "x.xml", "content": text}
        for n, text in enumerate(contents)
    ]
    loading.import_raw_files(create_df(spark, "raw_export_files", files), output)
    incomplete_files = rows(
        Table(spark, f"{output}/incomplete_files").read(), "file_id", "problem"
    )
    assert incomplete_files == [
        (1, "empty"),
        (2, "unfinished_unit"),
        (3, "unfinished_unit"),
    ]
