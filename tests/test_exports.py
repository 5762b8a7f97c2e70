"""Tests for the files written by the export jobs, read back with an independent parser."""

import csv
import logging
import re
from pathlib import Path

import pytest
from tests.support.build import (
    make_erasure,
    create_df,
    make_report,
    report_xml,
    make_request,
    make_response,
)
from tests.support.compare import (
    list_published_files,
    rows,
    get_unit_fields,
    read_exported_units,
)
from tests.support.plain_model import group_by
from wipeledger.jobs import exports, saved_requests
from wipeledger.sinks import delimited
from wipeledger.sinks.tables import Table


def folder_value(file: Path) -> int:
    return int(file.parent.name.partition("=")[2])


def test_special_field_names_are_reversibly_escaped_to_valid_xml_tags(spark, output):
    namespaced_xml = "<n:a xmlns:n='urn:x/y'>1</n:a><n:a xmlns:n='urn:x:y'>2</n:a>"
    fields = {
        "price €": "3",
        "ｼﾘｱﾙ": "4",
        "mood🙂": "5",
        "price__U20AC_": "6",
        "größe": "7",
        "色": "8",
    }
    responses = [
        make_response(
            1, report_xml(hardware=namespaced_xml, fields=fields, named=True)
        ),
        make_response(2, report_xml()),
    ]
    result_df = exports.export_raw(create_df(spark, "api_responses", responses), output)
    files = list_published_files(spark, f"{output}/units")
    exported_fields = [
        field for unit in read_exported_units(files) for field in get_unit_fields(unit)
    ]
    unescaped_fields = [
        (re.sub("_U([0-9A-F]+)_", lambda match: chr(int(match[1], 16)), tag), text)
        for tag, text in exported_fields
    ]
    assert sorted(unescaped_fields) == rows(result_df, "path", "text")
    assert {("user_data.fields.größe", "7"), ("user_data.fields.色", "8")} <= set(
        exported_fields
    )
    assert (
        spark.read.option("mode", "FAILFAST")
        .xml(list(map(str, files)), rowTag="UNIT")
        .toArrow()
        .num_rows
        == 2
    )


@pytest.mark.parametrize("export", [exports.export_fixed, exports.export_raw])
def test_export_without_records_succeeds_and_writes_no_files(spark, output, export):
    responses = [
        make_response(1),
        make_response(2, report_xml(erasures=[])),
        make_response(3, status_code=404, body="NO REPORTS FOUND"),
    ]
    assert export(create_df(spark, "api_responses", responses), output).isEmpty()
    assert list_published_files(spark, f"{output}/units") == []


def test_control_character_in_legacy_raw_file_is_replaced_in_xml(spark, output):
    # The text is intentionally corrupted.
    content = "<UNIT>\n  <erasure.state>a\x01b</erasure.state>\n</UNIT>"
    files_df = create_df(
        spark,
        "raw_export_files",
        [{"file_id": 1, "control_id": 1, "file_name": "x", "content": content}],
    )
    assert rows(exports.convert_raw_files(files_df, output), "STATUS") == [("a\x01b",)]
    [unit] = read_exported_units(list_published_files(spark, f"{output}/units"))
    assert unit.findtext("STATUS") == "a\ufffdb"


def test_delimited_export_splits_only_requests_exceeding_target_file_size(
    spark, output, monkeypatch
):
    monkeypatch.setattr(delimited, "FILE_BYTES", 500)
    requests = [
        make_request(1, columns=["report.id"]),
        make_request(2, columns=["user_data.fields.comments"]),
    ]
    reports = [
        make_report(report_id, report_xml(fields={"comments": f"{report_id:040d}"}))
        for report_id in range(20)
    ]
    duplicated_reports_df = create_df(spark, "reports", reports * 2)
    saved_requests.export_delimited(
        create_df(spark, "export_requests", requests), duplicated_reports_df, output
    )
    files_by_request = group_by(
        list_published_files(spark, f"{output}/exports"), folder_value
    )
    assert (len(files_by_request[1]), len(files_by_request[2])) == (1, 4)
    assert (
        sum(len(file.read_text().splitlines()) - 1 for file in files_by_request[2])
        == 20
    )


@pytest.mark.parametrize(
    ("export", "held"), [(exports.export_fixed, 3), (exports.export_raw, 4)]
)
def test_incremental_export_preserves_existing_units_and_quarantined_responses(
    spark, output, export, held
):
    first = make_response(
        1, report_xml(erasures=[make_erasure("A"), make_erasure("B")])
    )
    second = make_response(
        2,
        report_xml(erasures=[make_erasure("B", start_time="later"), make_erasure("C")]),
    )
    for responses in (
        [first, make_response(9, status_code=500)],
        [second],
        [first, second],
    ):
        export(create_df(spark, "api_responses", responses), output)
    units = read_exported_units(list_published_files(spark, f"{output}/units"))
    assert (
        len(units) == held
        and sum(text == "later" for unit in units for _, text in get_unit_fields(unit))
        == 1
    )
    assert rows(Table(spark, f"{output}/quarantine").read(), "response_id") == [(9,)]
