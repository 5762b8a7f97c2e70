"""Tests for the service client, with network calls mocked, and for the CLI."""

import base64
import io
import os
from datetime import datetime
from email import message_from_bytes
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from tests.support.build import (
    make_control,
    create_df,
    make_report,
    report_xml,
    make_response,
)
from tests.support.compare import list_published_files, rows, read_exported_units
from wipeledger import cli
from wipeledger.catalog import QUERIES
from wipeledger.jobs.fetching import fetch_responses
from wipeledger.jobs.saved_requests import search
from wipeledger.sources.service import ReportService
from wipeledger.sources.tables import load, table_path

# Dummy URL and credentials.
SERVICE = ReportService("https://reports.invalid/export", "tester", "made-up")


def test_posts_request_as_multipart_file_with_basic_auth(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return addinfourl(
            io.BytesIO("<root>é</root>".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert SERVICE("<request/>") == (200, "<root>é</root>")
    [request] = requests
    header = f"Content-Type: {request.get_header('Content-type')}\r\n\r\n"
    [part] = message_from_bytes(header.encode() + request.data).get_payload()
    assert (request.get_method(), part.get_filename(), part.get_payload()) == (
        "POST",
        "xmlRequest",
        "<request/>",
    )
    assert (
        base64.b64decode(request.get_header("Authorization").removeprefix("Basic "))
        == b"tester:made-up"
    )
    assert "made-up" not in repr(SERVICE)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            HTTPError(SERVICE.url, 404, "", {}, io.BytesIO(b"NO REPORTS FOUND")),
            (404, "NO REPORTS FOUND"),
        ),
        (TimeoutError("too slow"), (None, "TimeoutError: too slow")),
    ],
)
def test_failed_request_returns_error_response(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert SERVICE("<request/>") == expected


def test_fetches_reports_per_valid_control_and_appends_responses(spark, tmp_path):
    place = 'Test & "Grade"'
    controls_df = create_df(
        spark,
        "job_controls",
        [
            make_control(1),
            make_control(2, report_place=place),
            make_control(3, report_date="soon"),
        ],
    )
    for _ in range(2):
        fetch_responses(
            controls_df,
            lambda request: (200, request),
            table_path(str(tmp_path), "api_responses"),
        )
    responses_df = load(spark, str(tmp_path), "api_responses")
    assert len(set(rows(responses_df, "response_id"))) == 4

    requests_df = responses_df.select(
        F.col("control_id").alias("request_id"), F.col("body").alias("request_xml")
    ).distinct()
    reports = [
        make_report(10, report_xml()),
        make_report(20, report_xml(fields={"r_location": "AAA", "r_place": place})),
    ]
    assert rows(search(requests_df, create_df(spark, "reports", reports))) == [
        (1, 10),
        (2, 20),
    ]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_ingests_and_exports_response_files(spark, tmp_path, output):
    folder = tmp_path / "answers" / "control_id=7"
    folder.mkdir(parents=True)
    (folder / "monday.xml").write_text(make_response(1, report_xml())["body"])
    data_args = ["--data", str(tmp_path / "data")]
    assert (
        cli.main(
            [
                "gather_files",
                *data_args,
                "--table",
                "api_responses",
                "--folder",
                str(folder.parent),
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "export_unit_files",
                *data_args,
                "--output",
                output,
                "--save",
                f"{output}/result",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{output}/result"), "control_id", "file_name") == [
        (7, "DATAWIPE_001_Pass.xml")
    ]
    assert len(read_exported_units(list_published_files(spark, f"{output}/units"))) == 1


@pytest.mark.parametrize(
    ("table", "name", "expected"),
    [
        ("unit_files", "a b.xml", ("a b.xml", datetime(1970, 1, 2), "é\r\n")),
        ("raw_export_files", "12.xml", (12, 7, "12.xml", "é\r\n")),
        ("job_controls", "34.json", (34, "é\r\n")),
    ],
)
def test_ingestion_preserves_file_name_mtime_and_content(
    spark, tmp_path, table, name, expected
):
    file = tmp_path / "loose" / "control_id=7" / name
    file.parent.mkdir(parents=True)
    file.write_bytes(expected[-1].encode())
    os.utime(file, (86_400, 86_400))
    assert (
        cli.main(
            [
                "gather_files",
                "--data",
                str(tmp_path),
                "--table",
                table,
                "--folder",
                str(file.parents[1]),
            ]
        )
        == 0
    )
    assert rows(load(spark, str(tmp_path), table)) == [expected]


def test_fetch_without_password_fails_before_any_request(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.PASSWORD_ENV_VAR, raising=False)
    options = ["--data", str(tmp_path), "--url", SERVICE.url, "--user", SERVICE.user]
    assert cli.main(["fetch_reports_from_service", *options]) == 1
