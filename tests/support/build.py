"""Builders for small input tables and reports. All values are synthetic test data."""

import json
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wipeledger.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2024, 8, 1, 12)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(SCHEMAS[table_name]))
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def render_xml_nodes(content: dict, named: bool = False) -> str:
    """Render nested dicts as XML, using plain tags or named generic nodes. None becomes an empty element."""
    parts = []
    for name, value in content.items():
        inner_xml = (
            render_xml_nodes(value, named)
            if isinstance(value, dict)
            else escape(value or "", {"\r": "&#13;"})
        )
        tag = ("entries" if isinstance(value, dict) else "entry") if named else name
        parts.append(
            f"<{tag}{f' name={quoteattr(name)}' if named else ''}>{inner_xml}</{tag}>"
        )
    return "".join(parts)


def make_erasure(
    serial: str | None = "IMEI:001", state: str | None = "Successful", **overrides
) -> dict:
    return {"state": state, "target": {"serial": serial}} | overrides


def report_xml(
    document_id="doc",
    erasures=(make_erasure(),),
    disks=(),
    fields=None,
    hardware="",
    software="",
    named=False,
):
    def render_repeated(tag: str, items) -> str:
        return "".join(render_xml_nodes({tag: item}, named) for item in items)

    user_fields = {"r_location": "AAA", "r_place": "Dock"} if fields is None else fields
    return (
        f"<report><report_data><description>{render_xml_nodes({'document_id': document_id}, named)}</description>"
        f"<hardware_report>{hardware}<disks>{render_repeated('disk', disks)}</disks></hardware_report>"
        f"<erasure_report><entries name='erasures'>{render_repeated('erasure', erasures)}</entries></erasure_report>"
        f"<software_report>{software}</software_report></report_data>"
        f"<user_data>{render_xml_nodes({'fields': user_fields}, named)}</user_data></report>"
    )


def make_report(report_id: int, xml: str | None, **columns) -> dict:
    return {
        "report_id": report_id,
        "report_date": DEFAULT_TIMESTAMP,
        "received_at": DEFAULT_TIMESTAMP,
        "report_xml": xml,
    } | columns


def make_response(response_id: int, *reports: str, **columns) -> dict:
    body = f"<root>{''.join(reports)}</root>"
    return {
        "response_id": response_id,
        "control_id": 1,
        "fetched_at": DEFAULT_TIMESTAMP,
        "status_code": 200,
        "body": body,
    } | columns


def make_record(record_id: int, **columns) -> dict:
    defaults = {
        "loaded_at": DEFAULT_TIMESTAMP,
        "document_id": f"doc-{record_id}",
        "erasure_state": "Successful",
    }
    return {"record_id": record_id} | defaults | columns


def make_control(control_id: int, **overrides) -> dict:
    defaults = {
        "results_path": f"out/{control_id}/",
        "report_date": "2024-01-01 00:00:00",
        "report_location": "AAA",
        "report_place": "Dock",
        "old_format": "true",
    }
    return {"control_id": control_id, "control_json": json.dumps(defaults | overrides)}


def make_request(
    request_id: int, *searches: tuple[str, ...], columns=(), options: str = ""
) -> dict:
    """Build an export request row. Each search is (path, operator, value) with an optional trailing datatype."""
    conditions = "".join(
        f"<search path='{path}' operator='{operator}' value={quoteattr(value)}"
        f" datatype='{datatype[0] if datatype else 'string'}' conjunction='true'/>"
        for path, operator, value, *datatype in searches
    )
    column_paths = "".join(f"<columnPath>{path}</columnPath>" for path in columns)
    body = f"{conditions}<reportColumns>{column_paths}</reportColumns><csv-options {options}/>"
    return {
        "request_id": request_id,
        "request_xml": f"<request><export-report>{body}</export-report></request>",
    }
