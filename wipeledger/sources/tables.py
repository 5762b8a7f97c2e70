"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from wipeledger.functions.fields import FIELD_PATHS

SCHEMAS = {
    "reports": (
        "report_id bigint, report_uuid string, report_date timestamp_ntz, product_version string, "
        "received_at timestamp_ntz, report_xml string"
    ),
    "api_responses": "response_id bigint, control_id bigint, fetched_at timestamp_ntz, status_code int, body string",
    "erasure_records": (
        "record_id bigint, loaded_at timestamp_ntz, "
        + "".join(f"{name} string, " for name in FIELD_PATHS)
        + "other_fields array<struct<path:string,value:string>>"
    ),
    "unit_files": "file_name string, modified_at timestamp_ntz, content string",
    "raw_export_files": "file_id bigint, control_id bigint, file_name string, content string",
    "job_controls": "control_id bigint, control_json string",
    "export_requests": "request_id bigint, request_xml string",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
