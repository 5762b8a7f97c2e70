"""Fetch each job's reports from the report service and write the responses to the landing folder."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.text_udf import read_text
from wipeledger.functions.times import timestamp_ntz_literal
from wipeledger.session import materialize
from wipeledger.sources.controls import parse_controls
from wipeledger.sources.service import build_site_request

MAX_CONNECTIONS = 8


def fetch_responses(
    controls: DataFrame,
    service: Callable[[str], tuple[int | None, str]],
    landing_path: str,
    max_connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Call `service` for each valid control and append the responses to the Parquet folder at `landing_path`.

    Requests run on the executors, at most `max_connections` at a time. Failed requests are also stored,
    with their status, for triage. Requests are read-only, so task retries are safe. Returns the new rows,
    which have the schema of the `api_responses` table.
    """
    fetched_at = timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))
    request = build_site_request(
        F.col("since"), F.col("report_location"), F.col("report_place")
    )
    valid_controls = (
        parse_controls(controls)
        .filter(F.col("status") == "valid")
        .repartition(max_connections, "control_id")
    )
    responses = materialize(
        valid_controls.withColumn(
            "answer", read_text(request, service, "struct<status_code:int,body:string>")
        ).select(
            F.shiftrightunsigned(F.xxhash64("control_id", fetched_at), 1).alias(
                "response_id"
            ),
            "control_id",
            fetched_at.alias("fetched_at"),
            "answer.*",
        )
    )
    responses.write.mode("append").parquet(landing_path)
    return responses
