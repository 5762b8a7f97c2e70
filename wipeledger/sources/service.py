"""HTTP client for the report service's export API."""

import base64
import uuid
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError

from pyspark.sql import Column
from pyspark.sql import functions as F

from wipeledger.functions.fields import FIELD_PATHS
from wipeledger.functions.times import format_timestamp
from wipeledger.sources.saved_requests import DATE_PATH


@dataclass(frozen=True)
class ReportService:
    """Posts an export request and returns (status, body); the status is None if no response was received."""

    url: str
    user: str
    password: str = field(repr=False)
    timeout_seconds: int = 180

    def __call__(self, request_xml: str) -> tuple[int | None, str]:
        try:
            with self._open(request_xml) as response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            return None, f"{type(error).__name__}: {error}"

    def _open(self, request_xml: str):
        boundary = uuid.uuid4().hex
        disposition = (
            'Content-Disposition: form-data; name="xmlRequest"; filename="xmlRequest"'
        )
        form_data = "\r\n".join(
            [f"--{boundary}", disposition, "", request_xml, f"--{boundary}--", ""]
        )
        http_request = request.Request(
            self.url,
            form_data.encode(),
            {"Content-Type": f"multipart/form-data; boundary={boundary}"},
        )
        credentials = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        http_request.add_unredirected_header("Authorization", f"Basic {credentials}")
        try:
            return request.urlopen(http_request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def build_site_request(since: Column, location: Column, place: Column) -> Column:
    """Build the XML request for a site's full reports dated at or after `since`."""

    def build_element(**attributes: Column | str) -> Column:
        return F.struct(
            *[F.lit(value).alias(f"_{name}") for name, value in attributes.items()]
        )

    def build_search(path: str, operator: str, value: Column, datatype: str) -> Column:
        return build_element(
            path=path,
            value=value,
            operator=operator,
            datatype=datatype,
            conjunction="true",
        )

    searches = F.array(
        build_search(DATE_PATH, "gte", format_timestamp(since), "date"),
        build_search(FIELD_PATHS["r_location"], "eq", location, "string"),
        build_search(FIELD_PATHS["r_place"], "eq", place, "string"),
    )
    export = F.struct(
        build_element(mode="original").alias("report"), searches.alias("search")
    )
    return F.to_xml(F.struct(export.alias("export-report")), {"rowTag": "request"})
