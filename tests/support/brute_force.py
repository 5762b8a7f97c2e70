"""Brute-force expected results for queries with no SQL version, computed from the reference model."""

import hashlib
import operator
import re

from tests.support import plain_model as model
from tests.support.plain_model import LOCATION, PLACE, group_by

EXPECTED = {}


def register_expected(func):
    """Register a function that computes the expected rows for the query of the same name."""
    EXPECTED[func.__name__] = func
    return func


def enumerate_from_one(items):
    return enumerate(items, start=1)


def control_matches_report(control, report) -> bool:
    in_date_range = (
        control.since and report.report_date and report.report_date >= control.since
    )
    return in_date_range and (report.get(LOCATION), report.get(PLACE)) == (
        control.report_location,
        control.report_place,
    )


def run_control(control, reports: list) -> tuple[list, ...]:
    """Return a control's reports, records, deduplicated records and exported units."""
    records = [record for report in reports for record in report.records]
    unique_records = model.deduplicate_records(records)
    if control.mode == "fixed":
        return (
            reports,
            records,
            unique_records,
            list(
                {
                    model.get_unit_file_name(unit): unit
                    for unit in map(model.unit_of, unique_records)
                }.values()
            ),
        )
    columns = dict.fromkeys(path for record in records for path in record)
    return (
        reports,
        records,
        unique_records,
        [
            {path: model.format_field(record, path) for path in columns}
            for record in unique_records
        ],
    )


def get_control_outcome(control, reports: list) -> tuple:
    counts = [len(items) for items in run_control(control, reports)]
    outcome = (
        "bad_control"
        if control.status != "valid"
        else "written" if counts[-1] else "no_reports"
    )
    return control.control_id, outcome, control.mode, *counts


def extract_report_texts(body: str):
    """Yield the raw XML of each report in a well-formed response by tracking tag depth."""
    depth = 0
    markup_pattern = r"<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>|<(/?)([^\s/>!]+)(?:\"[^\"]*\"|'[^']*'|[^>'\"])*?(/?)>"
    for tag in (
        match for match in re.finditer(markup_pattern, body, re.DOTALL) if match[2]
    ):
        if not tag[1] and depth == 1:
            start = tag.start()
        depth += -1 if tag[1] else not tag[3]
        if depth == 1 and tag[2] == "report" and (tag[1] or tag[3]):
            yield body[start : tag.end()]


def traverse_devices_bfs(
    sources: list[str], parts_by_device: dict, devices_by_part: dict
) -> dict:
    """Map each device reached by BFS to its (hops, source). Removes visited parts from `devices_by_part`."""
    visited = {device: (0, device) for device in sources}
    queue = sorted(sources)
    for device in queue:
        hops, source = visited[device]
        for _, neighbour in [
            pair
            for part in parts_by_device[device]
            for pair in devices_by_part.pop(part, [])
        ]:
            if neighbour not in visited:
                visited[neighbour] = (hops + 1, source)
                queue.append(neighbour)
    return visited
